"""Views of one run's leads: delivery order, CRM coverage, funnel and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LeadRules
from ..functions.columns import fold_case, ntz, contains_any
from ..functions.ordering import with_position
from ..functions.materialize import materialize
from ..operators.usage import attach_workspace_totals, trailing_window, user_micro_usage, with_positive_usage
from ..schemas import LEAD_COLUMNS
from ..sources.tables import Tables
from .leads import eligible_users, sent_keys


def delivery_order(columns: list[str] = LEAD_COLUMNS) -> list:
    """Largest workspaces first, then heaviest users, then every column ascending."""
    head = [
        F.col("workspace_total_credits").desc_nulls_last(),
        F.col("user_credits").desc_nulls_last(),
        F.col("workspace_id").asc_nulls_first(),
        F.col("account_id").asc_nulls_first(),
    ]
    skip = {"workspace_total_credits", "user_credits", "workspace_id", "account_id"}
    return head + [F.col(c).asc_nulls_first() for c in columns if c not in skip]


def ordered_leads(leads: DataFrame) -> DataFrame:
    """Lead rows in delivery order with a consecutive 1-based position."""
    return with_position(leads, delivery_order(), "position").select(*LEAD_COLUMNS, "position")


def lead_crm_coverage(leads: DataFrame) -> DataFrame:
    """Lead rows and distinct accounts by CRM status; all four statuses always appear."""
    has_lead = F.col("crm_lead_id").isNotNull()
    has_contact = F.col("crm_contact_id").isNotNull()
    statuses = [
        ("both", has_lead & has_contact),
        ("lead_only", has_lead & ~has_contact),
        ("contact_only", ~has_lead & has_contact),
        ("neither", ~has_lead & ~has_contact),
    ]
    marked = leads.withColumn(
        "status",
        F.when(statuses[0][1], "both")
        .when(statuses[1][1], "lead_only")
        .when(statuses[2][1], "contact_only")
        .otherwise("neither"),
    )
    per_account = marked.groupBy("status", "account_id").agg(F.count(F.lit(1)).alias("rows"))
    aggs = []
    for name, _ in statuses:
        hit = F.col("status") == F.lit(name)
        aggs += [
            F.coalesce(F.sum(F.when(hit, F.col("rows"))), F.lit(0)).alias(f"{name}_leads"),
            F.count_if(hit & F.col("account_id").isNotNull()).alias(f"{name}_accounts"),
        ]
    stack_args = []
    for name, _ in statuses:
        stack_args += [F.lit(name), F.col(f"{name}_leads").cast("bigint"), F.col(f"{name}_accounts").cast("bigint")]
    return per_account.agg(*aggs).select(F.stack(F.lit(4), *stack_args)).toDF("status", "leads", "accounts")


def multi_workspace_leads(leads: DataFrame) -> DataFrame:
    """Accounts that qualify in two or more workspaces in the same run."""
    pairs = leads.groupBy("account_id", "workspace_id", "user_credits").agg(F.count(F.lit(1)).alias("rows"))
    return (
        pairs.groupBy("account_id")
        .agg(
            F.count_distinct("workspace_id").alias("workspaces"),
            F.sum("rows").alias("lead_rows"),
            F.sum("user_credits").alias("total_user_credits"),
        )
        .where(F.col("workspaces") >= 2)
    )


def workspace_lead_summary(leads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per workspace with leads: distinct lead accounts, new ones and already-sent ones."""
    keys = sent_keys(ledger).withColumn("_sent", F.lit(True))
    per_account = (
        leads.join(keys, "account_id", "left")
        .groupBy("workspace_id", "account_id")
        .agg(
            F.max("workspace_total_credits").alias("workspace_total_credits"),
            F.max("user_credits").alias("user_credits"),
            F.max(F.col("_sent").isNotNull()).alias("sent_before"),
        )
    )
    return per_account.groupBy("workspace_id").agg(
        F.max("workspace_total_credits").alias("workspace_total_credits"),
        F.count(F.lit(1)).alias("lead_accounts"),
        F.count_if(~F.col("sent_before")).alias("new_accounts"),
        F.count_if(F.col("sent_before")).alias("sent_before"),
        F.max("user_credits").alias("top_user_credits"),
    )


def lead_exclusion_reasons(tables: Tables, rules: LeadRules) -> DataFrame:
    """For every known user of a qualifying workspace, the first rule that stops them.

    Dimension facts are aggregated to one row per id (boolean ORs via max)
    before the joins, so repeated dimension rows never multiply users.
    """
    from ..operators.usage import qualifying_user_usage

    users = qualifying_user_usage(trailing_window(tables.usage, rules), rules).where(
        F.col("account_id").isNotNull()
    )
    external_ws = F.col("is_internal_workspace") == F.lit(False)
    free = external_ws & (fold_case("plan") == F.lit(rules.plan.lower()))
    recent = free & (F.col("workspace_created_at") >= ntz(rules.created_since))
    ws_facts = tables.workspaces.groupBy("workspace_id").agg(
        F.lit(True).alias("ws_known"),
        F.max(F.coalesce(external_ws, F.lit(False))).alias("ws_external"),
        F.max(F.coalesce(free, F.lit(False))).alias("ws_free"),
        F.max(F.coalesce(recent, F.lit(False))).alias("ws_recent"),
    )
    external_acct = F.col("is_internal_account") == F.lit(False)
    with_email = external_acct & F.col("email").isNotNull()
    allowed = with_email & ~contains_any(fold_case("email"), rules.blocked_substrings)
    acct_facts = tables.accounts.groupBy("account_id").agg(
        F.lit(True).alias("acct_known"),
        F.max(F.coalesce(external_acct, F.lit(False))).alias("acct_external"),
        F.max(F.coalesce(with_email, F.lit(False))).alias("acct_email"),
        F.max(F.coalesce(allowed, F.lit(False))).alias("acct_allowed"),
    )
    keys = sent_keys(tables.sent_ledger).withColumn("already_sent", F.lit(True))
    joined = (
        users.join(ws_facts, "workspace_id", "left")
        .join(acct_facts, "account_id", "left")
        .join(keys, "account_id", "left")
    )

    def missing(flag: str):
        return F.col(flag).isNull() | ~F.col(flag)

    reason = (
        F.when(F.col("user_micro").isNull() | (F.col("user_micro") <= 0), "no_positive_usage")
        .when(F.col("ws_known").isNull(), "unknown_workspace")
        .when(missing("ws_external"), "internal_workspace")
        .when(missing("ws_free"), "not_free_plan")
        .when(missing("ws_recent"), "created_too_early")
        .when(F.col("acct_known").isNull(), "unknown_account")
        .when(missing("acct_external"), "internal_account")
        .when(missing("acct_email"), "no_email")
        .when(missing("acct_allowed"), "blocked_email")
        .when(F.col("already_sent").isNotNull(), "already_sent")
        .otherwise("new_lead")
    )
    return joined.select("workspace_id", "account_id", reason.alias("reason"))


def lead_funnel(tables: Tables, rules: LeadRules) -> DataFrame:
    """Counts at each stage from active workspaces to net-new leads.

    Every stage derives from one materialised per-user aggregate of the
    window and the materialised accounts of its lead rows, so usage is scanned once;
    the stages are a union of one-row aggregates evaluated in a single job.
    """
    from ..operators.eligibility import eligible_workspaces

    window_rows = trailing_window(tables.usage, rules)
    users_all = materialize(user_micro_usage(window_rows, capabilities=()))
    totals = users_all.groupBy("workspace_id").agg(F.sum("user_micro").alias("workspace_micro"))
    qualifying = totals.where(F.col("workspace_micro") > F.lit(rules.threshold_micros))
    eligible_ids = eligible_workspaces(tables.workspaces, rules).select("workspace_id").distinct()
    known = users_all.join(qualifying, "workspace_id").where(F.col("account_id").isNotNull())
    positive = with_positive_usage(known)
    leads = materialize(eligible_users(positive, tables.workspaces, tables.accounts, rules).select("account_id"))
    new = leads.join(sent_keys(tables.sent_ledger), "account_id", "left_anti")

    def stage(name: str, df: DataFrame, expr=None) -> DataFrame:
        n = F.count(F.lit(1)) if expr is None else expr
        return df.agg(n.cast("bigint").alias("n")).select(F.lit(name).alias("stage"), "n")

    stages = [
        stage("active_workspaces", totals),
        stage("qualifying_workspaces", qualifying),
        stage("eligible_qualifying_workspaces", qualifying.join(eligible_ids, "workspace_id", "left_semi")),
        stage("active_users", known),
        stage("positive_users", positive),
        stage("lead_rows", leads),
        stage("lead_accounts", leads, F.count_distinct("account_id")),
        stage("new_lead_rows", new),
    ]
    result = stages[0]
    for s in stages[1:]:
        result = result.unionByName(s)
    return result


def threshold_sweep(tables: Tables, rules: LeadRules, thresholds: tuple[float, ...]) -> DataFrame:
    """Qualifying workspaces, lead rows and lead accounts for each candidate threshold.

    Leads are computed once at the lowest threshold, carrying each row's exact
    workspace micro total; higher thresholds only remove workspaces, so each
    candidate is a filter on that one result (the candidate list is a small
    parameter, expanded with ``explode``).
    """
    if not thresholds:
        raise ValueError("thresholds must not be empty")
    spark = tables.usage.sparkSession
    thresholds = sorted({float(threshold) for threshold in thresholds})
    lowest = rules.with_threshold(thresholds[0])
    candidates = [(float(t), rules.with_threshold(t).threshold_micros) for t in thresholds]
    grid = F.explode(
        F.array(*[F.struct(F.lit(t).alias("threshold"), F.lit(m).alias("cut")) for t, m in candidates])
    ).alias("c")

    window_rows = trailing_window(tables.usage, lowest)
    users_all = materialize(user_micro_usage(window_rows, capabilities=()))
    workspaces = (
        users_all.groupBy("workspace_id")
        .agg(F.sum("user_micro").alias("micro_total"))
        .select("micro_total", grid)
        .where(F.col("micro_total") > F.col("c.cut"))
        .groupBy(F.col("c.threshold").alias("threshold"))
        .agg(F.count(F.lit(1)).alias("qualifying_workspaces"))
    )
    users = with_positive_usage(attach_workspace_totals(users_all, lowest))
    lead_rows = eligible_users(users, tables.workspaces, tables.accounts, lowest)
    leads = (
        lead_rows.select("account_id", "workspace_micro", grid)
        .where(F.col("workspace_micro") > F.col("c.cut"))
        .groupBy(F.col("c.threshold").alias("threshold"))
        .agg(F.count(F.lit(1)).alias("lead_rows"), F.count_distinct("account_id").alias("lead_accounts"))
    )
    all_thresholds = spark.createDataFrame([(t,) for t, _ in candidates], "threshold double")
    return (
        all_thresholds.join(workspaces, "threshold", "left")
        .join(leads, "threshold", "left")
        .select(
            "threshold",
            F.coalesce("qualifying_workspaces", F.lit(0)).cast("bigint").alias("qualifying_workspaces"),
            F.coalesce("lead_rows", F.lit(0)).cast("bigint").alias("lead_rows"),
            F.coalesce("lead_accounts", F.lit(0)).cast("bigint").alias("lead_accounts"),
        )
    )
