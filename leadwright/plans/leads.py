"""The lead query and the views built on it.

Plan of ``qualified_leads``:

1. filter usage to the trailing window (pushed into the scan);
2. one aggregate per (workspace, account) computing totals and all pivot
   cells together, with map-side partial aggregation, kept for eligible
   workspaces only;
3. workspace totals re-aggregated from (2), thresholded, joined back: every
   account counts toward its workspace's total before any account filter;
4. keep known accounts with a positive micro sum;
5. inner-join the eligible, de-duplicated workspace and account rows;
6. left-join the earliest CRM lead and contact by lower-cased email, for the
   leads found and not for every account.

Queries that only count leads stop after step 5, as the CRM never changes the
number of rows.

Joins are left to Catalyst and adaptive execution: the dimension sides are
filtered and projected before the join, AQE broadcasts a side only when its
measured size is below the broadcast limit and otherwise keeps a sort-merge
join whose skewed partitions it splits. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LeadRules
from ..functions.columns import credits
from ..operators.crm import attach_crm_ids
from ..operators.eligibility import eligible_accounts, eligible_workspaces
from ..operators.usage import (
    attach_workspace_totals,
    pivot_output,
    qualifying_user_usage,
    trailing_window,
    user_micro_usage,
    with_positive_usage,
)
from ..schemas import CONTACT_OUTPUT, LEAD_COLUMNS, WORKSPACE_OUTPUT
from ..sources.tables import Tables


def eligible_users(users: DataFrame, workspaces: DataFrame, accounts: DataFrame, rules: LeadRules) -> DataFrame:
    """One row per user and distinct pair of eligible workspace and account rows."""
    ws = eligible_workspaces(workspaces, rules).select(*WORKSPACE_OUTPUT).distinct()
    contacts = eligible_accounts(accounts, rules).select("account_id", *CONTACT_OUTPUT).distinct()
    return users.join(ws, "workspace_id").join(contacts, "account_id")


def lead_rows_from_users(
    users: DataFrame,
    workspaces: DataFrame,
    accounts: DataFrame,
    crm_leads: DataFrame,
    crm_contacts: DataFrame,
    rules: LeadRules,
    extra: tuple[str, ...] = (),
    amount=credits,
) -> DataFrame:
    """Turn positive per-user usage into 34-column lead rows.

    ``users`` has workspace_id, account_id, user_micro, user_actions,
    workspace_micro and the pivot cells; ``extra`` columns (such as a run
    time) are carried through and used as extra join keys where present on
    both sides. ``amount`` turns micro-credits into credits.
    """
    found = eligible_users(users, workspaces, accounts, rules)
    return attach_crm_ids(found, crm_leads, crm_contacts).select(
        "workspace_id",
        "workspace_name",
        "account_id",
        "plan",
        "workspace_created_at",
        "billable_accounts",
        amount("workspace_micro").alias("workspace_total_credits"),
        amount("user_micro").alias("user_credits"),
        "user_actions",
        *pivot_output(rules.capabilities, amount),
        *CONTACT_OUTPUT,
        "crm_lead_id",
        "crm_contact_id",
        *extra,
    )


def lead_users(usage: DataFrame, workspaces: DataFrame, rules: LeadRules, capabilities=()) -> DataFrame:
    """Users with positive usage in eligible workspaces above the threshold."""
    eligible = eligible_workspaces(workspaces, rules).select("workspace_id")
    return with_positive_usage(qualifying_user_usage(trailing_window(usage, rules), rules, capabilities, eligible))


def qualified_leads(tables: Tables, rules: LeadRules, amount=credits) -> DataFrame:
    """Free-plan external users of workspaces above the credit threshold.

    One row per qualifying workspace and known account with net positive
    usage, per distinct pair of eligible workspace and account rows, with
    per-capability usage, contact details and the earliest CRM ids.
    """
    return lead_rows_from_users(
        lead_users(tables.usage, tables.workspaces, rules, rules.capabilities),
        tables.workspaces,
        tables.accounts,
        tables.crm_leads,
        tables.crm_contacts,
        rules,
        amount=amount,
    ).select(*LEAD_COLUMNS)


def sent_keys(ledger: DataFrame) -> DataFrame:
    """Distinct non-NULL account ids in the ledger: the suppression set.

    The whole ledger is read; there is no row cap. NULL keys suppress nothing.
    """
    return ledger.where(F.col("account_id").isNotNull()).select("account_id").distinct()


def suppress_sent(leads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop lead rows whose account is already in the ledger, under any workspace.

    A left-anti join on the distinct keys: NULL or repeated ledger keys never
    drop extra rows (``NOT IN`` would return nothing once a NULL is present).
    The ledger only grows, so no broadcast is forced; AQE decides at run time.
    """
    return leads.join(sent_keys(ledger), "account_id", "left_anti").select(*leads.columns)


def net_new_leads(tables: Tables, rules: LeadRules, amount=credits) -> DataFrame:
    return suppress_sent(qualified_leads(tables, rules, amount), tables.sent_ledger)


def run_summaries(tables: Tables, rules: LeadRules, thresholds: list[float]) -> DataFrame:
    """``run_summary`` at each threshold, as rows (threshold, sent, skipped, total).

    The leads are found once, at the lowest threshold; a higher one only leaves
    out those of smaller workspaces. A left join to the distinct ledger keys
    marks each lead row; the global aggregate yields zeros even when there are
    no leads. Nothing is materialised: the two branches of the totals join each
    read only the usage columns they need.
    """
    lowest = rules.with_threshold(min(thresholds))
    totals = user_micro_usage(trailing_window(tables.usage, lowest), capabilities=())
    users = with_positive_usage(attach_workspace_totals(totals, lowest))
    leads = eligible_users(users, tables.workspaces, tables.accounts, lowest).select("account_id", "workspace_micro")
    marked = leads.join(
        sent_keys(tables.sent_ledger).withColumn("_sent_before", F.lit(True)), "account_id", "left"
    )
    runs = []
    for threshold in thresholds:
        above = F.col("workspace_micro") > F.lit(rules.with_threshold(threshold).threshold_micros)
        runs.append(
            F.struct(
                F.lit(threshold).alias("threshold"),
                F.count_if(above & F.col("_sent_before").isNull()).alias("sent"),
                F.count_if(above & F.col("_sent_before").isNotNull()).alias("skipped"),
                F.count_if(above).alias("total"),
            )
        )
    return marked.agg(F.array(*runs).alias("runs")).select(F.inline("runs"))


def run_summary(tables: Tables, rules: LeadRules) -> DataFrame:
    """Counts a run would report, without delivering or writing anything: lead rows, never accounts."""
    return run_summaries(tables, rules, [rules.threshold]).select("sent", "skipped", "total")
