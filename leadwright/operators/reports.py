"""Usage reports over the trailing window and the whole history.

Every report is an aggregate with map-side partial aggregation; ratios and
per-workspace maxima are attached with joins on pre-aggregated keys rather
than window functions, so a hot workspace never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CAPABILITY_PREFIXES, LeadRules
from ..functions.columns import credits


def workspace_daily_credits(usage: DataFrame) -> DataFrame:
    """Credits, actions and active users per workspace per calendar day (UTC)."""
    return (
        usage.withColumn("usage_date", F.to_date("created_at"))
        .groupBy("workspace_id", "usage_date")
        .agg(
            F.sum("micro_credits").alias("micro"),
            F.count(F.lit(1)).alias("actions"),
            F.count_distinct("account_id").alias("active_accounts"),
        )
        .select("workspace_id", "usage_date", credits("micro").alias("credits"), "actions", "active_accounts")
    )


def capability_daily_credits(usage: DataFrame) -> DataFrame:
    """Credits, actions, users and workspaces per capability (as stored) per day."""
    return (
        usage.withColumn("usage_date", F.to_date("created_at"))
        .groupBy("usage_date", "capability")
        .agg(
            F.sum("micro_credits").alias("micro"),
            F.count(F.lit(1)).alias("actions"),
            F.count_distinct("account_id").alias("users"),
            F.count_distinct("workspace_id").alias("workspaces"),
        )
        .select("usage_date", "capability", credits("micro").alias("credits"), "actions", "users", "workspaces")
    )


def workspace_capability_credits(window_rows: DataFrame) -> DataFrame:
    """Each active workspace's window credits split by capability, with its share.

    The share divides by the workspace total, attached by a join on the
    (small) per-workspace aggregate; it is NULL when either side is NULL or
    the total is zero.
    """
    per_cap = window_rows.groupBy("workspace_id", "capability").agg(
        F.sum("micro_credits").alias("micro"), F.count(F.lit(1)).alias("actions")
    )
    totals = per_cap.groupBy("workspace_id").agg(F.sum("micro").alias("total_micro"))
    cap_credits = credits("micro")
    total_credits = credits("total_micro")
    return per_cap.join(totals, "workspace_id").select(
        "workspace_id",
        "capability",
        cap_credits.alias("credits"),
        "actions",
        F.when(F.col("total_micro") != 0, cap_credits / total_credits).alias("share"),
    )


def workspace_activity(window_rows: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Per active workspace: rows, distinct users and capabilities, first and last
    action, and the largest billed seat count on file."""
    activity = window_rows.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("account_id").alias("active_accounts"),
        F.count_distinct("capability").alias("capabilities"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    seats = workspaces.groupBy("workspace_id").agg(F.max("billable_accounts").alias("billable_accounts"))
    return activity.join(seats, "workspace_id", "left").select(
        "workspace_id", "rows", "active_accounts", "capabilities", "first_seen", "last_seen", "billable_accounts"
    )


def refund_summary(window_rows: DataFrame) -> DataFrame:
    """Workspaces with refunds in the window: gross, refunded and net credits."""
    amount = F.col("micro_credits")
    return (
        window_rows.groupBy("workspace_id")
        .agg(
            F.count_if(amount < 0).alias("refund_rows"),
            F.sum(F.when(amount < 0, amount)).alias("refund_micro"),
            F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).alias("gross_micro"),
        )
        .where(F.col("refund_rows") > 0)
        .select(
            "workspace_id",
            "refund_rows",
            credits("refund_micro").alias("refund_credits"),
            credits("gross_micro").alias("gross_credits"),
            credits(F.col("gross_micro") + F.col("refund_micro")).alias("net_credits"),
        )
    )


def approx_active_accounts(window_rows: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct active users per workspace.

    A sketch per workspace replaces an exact distinct, which would shuffle every
    (workspace, account) pair. Sketches of few users are small and exact; with
    the default size large ones are well inside 5 %. NULL accounts are not
    counted, so a workspace with only NULL accounts gets exactly 0.
    """
    users = F.hll_sketch_estimate(F.hll_sketch_agg("account_id", F.lit(log2_buckets)))
    return window_rows.groupBy("workspace_id").agg(
        F.coalesce(users, F.lit(0)).cast("double").alias("active_accounts")
    )


def approx_credit_quantiles(
    window_rows: DataFrame, capabilities=CAPABILITY_PREFIXES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate p50, p90 and p99 of credits per action for each listed capability.

    ``percentile_approx`` keeps a bounded quantile sketch per group; with the
    default accuracy the rank error is at most n / 10,000. n is exact.
    """
    listed = [c for c, _ in capabilities]
    rows = window_rows.where(F.col("capability").isin(listed) & F.col("micro_credits").isNotNull())
    value = credits("micro_credits")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("capability")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "capability",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def top_users_per_workspace(positive: DataFrame, k: int = 3) -> DataFrame:
    """The k heaviest users of each workspace (ties by account id).

    ``row_number() <= k`` is planned with a partial WindowGroupLimit before the
    shuffle, so each map task forwards at most k rows per workspace.
    """
    order = Window.partitionBy("workspace_id").orderBy(F.col("user_credits").desc(), F.col("account_id").asc())
    return (
        positive.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("workspace_id", F.col("rank").cast("int").alias("rank"), "account_id", "user_credits")
    )


def capability_adoption(leads: DataFrame, capabilities=CAPABILITY_PREFIXES) -> DataFrame:
    """Use of each listed capability across distinct lead (workspace, account) pairs.

    Pivot cells are functions of the pair, so de-duplicating on the pair and
    its cells counts each user once however many dimension versions repeat it.
    """
    cells = [f"{p}_{m}" for _, p in capabilities for m in ("credits", "actions")]
    pairs = leads.select("workspace_id", "account_id", *cells).distinct()
    aggs = []
    for _, prefix in capabilities:
        aggs += [
            F.count(f"{prefix}_actions").alias(f"{prefix}_users"),
            F.sum(f"{prefix}_credits").alias(f"{prefix}_credits"),
            F.coalesce(F.sum(f"{prefix}_actions"), F.lit(0)).alias(f"{prefix}_actions"),
        ]
    stack_args = []
    for capability, prefix in capabilities:
        stack_args += [
            F.lit(capability),
            F.col(f"{prefix}_users"),
            F.col(f"{prefix}_credits"),
            F.col(f"{prefix}_actions").cast("bigint"),
        ]
    return (
        pairs.agg(*aggs)
        .select(F.stack(F.lit(len(capabilities)), *stack_args))
        .toDF("capability", "users", "credits", "actions")
    )
