"""Usage aggregation: the trailing window, workspace totals and per-user breakdowns.

All sums are taken over integer micro-credits and divided once at the end,
so a refund that cancels a charge leaves exactly zero whatever the
partitioning, and threshold tests compare exact integers.

Scale notes: the window filter is a plain comparison on ``created_at`` and is
pushed into the parquet scan. Every aggregate here is a hash aggregate with a
map-side partial step, so a hot workspace or account is pre-combined in each
task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CAPABILITY_PREFIXES, LeadRules
from ..functions.columns import credits, ntz
from ..functions.materialize import materialize
from ..schemas import USAGE

USAGE_COLUMNS = [f.name for f in USAGE.fields]


def trailing_window(usage: DataFrame, rules: LeadRules) -> DataFrame:
    """Usage rows with ``created_at >= as_of - lookback``.

    The start is inclusive and there is no end: rows dated after ``as_of``
    (device clocks ahead) still count, as they do for a live run. NULL
    ``created_at`` never qualifies.
    """
    return usage.where(F.col("created_at") >= ntz(rules.window_start))


def workspace_micro_totals(window_rows: DataFrame) -> DataFrame:
    """(workspace_id, micro_total, actions) over the window, all accounts included."""
    return window_rows.groupBy("workspace_id").agg(
        F.sum("micro_credits").alias("micro_total"),
        F.count(F.lit(1)).alias("actions"),
    )


def workspace_credits(window_rows: DataFrame) -> DataFrame:
    """Credits and actions of every workspace active in the window.

    Rows of NULL, unknown and internal accounts count; the total is NULL when
    every amount is NULL.
    """
    return workspace_micro_totals(window_rows).select(
        "workspace_id",
        credits("micro_total").alias("workspace_total_credits"),
        "actions",
    )


def qualifying_workspace_totals(window_rows: DataFrame, rules: LeadRules) -> DataFrame:
    """(workspace_id, micro_total) of workspaces strictly above the threshold."""
    return (
        workspace_micro_totals(window_rows)
        .where(F.col("micro_total") > F.lit(rules.threshold_micros))
        .select("workspace_id", "micro_total")
    )


def workspaces_above_threshold(window_rows: DataFrame, rules: LeadRules) -> DataFrame:
    return qualifying_workspace_totals(window_rows, rules).select(
        "workspace_id", credits("micro_total").alias("workspace_total_credits")
    )


def qualifying_usage(window_rows: DataFrame, rules: LeadRules) -> DataFrame:
    """Window rows of qualifying workspaces, each row kept exactly once.

    A left-semi join never multiplies rows; the right side is one small row per
    qualifying workspace, which adaptive execution broadcasts when it is small.
    """
    qualifying = qualifying_workspace_totals(window_rows, rules).select("workspace_id")
    return window_rows.join(qualifying, "workspace_id", "left_semi").select(*USAGE_COLUMNS)


def capability_usage(window_rows: DataFrame, rules: LeadRules) -> DataFrame:
    """Credits and actions per (workspace, account, capability) in qualifying workspaces.

    NULL account and NULL capability each form their own group; capability is
    taken as stored. A group of only NULL amounts has NULL credits and a
    positive action count.
    """
    return (
        qualifying_usage(window_rows, rules)
        .groupBy("workspace_id", "account_id", "capability")
        .agg(F.sum("micro_credits").alias("micro"), F.count(F.lit(1)).alias("actions"))
        .select("workspace_id", "account_id", "capability", credits("micro").alias("credits"), "actions")
    )


def user_micro_usage(window_rows: DataFrame, capabilities=CAPABILITY_PREFIXES) -> DataFrame:
    """One pass over the window: per (workspace, account) totals and pivot cells.

    Columns: workspace_id, account_id, user_micro, user_actions, and for each
    listed capability ``<prefix>_micro`` and ``<prefix>_actions``. A cell is
    NULL when the user has no row of that exact capability spelling, because
    SUM over no non-NULL input is NULL (a COUNT would give 0).
    """
    cells = []
    for capability, prefix in capabilities:
        hit = F.col("capability") == F.lit(capability)
        cells.append(F.sum(F.when(hit, F.col("micro_credits"))).alias(f"{prefix}_micro"))
        cells.append(F.sum(F.when(hit, F.lit(1))).cast("bigint").alias(f"{prefix}_actions"))
    return window_rows.groupBy("workspace_id", "account_id").agg(
        F.sum("micro_credits").alias("user_micro"),
        F.count(F.lit(1)).alias("user_actions"),
        *cells,
    )


def pivot_output(capabilities=CAPABILITY_PREFIXES, amount=credits) -> list:
    """Pivot cells in output form: credits in credits, actions as counts."""
    cols = []
    for _, prefix in capabilities:
        cols.append(amount(f"{prefix}_micro").alias(f"{prefix}_credits"))
        cols.append(F.col(f"{prefix}_actions"))
    return cols


def attach_workspace_totals(users: DataFrame, rules: LeadRules) -> DataFrame:
    """Keep users of qualifying workspaces and attach ``workspace_micro``.

    Workspace totals are re-aggregated from the per-user rows (every account,
    NULL ones included) instead of rescanning usage. The join back on
    workspace_id has one small row per qualifying workspace on its right side,
    which adaptive execution broadcasts when its measured size allows and
    otherwise runs as a skew-split sort-merge join.
    """
    totals = (
        users.groupBy("workspace_id")
        .agg(F.sum("user_micro").alias("workspace_micro"))
        .where(F.col("workspace_micro") > F.lit(rules.threshold_micros))
    )
    return users.join(totals, "workspace_id")


def qualifying_user_usage(
    window_rows: DataFrame, rules: LeadRules, capabilities=(), workspaces: DataFrame | None = None
) -> DataFrame:
    """Per-user usage of qualifying workspaces, with the workspace's micro total.

    The per-user aggregate feeds both the totals and the rows, so it is
    materialised once (see ``functions.materialize``) and the window is
    scanned a single time. What is written cannot be pruned later, so it holds
    pivot cells only for the given ``capabilities`` and, if ``workspaces`` is
    given, only users of those ``workspace_id`` values. A workspace's total
    depends on none but its own rows, so the limit leaves it as it is.
    """
    users = user_micro_usage(window_rows, capabilities)
    if workspaces is not None:
        users = users.join(workspaces, "workspace_id", "left_semi")
    return attach_workspace_totals(materialize(users), rules)


def user_totals(window_rows: DataFrame, rules: LeadRules) -> DataFrame:
    """Credits and actions per (workspace, account) in qualifying workspaces, all capabilities."""
    return qualifying_user_usage(window_rows, rules).select(
        "workspace_id",
        "account_id",
        credits("user_micro").alias("user_credits"),
        "user_actions",
    )


def capability_pivot(window_rows: DataFrame, rules: LeadRules) -> DataFrame:
    """One wide row per (workspace, account) in qualifying workspaces, 18 pivot cells."""
    return qualifying_user_usage(window_rows, rules, rules.capabilities).select(
        "workspace_id", "account_id", *pivot_output(rules.capabilities)
    )


def with_positive_usage(users: DataFrame) -> DataFrame:
    """Users with a known account and a net positive micro sum."""
    return users.where(F.col("account_id").isNotNull() & (F.col("user_micro") > 0))


def positive_users(window_rows: DataFrame, rules: LeadRules) -> DataFrame:
    return with_positive_usage(qualifying_user_usage(window_rows, rules)).select(
        "workspace_id",
        "account_id",
        credits("workspace_micro").alias("workspace_total_credits"),
        credits("user_micro").alias("user_credits"),
        "user_actions",
    )
