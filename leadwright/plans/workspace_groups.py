"""Groups of free workspaces that share users.

A team may spread over several free workspaces and stay under the threshold in
each. Workspaces are linked through their users: every workspace of a user points
at the user's smallest one, so a user of thousands of workspaces adds thousands of
links, not all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LeadRules
from ..functions.columns import credits
from ..functions.components import connected_components
from ..functions.materialize import materialize
from ..operators.eligibility import eligible_accounts, is_free_workspace
from ..operators.usage import trailing_window, workspace_micro_totals
from ..sources.tables import Tables


def workspace_groups(tables: Tables, rules: LeadRules) -> DataFrame:
    """One row per free workspace that an external user ever used, with its group.

    Credits are those of the trailing window, all accounts included, and 0
    without usage. ``hidden`` marks groups that exceed the threshold together
    though no member does, on exact sums.
    """
    free = tables.workspaces.where(is_free_workspace(rules)).select("workspace_id").distinct()
    users = eligible_accounts(tables.accounts, rules).select("account_id").distinct()
    pairs = materialize(
        tables.usage.select("workspace_id", "account_id")
        .distinct()
        .join(free, "workspace_id", "left_semi")
        .join(users, "account_id", "left_semi")
    )
    first = pairs.groupBy("account_id").agg(F.min("workspace_id").alias("b"))
    links = pairs.join(first, "account_id").select(F.col("workspace_id").alias("a"), "b")
    groups = connected_components(links).withColumnRenamed("node", "workspace_id")
    totals = workspace_micro_totals(trailing_window(tables.usage, rules)).select("workspace_id", "micro_total")
    members = materialize(
        pairs.select("workspace_id")
        .distinct()
        .join(groups, "workspace_id", "left")
        .join(totals, "workspace_id", "left")
        .select(
            "workspace_id",
            F.coalesce("component", "workspace_id").alias("group_id"),
            F.coalesce("micro_total", F.lit(0)).alias("micro"),
        )
    )
    sums = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_workspaces"), F.sum("micro").alias("group_micro"), F.max("micro").alias("most")
    )
    limit = F.lit(rules.threshold_micros)
    return members.join(sums, "group_id").select(
        "workspace_id",
        "group_id",
        "group_workspaces",
        credits("micro").alias("workspace_credits"),
        credits("group_micro").alias("group_credits"),
        ((F.col("group_micro") > limit) & (F.col("most") <= limit)).alias("hidden"),
    )
