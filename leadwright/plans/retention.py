"""How long new free workspaces stay active, by the week in which they were created."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import LeadRules
from ..functions.columns import credits, ntz
from ..operators.eligibility import eligible_workspaces


def whole_weeks(start: Column, end: Column) -> Column:
    """Full weeks from ``start`` to ``end``, to the microsecond and in any session time zone."""
    time_of_day = start - start.cast("date").cast("timestamp_ntz")
    return F.floor(F.date_diff((end - time_of_day).cast("date"), start.cast("date")) / 7).cast("int")


def workspace_retention(usage: DataFrame, workspaces: DataFrame, rules: LeadRules) -> DataFrame:
    """One row per creation week and week of life that is over for at least one workspace.

    Weeks of life count from a workspace's own creation, the earliest one where
    its rows differ. ``workspaces`` counts those that have lived through the week
    by ``rules.as_of``, ``active`` those of them with any usage in it.
    """
    members = (
        eligible_workspaces(workspaces, rules)
        .groupBy("workspace_id")
        .agg(F.min("workspace_created_at").alias("_start"))
        .select(
            "workspace_id",
            "_start",
            F.next_day(F.date_sub(F.col("_start").cast("date"), 7), "Mon").alias("cohort_week"),
            whole_weeks(F.col("_start"), ntz(rules.as_of)).alias("_weeks_over"),
        )
        .where(F.col("_weeks_over") > 0)
    )
    sizes = (
        members.groupBy("cohort_week", "_weeks_over")
        .agg(F.count(F.lit(1)).alias("_members"))
        .select("cohort_week", "_members", F.explode(F.sequence(F.lit(0), F.col("_weeks_over") - 1)).alias("week_no"))
        .groupBy("cohort_week", "week_no")
        .agg(F.sum("_members").alias("workspaces"))
    )
    in_life = usage.where((F.col("created_at") >= ntz(rules.created_since)) & (F.col("created_at") < ntz(rules.as_of)))
    activity = (
        in_life.select("workspace_id", "created_at", "micro_credits")
        .join(members, "workspace_id")
        .where(F.col("created_at") >= F.col("_start"))
        .withColumn("week_no", whole_weeks(F.col("_start"), F.col("created_at")))
        .where(F.col("week_no") < F.col("_weeks_over"))
        .groupBy("cohort_week", "week_no", "workspace_id")
        .agg(F.sum("micro_credits").alias("_micro"))
        .groupBy("cohort_week", "week_no")
        .agg(F.count(F.lit(1)).alias("_active"), F.sum("_micro").alias("_micro"))
    )
    return sizes.join(activity, ["cohort_week", "week_no"], "left").select(
        "cohort_week",
        "week_no",
        "workspaces",
        F.coalesce("_active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce(credits("_micro"), F.lit(0.0)).alias("credits"),
    )
