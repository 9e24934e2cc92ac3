"""Data-quality audits of the usage table and the dimensions.

Repeated rows are counted by first grouping on all columns (grouping treats
NULLs as equal), which collapses copies map-side before anything is shuffled
by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CAPABILITY_PREFIXES
from ..functions.columns import credits
from ..schemas import USAGE

USAGE_COLUMNS = [f.name for f in USAGE.fields]


def orphan_usage(usage: DataFrame, workspaces: DataFrame, accounts: DataFrame) -> DataFrame:
    """Usage ids that no dimension row explains, over the whole history.

    Usage is aggregated per id first, so the anti-join sees one row per id
    instead of every usage row.
    """

    def per_id(id_col: str, dimension: DataFrame, kind: str) -> DataFrame:
        stats = (
            usage.where(F.col(id_col).isNotNull())
            .groupBy(id_col)
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum("micro_credits").alias("micro"),
                F.min("created_at").alias("first_seen"),
                F.max("created_at").alias("last_seen"),
            )
        )
        known = dimension.select(id_col).where(F.col(id_col).isNotNull()).distinct()
        return stats.join(known, id_col, "left_anti").select(
            F.lit(kind).alias("kind"),
            F.col(id_col).alias("id"),
            "rows",
            credits("micro").alias("credits"),
            "first_seen",
            "last_seen",
        )

    return per_id("workspace_id", workspaces, "workspace").unionByName(per_id("account_id", accounts, "account"))


def _conflicts(dimension: DataFrame, id_col: str, kind: str) -> DataFrame:
    versions = dimension.groupBy(*dimension.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy(id_col)
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
        .select(F.lit(kind).alias("kind"), F.col(id_col).alias("id"), "rows", "versions")
    )


def dimension_conflicts(workspaces: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ids with more than one differing row in their dimension (NULLs compare equal)."""
    return _conflicts(workspaces, "workspace_id", "workspace").unionByName(
        _conflicts(accounts, "account_id", "account")
    )


def usage_redeliveries(usage: DataFrame) -> DataFrame:
    """consumption_ids with two or more rows, and whether their values agree.

    ``values_agree`` compares every column except loaded_at; ``extra_credits``
    is what the repeats add, valued at the first-loaded row's amount.
    """
    copies = usage.groupBy(*USAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    value_columns = [c for c in USAGE_COLUMNS if c != "loaded_at"]
    per_id = copies.groupBy("consumption_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("micro_credits", "loaded_at").alias("first_micro"),
    )
    value_versions = (
        copies.select(*value_columns)
        .distinct()
        .groupBy("consumption_id")
        .agg(F.count(F.lit(1)).alias("value_versions"))
    )
    return (
        per_id.where(F.col("rows") > 1)
        .join(value_versions, "consumption_id")
        .select(
            "consumption_id",
            "rows",
            "versions",
            (F.col("value_versions") == 1).alias("values_agree"),
            "first_loaded_at",
            "last_loaded_at",
            credits((F.col("rows") - 1) * F.col("first_micro")).alias("extra_credits"),
        )
    )


def usage_quality_report(usage: DataFrame, capabilities=CAPABILITY_PREFIXES) -> DataFrame:
    """One-row validation report of the raw usage table.

    Row-level counts are taken over distinct rows weighted by their copy
    count, so the whole report is one chain of aggregates with no join.
    """
    listed = [c for c, _ in capabilities]
    copies = usage.groupBy(*USAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    w = F.col("copies")
    amount = F.col("micro_credits")

    def weighted(cond):
        return F.sum(F.when(cond, w).otherwise(F.lit(0)))

    per_id = copies.groupBy("consumption_id").agg(
        F.sum(w).alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        weighted(F.col("account_id").isNull()).alias("null_account"),
        weighted(amount.isNull()).alias("null_amount"),
        weighted(F.col("capability").isNull()).alias("null_capability"),
        weighted(amount < 0).alias("negative_amount"),
        weighted(amount == 0).alias("zero_amount"),
        weighted(F.col("capability").isNotNull() & ~F.col("capability").isin(listed)).alias("unlisted_capability"),
        weighted(F.col("created_at") > F.col("loaded_at")).alias("future_dated"),
        weighted(F.col("loaded_at") > F.col("created_at") + F.expr("INTERVAL 1 HOUR")).alias("late_loaded"),
    )
    summed = [
        "null_account",
        "null_amount",
        "null_capability",
        "negative_amount",
        "zero_amount",
        "unlisted_capability",
        "future_dated",
        "late_loaded",
    ]
    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in summed],
        F.coalesce(F.sum(F.col("rows") - F.col("versions")), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("versions") > 1).alias("redelivered_ids"),
    )
