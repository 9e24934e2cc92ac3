"""Land raw files as typed tables, setting aside rows that cannot be used.

Files are read with their own parquet schema and checked against the declared
one, so a file whose columns or types drift fails the job instead of being
cast silently. Valid rows are written exactly as read (repeats kept: the lead
query counts them as the source does). Outputs are overwritten as a whole, so
a rerun on the same files leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import USAGE
from .tables import read_checked, table_path

USAGE_COLUMNS = [f.name for f in USAGE.fields]
ID_COLUMNS = {
    "workspaces": "workspace_id",
    "accounts": "account_id",
    "crm_leads": "lead_id",
    "crm_contacts": "contact_id",
}


def usage_invalid_reason():
    """Why a usage row cannot be used, or NULL when it is valid."""
    return (
        F.when(F.col("workspace_id").isNull(), F.lit("null workspace_id"))
        .when(F.col("created_at").isNull(), F.lit("null created_at"))
    )


def with_usage_date(df: DataFrame) -> DataFrame:
    return df.withColumn("usage_date", F.to_date("created_at"))


def split_usage(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with usage_date, invalid rows with a reason)."""
    marked = raw.withColumn("_reason", usage_invalid_reason())
    valid = with_usage_date(marked.where(F.col("_reason").isNull()).drop("_reason"))
    invalid = marked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, invalid


def ingest_usage(spark: SparkSession, source: str, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Land usage files at ``source`` as a table partitioned by usage_date.

    Returns the landed table. Overwrites both outputs, so reruns are idempotent.
    """
    raw = read_checked(spark, source, "credit_usage")
    valid, invalid = split_usage(raw)
    # Rows of a date come together, large dates in several parts, so no task writes a file for every date.
    valid.hint("rebalance", "usage_date").write.mode("overwrite").partitionBy("usage_date").parquet(table_dir)
    invalid.write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(table_dir).select(*USAGE_COLUMNS, "usage_date")


def ingest_dimensions(spark: SparkSession, source_dir: str, snapshot_dir: str) -> DataFrame:
    """Snapshot the workspace, account and CRM tables; rows with a NULL id are quarantined.

    Returns one row per table with rows_read, rows_written and
    rows_quarantined, counted from the written outputs.
    """
    results = []
    for name, id_col in ID_COLUMNS.items():
        raw = read_checked(spark, table_path(source_dir, name), name)
        rows_read = raw.count()
        raw.where(F.col(id_col).isNotNull()).write.mode("overwrite").parquet(f"{snapshot_dir}/{name}")
        (
            raw.where(F.col(id_col).isNull())
            .withColumn("reason", F.lit(f"null {id_col}"))
            .write.mode("overwrite")
            .parquet(f"{snapshot_dir}/_quarantine/{name}")
        )
        written = spark.read.parquet(f"{snapshot_dir}/{name}").count()
        quarantined = spark.read.parquet(f"{snapshot_dir}/_quarantine/{name}").count()
        results.append((name, rows_read, written, quarantined))
    return spark.createDataFrame(
        results, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint"
    )
