"""Continuously land usage files as the date-partitioned usage table.

Two streaming queries read the same files: valid rows go to the usage table
partitioned by ``usage_date``, invalid rows (NULL workspace or creation time)
go to a quarantine with a reason. Both use Spark's file sink, whose commit log
(``_spark_metadata``) together with the query checkpoint makes each
micro-batch land exactly once, so a stop and restart neither loses nor
duplicates a row. Readers of the table see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.ingest import USAGE_COLUMNS, usage_invalid_reason, with_usage_date
from .common import usage_stream


def start_usage_ingest(
    spark: SparkSession,
    source: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the two landing queries; returns (valid_query, quarantine_query)."""
    stream = usage_stream(spark, source, max_files_per_trigger).withColumn("_reason", usage_invalid_reason())
    valid = with_usage_date(stream.where(F.col("_reason").isNull()).drop("_reason"))
    invalid = stream.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")

    def start(df: DataFrame, path: str, name: str, partition: list[str]):
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
            .outputMode("append")
        )
        if partition:
            writer = writer.partitionBy(*partition)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    return (
        start(valid, table_dir, "usage", ["usage_date"]),
        start(invalid, quarantine_dir, "quarantine", []),
    )


def stream_usage_ingest(
    spark: SparkSession,
    source: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land everything currently at ``source`` and return the usage table."""
    for query in start_usage_ingest(
        spark, source, table_dir, quarantine_dir, checkpoint_dir, max_files_per_trigger, available_now=True
    ):
        query.awaitTermination()
    return spark.read.parquet(table_dir).select(*USAGE_COLUMNS, "usage_date")
