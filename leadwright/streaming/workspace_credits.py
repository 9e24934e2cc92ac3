"""Trailing 7-day credits per workspace, kept current as usage streams in.

A stateful streaming aggregate groups rows by workspace and by every 7-day
window ending at 09:00 (``window(created_at, '7 days', '1 day', '9 hours')``),
so each row lands in the seven windows that contain it. No watermark is set:
late rows are never dropped, and a window already reported is reported again
with its new value. The state holds one small row per (workspace, window),
the size of the result itself; a RocksDB state store keeps it off-heap.

Each micro-batch's updated windows are appended as a batch folder named by
batch id (written once, so a replayed batch changes nothing). The current
table is the latest value per key across batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import credits
from .common import batch_name, read_batches, usage_stream, write_batch_once

CHANGES_SCHEMA = "workspace_id string, window_end timestamp_ntz, micro bigint, actions bigint, batch_id bigint"


def windowed_credits(stream: DataFrame) -> DataFrame:
    return stream.groupBy(
        "workspace_id", F.window("created_at", "7 days", "1 day", "9 hours").alias("w")
    ).agg(F.sum("micro_credits").alias("micro"), F.count(F.lit(1)).alias("actions"))


def start_workspace_credits(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    changes = f"{out_dir.rstrip('/')}/changes"

    def commit(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "workspace_id",
            F.col("w.end").alias("window_end"),
            "micro",
            "actions",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        write_batch_once(batch.sparkSession, rows, changes, batch_name(batch_id))

    writer = (
        windowed_credits(usage_stream(spark, source, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(commit)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_workspace_credits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest reported value of every (workspace, window end)."""
    changes = read_batches(spark, f"{out_dir.rstrip('/')}/changes", "batch-", CHANGES_SCHEMA)
    latest = changes.groupBy("workspace_id", "window_end").agg(
        F.max_by("micro", "batch_id").alias("micro"), F.max_by("actions", "batch_id").alias("actions")
    )
    return latest.select("workspace_id", "window_end", credits("micro").alias("credits"), "actions")


def stream_workspace_credits(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    start_workspace_credits(spark, source, out_dir, checkpoint_dir, max_files_per_trigger).awaitTermination()
    return current_workspace_credits(spark, out_dir)
