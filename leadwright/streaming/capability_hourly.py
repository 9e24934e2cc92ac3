"""Hourly actions and credits per capability, closing each hour after a fixed lateness.

A row is too late when its ``created_at`` is earlier than ``M - lateness``,
where M is the largest ``created_at`` among rows loaded strictly before it.
That bound is row-exact, unlike a micro-batch watermark, which only moves
between batches; so it is computed in ``foreachBatch``:

* per distinct ``loaded_at`` in the batch, the batch maximum of created_at;
* a running maximum over load order, built in two levels so no single task
  sees the batch: per-minute maxima with a running maximum over the small
  minute table, plus a running maximum inside each minute;
* combined with the maxima carried from earlier batches (a one-row state per
  batch, stored next to the outputs).

On-time rows are aggregated per (hour, capability) and appended as a batch
folder of partial sums; too-late rows go to a side folder. Sums are additive,
so the hourly table is the sum over batch folders and needs no state store.
Batch folders are written once per batch id, so a replayed batch is harmless.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import credits, ntz
from ..schemas import USAGE
from ..sources.ingest import USAGE_COLUMNS
from .common import batch_name, list_batches, read_batches, usage_stream, write_batch_once

PARTIAL_SCHEMA = "hour_start timestamp_ntz, capability string, micro bigint, actions bigint"
STATE_SCHEMA = "last_loaded timestamp_ntz, max_before_last timestamp_ntz, max_at_last timestamp_ntz"


def _read_state(spark: SparkSession, state_dir: str, batch_id: int):
    """The carried maxima written by the latest earlier batch, or Nones."""
    earlier = [n for n in list_batches(spark, state_dir, "batch-") if n < batch_name(batch_id)]
    if not earlier:
        return None, None, None
    row = spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/{earlier[-1]}").first()
    return row["last_loaded"], row["max_before_last"], row["max_at_last"]


def _latest(*values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


def mark_late(batch: DataFrame, lateness: timedelta, carried) -> DataFrame:
    """Add ``_late``: True for rows earlier than (max created_at loaded before them) - lateness."""
    last_loaded, max_before_last, max_at_last = carried
    per_load = batch.groupBy("loaded_at").agg(F.max("created_at").alias("_mc"))
    per_load = per_load.withColumn("_minute", F.date_trunc("minute", "loaded_at"))
    minutes = per_load.groupBy("_minute").agg(F.max("_mc").alias("_minute_max"))
    before_minute = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("_minute", F.max("_minute_max").over(before_minute).alias("_prior_minutes"))
    inside = Window.partitionBy("_minute").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        per_load.withColumn("_prior_inside", F.max("_mc").over(inside))
        .join(minutes, "_minute")
        .select("loaded_at", F.greatest("_prior_inside", "_prior_minutes").alias("_prior_batch"))
    )

    def lit_ts(value):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz") if value is not None else F.lit(None).cast(
            "timestamp_ntz"
        )

    if last_loaded is None:
        carried_col = F.lit(None).cast("timestamp_ntz")
    else:
        strictly_after = F.col("loaded_at") > lit_ts(last_loaded)
        carried_col = F.when(strictly_after, F.greatest(lit_ts(max_before_last), lit_ts(max_at_last))).otherwise(
            lit_ts(max_before_last)
        )
    bound = F.greatest(F.col("_prior_batch"), carried_col)
    return (
        batch.join(prior, "loaded_at", "left")
        .withColumn("_late", F.coalesce(F.col("created_at") < bound - F.lit(lateness), F.lit(False)))
        .drop("_prior_batch")
    )


def _next_state(batch: DataFrame, carried):
    """Carry forward: the latest load time seen, the largest created_at loaded
    strictly before it, and the largest created_at loaded exactly at it."""
    last_loaded, max_before_last, max_at_last = carried
    top = batch.agg(F.max("loaded_at")).first()[0]
    if top is None:
        return carried
    stats = batch.agg(
        F.max(F.when(F.col("loaded_at") < ntz(top), F.col("created_at"))).alias("before"),
        F.max(F.when(F.col("loaded_at") == ntz(top), F.col("created_at"))).alias("at"),
        F.max("created_at").alias("all"),
    ).first()
    if last_loaded is None:
        return top, stats["before"], stats["at"]
    if top < last_loaded:
        # An out-of-order batch: keep the clock, fold its rows into the earlier maximum.
        return last_loaded, _latest(max_before_last, stats["all"]), max_at_last
    if top == last_loaded:
        return top, _latest(max_before_last, stats["before"]), _latest(max_at_last, stats["at"])
    return top, _latest(max_before_last, max_at_last, stats["before"]), stats["at"]


def start_capability_hourly(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: timedelta = timedelta(hours=2),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    out = out_dir.rstrip("/")

    def commit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        name = batch_name(batch_id)
        carried = _read_state(session, f"{out}/state", batch_id)
        marked = mark_late(batch, lateness, carried).persist()
        try:
            on_time = marked.where(~F.col("_late"))
            partial = on_time.groupBy(F.date_trunc("hour", "created_at").alias("hour_start"), "capability").agg(
                F.sum("micro_credits").alias("micro"), F.count(F.lit(1)).alias("actions")
            )
            write_batch_once(session, partial, f"{out}/hourly", name)
            write_batch_once(session, marked.where(F.col("_late")).select(*USAGE_COLUMNS), f"{out}/too_late", name)
            state = _next_state(batch, carried)
            write_batch_once(session, session.createDataFrame([state], STATE_SCHEMA), f"{out}/state", name)
        finally:
            marked.unpersist()

    writer = (
        usage_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(commit)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_capability_table(spark: SparkSession, out_dir: str) -> DataFrame:
    partial = read_batches(spark, f"{out_dir.rstrip('/')}/hourly", "batch-", PARTIAL_SCHEMA)
    return (
        partial.groupBy("hour_start", "capability")
        .agg(F.sum("actions").alias("actions"), F.sum("micro").alias("micro"))
        .select("hour_start", "capability", F.col("actions").cast("bigint").alias("actions"), credits("micro").alias("credits"))
    )


def too_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/too_late", "batch-", USAGE)


def stream_capability_hourly(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: timedelta = timedelta(hours=2),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    start_capability_hourly(spark, source, out_dir, checkpoint_dir, lateness, max_files_per_trigger).awaitTermination()
    return hourly_capability_table(spark, out_dir)
