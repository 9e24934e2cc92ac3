"""Daily 09:00 runs driven by a usage stream read in load order.

Run r fires once the stream has shown a row with ``loaded_at >= r`` (or, when the
caller says that the input is complete, at its end) and sees exactly the rows loaded
before r. Each micro-batch is first landed as a batch folder (written once per
batch id); then every run that has fired and is not yet done is evaluated
over the landed rows in one set of Spark jobs, and a progress marker records
the last finished run. A restart resumes after the marker; outputs are keyed
by run, so re-evaluating a run never emits it twice.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LeadRules, RunSchedule
from ..functions.columns import credits, run_time
from ..plans.replay import AS_LOADED, WINDOW, first_sends, run_leads, workspace_run_micro
from ..schemas import LEAD_COLUMNS, LEAD_DDL, USAGE
from ..sinks.ledger_writer import commit_batch, safe_run_id
from ..sinks.payload import PAYLOAD_SCHEMA, lead_payload
from ..sinks.webhook import deliver
from ..sources.tables import Tables, read_table
from .common import (
    batch_name,
    closed_run_count,
    list_batches,
    path_exists,
    read_batches,
    usage_stream,
    write_batch_once,
)

CLOCK_SCHEMA = "latest_load timestamp_ntz"
ALERT_SCHEMA = "workspace_id string, alert_run_at timestamp_ntz, credits double"
DELIVERY_DDL = LEAD_DDL + ", run_at timestamp_ntz"


def sub_schedule(schedule: RunSchedule, k_from: int, k_to: int) -> RunSchedule:
    return RunSchedule(
        first_run=schedule.first_run + k_from * schedule.every,
        last_run=schedule.first_run + k_to * schedule.every,
    )


def _stamp(time: datetime) -> str:
    """``time`` as text that sorts by time and may stand in a folder name."""
    return time.isoformat(timespec="microseconds").replace(":", "").replace("-", "")


class RunClock:
    """Landing, load clock and progress of one run-driven stream, under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, schedule: RunSchedule):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.schedule = schedule

    @property
    def landed_dir(self) -> str:
        return f"{self.out}/landed"

    def landed(self, since: datetime) -> DataFrame:
        """Rows of the loads that hold actions from ``since`` on, told by the loads' names."""
        names = [n for n in list_batches(self.spark, self.landed_dir, "batch-") if n.split("-to-")[1] >= _stamp(since)]
        if not names:
            return self.spark.createDataFrame([], USAGE)
        return self.spark.read.schema(USAGE).parquet(*[f"{self.landed_dir}/{name}" for name in names])

    def done_runs(self) -> int:
        marks = list_batches(self.spark, f"{self.out}/progress", "upto-")
        return int(marks[-1].split("-")[1]) + 1 if marks else 0

    def mark_done(self, last_k: int) -> None:
        rows = self.spark.createDataFrame([(last_k,)], "run_k int")
        write_batch_once(self.spark, rows, f"{self.out}/progress", f"upto-{last_k:06d}")

    def latest_load(self, batch_id: int, batch: DataFrame) -> datetime | None:
        """Largest loaded_at seen up to and including this batch (kept per batch)."""
        clock_dir = f"{self.out}/clock"
        mine = batch_name(batch_id)
        if path_exists(self.spark, f"{clock_dir}/{mine}"):
            return self.spark.read.schema(CLOCK_SCHEMA).parquet(f"{clock_dir}/{mine}").first()[0]
        earlier = [n for n in list_batches(self.spark, clock_dir, "batch-") if n < mine]
        previous = (
            self.spark.read.schema(CLOCK_SCHEMA).parquet(f"{clock_dir}/{earlier[-1]}").first()[0] if earlier else None
        )
        current = batch.agg(F.max("loaded_at")).first()[0]
        latest = max([v for v in (previous, current) if v is not None], default=None)
        write_batch_once(self.spark, self.spark.createDataFrame([(latest,)], CLOCK_SCHEMA), clock_dir, mine)
        return latest

    def on_batch(self, batch: DataFrame, batch_id: int, process) -> None:
        last_action = batch.agg(F.max("created_at")).first()[0]
        landed_as = f"{batch_name(batch_id)}-to-{_stamp(last_action or datetime.min)}"
        write_batch_once(self.spark, batch, self.landed_dir, landed_as)
        fired = closed_run_count(self.schedule, self.latest_load(batch_id, batch))
        self.advance(fired, process)

    def advance(self, fired: int, process) -> None:
        done = self.done_runs()
        if fired > done:
            window_start = self.schedule.first_run + done * self.schedule.every - WINDOW
            process(self.landed(window_start), done, fired - 1)
            self.mark_done(fired - 1)

    def finish(self, process) -> None:
        """End of input: every remaining run up to the last one fires."""
        self.advance(self.schedule.n_runs, process)


def run_stream(
    spark: SparkSession,
    source: str,
    clock: RunClock,
    checkpoint_dir: str,
    process,
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
    input_complete: bool = False,
) -> bool:
    """Consume everything available at ``source``; False when stopped before its end.

    The end of the files present is not the end of the input: more may land
    before the next call. Only with ``input_complete`` do the runs still open fire.
    ``stop_after_batches`` stops the query early (to simulate an interruption).
    """
    seen = {"batches": 0}

    def commit(batch: DataFrame, batch_id: int) -> None:
        clock.on_batch(batch, batch_id, process)
        seen["batches"] += 1

    query = (
        usage_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(commit)
        .trigger(availableNow=True)
        .start()
    )
    if stop_after_batches is not None:
        while query.isActive and seen["batches"] < stop_after_batches:
            query.awaitTermination(0.5)
        if query.isActive:
            query.stop()
            return False
    query.awaitTermination()
    if input_complete:
        clock.finish(process)
    return True


# ---- threshold alerts -------------------------------------------------------


def alert_processor(spark: SparkSession, out_dir: str, schedule: RunSchedule, rules: LeadRules):
    alerts_dir = f"{out_dir.rstrip('/')}/alerts"

    def process(landed: DataFrame, k_from: int, k_to: int) -> None:
        window = sub_schedule(schedule, k_from, k_to)
        over = workspace_run_micro(landed, window, AS_LOADED).where(
            F.col("micro_total") > F.lit(rules.threshold_micros)
        )
        first = over.groupBy("workspace_id").agg(
            F.min("run_k").alias("run_k"), F.min_by("micro_total", "run_k").alias("micro_total")
        )
        already = read_batches(spark, alerts_dir, "runs-", ALERT_SCHEMA).select("workspace_id")
        fresh = first.join(already, "workspace_id", "left_anti").select(
            "workspace_id",
            run_time(F.col("run_k"), window.first_run).alias("alert_run_at"),
            credits("micro_total").alias("credits"),
        )
        write_batch_once(spark, fresh, alerts_dir, f"runs-{k_from:06d}-{k_to:06d}")

    return process


def stream_threshold_alerts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    schedule: RunSchedule,
    rules: LeadRules,
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
    input_complete: bool = False,
) -> DataFrame:
    """Alert each workspace once, at the first run its loaded trailing week exceeds the threshold."""
    clock = RunClock(spark, out_dir, schedule)
    run_stream(
        spark,
        source,
        clock,
        checkpoint_dir,
        alert_processor(spark, out_dir, schedule, rules),
        max_files_per_trigger,
        stop_after_batches,
        input_complete,
    )
    return read_batches(spark, f"{out_dir.rstrip('/')}/alerts", "runs-", ALERT_SCHEMA)


# ---- lead runs ---------------------------------------------------------------


def lead_processor(
    spark: SparkSession,
    tables: Tables,
    out_dir: str,
    ledger_dir: str,
    transport,
    schedule: RunSchedule,
    rules: LeadRules,
    chunk_rows: int = 10_000,
    attempts: int = 2,
    retry_delay_s: float = 300.0,
):
    """Evaluate fired runs over landed usage, then deliver and record them one after the other.

    Per run k the rows to deliver are kept in ``deliveries/run-<k>`` and the
    ledger gains ``run-stream-<k>``; both are committed once, by the first writer. A run is recorded before the
    next one is posted, so after a failure exactly the runs not yet in the ledger
    are delivered again, with the rows and keys they had.
    """
    out = out_dir.rstrip("/")
    deliveries = f"{out}/deliveries"

    stream_id = safe_run_id(f"stream-{schedule.first_run:%Y%m%dT%H%M}")

    def deliver_pending() -> None:
        recorded = set(list_batches(spark, ledger_dir, "run-stream-"))
        names = [name for name in list_batches(spark, deliveries, "run-") if f"run-stream-{name[4:]}" not in recorded]
        runs = sorted(int(name[4:]) for name in names)
        if not runs:
            return
        staging = f"{out}/_staging-delivery-{uuid.uuid4().hex[:8]}"
        committed = _with_run_index(spark, deliveries, runs)
        lead_payload(committed, chunk_rows, by="run_k").write.partitionBy("run_k").parquet(f"{staging}/payloads")
        _ledger_rows_by_run(committed).write.partitionBy("run_k").parquet(f"{staging}/ledger")
        for k in runs:
            payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{staging}/payloads/run_k={k}")
            deliver(payloads, transport, f"{stream_id}-{k}", attempts, retry_delay_s)
            commit_batch(spark, f"{staging}/ledger/run_k={k}", ledger_dir, f"run-stream-{k:06d}")

    def process(landed: DataFrame, k_from: int, k_to: int) -> None:
        deliver_pending()
        window = sub_schedule(schedule, k_from, k_to)
        ledger = read_table(spark, ledger_dir, "sent_ledger")
        current = Tables(
            usage=landed,
            workspaces=tables.workspaces,
            accounts=tables.accounts,
            crm_leads=tables.crm_leads,
            crm_contacts=tables.crm_contacts,
            sent_ledger=ledger,
        )
        sends = first_sends(run_leads(current, rules, window, AS_LOADED), ledger).select(
            *LEAD_COLUMNS,
            run_time(F.col("run_k"), window.first_run).alias("run_at"),
            (F.col("run_k") + F.lit(k_from)).alias("run_index"),
            (F.col("run_k") + F.lit(k_from)).alias("run_k"),
        )
        staging = f"{out}/_staging-{k_from:06d}-{k_to:06d}-{uuid.uuid4().hex[:8]}"
        sends.write.partitionBy("run_k").parquet(f"{staging}/rows")
        runs = sorted(int(name.split("=")[1]) for name in list_batches(spark, f"{staging}/rows", "run_k="))
        for k in runs:
            commit_batch(spark, f"{staging}/rows/run_k={k}", deliveries, f"run-{k:06d}")
        deliver_pending()

    return process


def _with_run_index(spark: SparkSession, deliveries: str, runs: list[int]) -> DataFrame:
    """The committed rows of ``runs``, read in one scan, with their run index as run_k."""
    paths = [f"{deliveries}/run-{k:06d}" for k in runs]
    return (
        spark.read.schema(DELIVERY_DDL + ", run_index int")
        .parquet(*paths)
        .withColumn("run_k", F.col("run_index"))
        .drop("run_index")
    )


def _ledger_rows_by_run(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "account_id",
        "workspace_id",
        "email",
        "first_name",
        "last_name",
        "domain",
        F.col("user_credits").cast("double").alias("total_credits"),
        "crm_lead_id",
        "crm_contact_id",
        F.col("run_at").alias("sent_at"),
        "run_k",
    )


def delivered_leads(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every delivered lead row with its run_at."""
    return read_batches(spark, f"{out_dir.rstrip('/')}/deliveries", "run-", DELIVERY_DDL).select(
        *LEAD_COLUMNS, "run_at"
    )


def stream_leads(
    spark: SparkSession,
    source: str,
    tables: Tables,
    out_dir: str,
    ledger_dir: str,
    checkpoint_dir: str,
    transport,
    schedule: RunSchedule,
    rules: LeadRules,
    chunk_rows: int = 10_000,
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
    attempts: int = 2,
    retry_delay_s: float = 300.0,
    input_complete: bool = False,
) -> DataFrame:
    """Run the daily lead job over a usage stream; returns every delivered row with run_at."""
    if transport is None:
        raise ValueError("no delivery target is set")
    clock = RunClock(spark, out_dir, schedule)
    process = lead_processor(
        spark, tables, out_dir, ledger_dir, transport, schedule, rules, chunk_rows, attempts, retry_delay_s
    )
    run_stream(
        spark, source, clock, checkpoint_dir, process, max_files_per_trigger, stop_after_batches, input_complete
    )
    return delivered_leads(spark, out_dir)
