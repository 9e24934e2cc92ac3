"""One scheduled lead run: query, suppress, deliver, record, summarise.

Steps, in order:

1. fail before any work when no delivery target is set;
2. compute qualified leads and stage them under the run folder, so every
   later step reads one fixed copy (re-reading the ledger after the append
   would otherwise change what "new" means);
3. stop with (0, 0, 0) when there are no candidates, without reading the ledger;
4. drop accounts already in the ledger (left-anti join) and stage the new rows;
5. stop with (0, total, total) when nothing is new: no delivery, no write;
6. deliver the staged rows as JSON chunks, retrying each failed chunk once
   after a delay; any chunk failing twice fails the run with the ledger untouched;
7. only then append the staged rows to the ledger, once per batch;
8. return (sent, skipped, total), counting rows, not accounts.

Delivery is at least once: if the process dies after delivery and before the
append, the next run sends those rows again. A batch is known by its run id and
a digest of its rows: the same rows sent again carry the same keys, so the
receiver can drop them, while leads found later for the same ``as_of`` are a new
batch with keys and a ledger entry of its own.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LeadRules, RunSchedule
from ..functions.columns import ntz
from ..sinks.ledger_writer import safe_run_id
from ..sinks.ledgers import CatalogLedger, FolderLedger
from ..sinks.payload import lead_payload
from ..sinks.webhook import deliver
from ..sources.tables import Tables
from .leads import qualified_leads, suppress_sent

SUMMARY_SCHEMA = "sent bigint, skipped bigint, total bigint"


def _summary(spark: SparkSession, sent: int, skipped: int, total: int) -> DataFrame:
    return spark.createDataFrame([(sent, skipped, total)], SUMMARY_SCHEMA)


def batch_id(run_id: str, rows: DataFrame) -> str:
    """``run_id`` with a digest of ``rows`` that does not depend on their order."""
    digest = rows.agg(F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()[0]
    return f"{run_id}-{int(digest or 0) % (1 << 64):016x}"


def lead_delivery_run(
    spark: SparkSession,
    tables: Tables,
    rules: LeadRules,
    ledger: str | FolderLedger | CatalogLedger,
    transport,
    work_dir: str,
    chunk_rows: int = 10_000,
    attempts: int = 2,
    retry_delay_s: float = 300.0,
    run_id: str | None = None,
) -> DataFrame:
    """Run the lead job once at ``rules.as_of``; returns the one-row summary.

    ``tables.sent_ledger`` is ignored in favour of ``ledger``, a folder or a
    ledger object, which this run appends to. ``work_dir`` is a shared folder
    for the staged batch.
    """
    ledger = FolderLedger(ledger) if isinstance(ledger, str) else ledger
    if transport is None:
        raise ValueError("no delivery target is set")
    run_id = safe_run_id(run_id or rules.as_of.strftime("%Y%m%dT%H%M%S"))
    stage_dir = f"{work_dir.rstrip('/')}/{run_id}"

    leads_path = f"{stage_dir}/leads"
    qualified_leads(tables, rules).write.mode("overwrite").parquet(leads_path)
    leads = spark.read.parquet(leads_path)
    total = leads.count()
    if total == 0:
        return _summary(spark, 0, 0, 0)

    new_path = f"{stage_dir}/new_leads"
    suppress_sent(leads, ledger.read(spark)).write.mode("overwrite").parquet(new_path)
    new = spark.read.parquet(new_path)
    sent = new.count()
    if sent == 0:
        return _summary(spark, 0, total, total)

    payloads = lead_payload(new, chunk_rows)
    batch = batch_id(run_id, new)
    deliver(payloads, transport, batch, attempts, retry_delay_s)
    if not ledger.append(spark, new, batch, rules.as_of):
        raise RuntimeError(f"batch {batch} was delivered, but another run had recorded it meanwhile")
    return _summary(spark, sent, total - sent, total)


def scheduled_delivery_runs(
    spark: SparkSession,
    tables: Tables,
    rules: LeadRules,
    schedule: RunSchedule,
    ledger: str | FolderLedger | CatalogLedger,
    transport,
    work_dir: str,
    **options,
) -> None:
    """The runs of ``schedule``, one after another, each seeing only usage loaded before it.

    Every run drops the accounts that the ledger holds when it starts, so doing a
    finished run again sends and records nothing. ``options`` go to each run.
    """
    for run_at in schedule.run_times:
        seen = replace(tables, usage=tables.usage.where(F.col("loaded_at") < ntz(run_at)))
        lead_delivery_run(spark, seen, rules.at(run_at), ledger, transport, work_dir, **options)
