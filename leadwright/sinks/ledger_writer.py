"""Append delivered leads to the sent ledger, at most once per run.

A ledger is a folder of batch folders, one per run (``run-<id>``), read with
``recursiveFileLookup``. A run's rows are written to a hidden staging folder
(names starting with ``_`` are ignored by readers), chosen by a marker file and
then renamed into place. If the run's folder already exists the append is
skipped, so neither a retry nor a second writer records its rows twice.
Existing rows are never rewritten.
"""

from __future__ import annotations

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ntz
from ..schemas import LEDGER_COLUMNS


def ledger_rows(leads: DataFrame, sent_at) -> DataFrame:
    """Nine lead fields plus ``sent_at``; ``user_credits`` is recorded as ``total_credits``."""
    return leads.select(
        "account_id",
        "workspace_id",
        "email",
        "first_name",
        "last_name",
        "domain",
        F.col("user_credits").cast("double").alias("total_credits"),
        "crm_lead_id",
        "crm_contact_id",
        ntz(sent_at).alias("sent_at"),
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def safe_run_id(run_id: str) -> str:
    cleaned = re.sub(r"[^A-Za-z0-9_.-]", "-", run_id)
    if not cleaned or cleaned.startswith(("_", ".")):
        raise ValueError(f"run id {run_id!r} is not usable as a folder name")
    return cleaned


def committed_batches(spark: SparkSession, table_dir: str, prefix: str) -> list[str]:
    """Names of the batch folders under ``table_dir`` that start with ``prefix``, sorted."""
    fs, folder = _fs(spark, table_dir)
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(name for name in names if name.startswith(prefix))


def staging_folder(table_dir: str, batch_name: str) -> str:
    """A fresh folder name that readers of ``table_dir`` do not look into."""
    return f"{table_dir.rstrip('/')}/_staging-{batch_name}-{uuid.uuid4().hex[:8]}"


def stage_batch(rows: DataFrame, table_dir: str, batch_name: str) -> str:
    """Write ``rows`` next to the batches of ``table_dir``, unseen by readers; returns the folder."""
    staging = staging_folder(table_dir, batch_name)
    rows.write.mode("errorifexists").parquet(staging)
    return staging


def commit_batch(spark: SparkSession, staging: str, table_dir: str, batch_name: str) -> bool:
    """Make a staged folder the batch ``batch_name``; False when another one has been chosen.

    The choice is a marker file, created only if there is none, which file
    systems decide for one writer alone. It names the chosen folder, and no
    other is ever renamed to the batch. Whoever finds a marker without its
    batch, as its writer died in between, finishes the rename.
    """
    table = table_dir.rstrip("/")
    fs, marker = _fs(spark, f"{table}/_commits/{batch_name}")
    _, target = _fs(spark, f"{table}/{batch_name}")
    mine = True
    try:
        stream = fs.create(marker, False)
        stream.write(bytearray(staging.encode("utf-8")))
        stream.close()
    except Py4JJavaError as error:
        if not fs.exists(marker):
            raise error
        mine = False
    chosen = staging if mine else _marked_folder(spark, f"{table}/_commits/{batch_name}")
    if not fs.exists(target) and chosen:
        fs.rename(_fs(spark, chosen)[1], target)
    if not fs.exists(target):
        raise RuntimeError(f"batch {batch_name} of {table} is chosen but not in place: run it again")
    return mine


def _marked_folder(spark: SparkSession, marker: str) -> str:
    return spark.read.text(marker, wholetext=True).first()[0]


def write_batch_once(spark: SparkSession, rows: DataFrame, table_dir: str, batch_name: str) -> bool:
    """Write ``rows`` as ``table_dir/batch_name`` unless it exists; True when written.

    Readers see either none or all of the batch. Of several writers one wins,
    and the others get False.
    """
    if path_exists(spark, f"{table_dir.rstrip('/')}/{batch_name}"):
        return False
    staging = stage_batch(rows, table_dir, batch_name)
    written = commit_batch(spark, staging, table_dir, batch_name)
    if not written:
        fs, staged = _fs(spark, staging)
        fs.delete(staged, True)
    return written


def append_ledger(spark: SparkSession, leads: DataFrame, ledger_dir: str, run_id: str, sent_at) -> bool:
    """Record delivered ``leads`` in the ledger at ``ledger_dir``; once per ``run_id``."""
    rows = ledger_rows(leads, sent_at).select(*LEDGER_COLUMNS)
    return write_batch_once(spark, rows, ledger_dir, f"run-{safe_run_id(run_id)}")


def seed_ledger(spark: SparkSession, existing: DataFrame, ledger_dir: str) -> bool:
    """Start a ledger folder from an existing ledger table (written once)."""
    return write_batch_once(spark, existing.select(*LEDGER_COLUMNS), ledger_dir, "run-initial")
