"""Pieces shared by the streaming jobs: the usage stream, once-only batch
folders and the run clock driven by load time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunSchedule
from ..schemas import USAGE
from ..sinks.ledger_writer import _fs, path_exists, write_batch_once
from ..sinks.ledger_writer import committed_batches as list_batches

__all__ = [
    "usage_stream",
    "stream_path",
    "write_batch_once",
    "path_exists",
    "batch_name",
    "list_batches",
    "read_batches",
    "closed_run_count",
]


def stream_path(spark: SparkSession, location: str) -> str:
    """A path the file stream source can list: folders as they are, and a single
    file as a glob that matches exactly that file."""
    fs, hpath = _fs(spark, location)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        stripped = location.rstrip("/")
        return stripped[:-1] + "[" + stripped[-1] + "]"
    return location


def usage_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Usage files under ``location`` read as a stream with the declared schema.

    Files are taken in modification order; land them in load order so each
    micro-batch holds later loads than the ones before.
    """
    reader = spark.readStream.schema(USAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, location))


def batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def read_batches(spark: SparkSession, folder: str, prefix: str, schema: str) -> DataFrame:
    """Union of the committed batch folders (an empty frame when there are none)."""
    names = list_batches(spark, folder, prefix)
    if not names:
        return spark.createDataFrame([], schema)
    paths = [f"{folder.rstrip('/')}/{n}" for n in names]
    return spark.read.schema(schema).parquet(*paths)


def closed_run_count(schedule: RunSchedule, latest_load: datetime | None) -> int:
    """How many runs have fired once a row loaded at ``latest_load`` has been seen.

    Run r fires when a row with ``loaded_at >= r`` arrives.
    """
    if latest_load is None or latest_load < schedule.first_run:
        return 0
    fired = (latest_load - schedule.first_run) // schedule.every + 1
    return min(fired, schedule.n_runs)


def max_loaded(df: DataFrame):
    return df.agg(F.max("loaded_at")).first()[0]
