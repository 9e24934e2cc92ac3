"""The history of the workspace table, kept from dated full snapshots.

A past run is judged by the plan a workspace had then, which the current table no
longer tells. The history is a folder with one batch per snapshot: the rows that
ended with it, and all rows that hold since. Ended rows are never written again,
and of the rows that hold only those of the newest batch count, so a snapshot
costs a table of its own size however long the history is.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..schemas import WORKSPACES
from ..sinks.ledger_writer import commit_batch, committed_batches, staging_folder

ROW_COLUMNS = [f.name for f in WORKSPACES.fields]
HISTORY_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WORKSPACES.fields) + ", valid_from date, valid_to date"
PREFIX = "snapshot-"


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(HISTORY_DDL).parquet(*folders) if folders else spark.createDataFrame([], HISTORY_DDL)


def workspace_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """Every distinct workspace row with each unbroken time it held.

    ``valid_from`` is the date of the first snapshot with the row, ``valid_to`` that
    of the next one without it, NULL while it holds.
    """
    table = history_dir.rstrip("/")
    names = committed_batches(spark, table, PREFIX)
    return _read(spark, [f"{table}/{name}/ended" for name in names] + [f"{table}/{name}/holding" for name in names[-1:]])


def workspaces_on(history: DataFrame, day: date) -> DataFrame:
    """The distinct rows of the latest snapshot up to ``day``."""
    ended = F.col("valid_to") <= F.lit(day)
    return history.where((F.col("valid_from") <= F.lit(day)) & ~F.coalesce(ended, F.lit(False))).select(*ROW_COLUMNS)


def add_snapshot(spark: SparkSession, workspaces: DataFrame, day: date, history_dir: str) -> bool:
    """Merge the full snapshot of ``day`` into the history; False when it is there already.

    Rows are compared by all columns, NULLs being equal, in one shuffle. Raises
    for a day before the latest snapshot, and for other rows under its date.
    """
    table, name = history_dir.rstrip("/"), f"{PREFIX}{day.isoformat()}"
    names = committed_batches(spark, table, PREFIX)
    if names and name < names[-1]:
        raise ValueError(f"snapshots are added in order of their dates: {day} comes before {names[-1]}")
    held = _read(spark, [f"{table}/{last}/holding" for last in names[-1:]])
    rows = held.select(*ROW_COLUMNS, "valid_from", F.lit(False).alias("_now")).unionByName(
        workspaces.select(*ROW_COLUMNS, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("_now"))
    )
    compared = rows.groupBy(*ROW_COLUMNS).agg(F.min("valid_from").alias("valid_from"), F.bool_or("_now").alias("_now"))
    if name in names:
        if not compared.where(F.col("valid_from").isNull() | ~F.col("_now")).isEmpty():
            raise ValueError(f"another snapshot of {day} is in the history")
        return False

    compared = materialize(compared)
    staging = staging_folder(table, name)
    starts = F.coalesce("valid_from", F.lit(day)).alias("valid_from")
    ended = compared.where(~F.col("_now")).select(*ROW_COLUMNS, "valid_from", F.lit(day).alias("valid_to"))
    ended.write.parquet(f"{staging}/ended")
    holding = compared.where("_now").select(*ROW_COLUMNS, starts, F.lit(None).cast("date").alias("valid_to"))
    holding.write.parquet(f"{staging}/holding")
    if not commit_batch(spark, staging, table, name):
        raise RuntimeError(f"another snapshot of {day} was committed to {table} meanwhile: add this one again")
    return True
