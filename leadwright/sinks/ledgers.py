"""Where a run looks up the accounts already sent and records the new ones.

A ledger is either a folder of batches, which only this library writes, or a
catalog table, which other programs may read and extend too. Both have the same
two steps: ``read`` gives all rows recorded so far, by whomever, and ``append``
records a delivered batch once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ntz
from ..schemas import LEDGER_COLUMNS
from ..sources.tables import check_columns, read_table
from .ledger_writer import append_ledger, ledger_rows


@dataclass(frozen=True)
class FolderLedger:
    """A folder of batch folders, one per recorded batch."""

    folder: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.folder, "sent_ledger")

    def append(self, spark: SparkSession, leads: DataFrame, batch: str, sent_at) -> bool:
        """Record ``leads``; False when the batch is there already."""
        return append_ledger(spark, leads, self.folder, batch, sent_at)


@dataclass(frozen=True)
class CatalogLedger:
    """A catalog table, named with its schema, with at least the ledger's columns.

    Further columns are left NULL. A table that is missing, or lacks a column,
    fails the run, as a ledger that cannot be read would suppress nobody.
    """

    table: str

    def read(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(self.table)  # others may have added files
        return check_columns(spark.table(self.table), "sent_ledger", further=True)

    def append(self, spark: SparkSession, leads: DataFrame, batch: str, sent_at) -> bool:
        """Record ``leads``; False when leads of theirs are recorded for ``sent_at`` already.

        The table holds no batch names, so a batch is known by its accounts,
        workspaces and time.
        """
        rows = ledger_rows(leads, sent_at).select(*LEDGER_COLUMNS)
        of_this_time = self.read(spark).where(F.col("sent_at") == ntz(sent_at))
        if not of_this_time.join(rows, ["account_id", "workspace_id"], "left_semi").isEmpty():
            return False
        spark.sql("INSERT INTO IDENTIFIER(:ledger) BY NAME SELECT * FROM {rows}", {"ledger": self.table}, rows=rows)
        return True
