"""Row counts of every input source, reporting failures per source.

Each source is read and counted on its own; a missing or unreadable source
yields ``ok = false`` with the error message instead of stopping the audit.
The counts run on the executors; only one number per source reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import read_table

AUDIT_SCHEMA = "source string, ok boolean, row_count bigint, error string"


def source_audit(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """One row per source name: (source, ok, row_count, error)."""
    rows = []
    for name, path in locations.items():
        try:
            count = read_table(spark, path, name).count()
            rows.append((name, True, int(count), None))
        except Exception as exc:
            rows.append((name, False, None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)
