"""Readers for the six input tables.

Each table is read with its declared schema, so no job is needed to infer it.
Parquet files whose column types do not fit fail when they are read.
Column pruning and filter pushdown happen in the parquet scan, so callers
should select and filter on the returned DataFrames rather than on copies.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..schemas import TABLE_SCHEMAS


FOOTERS_AT_ONCE = 16


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


# The column of each table that must not be missing from any of its files. Read as NULL, a usage
# file without credits would count for nothing and a ledger without its key would suppress nobody.
REQUIRED_COLUMNS = {
    "credit_usage": "micro_credits",
    "workspaces": "workspace_id",
    "accounts": "account_id",
    "crm_leads": "email",
    "crm_contacts": "email",
    "sent_ledger": "account_id",
}
# What Spark gives for such a column where a file lacks it, as SQL and as a value.
ABSENT = {LongType(): (f"{-(1 << 63)}L", -(1 << 63)), StringType(): ("'<no such column>'", "<no such column>")}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input table from ``path`` with the schema declared for ``name``.

    ``recursiveFileLookup`` lets a table be a single file, a folder of part
    files or a folder of appended batch folders (as the ledger writer makes).
    No file is opened before the query runs. It then fails at the first file
    that has a wrong type or lacks the table's required column. Further
    columns are ignored.
    """
    required = REQUIRED_COLUMNS[name]
    fields = TABLE_SCHEMAS[name].fields
    absent_sql, absent = ABSENT[TABLE_SCHEMAS[name][required].dataType]
    marked = StructType([
        StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": absent_sql} if f.name == required else None)
        for f in fields
    ])
    raw = spark.read.option("recursiveFileLookup", "true").schema(marked).parquet(path)
    fail = F.raise_error(F.lit(f"{name}: a file at {path} has no column {required}"))
    checked = F.when(F.col(required) == F.lit(absent), fail).otherwise(F.col(required)).alias(required)
    return raw.select(*[checked if f.name == required else f.name for f in fields])


def check_columns(df: DataFrame, name: str, further: bool = False) -> DataFrame:
    """Fail when a file's own columns or types do not fit the declared schema."""
    declared = {f.name: f.dataType for f in TABLE_SCHEMAS[name].fields}
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in declared if c not in found]
    mismatched = [c for c in declared if c in found and found[c] != declared[c]]
    extra = [c for c in found if c not in declared and not further]
    if missing or mismatched or extra:
        raise ValueError(
            f"{name}: schema mismatch (missing={missing}, wrong type={mismatched}, unexpected={extra})"
        )
    return df.select(*declared)


def read_checked(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table's files with their own footer schema and check it fits.

    Used by the ingest jobs, which must reject a file rather than cast it or
    fill a column it lacks with NULL, so every file is checked by itself.
    """
    raw = spark.read.option("recursiveFileLookup", "true").parquet(path)
    files = raw.inputFiles()
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:  # reads footers only
        list(pool.map(lambda file: check_columns(spark.read.parquet(file), name), files))
    return check_columns(raw, name)


@dataclass(frozen=True)
class Tables:
    """The inputs of a lead run, as lazily read DataFrames."""

    usage: DataFrame
    workspaces: DataFrame
    accounts: DataFrame
    crm_leads: DataFrame
    crm_contacts: DataFrame
    sent_ledger: DataFrame


def catalog_tables(spark: SparkSession, names: dict[str, str]) -> Tables:
    """The six tables read from the catalog; ``names`` maps each input to its catalog name."""

    def read(name: str) -> DataFrame:
        return check_columns(spark.table(names[name]), name, further=True)

    return Tables(read("credit_usage"), *map(read, ("workspaces", "accounts", "crm_leads", "crm_contacts", "sent_ledger")))


def load_tables(spark: SparkSession, base_dir: str, ledger_path: str | None = None) -> Tables:
    """Read all six tables from ``base_dir/<name>.parquet``.

    ``ledger_path`` overrides where the sent ledger lives, for runs that
    append to a ledger of their own.
    """

    def read(name: str) -> DataFrame:
        return read_table(spark, table_path(base_dir, name), name)

    ledger = read_table(spark, ledger_path, "sent_ledger") if ledger_path else read("sent_ledger")
    return Tables(
        usage=read("credit_usage"),
        workspaces=read("workspaces"),
        accounts=read("accounts"),
        crm_leads=read("crm_leads"),
        crm_contacts=read("crm_contacts"),
        sent_ledger=ledger,
    )
