"""Keep a corrected usage table: one row per metered action, whatever is delivered again.

The table is a folder of merges. Each merge holds, partitioned by usage date, all
rows of the dates it changed, and the list of these dates; a date's newest merge
has its current rows. So a load rewrites only the dates it touches, a merge
appears as a whole or not at all, and readers of the table as it was go on
undisturbed. Folders of dates that later merges hold are never read again.

A row keeps every load time its action was delivered with. Merging is then a
union: the order of loads does not matter and a load merged again changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..schemas import USAGE
from ..sinks.ledger_writer import commit_batch, committed_batches, staging_folder

USAGE_COLUMNS = [f.name for f in USAGE.fields]
ROWS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in USAGE.fields) + ", load_times array<timestamp_ntz>"
DATES_DDL = "usage_date date, has_rows boolean"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
ROWS_PER_FILE = 250_000  # a date with more rows is written by several tasks


def _deliveries(current: DataFrame, arrived: DataFrame) -> DataFrame:
    """Where the actions of the table and of a load belong, counted by date.

    Only ids, dates and load times are compared. ``usage_date`` is the date of a
    row and ``date_now`` that of its action's latest one. Rows are counted
    together, but for each row off its action's date there is an entry with
    ``moved``: its id and load times.
    """
    columns = ["consumption_id", "usage_date", "loaded_at"]
    rows = current.select(*columns, "load_times").unionByName(arrived.select(*columns), allowMissingColumns=True)
    action = Window.partitionBy("consumption_id")
    known_times = F.max("load_times").over(action)
    is_new = F.col("load_times").isNull() & (F.col("known_times").isNull() | ~F.array_contains("known_times", F.col("loaded_at")))
    moved = F.struct("consumption_id", F.coalesce("load_times", F.array("loaded_at")).alias("load_times"))
    return (
        rows.withColumn("known_times", known_times)
        .withColumn("date_now", F.max(F.struct("loaded_at", "usage_date")).over(action)["usage_date"])
        .withColumn("changed", F.max(is_new).over(action))
        .groupBy(
            "usage_date",
            "date_now",
            "changed",
            F.col("load_times").isNotNull().alias("in_table"),
            F.when(~F.col("usage_date").eqNullSafe(F.col("date_now")), moved).alias("moved"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _merged(rows: DataFrame) -> DataFrame:
    """One row per action and date: the values loaded last, and all load times; none where the action has left.

    Expects the rows of a ``usage_date`` and ``part`` together and keeps them so.
    """
    newest_first = Window.partitionBy("usage_date", "part", "consumption_id").orderBy(F.desc_nulls_last("loaded_at"))
    all_rows = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    times = F.array_sort(F.array_distinct(F.flatten(F.collect_list("load_times").over(all_rows))))
    return (
        rows.withColumn("place", F.row_number().over(newest_first))
        .withColumn("has_left", F.max("left").over(all_rows))
        .withColumn("load_times", times)
        .where((F.col("place") == 1) & F.col("has_left").isNull())
        .select(*USAGE_COLUMNS, "load_times", "usage_date")
    )


def _current_folders(spark: SparkSession, table_dir: str) -> dict[date | None, str]:
    """Where each usage date has its current rows; one entry per date, found without reading rows."""
    names = committed_batches(spark, table_dir, "merge-")
    if not names:
        return {}
    dates = spark.read.schema(DATES_DDL).parquet(*[f"{table_dir}/{name}/dates" for name in names])
    merge = F.regexp_extract(F.col("_metadata.file_path"), "/(merge-[0-9]+)/dates/", 1)
    newest = dates.groupBy("usage_date").agg(F.max(merge).alias("merge"), F.max_by("has_rows", merge).alias("has_rows"))
    return {
        row.usage_date: f"{table_dir}/{row.merge}/rows/usage_date={row.usage_date or NO_DATE}"
        for row in newest.collect()
        if row.has_rows
    }


def _rows_in(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], ROWS_DDL)
    return spark.read.schema(ROWS_DDL).option("recursiveFileLookup", "true").parquet(*folders)


def merged_usage(spark: SparkSession, table_dir: str, since: date | None = None) -> DataFrame:
    """The corrected table: usage rows with ``usage_date``, ``first_loaded_at`` and ``deliveries``.

    ``since`` leaves out earlier usage dates without opening their files.
    """
    folders = _current_folders(spark, table_dir.rstrip("/"))
    wanted = [path for day, path in folders.items() if since is None or (day is not None and day >= since)]
    return _rows_in(spark, wanted).select(
        *USAGE_COLUMNS,
        F.to_date("created_at").alias("usage_date"),
        F.array_min("load_times").alias("first_loaded_at"),
        F.size("load_times").cast("bigint").alias("deliveries"),
    )


def merge_usage(spark: SparkSession, load: DataFrame, table_dir: str) -> list[date | None]:
    """Merge a load of usage rows into the table at ``table_dir``; returns the usage dates rewritten.

    Of each action the row loaded last is kept, with its NULLs and its date; an
    action whose date moves leaves the old one. Rows without an id have no
    action to belong to and are left out. Only ids and load times of the whole
    table are read, and only rows of changed dates are written. Whole rows are
    shuffled once, to the files they are written to: what to keep is settled
    before by ids and load times, so ``load`` is read twice and must give the
    same rows each time. Raises when another merge was committed meanwhile.
    """
    table = table_dir.rstrip("/")
    folders = _current_folders(spark, table)
    number = len(committed_batches(spark, table, "merge-")) + 1
    usage_date = F.to_date("created_at").alias("usage_date")
    arrived = load.where(F.col("consumption_id").isNotNull()).select(*USAGE_COLUMNS, usage_date)
    found = materialize(_deliveries(_rows_in(spark, list(folders.values())).select("*", usage_date), arrived))

    left = found.where("in_table").select("usage_date", "changed", F.lit(0).alias("rows"))
    sizes = found.select(F.col("date_now").alias("usage_date"), "changed", "rows").unionByName(left)
    touched = {
        row.usage_date: row.rows
        for row in sizes.groupBy("usage_date").agg(F.max("changed").alias("changed"), F.sum("rows").alias("rows")).collect()
        if row.changed
    }
    if not touched:
        return []
    before = _rows_in(spark, [folders[day] for day in touched if day in folders]).select("*", usage_date)
    moved = found.where(F.col("moved").isNotNull())
    rows = (
        before.unionByName(arrived.withColumn("load_times", F.array("loaded_at")))
        .unionByName(moved.select("usage_date", "moved.consumption_id", F.lit(True).alias("left")), allowMissingColumns=True)
        .unionByName(moved.select(F.col("date_now").alias("usage_date"), "moved.*"), allowMissingColumns=True)
    )
    parts = spark.createDataFrame([(day, size // ROWS_PER_FILE + 1) for day, size in touched.items()], "day date, parts bigint")
    placed = (
        rows.join(F.broadcast(parts), F.col("usage_date").eqNullSafe(F.col("day")))  # one row per date
        .withColumn("part", F.pmod(F.xxhash64("consumption_id"), "parts"))
        .drop("day", "parts")
        .repartition("usage_date", "part")
    )

    name = f"merge-{number:08d}"
    staging = staging_folder(table, name)
    _merged(placed).write.option("compression", "zstd").partitionBy("usage_date").parquet(f"{staging}/rows")
    dates = spark.createDataFrame([(day, size > 0) for day, size in touched.items()], DATES_DDL)
    dates.coalesce(1).write.parquet(f"{staging}/dates")
    if not commit_batch(spark, staging, table, name):
        raise RuntimeError(f"another merge into {table} was committed meanwhile: merge this load again")
    return list(touched)
