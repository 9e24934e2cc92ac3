"""Consecutive positions over a global sort, computed without a single-task window.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted (``orderBy``), each row gets
its index inside its partition, and each partition's starting offset comes
from the per-partition row counts: a table with one row per partition, whose
size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following ``order``.

    ``order`` should be a total order (end with enough tie-breakers) so the
    numbering is repeatable. The sorted rows are checkpointed to the shared
    checkpoint folder so both passes see the same partitioning even if tasks
    are retried or executors lost.
    """
    spark = df.sparkSession
    ranked = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    if spark.sparkContext.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir:
            spark.sparkContext.setCheckpointDir(checkpoint_dir)
    frozen = ranked.checkpoint(eager=True)
    starts = frozen.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        frozen.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_mono", "_first", "_offset")
    )
