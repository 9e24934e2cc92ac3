"""From links between rows to groups: links inside buckets, then connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadwright.functions.materialize import materialize

BLOCK_ROWS = 8192


def merge_links(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a[i]`` and ``b[i]``; a label is its group's least row."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low < high
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(label, shorter := label[label]):
            label = shorter


def comparable_blocks(rows: DataFrame, bucket: list[str], row_id: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Split rows into runs within which every pair of a bucket meets, none of them large.

    A bucket of up to ``block_rows`` rows is one run. A larger one is cut into blocks, and each
    pair of blocks is a run, so a hot bucket spreads over many tasks and no pair is lost. Adds
    ``block``, the row's own block, and ``first`` and ``second``, the blocks of the run.

    Buckets are counted with partial sums and only the large ones are joined back, so no task ever
    holds a hot bucket. ``rows`` are read twice.
    """
    sizes = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_size")).filter(F.col("_size") > block_rows)
    blocks = F.coalesce(F.ceil(F.col("_size") / block_rows), F.lit(1)).cast("int")
    cut = (
        rows.join(sizes, bucket, "left")
        .withColumn("block", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    )
    return cut.select(
        *rows.columns,
        "block",
        F.least("block", "_other").alias("first"),
        F.greatest("block", "_other").alias("second"),
    )


def whole_runs(batches: Iterator[pa.RecordBatch], key: list[str], at_once: int = 4 * BLOCK_ROWS) -> Iterator[tuple]:
    """Regroup sorted batches so that no run of equal ``key`` is cut; gives (table, run number of each row)."""
    held: list[pa.RecordBatch] = []
    rows = 0

    def numbered(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        for name in key:
            values = table.column(name).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.cumsum(new)

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < at_once:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        run = numbered(table)
        end = int(np.searchsorted(run, run[-1]))
        if end:
            yield table.slice(0, end).combine_chunks(), run[:end]
        held = table.slice(end).to_batches()
        rows = table.num_rows - end
    if rows:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, numbered(table)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the least node it can reach, for each node of ``edges(a, b)``.

    Each round sends every node to the first of itself and its neighbours in some order and keeps
    only the links between different targets. Order by id ends stars in one round; order by a
    fresh hash shortens chains by a constant factor on average; the rounds take turns. Links are
    kept in the shared checkpoint folder between rounds and never reach the driver. Links to
    itself and nulls are ignored; no edges give no rows.
    """
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    links = materialize(edges.filter("a <> b").select(F.inline(both)).distinct())
    steps: list[DataFrame] = []
    while not links.isEmpty():
        number = len(steps)

        def order(node: str, number: int = number) -> Column:
            rank = F.xxhash64(node, F.lit(number)) if number % 2 else F.col(node)
            return F.struct(rank.alias("rank"), F.col(node).alias("node"))

        first = F.least(F.min(order("b")), F.min(order("a")))
        step = materialize(links.groupBy("a").agg(first["node"].alias("target")))
        steps.append(step)
        ends = [step.select(F.col("a").alias(end), F.col("target").alias(f"to_{end}")) for end in "ab"]
        links = materialize(
            links.join(ends[0], "a").join(ends[1], "b")
            .filter("to_a <> to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .distinct()
        )
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    roots = steps[-1].select(F.col("a").alias("node"), F.col("target").alias("root"))
    for step in reversed(steps[:-1]):
        later = roots.select(F.col("node").alias("target"), "root")
        roots = step.join(later, "target", "left").select(
            F.col("a").alias("node"), F.coalesce("root", "target").alias("root")
        )
    roots = materialize(roots)
    least = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    return roots.join(least, "root").select("node", "component_id")
