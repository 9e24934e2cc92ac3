"""Shards of even size from a consistent-hash ring with virtual nodes and bounded loads.

Documents and the virtual nodes of every shard are hashed to points on a ring. A document belongs
to the next node clockwise. No shard takes more than its share of rows: what overflows a node
continues clockwise to the next shards with room. Adding a shard moves the rows of its own nodes
and what overflowed around them, not the rest.

Rows are numbered around the ring, so the plan needs only the number of rows between two nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.functions.materialize import materialize
from leadwright.llm.places import planned
from leadwright.llm.rows import as_batch

SHARDS = 16
NODES_PER_SHARD = 64


def ring_nodes(shards: int, nodes_per_shard: int = NODES_PER_SHARD) -> tuple[np.ndarray, np.ndarray]:
    """Points of all virtual nodes in ring order, and the shard of each."""
    points = np.array(
        [xxhash.xxh64_intdigest(f"shard {shard} node {node}") for shard in range(shards) for node in range(nodes_per_shard)],
        np.uint64,
    ).view(np.int64)
    order = np.argsort(points)
    return points[order], order // nodes_per_shard


def plan_shards(arc_rows: np.ndarray, owners: np.ndarray, shards: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Intervals of rows in ring order with the shard and the slot of each one's first row.

    ``arc_rows[i]`` rows lie before node ``i``, which belongs to shard ``owners[i]``. Every shard
    first takes rows of its own arcs, as far as they fit; then the overflow of each arc goes on
    to the shards of the following nodes.
    """
    total = int(arc_rows.sum())
    room = np.full(shards, total // shards, np.int64)
    room[: total % shards] += 1
    used, ends, rows, overflow = np.zeros(shards, np.int64), np.cumsum(arc_rows), [], []

    def take(shard: int, start: int, wanted: int) -> int:
        taken = int(min(wanted, room[shard] - used[shard]))
        if taken:
            rows.append((start, shard, int(used[shard])))
            used[shard] += taken
        return taken

    for node, (count, end) in enumerate(zip(arc_rows.tolist(), ends.tolist(), strict=True)):
        taken = take(int(owners[node]), end - count, count)
        if taken < count:
            overflow.append((node, end - count + taken, count - taken))
    for node, start, left in overflow:
        while left:
            node = (node + 1) % len(owners)
            taken = take(int(owners[node]), start, left)
            start, left = start + taken, left - taken
    starts, shard, slots = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    return starts, {"shard": shard, "first_slot": slots}


def shard_rows(
    docs: DataFrame,
    shards: int = SHARDS,
    nodes_per_shard: int = NODES_PER_SHARD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` per document.

    Shards differ by at most one row, and the slots of a shard run from 0 without gaps. ``size``
    is the text's length in UTF-8 plus one byte for its end; a null text counts as empty. Rows
    repeating an id, or without one, lie side by side on the ring. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    points, owners = ring_nodes(shards, nodes_per_shard)
    doc_id = F.col(id_col).cast("bigint")
    rows = materialize(
        docs.select(
            doc_id.alias("doc_id"),
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(doc_id).alias("point"),
        )
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(points), np.int64)
        for batch in batches:
            node = np.searchsorted(points, batch.column(0).to_numpy()) % len(points)
            counts += np.bincount(node, minlength=len(points))
        yield as_batch([np.arange(len(points)), counts], ["node", "n"])

    arc_rows = np.zeros(len(points), np.int64)
    arcs = rows.select("point").mapInArrow(count, "node bigint, n bigint")
    for node, number in arcs.groupBy("node").agg(F.sum("n")).collect():  # one row per node
        arc_rows[node] = number
    starts, values = plan_shards(arc_rows, owners, shards)
    past_last = F.col("point") <= F.lit(int(points[-1]))  # false sorts first: these belong to the first node
    order = [past_last, F.col("point"), F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    return planned(rows, order, starts, values).select(
        "doc_id",
        "size",
        "text_crc32",
        F.col("shard").cast("int").alias("shard"),
        (F.col("first_slot") + F.col("into")).alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of all documents; they are even by rows, so no other shard count is planned ahead."""
    return shard_rows(spark.read.parquet(f"{tables_dir}/documents.parquet")).withColumns(
        {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    )
