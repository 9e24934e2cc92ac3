"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

Each vector is hashed in several tables by the signs of its products with random hyperplanes.
Vectors that share a table's signs are compared by their exact cosine in double precision, and
pairs at or above the limit are links. Tables have as many signs as leave about
``BUCKET_ROWS`` unrelated vectors in a bucket, and there are as many tables as find a pair
exactly at the limit with probability ``1 - MISS``; closer pairs are found more surely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.functions.materialize import materialize
from leadwright.llm.links import comparable_blocks, connected_components, merge_links, whole_runs
from leadwright.llm.rows import as_batch

MIN_COSINE = 0.95
BUCKET_ROWS = 256
BLOCK_ROWS = 1024
MISS = 1e-5
SEED = 7


def table_shape(vectors: int, min_cosine: float = MIN_COSINE, miss: float = MISS) -> tuple[int, int]:
    """Number of tables and of signs in each for so many distinct vectors."""
    signs = max(4, math.ceil(math.log2(max(1, vectors) / BUCKET_ROWS)))
    agree = (1 - math.acos(min_cosine) / math.pi) ** signs
    return math.ceil(math.log(miss) / math.log1p(-agree)), signs


def sign_buckets(vectors: np.ndarray, tables: int, signs: int) -> np.ndarray:
    """For each vector and table, the signs of its products with that table's hyperplanes as a number."""
    planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1], tables * signs))
    positive = (vectors @ planes > 0).reshape(len(vectors), tables, signs)
    return (positive * (1 << np.arange(signs))).sum(2).astype(np.int32)


def _matrix(column) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def linked_vectors(distinct: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links among the rows of ``distinct(node, copies, size, vector)``, whose vectors all differ.

    Gives ``a``, ``b`` and ``n_links``. The pairs (a, b) join the same rows as all links together;
    the sum of ``n_links`` over the rows of one ``a`` counts the copies of all vectors linked to it.
    A pair that meets in several tables counts in the first alone.
    """
    tables, signs = table_shape(distinct.count(), min_cosine)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(sizes := batch.column("size").to_numpy()):
                part = batch.filter(pa.array(sizes == size))
                buckets = sign_buckets(_matrix(part.column("vector")), tables, signs)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(buckets.ravel()), tables).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "buckets"])

    kind = distinct.schema["vector"].dataType.simpleString()
    schema = f"node bigint, copies bigint, size int, vector {kind}, buckets array<int>"
    rows = materialize(distinct.mapInArrow(hashed, schema))
    placed = rows.select("*", F.posexplode("buckets").alias("part", "signs"))
    run = ["size", "part", "signs", "first", "second"]
    runs = (
        comparable_blocks(placed, ["size", "part", "signs"], "node", BLOCK_ROWS)
        .repartition(*run)
        .sortWithinPartitions(*run)
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_runs(batches, run):
            edges = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
            for start, end in zip(edges, edges[1:], strict=False):
                yield as_batch(_links_of_run(table.slice(start, end - start), min_cosine), ["a", "b", "n_links"])

    return runs.mapInArrow(compare, "a bigint, b bigint, n_links bigint")


def _links_of_run(run: pa.Table, min_cosine: float) -> list[np.ndarray]:
    node, copies, block = (run.column(name).to_numpy() for name in ("node", "copies", "block"))
    vectors, buckets = _matrix(run.column("vector")), _matrix(run.column("buckets"))
    vectors /= np.sqrt((vectors * vectors).sum(1, keepdims=True))
    near = vectors @ vectors.T >= min_cosine
    if run.column("first")[0] != run.column("second")[0]:
        near &= block[:, None] != block[None, :]
    a, b = np.nonzero(np.triu(near, 1))
    new = np.ones(len(a), bool)
    for earlier in range(run.column("part")[0].as_py()):
        new &= buckets[a, earlier] != buckets[b, earlier]
    a, b = a[new], b[new]
    links = np.zeros(len(node), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    group, found = merge_links(np.arange(len(node)), a, b), links > 0
    return [node[found], node[group[found]], links[found]]


def embedding_groups(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` per vector.

    ``n_links`` counts the other rows whose vector has a cosine of at least ``min_cosine``;
    ``component_id`` is the least id reachable over links, the row's own included; ``kept`` marks
    the row with that id. Null, empty and zero vectors, and vectors with a null, NaN or infinite
    component, have no links. Vectors of different lengths are never linked. Equal vectors are
    compared once and count once per row.
    """
    vectors = table.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = materialize(
        vectors.filter(usable)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .filter("node IS NOT NULL")
        .select("node", "copies", F.size("vector").alias("size"), "vector")
    )
    found = materialize(linked_vectors(distinct, min_cosine))
    groups = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    of_vector = (
        distinct.join(counts, "node", "left")
        .join(groups, "node", "left")
        .select(
            "vector",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(of_vector, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return embedding_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
