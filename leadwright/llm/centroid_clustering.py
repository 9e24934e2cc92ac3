"""Centroid clustering with n-simplex projection.

A few pivots span a simplex. From its distances to the pivots alone, every vector gets the
coordinates of an apex above that simplex: the distance between two apexes is never more than the
distance between their vectors, and with one apex mirrored at the base it is never less. The
vectors' apexes are computed once and kept. In each round the few centroids get theirs, and only
centroids whose lower bound does not exceed the least upper bound are compared with a vector
exactly, in whole numbers.

A round reads the kept vectors once and shuffles one sum per centroid and component, so it works
alike however many vectors a centroid has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.functions.materialize import materialize
from leadwright.llm.rows import as_batch
from leadwright.llm.whole_vectors import (
    COMPONENTS,
    decimal_digest,
    floor_means,
    id_text,
    squared_distances,
    usable_vectors,
    whole_components,
)

CLUSTERS = 8
ROUNDS = 10
SEED = 3
LEAST_HEIGHT = 0.05  # of a pivot above the earlier ones, as a share of the longest distance
SLACK = 1e-5  # of a distance, far above the rounding of apex coordinates


class Simplex:
    """Pivots, and apexes computed from distances to them."""

    def __init__(self, candidates: np.ndarray):
        """Take the candidates in order, without those that lie close to the span of earlier ones."""
        self.pivots = candidates[:1]
        self.base = np.zeros((1, 0))
        longest = np.sqrt(squared_distances(candidates, candidates).max(initial=0))
        for candidate in candidates[1:]:
            apex = self.apexes(candidate[None])[0]
            if apex[-1] <= LEAST_HEIGHT * longest:
                continue
            self.base = np.vstack([np.hstack([self.base, np.zeros((len(self.base), 1))]), apex])
            self.pivots = np.vstack([self.pivots, candidate])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One coordinate per pivot; the last is the height above the simplex.

        A coordinate follows from the difference between the squared distances to two pivots, as
        the pivots' own coordinates form a triangle of numbers.
        """
        squared = squared_distances(vectors, self.pivots).astype(np.float64)
        places = np.zeros((len(vectors), len(self.pivots)))
        for number, corner in enumerate(self.base[1:], 1):
            along = (squared[:, 0] - squared[:, number] + corner @ corner) / 2
            known = places[:, : number - 1] @ corner[: number - 1]
            places[:, number - 1] = (along - known) / corner[number - 1]
        places[:, -1] = np.sqrt(np.maximum(squared[:, 0] - (places[:, :-1] ** 2).sum(1), 0))
        return places


def possible_centroids(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each vector and centroid, whether the bounds leave it a chance to be the nearest."""
    base = (apexes[:, None, :-1] - centres[None, :, :-1]) ** 2
    below = base.sum(2)
    height, top = apexes[:, -1:], centres[:, -1]
    lower = np.sqrt(below + (height - top) ** 2)
    upper = np.sqrt(below + (height + top) ** 2)
    nearest = upper.min(1, keepdims=True)
    return lower <= nearest + SLACK * (1 + nearest)


def nearest_centroids(
    vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex
) -> np.ndarray:
    """Number of the nearest centroid of each vector; the smaller number wins ties."""
    possible = possible_centroids(apexes, simplex.apexes(centroids))
    found = possible.argmax(1)
    open_rows = np.flatnonzero(possible.sum(1) > 1)
    distances = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        wanted = np.flatnonzero(possible[open_rows, number])
        distances[wanted, number] = squared_distances(vectors[open_rows[wanted]], centroid[None])[:, 0]
    found[open_rows] = distances.argmin(1)
    return found


def _rows_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(
        pa.list_(pa.from_numpy_dtype(rows.dtype))
    )


def vector_clusters(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
    seed: int = SEED,
) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``.

    Vectors count in steps of 1/1024. The first centroids are the vectors whose ids have the
    smallest hashes with ``seed``; each round assigns all vectors and moves every centroid with
    vectors to the floor of their mean. Distances are squared.

    Vectors that are null, of another length or hold a null, NaN or infinite component are left
    out. Repeated rows and repeated ids count and return once per row; rows without an id take
    part but never start a cluster as long as others can. With fewer vectors than ``clusters``
    there are as many centroids as vectors; no vectors give no rows. A component beyond 131,072
    fails, as its distances do not fit into 64 bits.
    """
    kept = usable_vectors(table, vector_col, components).select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector")
    )
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), id_text("vec_id")).cast("binary"), 256)
    first = kept.orderBy(by_hash.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    schema = "vec_id bigint, cluster int, distance bigint"
    if not first:
        return _described(kept.sparkSession.createDataFrame([], schema), {})
    centroids = whole_components(pa.array([row.vector for row in first], pa.list_(pa.float64())), components)
    simplex = Simplex(centroids)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_components(batch.column("vector"), components)
            columns = [batch.column("vec_id"), _lists(whole.astype(np.int32)), _lists(simplex.apexes(whole))]
            yield as_batch(columns, ["vec_id", "vector", "apex"])

    projected = materialize(kept.mapInArrow(project, "vec_id bigint, vector array<int>, apex array<double>"))

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = _rows_of(batch.column("vector"), components).astype(np.int64)
        apexes = _rows_of(batch.column("apex"), len(simplex.pivots))
        return vectors, nearest_centroids(vectors, apexes, centroids, simplex)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), components + 1), np.int64)
            for batch in batches:
                vectors, cluster = assigned(batch, centroids)
                for number in np.unique(cluster):
                    mine = vectors[cluster == number]
                    sums[number] += [*mine.sum(0), len(mine)]
            cluster, place = np.indices(sums.shape)
            yield as_batch([part.ravel() for part in (cluster, place, sums)], ["cluster", "place", "total"])

        parts = projected.select("vector", "apex").mapInArrow(add_up, "cluster bigint, place bigint, total bigint")
        sums = np.zeros((len(centroids), components + 1), np.int64)
        for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
            sums[row.cluster, row.place] = row.total
        return floor_means(sums[:, :-1], sums[:, -1], centroids)

    for _ in range(rounds):
        centroids = moved(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, cluster = assigned(batch, centroids)
            away = vectors - centroids[cluster]
            columns = [batch.column("vec_id"), cluster.astype(np.int32), (away * away).sum(1)]
            yield as_batch(columns, ["vec_id", "cluster", "distance"])

    digests = {number: decimal_digest(centroid) for number, centroid in enumerate(centroids)}
    return _described(materialize(projected.mapInArrow(label, schema)), digests)


def _described(labelled: DataFrame, digests: dict[int, str]) -> DataFrame:
    """Add what holds for a whole cluster: a table of one row per centroid."""
    sums = {row.cluster: row.total for row in labelled.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(number, total, sum(sums.values()), digests[number]) for number, total in sums.items()]
    described = labelled.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    )
    return labelled.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return vector_clusters(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
