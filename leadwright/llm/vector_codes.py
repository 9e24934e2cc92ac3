"""Vector code compression: codebooks for parts of vectors, fitted by dual-tree Lloyd rounds.

Every vector is cut into equal parts, and each part is replaced by the number of the nearest entry
in a codebook for its position. Two trees per position speed up the search. Tasks build one over
blocks of parts, once, and keep the sums of every node; each round builds another one over the few
entries. Both are walked together: the distance of two nodes' centres less their radii rules out
pairs of nodes. A node of parts left with a single entry is assigned as a whole, by its sums. The
parts of leaves that stay uncertain are compared with their entries exactly, in whole numbers.

A round shuffles one sum per entry and component, whatever the number of vectors.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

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
    squared_distances,
    usable_vectors,
    whole_components,
)

PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK_ROWS = 4096
LEAF_ROWS = 16
GROUP_LEAVES = 16  # uncertain leaves compared at once
SLACK = 1e-6  # of a distance, far above the rounding of centres and radii


@dataclass
class Level:
    """All nodes of one depth: centres, radii, and sums and counts of what lies below."""

    centres: np.ndarray
    radii: np.ndarray
    sums: np.ndarray
    counts: np.ndarray


class Tree:
    """A balanced tree over points, halved at each level along the widest component.

    ``points`` lie in tree order, so that every node covers a run of equal length; ``rows`` gives
    their places before. Points are repeated to fill the last leaves; ``real`` leaves those out.
    """

    def __init__(self, points: np.ndarray, leaf_rows: int):
        depth = max(0, int(np.ceil(np.log2(max(1, len(points)) / leaf_rows))))
        rows = np.arange(leaf_rows << depth)
        real = rows < len(points)
        rows = np.minimum(rows, len(points) - 1)
        for level in range(depth):
            nodes = points[rows].reshape(1 << level, -1, points.shape[1])
            widest = (nodes.max(1) - nodes.min(1)).argmax(1)
            along = np.take_along_axis(nodes, widest[:, None, None], 2)[:, :, 0]
            order = (along.argsort(1) + np.arange(1 << level)[:, None] * nodes.shape[1]).ravel()
            rows, real = rows[order], real[order]
        self.points, self.rows, self.real = points[rows], rows, real
        self.levels = [self._level(1 << level) for level in range(depth + 1)]

    def packed(self) -> bytes:
        levels = [(level.centres, level.radii, level.sums, level.counts) for level in self.levels]
        return pickle.dumps((self.points.astype(np.int32), self.rows.astype(np.int32), self.real, levels))

    @classmethod
    def unpacked(cls, data: bytes) -> Tree:
        tree = cls.__new__(cls)
        points, tree.rows, tree.real, levels = pickle.loads(data)
        tree.points = points.astype(np.int64)
        tree.levels = [Level(*level) for level in levels]
        return tree

    def _level(self, nodes: int) -> Level:
        points = self.points.reshape(nodes, -1, self.points.shape[1])
        real = self.real.reshape(nodes, -1)
        centres = points.mean(1)
        away = points - centres[:, None]
        sums = (points * real[:, :, None]).sum(1)
        return Level(centres, np.sqrt((away * away).sum(2).max(1)), sums, real.sum(1))


def centre_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    return np.sqrt(np.maximum(squared, 0))


@dataclass
class Search:
    """Nodes assigned as a whole, as (depth, node, entry), and the leaves that stay uncertain."""

    whole: list[tuple[int, np.ndarray, np.ndarray]]
    leaves: np.ndarray
    possible: np.ndarray  # of each of these leaves, which entries may be nearest to some point


def walk(tree: Tree, entries: Tree) -> Search:
    """Go down both trees and rule out pairs of nodes by their distance.

    An entry node stays possible for a node of points unless another one is nearer to all of them.
    The tree of entries is gone down twice as fast, so that large nodes can be assigned as a whole.
    """
    last, deepest = len(tree.levels) - 1, len(entries.levels) - 1
    nodes, depth, possible = np.zeros(1, np.int64), 0, np.ones((1, 1), bool)
    whole = []
    for level, points in enumerate(tree.levels):
        steps = 2 if level < last else deepest
        for _ in range(min(steps, deepest - depth)):
            depth += 1
            possible = np.repeat(possible, 2, 1)
            others = entries.levels[depth]
            between = centre_distances(points.centres[nodes], others.centres)
            reach = points.radii[nodes][:, None] + others.radii
            possible &= _near(between, reach, possible)
        if depth == deepest:
            others = entries.levels[depth]
            between = centre_distances(points.centres[nodes], others.centres)
            possible &= _near(between, points.radii[nodes][:, None] + others.radii, possible)
            sure = possible.sum(1) == 1
            whole.append((level, nodes[sure], possible[sure].argmax(1)))
            nodes, possible = nodes[~sure], possible[~sure]
        if level < last:
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            possible = np.repeat(possible, 2, 0)
    return Search(whole, nodes, possible)


def _near(between: np.ndarray, reach: np.ndarray, possible: np.ndarray) -> np.ndarray:
    farthest = np.where(possible, between + reach, np.inf).min(1, keepdims=True)
    return between - reach <= farthest + SLACK * (1 + farthest)


class Codebook:
    """Entries of one part position, with the tree over those that differ."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.distinct, self.first = np.unique(entries, axis=0, return_index=True)
        self.tree = Tree(self.distinct, 1)

    def uncertain(self, tree: Tree, search: Search) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in the tree of all points of uncertain leaves, and the entry nearest to each."""
        size = len(tree.points) >> len(tree.levels) - 1
        for start in range(0, len(search.leaves), GROUP_LEAVES):
            leaves = search.leaves[start : start + GROUP_LEAVES]
            nodes = search.possible[start : start + GROUP_LEAVES].any(0)
            numbers = np.unique(self.first[self.tree.rows[nodes]])
            places = (leaves[:, None] * size + np.arange(size)).ravel()
            yield places, numbers[squared_distances(tree.points[places], self.entries[numbers]).argmin(1)]

    def number_of(self, node: np.ndarray) -> np.ndarray:
        return self.first[self.tree.rows[node]]

    def sums(self, tree: Tree) -> np.ndarray:
        """Component sums and, in the last column, the count of the points nearest to each entry."""
        found = np.zeros((len(self.entries), tree.points.shape[1] + 1), np.int64)
        search = walk(tree, self.tree)
        for depth, nodes, node in search.whole:
            level = tree.levels[depth]
            np.add.at(found, self.number_of(node), np.column_stack([level.sums[nodes], level.counts[nodes]]))
        for places, numbers in self.uncertain(tree, search):
            real = tree.real[places]
            np.add.at(found, numbers[real], np.column_stack([tree.points[places], real])[real])
        return found

    def codes(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of every point, in the order before the tree."""
        nearest = np.empty(len(tree.points), np.int64)
        search = walk(tree, self.tree)
        for depth, nodes, node in search.whole:
            nearest.reshape(len(tree.levels[depth].counts), -1)[nodes] = self.number_of(node)[:, None]
        for places, numbers in self.uncertain(tree, search):
            nearest[places] = numbers
        away = tree.points - self.entries[nearest]
        count = int(tree.real.sum())
        codes, errors = np.empty(count, np.int64), np.empty(count, np.int64)
        rows = tree.rows[tree.real]
        codes[rows], errors[rows] = nearest[tree.real], (away * away).sum(1)[tree.real]
        return codes, errors


def _blocks(kept: DataFrame, parts: int, components: int) -> DataFrame:
    """Vectors in blocks of up to ``BLOCK_ROWS``, each with a tree per part position."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                whole = whole_components(block.column("vector"), components)
                trees = [Tree(part, LEAF_ROWS).packed() for part in np.split(whole, parts, axis=1)]
                lists = [pa.ListArray.from_arrays([0, block.num_rows], block.column(name)) for name in ("vec_id", "label")]
                yield as_batch([*lists, [trees]], ["vec_id", "label", "trees"])

    label = kept.schema["label"].dataType.simpleString()
    return kept.mapInArrow(build, f"vec_id array<bigint>, label array<{label}>, trees array<binary>")


def vector_codes(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` per vector.

    Vectors count in steps of 1/1024. Each codebook starts as the parts of the vectors with the
    smallest ids; a round assigns all parts and moves every used entry to the floor of their mean.
    ``code`` has two hex digits per part, ``error`` is the squared distance of the vector to its
    code, and ``label_error`` adds that up over all vectors with the same label.

    Vectors that are null, of another length or hold a null, NaN or infinite component are left
    out. Rows without a label share one. Repeated rows and ids count and return once per row; rows
    without an id take part, but start an entry only if there are too few others. With fewer
    vectors than ``entries`` the codebooks are smaller, and no vectors give no rows. A component
    beyond 131,072 fails, as its distances do not fit into 64 bits.
    """
    if components % parts or not 0 < entries <= 256:
        raise ValueError("vectors need parts of equal length, and codebooks at most 256 entries")
    kept = usable_vectors(table, vector_col, components).select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    label = kept.schema["label"].dataType.simpleString()
    schema = f"vec_id bigint, label {label}, code string, error bigint"
    if not first:
        return _with_label_errors(kept.sparkSession.createDataFrame([], schema), "")
    start = whole_components(pa.array([row.vector for row in first], pa.list_(pa.float64())), components)
    books = np.stack(np.split(start, parts, axis=1))
    blocks = materialize(_blocks(kept, parts, components))

    def moved(books: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codebooks = [Codebook(book) for book in books]
            sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                for trees in batch.column("trees"):
                    for total, codebook, tree in zip(sums, codebooks, trees, strict=True):
                        total += codebook.sums(Tree.unpacked(tree.as_py()))
            part, entry = np.nonzero(sums[:, :, -1])
            width = sums.shape[2]
            lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * width, sums[part, entry].ravel())
            yield as_batch([part, entry, lists], ["part", "entry", "sums"])

        summed = (
            blocks.select("trees")
            .mapInArrow(add_up, "part bigint, entry bigint, sums array<bigint>")
            .groupBy("part", "entry")
            .agg(F.array(*[F.sum(F.col("sums")[place]) for place in range(books.shape[2] + 1)]).alias("sums"))
        )
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for row in summed.collect():
            sums[row.part, row.entry] = row.sums
        return np.stack([floor_means(total[:, :-1], total[:, -1], book) for total, book in zip(sums, books, strict=True)])

    for _ in range(rounds):
        books = moved(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(book) for book in books]
        for batch in batches:
            for place, trees in enumerate(batch.column("trees")):
                found = [
                    codebook.codes(Tree.unpacked(tree.as_py())) for codebook, tree in zip(codebooks, trees, strict=True)
                ]
                codes = np.stack([codes for codes, _ in found], 1).astype(np.uint8)
                text = [bytes(code).hex() for code in codes]
                ids, labels = (batch.column(name).slice(place, 1).flatten() for name in ("vec_id", "label"))
                yield as_batch([ids, labels, text, sum(errors for _, errors in found)], ["vec_id", "label", "code", "error"])

    return _with_label_errors(materialize(blocks.mapInArrow(encode, schema)), decimal_digest(books))


def _with_label_errors(coded: DataFrame, digest: str) -> DataFrame:
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return vector_codes(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
