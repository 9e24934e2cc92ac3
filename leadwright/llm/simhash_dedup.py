"""Near-duplicate documents by SimHash fingerprints and a table of distances to reference points.

Every document gets a 64-bit fingerprint from its word shingles. Two documents are linked when
their fingerprints differ in few bits, and linked documents form groups.

For each distinct fingerprint the Hamming distances to 16 fixed reference fingerprints are
computed once. By the triangle inequality two fingerprints cannot be closer than the largest
difference between their distances to any one reference, so a pair is dropped as soon as one
difference exceeds the limit; only the pairs left are compared bit by bit. Pairs are drawn from
buckets: with the 64 bits cut into ``max_bits + 2`` parts, fingerprints within ``max_bits`` agree
on at least two parts, so one bucket per pair of parts misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.functions.materialize import materialize
from leadwright.llm.links import comparable_blocks, connected_components, merge_links, whole_runs
from leadwright.llm.rows import as_batch, map_texts, texts_of

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
PAIRS_AT_ONCE = 1 << 20
REFERENCES = [xxhash.xxh64_intdigest(f"reference {number}", SEED) for number in range(16)]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in more than half of the hashes of all word shingles; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and a text of fewer words than a shingle
    is one shingle. Repeated shingles count each time.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(shingle), SEED) for shingle in shingles], np.uint64)
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def part_masks(max_bits: int) -> list[int]:
    """Masks of every two of ``max_bits + 2`` nearly equal parts of 64 bits."""
    edges = [64 * part // (max_bits + 2) for part in range(max_bits + 3)]
    parts = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:], strict=False)]
    return [one | other for one, other in combinations(parts, 2)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all rows of ``fingerprints(fp, node)`` within ``max_bits`` bits.

    ``fp`` holds distinct fingerprints. Not every close pair is listed: within a bucket each row is
    linked to the least row of its group, which joins the same rows with fewer links.
    """

    def distances(references: list[int]):
        near = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(_signed(point)))) for point in references]
        return sum(F.shiftleft(count.cast("bigint"), 8 * place) for place, count in enumerate(near))

    tables = F.array(
        *[F.struct(F.lit(number).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
          for number, mask in enumerate(part_masks(max_bits))]
    )
    rows = fingerprints.select(
        "fp", "node", distances(REFERENCES[:8]).alias("near"), distances(REFERENCES[8:]).alias("far"),
        F.inline(tables),
    )
    run = ["part", "bits", "first", "second"]
    runs = (
        comparable_blocks(rows, ["part", "bits"], "fp")
        .repartition(*run)
        .sortWithinPartitions(*run, F.col("near").bitwiseAND(F.lit(255)))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_runs(batches, run):
            column = {name: table.column(name).to_numpy() for name in ("fp", "node", "near", "far")}
            near = np.stack([column["near"], column["far"]], axis=1).view(np.uint8)
            group = close_groups(number, near, column["fp"], max_bits)
            linked = group != np.arange(len(group))
            yield as_batch([column["node"][linked], column["node"][group[linked]]], ["a", "b"])

    return runs.mapInArrow(link, "a bigint, b bigint").distinct()


def close_groups(run: np.ndarray, near: np.ndarray, fp: np.ndarray, max_bits: int) -> np.ndarray:
    """Least row of each row's group, by links within runs.

    ``near`` has each row's distances to the references; the rows of a run are sorted by the first
    of them, so a row meets only the followers whose first distance is close enough.
    """
    group, first = np.arange(len(run)), near[:, 0].astype(np.int16)
    row, shift, found, waiting = group, 1, [], 0
    while len(row):
        row = row[: np.searchsorted(row, len(run) - shift)]
        other = row + shift
        row = row[(run[row] == run[other]) & (first[other] - first[row] <= max_bits)]
        other = row + shift
        gap = np.maximum(near[row], near[other]) - np.minimum(near[row], near[other])
        left = row[gap.max(1, initial=0) <= max_bits]
        close = left[np.bitwise_count(fp[left] ^ fp[left + shift]) <= max_bits]
        found.append((close, close + shift))
        waiting += len(close)
        if waiting > PAIRS_AT_ONCE or not len(row):
            group = merge_links(group, *map(np.concatenate, zip(*found, strict=True)))
            found, waiting = [], 0
        shift += 1
    return group


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` per document.

    ``component_id`` is the least id reachable over links of at most ``max_bits`` differing bits,
    the document's own included. Null and empty texts have fingerprint zero and link like any
    other. Rows repeating an id are kept and fall into groups by their own texts; a row without an
    id gets a fingerprint, and a group only if another row shares or nears it. An empty table gives
    no rows.
    """

    def make():
        return lambda ids, texts: [
            pa.array(ids, pa.int64()), np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64)
        ]

    prints = materialize(map_texts(texts_of(docs, id_col, text_col), make, "doc_id bigint, fp bigint"))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("node")).filter("node IS NOT NULL"))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    of_print = distinct.join(groups, "node", "left").select("fp", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(of_print, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
