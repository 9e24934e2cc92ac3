"""Pack documents into as few fixed-length token sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest. Which pieces share a
sequence depends on their lengths alone, so the packing is planned from the number of pieces of
each length, a table no longer than a sequence, whatever the size of the corpus; tasks then look
up the place of every piece by its number in the order of lengths.

The plan first shrinks the instance by dominance (Martello and Toth): a piece and the longest
piece that fits beside it are fixed for good when no choice of other pieces could fill the rest
of the sequence further, since whatever else stood beside the first piece could then take the
second one's place. What is left is packed by best fit, longest first.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.functions.materialize import materialize
from leadwright.llm.places import planned
from leadwright.llm.rows import map_texts, texts_of
from leadwright.llm.word_ids import shared_encoder

SEQUENCE_TOKENS = 2048
END_ID = 0

Pattern = tuple[int, list[int]]  # so many sequences, each of pieces of these lengths


def _reachable(counts: np.ndarray, limit: int) -> int:
    """A bit for each total up to ``limit`` that some of the pieces add up to."""
    sums, within = 1, (1 << limit + 1) - 1
    for length in np.flatnonzero(counts[: limit + 1]).tolist():
        left, copies = min(int(counts[length]), limit // length), 1
        while left:
            copies = min(copies, left)
            sums |= sums << copies * length & within
            left -= copies
            copies *= 2
    return sums


def dominant_patterns(counts: np.ndarray) -> list[Pattern]:
    """Fix dominating sets of one or two pieces and take them out of ``counts`` (by length)."""
    capacity, patterns = len(counts) - 1, []

    def fix(times: int, *lengths: int) -> None:
        if times:
            patterns.append((times, list(lengths)))
            for length in lengths:
                counts[length] -= times

    fix(int(counts[capacity]), capacity)
    for length in range(capacity - 1, capacity // 2, -1):  # these fill a sequence exactly
        fix(int(min(counts[length], counts[capacity - length])), length, capacity - length)
    if capacity % 2 == 0:
        fix(int(counts[capacity // 2]) // 2, capacity // 2, capacity // 2)
    sums = None
    for length in range(capacity, capacity // 2, -1):
        while counts[length]:
            rest = capacity - length
            partners = np.flatnonzero(counts[: rest + 1])
            if not len(partners):
                fix(int(counts[length]), length)
                break
            partner = int(partners[-1])
            sums = _reachable(counts, capacity // 2) if sums is None else sums
            if (sums & (1 << rest + 1) - 1) >> partner + 1:
                break
            fix(int(min(counts[length], counts[partner])), length, partner)
            sums = None
    return patterns


def best_fit_patterns(counts: np.ndarray) -> list[Pattern]:
    """Best fit for all pieces of ``counts``, longest first, handling equal sequences together."""
    capacity = len(counts) - 1
    open_with: dict[int, list[Pattern]] = defaultdict(list)  # by the room left
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(room for room in open_with if room >= length):
            fits = room // length
            while left and open_with[room]:
                times, lengths = open_with[room].pop()
                full, some = divmod(left, fits)
                if full >= times:
                    full, some = times, 0
                used = full + (some > 0)
                for number, pieces in ((full, fits), (int(some > 0), some)):
                    if number:
                        open_with[room - pieces * length].append((number, lengths + [length] * pieces))
                if times > used:
                    open_with[room].append((times - used, lengths))
                left -= full * fits + some
            if not left:
                break
        fits = capacity // length
        for number, pieces in ((left // fits, fits), (int(left % fits > 0), left % fits)):
            if number:
                open_with[capacity - pieces * length].append((number, [length] * pieces))
    return [pattern for patterns in open_with.values() for pattern in patterns]


def plan_sequences(counts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Intervals of pieces, numbered by length, with the sequence and offset of each one's first piece.

    ``counts[n]`` is the number of pieces of ``n`` tokens; the last length fills a sequence.
    """
    left = counts.astype(np.int64).copy()
    patterns = dominant_patterns(left) + best_fit_patterns(left)
    next_piece = np.concatenate([[0], np.cumsum(counts)[:-1]])
    rows, sequence = [], 0
    for times, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((int(next_piece[length]), sequence, offset))
            next_piece[length] += times
            offset += length
        sequence += times
    starts, sequences, offsets = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    return starts, {"first_sequence": sequences, "offset": offsets}


def document_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each document's pieces.

    A document is its token ids and ``end_id``; null and empty texts are the end id alone.
    """
    encode = shared_encoder(docs.sparkSession, tokenizer)

    def make():
        ids_of, end, step = encode(), np.array([end_id], "<u4").tobytes(), 4 * sequence_tokens

        def cut(doc_ids: list, texts: list[bytes]) -> list:
            rows = []
            for doc_id, text in zip(doc_ids, texts, strict=True):
                ids = ids_of(text) + end
                for piece, start in enumerate(range(0, len(ids), step)):
                    part = ids[start : start + step]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True))
            return [pa.array(column, pa.int32() if at == 1 else pa.int64()) for at, column in enumerate(columns)]

        return cut

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return map_texts(texts_of(docs, id_col, text_col), make, schema)


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: places that overlap nowhere and leave no gaps.

    ``length`` must be from 1 to ``sequence_tokens``. Pieces of equal length are dealt in the order
    of the other columns. An empty table gives no rows.
    """
    pieces = materialize(pieces)
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for length, number in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = number
    starts, values = plan_sequences(counts)
    order = [F.col(name) for name in ("length", *(name for name in pieces.columns if name != "length"))]
    return planned(pieces, order, starts, values).select(
        *pieces.columns, (F.col("first_sequence") + F.col("into")).alias("sequence_id"), "offset"
    )


def pack_documents(docs: DataFrame, **options) -> DataFrame:
    """Place of every piece of every document; options as for ``document_pieces``."""
    return pack(document_pieces(docs, **options), options.get("sequence_tokens", SEQUENCE_TOKENS))


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
