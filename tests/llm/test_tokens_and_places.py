from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadwright.llm.checksums import crc32c, masked
from leadwright.llm.packing import dominant_patterns, pack, pack_documents, plan_sequences
from leadwright.llm.sharding import shard_rows
from leadwright.llm.token_files import read_records, token_digests, write_token_files
from leadwright.llm.word_ids import encoder


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's we've THEY'RE. don't! 'll it'll. a'. 's. o'clock'd.",
    "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>",
    "Straße ΣΑΣ ΌΣΟΣ. é é. İstanbul. ﬁ. ªº ª. ²³ x². ŉ ŉ. ǅ. naïve, naïve,",
    "12ab 3.14, 漢字。漢字. ́a a b c d e\x1cf g\x85h",
    "word " * 3000,
    "The end. The end.",
]


def docs_of(spark, texts=ODD_TEXTS):
    rows = [(500 - 7 * i, text, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string"), {i: text or "" for i, text, _ in rows}


@settings(deadline=None, max_examples=200)
@given(st.text(max_size=60))
def test_word_ids_equal_the_tokenizer(text):
    ids = np.frombuffer(ENCODE(text.encode("utf-8", "replace")), "<u4").tolist()
    assert ids == FULL.encode(text.encode("utf-8", "replace").decode(), add_special_tokens=False).ids


ENCODE = encoder().of_text
FULL = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_checksums_of_published_examples():
    # RFC 3720, appendix B.4, and a message that ends within a word.
    messages = [bytes(32), b"\xff" * 32, bytes(range(32)), bytes(range(31, -1, -1)), b"123456789", b"a" * 1000]
    assert [f"{x:08x}" for x in crc32c(messages)[:5]] == ["8a9136aa", "62a8ab43", "46dd794e", "113fdb5c", "e3069283"]
    plain = 0xFFFFFFFF
    for byte in messages[5]:
        plain ^= byte
        for _ in range(8):
            plain = plain >> 1 ^ 0x82F63B78 * (plain & 1)
    assert crc32c(messages)[5] == plain ^ 0xFFFFFFFF
    value = 0x12345678
    assert masked(np.array([value], np.uint32))[0] == ((value >> 15 | value << 17) + 0xA282EAD8) % (1 << 32)


def test_token_files_hold_every_document_in_order(spark, scratch, tokenizer):
    docs, texts = docs_of(spark)
    manifest = write_token_files(docs, f"file:{scratch}/out")
    start, expected = 0, []
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(tuple(row) for row in token_digests(manifest).collect()) == expected
    for row in manifest.collect():
        whole = list(read_records(row.path, row.folder))
        backwards = np.arange(len(whole))[::-1]
        assert list(read_records(row.path, row.folder, backwards)) == whole[::-1]
    assert token_digests(write_token_files(docs.limit(0), f"{scratch}/none")).count() == 0


def test_a_damaged_record_is_noticed(spark, scratch):
    row = write_token_files(docs_of(spark, ["some words"])[0], scratch).first()
    with open(f"{row.path}.rec", "r+b") as file:
        file.seek(25)
        file.write(b"\xaa")
    with pytest.raises(ValueError, match="checksums"):
        list(read_records(row.path, row.folder))


def test_packed_documents(spark, tokenizer):
    docs, texts = docs_of(spark)
    rows = pack_documents(docs, sequence_tokens=64).collect()
    expected = set()
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            expected.add((doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4"))))
    assert {tuple(row)[:5] for row in rows} == expected and len(rows) == len(expected)
    check_places(rows, 64)
    assert pack_documents(docs.limit(0)).count() == 0


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def fewest(lengths, capacity):
    """Fewest sequences by trying every choice."""
    best = len(lengths)

    def place(left, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not left:
            best = len(rooms)
            return
        for room in {room for room in rooms if room >= left[0]}:
            others = list(rooms)
            others.remove(room)
            place(left[1:], [*others, room - left[0]])
        place(left[1:], [*rooms, capacity - left[0]])

    place(sorted(lengths, reverse=True), [])
    return best


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_fixed_patterns_cost_no_sequence(lengths):
    counts = np.bincount(lengths, minlength=21)
    left = counts.copy()
    fixed = dominant_patterns(left)
    used = Counter()
    for times, pieces in fixed:
        assert times > 0 and sum(pieces) <= 20
        for piece in pieces:
            used[piece] += times
    assert all(counts[n] == left[n] + used[n] and left[n] >= 0 for n in range(21))
    rest = np.repeat(np.arange(21), left).tolist()
    assert sum(times for times, _ in fixed) + (fewest(rest, 20) if rest else 0) == fewest(lengths, 20)


@settings(deadline=None, max_examples=100)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 300), min_size=1))
def test_the_plan_places_every_piece_once(numbers):
    counts = np.zeros(51, np.int64)
    for length, number in numbers.items():
        counts[length] = number
    starts, values = plan_sequences(counts)
    lengths = np.repeat(np.arange(51), counts)
    at = np.searchsorted(starts, np.arange(len(lengths)), side="right") - 1
    sequence = values["first_sequence"][at] + np.arange(len(lengths)) - starts[at]
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 50 and filled.min() > 0
    order = np.lexsort([values["offset"][at], sequence])
    ends = values["offset"][at] + lengths
    follows = sequence[order][1:] == sequence[order][:-1]
    assert (values["offset"][at][order][1:][follows] == ends[order][:-1][follows]).all()
    assert len(filled) == 1 or sum(sorted(filled)[:2]) > 50  # no two sequences could be one


def test_many_pieces_fill_their_sequences(spark):
    pieces = spark.range(20000).selectExpr("id AS doc_id", "1 + pmod(xxhash64(id), 700) AS length")
    pieces = pieces.union(spark.range(10000).selectExpr("id", "300L"))
    rows = pack(pieces, 2048).collect()
    assert check_places(rows, 2048) <= 1.001 * sum(row.length for row in rows) / 2048


def test_shards_are_even_and_growing_moves_few_rows(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "repeat('é', int(id % 9)) AS text", "0 AS shard")
    before = shard_rows(docs).collect()
    sizes = Counter(row.shard for row in before)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((row.shard, row.slot) for row in before) == [(s, i) for s in range(16) for i in range(sizes[s])]
    assert all(row["size"] == 1 + 2 * (row.doc_id % 9) for row in before)
    assert all(row.text_crc32 == zlib.crc32("é".encode() * (row.doc_id % 9)) for row in before)
    after = {row.doc_id: row.shard for row in shard_rows(docs, 17).collect()}
    assert sum(after[row.doc_id] != row.shard for row in before) < 0.35 * 5000


def test_shards_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "x"), (None, None), (2, "a" * 100000)], "doc_id long, text string")
    rows = shard_rows(docs, 3).collect()
    assert sorted(Counter(row.shard for row in rows).values()) == [1, 2, 2]
    assert sorted(row["size"] for row in rows) == [1, 1, 1, 2, 100001]
    assert shard_rows(docs.limit(0)).count() == 0
