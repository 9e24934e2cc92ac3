from __future__ import annotations

import math

import numpy as np
import pytest
import xxhash
from pyspark.sql import types as T

from leadwright.llm.embedding_dedup import embedding_groups
from leadwright.llm.links import comparable_blocks, connected_components
from leadwright.llm.simhash_dedup import fingerprint_links, simhash_groups


def groups_of(nodes, links):
    """Least reachable node of each node, by repeated merging."""
    least = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def test_components_of_a_chain_a_star_and_pairs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = [*chain, *star, (1, 2), (2, 1), (5, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = groups_of({x for link in links for x in link}, links)
    assert found == {node: least for node, least in expected.items() if node != 5}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_pair_of_a_large_bucket_meets(spark):
    rows = spark.range(50).selectExpr("id", "0 AS bucket").union(spark.createDataFrame([(99, 1)], "id long, bucket int"))
    runs = {}
    for row in comparable_blocks(rows, ["bucket"], "id", 10).collect():
        runs.setdefault((row.bucket, row.first, row.second), set()).add(row.id)
    met = {(a, b) for run in runs.values() for a in run for b in run if a != b}
    assert met == {(a, b) for a in range(50) for b in range(50) if a != b}
    assert max(map(len, runs.values())) < 50


def test_a_hot_bucket_is_spread_over_tasks(spark):
    rows = spark.range(200_000).selectExpr("id", "IF(id % 1000 = 0, id, 7) AS bucket")
    runs = comparable_blocks(rows, ["bucket"], "id", 50_000)
    assert "Window" not in runs._jdf.queryExecution().executedPlan().toString()
    assert max(row["count"] for row in runs.groupBy("bucket", "first", "second").count().collect()) < 110_000


TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "one",
    "two words",
    "the cat sat on the mat and the dog lay by the door " * 20,
    "The Cat sat on the mat and the dog lay by the door " * 20,
    "the cat sat on the mat and the dog lay by the door " * 20 + "today",
    "ÄÖ äö straße     z",
    " ".join(str(i * i) for i in range(3000)),
    " ".join(str(i * i) for i in range(3001)),
    "a b c " * 50000,
]


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lower = lower.replace(space, " ")
    words = [word for word in lower.split(" ") if word]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    rows = [(100 - i, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash_groups(docs).collect()}
    prints = {i: plain_fingerprint(text) for i, text, _ in rows}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    least = groups_of(prints, links)
    assert found == {i: (f"{prints[i]:016x}", least[i]) for i in prints}
    assert simhash_groups(docs.limit(0)).count() == 0


def test_simhash_keeps_repeated_rows_and_rows_without_id(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "z")], "doc_id long, text string")
    found = sorted((row.doc_id or 0, row.component_id or 0) for row in simhash_groups(docs).collect())
    assert found == [(0, 0), (0, 1), (1, 1), (1, 1)]


def test_fingerprint_links_join_all_close_fingerprints(spark):
    random = np.random.default_rng(3)
    prints = []
    for base in random.integers(-(1 << 62), 1 << 62, 30).tolist():
        prints += [base ^ sum(1 << int(bit) for bit in set(random.integers(0, 63, flips))) for flips in range(8)]
    prints = sorted(set(prints))
    table = spark.createDataFrame([(fp, i) for i, fp in enumerate(prints)], "fp long, node long")
    expected = groups_of(range(len(prints)), [
        (a, b) for a in range(len(prints)) for b in range(a)
        if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3
    ])
    found = groups_of(range(len(prints)), [tuple(row) for row in fingerprint_links(table).collect()])
    assert found == expected


def test_embedding_links_equal_all_pairs(spark):
    random = np.random.default_rng(5)
    vectors = []
    for centre in random.standard_normal((60, 24)):
        vectors += [(centre + noise * random.standard_normal(24)).tolist() for noise in (0, 0, 0.1, 0.2, 0.25, 0.3)]
    odd = [None, [], [0.0] * 24, [None, *[1.0] * 23], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, vector, "x") for i, vector in enumerate([*odd, *vectors])]
    schema = T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("node", T.StringType()),
    ])
    table = spark.createDataFrame(rows, schema)
    stored = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if v and i >= 6}

    def cosine(a, b):
        return a @ b / math.sqrt((a @ a) * (b @ b)) if len(a) == len(b) else 0

    links = [(a, b) for a in stored for b in stored if a < b and cosine(stored[a], stored[b]) >= 0.95]
    least = groups_of(range(len(rows)), links)
    n_links = {i: sum(i in link for link in links) for i in range(len(rows))}
    found = {row.vec_id: (row.n_links, row.component_id, row.kept) for row in embedding_groups(table).collect()}
    assert found == {i: (n_links[i], least[i], least[i] == i) for i in range(len(rows))}
    assert embedding_groups(table.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [3000])
def test_a_hot_vector_counts_every_copy(spark, copies):
    table = spark.range(copies).selectExpr("id AS vec_id", "array(1.0D, 2.0D) AS embedding")
    rows = embedding_groups(table).collect()
    assert {(row.n_links, row.component_id) for row in rows} == {(copies - 1, 0)}
    assert sum(row.kept for row in rows) == 1
