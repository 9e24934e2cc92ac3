from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import types as T

from leadwright.llm.centroid_clustering import Simplex, vector_clusters
from leadwright.llm.url_filter import JUNK_WORDS, Rule, url_verdicts
from leadwright.llm.vector_codes import Codebook, Tree, vector_codes, walk
from leadwright.llm.whole_vectors import squared_distances

VECTORS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
    T.StructField("cluster", T.StringType()),
])


def vector_rows(seed: int, width: int = 8) -> list[tuple]:
    """Clustered and scattered vectors with copies, ties, repeated ids and rows that cannot be used."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((12, width))
    near = [centre + 0.01 * random.standard_normal(width) for centre in centres for _ in range(25)]
    vectors = [*near, *random.standard_normal((80, width)), *[centres[0]] * 40, np.zeros(width), -np.ones(width) / 1024]
    odd = [None, [], [1.0] * (width - 1), [None, *[1.0] * (width - 1)], [math.nan] * width, [math.inf] * width]
    rows = [(1000 - i, vector.tolist(), i % 3 or None, "x") for i, vector in enumerate(vectors)]
    return [*rows, rows[5], (rows[7][0], *rows[8][1:]), *((i, vector, 1, "x") for i, vector in enumerate(odd))]


def whole(vector: list[float]) -> list[int]:
    return [math.floor(1024 * float(np.float32(x))) for x in vector]


def nearest(vector, centres) -> tuple[int, int]:
    """Squared distance to the nearest centre, and its number."""
    return min((sum((a - b) ** 2 for a, b in zip(vector, centre, strict=True)), i) for i, centre in enumerate(centres))


def lloyd(vectors, centres, rounds):
    for _ in range(rounds):
        found = [nearest(vector, centres)[1] for vector in vectors]
        for number in set(found):
            mine = [vector for vector, mark in zip(vectors, found, strict=True) if mark == number]
            centres[number] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    return centres


def test_clusters_equal_plain_rounds(spark):
    rows = vector_rows(1)
    table = spark.createDataFrame(rows, VECTORS)
    kept = [(i, whole(vector)) for i, vector, *_ in rows if i > 5]
    first = sorted(kept, key=lambda row: (hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]))
    centres = lloyd([vector for _, vector in kept], [vector for _, vector in first[:5]], 4)
    expected = Counter((i, *nearest(vector, centres)[::-1]) for i, vector in kept)
    found = vector_clusters(table, clusters=5, rounds=4, components=8).collect()
    assert Counter((row.vec_id, row.cluster, row.distance) for row in found) == expected
    for row in found:
        assert row.cluster_inertia == sum(other.distance for other in found if other.cluster == row.cluster)
        assert row.inertia == sum(other.distance for other in found)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[row.cluster])).encode()).hexdigest()


def test_clusters_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 1, ""), (None, [1.0, 0.0], 1, ""), (2, [5.0, 0.0], 1, "")], VECTORS)
    found = vector_clusters(table, components=2).collect()
    assert sorted((row.vec_id or 0, row.distance) for row in found) == [(0, 0), (1, 0), (2, 0)]
    assert vector_clusters(table.limit(0), components=2).count() == 0
    with pytest.raises(Exception, match="no exact distance"):
        vector_clusters(spark.createDataFrame([(1, [1e9, 0.0], 1, "")], VECTORS), components=2).collect()


def test_apexes_bound_distances():
    random = np.random.default_rng(2)
    vectors = random.integers(-2000, 2000, (200, 16))
    simplex = Simplex(np.vstack([vectors[:1], vectors[:6]]))  # the repeated pivot adds nothing
    assert len(simplex.pivots) == 6
    apexes = simplex.apexes(vectors)
    true = np.sqrt(squared_distances(vectors, vectors))
    base = ((apexes[:, None, :-1] - apexes[None, :, :-1]) ** 2).sum(2)
    height = apexes[:, -1]
    assert (np.sqrt(base + (height[:, None] - height) ** 2) <= true + 1e-3).all()
    assert (np.sqrt(base + (height[:, None] + height) ** 2) >= true - 1e-3).all()


def test_large_components_have_exact_distances():
    a, b = np.array([[1 << 27, 3], [-5, 7]]), np.array([[-(1 << 27), 4]])
    assert squared_distances(a, b).tolist() == [[(1 << 56) + 1], [((1 << 27) - 5) ** 2 + 9]]


def test_codes_equal_plain_rounds(spark):
    rows = vector_rows(4)
    table = spark.createDataFrame(rows, VECTORS)
    kept = [(i, whole(vector), label) for i, vector, label, _ in rows if i > 5]
    first = sorted(kept, key=lambda row: (row[0], row[1]))[:20]
    books = []
    for start in (0, 4):
        part = slice(start, start + 4)
        books.append(lloyd([vector[part] for _, vector, _ in kept], [vector[part] for _, vector, _ in first], 3))
    expected, errors = [], Counter()
    for i, vector, label in kept:
        found = [nearest(vector[4 * part : 4 * part + 4], book) for part, book in enumerate(books)]
        error = sum(distance for distance, _ in found)
        errors[label] += error
        expected.append((i, "".join(f"{entry:02x}" for _, entry in found), error, label))
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(numbers.encode()).hexdigest()
    result = vector_codes(table, parts=2, entries=20, rounds=3, components=8).collect()
    assert Counter(map(tuple, result)) == Counter(
        (i, code, error, errors[label], digest) for i, code, error, label in expected
    )
    assert vector_codes(table.limit(0), components=8).count() == 0


def test_trees_assign_whole_nodes_and_rule_out_entries():
    random = np.random.default_rng(6)
    centres = random.integers(-5000, 5000, (32, 8))
    points = np.repeat(centres, 64, 0) + random.integers(-9, 9, (2048, 8))
    book, tree = Codebook(centres), Tree(random.permutation(points), 16)
    search = walk(tree, book.tree)
    assert sum(len(nodes) for depth, nodes, _ in search.whole if depth < len(tree.levels) - 1) > 10
    assert search.possible.mean() < 0.2 if len(search.leaves) else True
    sums = book.sums(tree)
    assert sums[:, -1].tolist() == [64] * 32 and (sums[:, :-1].sum(0) == points.sum(0)).all()


RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/"))


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(sign) for sign in "/?#" if sign in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:]
    return host, path[: min([path.find(sign) for sign in "?#" if sign in path], default=len(path))]


def plain_runs(text):
    """Each character's class with the three before it."""
    classes = ["start"] * 3
    for c in text:
        c = c.lower() if c.isascii() else "other"
        classes.append("digit" if c in "0123456789" else c if c.isalpha() and len(c) == 1 or c in "./-" else "other")
    return [tuple(classes[i : i + 4]) for i in range(len(text))]


def plain_probability(counts, run, order=3):
    """Share of the last class after ``order`` classes, mixed with that after one class fewer."""
    if order < 0:
        return 1 / 32
    after = counts[order].get(run[3 - order : 3], {})
    kinds, total = len(after), sum(after.values())
    lower = plain_probability(counts, run, order - 1)
    return (after.get(run[3], 0) + kinds * lower) / (total + kinds) if total else lower


def test_url_scores_equal_a_plain_model(spark):
    hosts = ["www.Garden-news.net", "maps.example.org", "poker-4u.net", "shop.com", "bets.biz", "café.example"]
    urls = [f"http://{host}/{path}/{i}" for i, host in enumerate(hosts * 12) for path in ("es", "de", "en")]
    odd = [None, "", "no scheme", "http://", "HTTP://EXAMPLE.ORG", "x://a.example.org:80/es/?q=/", "y://org/#://com/de/",
           "z://notcom/de/", "z://a/" + "b" * 30000, urls[0]]
    rows = [(i, url, "x") for i, url in enumerate([*urls, *odd])]
    pages = spark.createDataFrame(rows, "page_id long, url string, score string")
    found = {row.page_id: row for row in url_verdicts(pages, rules=RULES).collect()}
    assert len(found) == len(rows)

    counts = {label: [{} for _ in range(4)] for label in ("allow", "block")}
    rule_of = {}
    for i, url, _ in rows:
        host, path = plain_parts(url)
        fitting = [rule for rule in RULES if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)]
        rule = rule_of[i] = max(fitting, key=lambda rule: len(rule.text), default=None)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule and rule.text)
        text = host + path
        junk = any(word in text.lower() for word in JUNK_WORDS)
        if text and zlib.crc32(text.encode()) % 5:
            model = counts["block" if junk or rule and rule.verdict == "block" else "allow"]
            for run in plain_runs(text):
                for order in range(4):
                    after = model[order].setdefault(run[3 - order : 3], {})
                    after[run[3]] = after.get(run[3], 0) + 1
    for i, url, _ in rows:
        if rule_of[i]:
            assert (found[i].verdict, found[i].score) == (rule_of[i].verdict, None)
            continue
        runs = plain_runs("".join(plain_parts(url)))
        ratios = [math.log(plain_probability(counts["block"], run) / plain_probability(counts["allow"], run)) for run in runs]
        assert found[i].score == pytest.approx(sum(ratios) / max(1, len(runs)), abs=1e-5)
    verdicts = {host: {found[i].verdict for i, url, _ in rows if url and host in url and not rule_of[i]} for host in hosts}
    assert verdicts["poker-4u.net"] == verdicts["bets.biz"] == {"block"}
    assert verdicts["www.Garden-news.net"] == {"allow"}


def test_repeated_pages_and_pages_without_labels(spark):
    pages = spark.createDataFrame([(None, "http://a.net/x"), (1, "http://a.net/x"), (1, "http://a.net/x"), (2, None)], "page_id long, url string")
    found = url_verdicts(pages, rules=RULES).collect()
    assert sorted((row.page_id or 0, row.verdict) for row in found) == [(0, "allow"), (1, "allow"), (1, "allow"), (2, "allow")]
    assert url_verdicts(pages.limit(0)).count() == 0
