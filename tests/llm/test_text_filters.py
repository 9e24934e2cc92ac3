from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadwright.llm.folds import held_out
from leadwright.llm.license_scan import NOTICES, license_notices
from leadwright.llm.outliers import (
    CORE_SHARE,
    CORE_SPREAD,
    CUTOFF,
    FLOOR,
    NAMES,
    chi_square_quantile,
    chi_square_share,
    quality_verdicts,
    robust_estimates,
)
from leadwright.llm.rule_classifier import document_quality, path_rules
from leadwright.llm.text_stats import COUNTS, counts_of
from leadwright.llm.toxicity import document_toxicity, label_model, linear_score, toxicity_scores

ODD = [None, "", " \n\n ", "x", "a b c a b c", "a\na\n\n\nb\na", "é ü\x0bö # $ <|>", "w " * 30000, "one two three one two three four"]


def plain_counts(text):
    words, lines = text.replace("\x0b", " ").replace("\n", " ").split(" "), [x for x in text.split("\n") if x.strip()]
    words = [word for word in words if word]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    inside = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)]


def test_counts_equal_a_plain_count():
    for text in ODD:
        assert list(counts_of((text or "").encode()))[:5] == plain_counts(text or "")


def test_chi_square():
    assert chi_square_share(chi_square_quantile(CORE_SHARE, 6), 6) == pytest.approx(CORE_SHARE)
    assert chi_square_quantile(0.95, 6) == pytest.approx(12.5916, abs=1e-3)


def test_outliers_go_and_prose_stays(spark):
    random = np.random.default_rng(1)
    letters = np.array(list("etaoinshrdlu"))

    def prose():
        return " ".join("".join(random.choice(letters, random.integers(2, 9))) for _ in range(random.integers(60, 300)))

    rows = [(i, prose(), "en" if i % 3 else None, "hot", "x") for i in range(600)]
    junk = [(1000 + i, prose().replace(" ", "%% ").upper(), "en", "hot", "x") for i in range(60)]
    odd = [(2000 + i, text, None, None, "x") for i, text in enumerate(ODD)]
    docs = spark.createDataFrame([*rows, *junk, *odd, odd[3]], "doc_id long, text string, lang string, source string, kept string")
    found = quality_verdicts(docs).collect()
    assert len(found) == len(rows) + len(junk) + len(odd) + 1
    kept = {row.doc_id for row in found if row.kept}
    assert kept == {row[0] for row in rows}
    assert {row.doc_id for row in found if row.base_failed} == {row[0] for row in odd}
    assert {f"{name}" for name in COUNTS} < set(docs.sparkSession.createDataFrame(found[:1]).columns)
    assert quality_verdicts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("others", [0, 300])
def test_outliers_of_small_groups_go(spark, others):
    random = np.random.default_rng(4)
    letters = np.array(list("etaoinshrdlu"))

    def prose():
        return " ".join("".join(random.choice(letters, random.integers(2, 9))) for _ in range(random.integers(60, 300)))

    good = [(i, prose(), "en", f"site {i % 4}") for i in range(40)] + [(100, prose(), "fi", "site 0")]
    good += [(1000 + i, prose(), "en", "hot") for i in range(others)]
    # Junk made up for the test.
    junk = [(200 + i, prose().replace(" ", "%% ").upper(), lang, "site 9") for i, lang in enumerate(["en", "en", "fi", None])]
    found = quality_verdicts(spark.createDataFrame([*good, *junk], "doc_id long, text string, lang string, source string")).collect()
    assert all(row.distance is not None for row in found)
    assert {row.doc_id for row in found if row.kept} == {row[0] for row in good}


def plain_estimate(rows):
    """Centre and covariance of the core, from exact distances of all rows."""
    low, centre, high = np.quantile(rows, [0.25, 0.5, 0.75], axis=0)
    covariance, spread = np.diag(np.maximum((high - low) / 1.349, FLOOR) ** 2), np.inf
    while True:
        away = rows - centre
        core = rows[np.argsort((away @ np.linalg.inv(covariance) * away).sum(1))[: int(CORE_SHARE * len(rows))]]
        closer = np.cov(core.T, bias=True) * CORE_SPREAD + np.diag(FLOOR**2)
        if np.linalg.slogdet(closer)[1] > spread - 1e-9:
            return centre, covariance
        centre, covariance, spread = core.mean(0), closer, np.linalg.slogdet(closer)[1]


def test_estimates_equal_a_plain_computation(spark):
    random = np.random.default_rng(7)
    kinds, rows = [], []
    for kind in "ab":
        mixing = random.standard_normal((6, 6)) / 3
        rows.append(np.vstack([random.standard_normal((3000, 6)) @ mixing, random.standard_normal((400, 6)) + 6]))
        kinds += [kind] * 3400
    table = pd.DataFrame(np.vstack(rows), columns=NAMES).assign(kind=kinds)
    found = {row.kind: row for row in robust_estimates(spark.createDataFrame(table)).collect()}
    for kind, mine in zip("ab", rows, strict=True):
        centre, covariance = plain_estimate(mine)
        away, found_away = mine - centre, mine - np.array(found[kind].centre)
        expected = (away @ np.linalg.inv(covariance) * away).sum(1)
        distances = (found_away @ np.reshape(found[kind].inverse, (6, 6)) * found_away).sum(1)
        assert np.median(np.abs(distances / expected - 1)) < 0.05
        limit = chi_square_quantile(CUTOFF, 6)
        assert np.mean((distances > limit) == (expected > limit)) > 0.999 and (distances[3000:] > limit).all()


def test_a_rare_source_leaves_large_groups_alone(spark):
    random = np.random.default_rng(8)
    texts = [" ".join("".join(random.choice(list("etaoin"), random.integers(2, 9))) for _ in range(80)) for _ in range(70)]
    large = [(i, text, "en", f"site {i % 2}") for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string"
    alone, beside = (
        {row.doc_id: row.distance for row in quality_verdicts(spark.createDataFrame(rows, schema)).collect()}
        for rows in (large, [*large, (100, texts[0] + " rare", "en", "site 3"), (101, texts[1], "fi", None)])
    )
    assert all(beside[i] == pytest.approx(distance, rel=1e-9) for i, distance in alone.items())
    assert beside[100] is not None and beside[101] is not None


def test_rules_are_the_paths_of_a_tree():
    tree = """DecisionTree of depth 2
  If (feature 0 <= 1.5)
   If (feature 0 <= 0.5)
    Predict: 0.0
   Else (feature 0 > 0.5)
    Predict: 1.0
  Else (feature 0 > 1.5)
   Predict: 1.0
"""
    low, high = (0, "<=", 1.5), (0, ">", 1.5)
    assert path_rules(tree) == {frozenset(x) for x in ([low], [(0, "<=", 0.5)], [low, (0, ">", 0.5)], [high])}


@pytest.mark.parametrize(("job", "label"), [(document_quality, "quality"), (document_toxicity, "toxic")])
def test_held_out_documents_are_judged_well(spark, data_root, job, label):
    folder = os.path.join(data_root, "sf0.1")
    rows = job(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert len(rows) > 500 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.predicted == row[label] for row in rows]) > 0.97


def test_folds_follow_the_checksum_of_the_id(spark):
    import zlib

    rows = spark.range(50).select("id", held_out("id").alias("held")).collect()
    assert all(row.held == (zlib.crc32(str(row.id).encode()) % 5 == 0) for row in rows)


def test_toxicity_of_odd_texts(spark):
    # The insult is made up into a sentence for the test.
    texts = [*ODD, "you are an idiot and a moron", "1d1ot", "a fine day"]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, votes int")
    nothing = spark.createDataFrame([], "text string, label int")
    rows = {row.doc_id: row.score for row in toxicity_scores(docs, nothing).collect()}
    assert len(rows) == len(texts) and rows[len(ODD)] > rows[len(ODD) + 2] == rows[0]
    assert toxicity_scores(docs.limit(0), nothing).count() == 0


def test_rare_sets_of_signs_are_learned_from(spark):
    common = spark.range(120_000).selectExpr("array(int(id % 250), int(250 + id % 60000 div 250)) AS signs", "0L AS votes")
    rare = spark.range(200).selectExpr("array(int(id), 490) AS signs", "1L AS votes")
    beliefs = spark.createDataFrame([(0, 0.0), (1, 1.0)], "votes long, belief double")
    score = linear_score(common.union(rare), beliefs, 491)
    assert spark.range(1).select(F.array(F.lit(3), F.lit(490)).alias("signs")).select(score).first()[0] > 0.5


def test_the_label_model_finds_the_hidden_label():
    random = np.random.default_rng(2)
    toxic = random.random(20000) < 0.1
    votes = np.stack([random.random(20000) < np.where(toxic, hit, 0.005) for hit in (0.8, 0.7, 0.6, 0.5)], 1)
    votes = np.concatenate([votes, votes[:, :1]], 1).astype(float)  # one voter repeats another
    kinds, times = np.unique(votes, axis=0, return_counts=True)
    belief = dict(zip(map(tuple, kinds), label_model(kinds, times), strict=True))
    found = np.array([belief[tuple(row)] > 0.5 for row in votes])
    assert np.mean(found == toxic) > 0.98


def test_licence_notices(spark):
    apache = (
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed'
        ' on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    )
    prose = " ".join(f"word{i}" for i in range(500))
    texts = [
        *ODD, f"{prose} released under the mit\nLICENSE! {prose}", f"{prose}\n{apache}\n{prose}",
        apache.replace("express", "stated"), apache[:90], "a license is needed", "Licensed under CC BY 4.0 or CC BY-SA 4.0",
    ]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, license_id string")
    found = {(row.doc_id - len(ODD), row.license_id) for row in license_notices(docs.union(docs)).collect()}
    assert found == {(0, "MIT"), (1, "Apache-2.0"), (2, "Apache-2.0"), (5, "CC-BY-4.0")}
    assert license_notices(docs.limit(0)).count() == 0


def test_licences_of_one_family_are_told_apart(spark):
    header = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 7.": set(),
        "Licensed under the GNU Lesser General Public License, version 2.1.": {"LGPL-2.1"},
        header.format("Affero ", 3): {"AGPL-3.0-or-later"},
        header.format("", 3): {"GPL-3.0-or-later"},
        header.format("", 2): {"GPL-2.0-or-later"},
        "modify " + header.format("Lesser ", "2.1"): {"LGPL-2.1-or-later"},
        "Licensed under CC BY-SA 4.0": {"CC-BY-SA-4.0"},
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: set() for i in range(len(texts))}
    for row in license_notices(docs).collect():
        found[row.doc_id].add(row.license_id)
    assert found == dict(enumerate(texts.values()))


def test_every_notice_is_found_where_it_stands(spark):
    docs = [(i, f"{'lorem ipsum dolor ' * 7}{text} {'sit amet ' * 40}") for i, (_, text) in enumerate(NOTICES)]
    found = license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    expected = {(i, name, 1.0, 22) for i, (name, _) in enumerate(NOTICES)}
    assert {(row.doc_id, row.license_id, row.containment, row.first_word) for row in found} == expected
