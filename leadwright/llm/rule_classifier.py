"""Text quality from a sparse ensemble of rules.

A small forest is grown on text statistics of labelled documents. Every path from a root to a node
is a rule: a conjunction of limits on statistics. A lasso logistic regression weighs the rules and
sets most weights to zero, and the rules left are compiled into one Spark column expression, so
scoring needs neither the forest nor Python.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.functions.materialize import materialize
from leadwright.llm.folds import held_out, training_labels
from leadwright.llm.rows import texts_of
from leadwright.llm.text_stats import text_stats

TRAINING_ROWS = 20_000
TREES = 20
DEPTH = 3
LASSO = 0.002
GOOD_FROM = 0.3
SEED = 11

Rule = frozenset[tuple[int, str, float]]  # statistic, "<=" or ">", limit


# Each statistic is one count of a text divided by another.
STATISTICS = [
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_upper", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_marks", "word_chars"),
    ("n_same_as_last", "n_words"),
]


def path_rules(tree: str) -> set[Rule]:
    """The rule of every node but the root, from a tree's printed form.

    A node's conditions are those of the lines above it with less indentation; of an "If" and the
    "Else" that ends it only the later counts.
    """
    rules: set[Rule] = set()
    above: list[tuple[int, tuple[int, str, float]]] = []
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line)
        if found:
            depth = len(found[1])
            above = [(at, part) for at, part in above if at < depth]
            above.append((depth, (int(found[2]), found[3], float(found[4]))))
            rules.add(_tightest(part for _, part in above))
    return rules


def _tightest(parts) -> Rule:
    """Only the strictest of several limits on one side of a statistic."""
    limits: dict[tuple[int, str], float] = {}
    for statistic, side, limit in parts:
        old = limits.get((statistic, side), limit)
        limits[statistic, side] = min(old, limit) if side == "<=" else max(old, limit)
    return frozenset((statistic, side, limit) for (statistic, side), limit in limits.items())


def condition(rule: Rule) -> Column:
    parts = [
        F.col("statistics")[at] <= limit if side == "<=" else F.col("statistics")[at] > limit
        for at, side, limit in sorted(rule)
    ]
    return reduce(and_, parts)


def fit_rules(sample: DataFrame) -> Column:
    """A score from 0 to 1 as an expression over ``statistics``, learned from ``label`` (0 or 1).

    A sample without both labels gives its only label as every score, and an empty one 0.5.
    """
    shares = sample.agg(F.avg("label"), F.count(F.lit(1))).first()
    if shares[0] is None or shares[0] in (0, 1):
        return F.lit(0.5 if shares[0] is None else float(shares[0]))
    points = materialize(sample.select("label", "statistics", array_to_vector("statistics").alias("features")))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, minInstancesPerNode=3).fit(points)
    rules = sorted(set().union(*(path_rules(tree.toDebugString) for tree in forest.trees)), key=sorted)
    if not rules:
        return F.lit(float(shares[0]))
    holds = F.array(*[condition(rule).cast("double") for rule in rules])
    weighed = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(
        points.select("label", array_to_vector(holds).alias("features"))
    )
    terms = [
        F.when(condition(rule), weight).otherwise(0.0)
        for rule, weight in zip(rules, weighed.coefficients.toArray().tolist(), strict=True)
        if weight
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(float(weighed.intercept)))))


def quality_scores(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for each document, by rules learned from ``labelled``.

    ``labelled`` has ``text`` and ``label``, 1 for good texts; its size should be bounded. Only the
    text is an input. Null and empty texts are scored like any other, and an empty table gives no
    rows.
    """
    statistics = F.array(
        *[F.col(count) / F.greatest(whole, F.lit(1)) for count, whole in STATISTICS]
    ).alias("statistics")
    sample = text_stats(texts_of(labelled, "label", text_col, label=F.col("label").cast("double")))
    score = fit_rules(materialize(sample.select("label", statistics)))
    stats = text_stats(texts_of(docs, id_col, text_col)).select("doc_id", statistics)
    return stats.select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int")
    )


def labelled_texts(spark: SparkSession, tables_dir: str, label: str, most: int) -> DataFrame:
    """Text and label of a bounded sample of labelled documents outside the held-out fold."""
    labels = training_labels(spark.read.parquet(f"{tables_dir}/labels.parquet"), label, most)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return docs.join(F.broadcast(labels), "doc_id")  # at most ``most`` ids


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from labels outside the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = quality_scores(docs, labelled_texts(spark, tables_dir, "quality", TRAINING_ROWS))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
