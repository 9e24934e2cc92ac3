"""Quality rules: plain limits, then robust multivariate outliers per language and source.

Every text becomes a vector of transformed statistics. For each group of language and source the
centre and covariance of its vectors are estimated from the ``CORE_SHARE`` of rows that lie
closest together (minimum covariance determinant), so junk cannot shift them, and a text is
rejected when its Mahalanobis distance is one that ``1 - CUTOFF`` of normal vectors exceed.

All rows take part. In a concentration step tasks add up moments by group and by steps of
distance; the nearest steps that hold the core share give the next estimate. No group meets in one
task, and nothing but those sums is shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.functions.materialize import materialize
from leadwright.llm.rows import texts_of
from leadwright.llm.text_stats import COUNTS, text_stats

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CORE_SHARE = 0.75
CUTOFF = 0.9999
SETTLED = 0.01  # least fall of the logarithm of the determinant that is worth another step
MOST_SENT = 10_000  # groups whose estimates, half a kilobyte each, are sent to every task
DISTANCE_STEPS = 32  # per doubling of the squared distance


def transformed_statistics() -> dict[str, Column]:
    def share(count: str, whole: str = "word_chars") -> Column:
        return F.sqrt(F.col(count) / F.greatest(whole, F.lit(1)))

    return {
        "word_length": F.log((F.col("word_chars") + 1) / F.greatest("n_words", F.lit(1))),
        "symbols": share("n_symbols"),
        "capitals": share("n_upper"),
        "marks": share("n_marks"),
        "stutter": share("n_same_as_last", "n_words"),
        "variety": F.log1p("n_distinct_words") / F.log1p(F.greatest("n_words", F.lit(1))),
    }


# Each statistic with the least standard deviation it is given: shares that are zero in nearly
# every text would otherwise have no spread at all. Square roots and logarithms even out tails.
STATISTICS = {
    "word_length": 0.05,
    "symbols": 0.05,
    "capitals": 0.05,
    "marks": 0.05,
    "stutter": 0.05,
    "variety": 0.03,
}
NAMES = list(STATISTICS)
SIZE = len(NAMES)
MIN_GROUP_ROWS = 5 * SIZE  # a covariance of few more rows than statistics says little
FLOOR = np.array(list(STATISTICS.values()))
PRODUCTS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]


def chi_square_share(value: float, freedom: int) -> float:
    """Share of a chi-square distribution with an even number of degrees of freedom below ``value``."""
    half = value / 2
    return 1 - math.exp(-half) * sum(half**k / math.factorial(k) for k in range(freedom // 2))


def chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, freedom) < share else (low, middle)
    return high


# The core of a normal sample has less spread than the whole of it.
CORE_SPREAD = CORE_SHARE / chi_square_share(chi_square_quantile(CORE_SHARE, SIZE), SIZE + 2)


def _estimate(kind: str, centre: np.ndarray, covariance: np.ndarray) -> pd.DataFrame:
    inverse = np.linalg.inv(covariance)
    spread = float(np.linalg.slogdet(covariance)[1])
    return pd.DataFrame({"kind": [kind], "centre": [centre], "inverse": [inverse.ravel()], "spread": [spread]})


ESTIMATE = "kind string, centre array<double>, inverse array<double>, spread double"


def _first_estimate(vectors: DataFrame) -> DataFrame:
    """Medians and quartile distances of each group, as a start that outliers cannot move far."""
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in NAMES]

    def fit(groups):
        for rows in groups:
            for row in rows.itertuples(index=False):
                low, middle, high = np.array([getattr(row, name) for name in NAMES]).T
                yield _estimate(row.kind, middle, np.diag(np.maximum((high - low) / 1.349, FLOOR) ** 2))

    return vectors.groupBy("kind").agg(*quartiles).mapInPandas(fit, ESTIMATE)


def _sent(groups: DataFrame) -> DataFrame:
    """A table of one row per group, to be sent to the tasks unless there are very many groups."""
    return F.broadcast(groups) if groups.count() <= MOST_SENT else groups


def _with_distance(vectors: DataFrame, estimates: DataFrame, how: str = "left") -> DataFrame:
    """``vectors`` with the squared Mahalanobis distance from their group's centre."""
    apart = [F.col(name) - F.col("centre")[i] for i, name in enumerate(NAMES)]
    terms = [apart[i] * apart[j] * F.col("inverse")[i * SIZE + j] * (1 if i == j else 2) for i, j in PRODUCTS]
    return vectors.join(_sent(estimates), "kind", how).withColumn("distance", sum(terms[1:], terms[0]))


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each kind's core, concentrated until its spread settles.

    Every kind goes on for itself as long as a step lowers the logarithm of its determinant by
    ``SETTLED``. It cannot fall below that of the least spread, so the steps come to an end.
    """
    first = _first_estimate(vectors).withColumn("spread", F.lit(float("inf")))
    unsettled, settled = materialize(first), []
    while not unsettled.isEmpty():
        before = unsettled.select("kind", *[F.col(name).alias(f"old_{name}") for name in ("centre", "inverse", "spread")])
        steps = materialize(_concentrate(vectors, unsettled).join(before, "kind"))
        goes_on = F.col("spread") < F.col("old_spread") - SETTLED
        better = F.col("spread") < F.col("old_spread")
        kept = [F.when(better, F.col(name)).otherwise(F.col(f"old_{name}")).alias(name) for name in ("centre", "inverse", "spread")]
        settled.append(steps.filter(~goes_on).select("kind", *kept))
        unsettled = steps.filter(goes_on).select("kind", "centre", "inverse", "spread")
    return materialize(reduce(DataFrame.unionAll, settled, first.limit(0)))


def _concentrate(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """One concentration step: the estimate from the rows nearest to the last one."""
    step = F.floor(F.log2(F.greatest("distance", F.lit(1e-6))) * DISTANCE_STEPS).cast("int")
    sums = [F.sum(name).alias(f"sum_{i}") for i, name in enumerate(NAMES)]
    sums += [F.sum(F.col(NAMES[i]) * F.col(NAMES[j])).alias(f"sum_{i}_{j}") for i, j in PRODUCTS]
    moments = (
        _with_distance(vectors, estimates, "inner")
        .groupBy("kind", step.alias("step"))
        .agg(F.count(F.lit(1)).alias("n"), *sums)
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:  # as many rows as there are steps of distance
        rows = rows.sort_values("step")
        within = rows["n"].cumsum()
        core = rows[(within - rows["n"]) < CORE_SHARE * within.iloc[-1]].drop(columns="kind").sum()
        centre = np.array([core[f"sum_{i}"] for i in range(SIZE)]) / core["n"]
        covariance = np.zeros((SIZE, SIZE))
        for i, j in PRODUCTS:
            covariance[i, j] = covariance[j, i] = core[f"sum_{i}_{j}"] / core["n"] - centre[i] * centre[j]
        return _estimate(rows["kind"].iloc[0], centre, covariance * CORE_SPREAD + np.diag(FLOOR**2))

    return moments.groupBy("kind").applyInPandas(fit, ESTIMATE)


def _kinds(rows: DataFrame) -> DataFrame:
    """For each ``lang`` and ``source`` the ``kind`` that judges its rows, and the ``fits`` they take part in.

    A group of ``MIN_GROUP_ROWS`` or more has an estimate of its own. A smaller one borrows that of
    its whole language, or of all rows if the language is small too. Lending changes nothing for
    the large groups.
    """
    named = materialize(rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")))
    languages = materialize(
        named.groupBy("lang").agg(F.sum("n").alias("of_lang"), F.min("n").alias("least"))
    )
    alone = F.col("n") >= MIN_GROUP_ROWS
    lends, is_large = F.col("least") < MIN_GROUP_ROWS, F.col("of_lang") >= MIN_GROUP_ROWS
    all_lend = not languages.filter(lends & ~is_large).isEmpty()
    own, language = F.to_json(F.struct("lang", "source", F.lit(True).alias("own"))), F.to_json(F.struct("lang"))
    fits = F.array(F.when(alone, own), F.when(lends & is_large, language), F.when(F.lit(all_lend), F.lit("{}")))
    return named.join(languages, "lang").select(
        "lang", "source", F.when(alone, own).when(is_large, language).otherwise("{}").alias("kind"), F.array_compact(fits).alias("fits")
    )


def quality_verdicts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Counts of each text, ``base_failed``, ``distance`` and ``kept``, one row per document.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of their words in
    repeated windows; they are rejected and take no part in the estimates. A null text counts as
    empty. A null language or source is a value of its own. Small groups borrow an estimate,
    so every text within the plain limits has a distance that decides. Rows repeating an id are
    judged each by its own text. An empty table gives no rows.
    """
    rows = texts_of(docs, id_col, text_col, lang=_value(lang_col), source=_value(source_col))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    stats = materialize(text_stats(rows).withColumn("base_failed", failed))
    kinds = _kinds(stats.filter(~failed))
    vectors = materialize(
        stats.join(_sent(materialize(kinds)), ["lang", "source"], "left").withColumns(transformed_statistics())
    )
    taking_part = vectors.filter(~failed).select(*NAMES, F.explode("fits").alias("kind"))
    distance = _with_distance(vectors, robust_estimates(taking_part))
    far = F.col("distance") > chi_square_quantile(CUTOFF, SIZE)
    return distance.select(
        "doc_id", *COUNTS, "base_failed", "distance", (~failed & ~F.coalesce(far, F.lit(False))).alias("kept")
    )


def _value(name: str) -> Column:
    """A column's value as text in which null differs from every string."""
    return F.to_json(F.struct(F.col(name).alias("is")))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of all documents."""
    return quality_verdicts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
