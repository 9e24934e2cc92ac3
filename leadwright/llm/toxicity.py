"""Toxicity by weak supervision.

Many weak voters look at the words of a text: lists of common insults in four languages, patterns
for disguised spellings, and word stems found typical of toxic texts in a bounded labelled sample.
A generative model of all documents' votes estimates how accurate each voter is and how much pairs
of voters repeat each other, and turns every combination of votes into a probability. A linear
classifier over the single words and stems then learns from these probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.functions.materialize import materialize
from leadwright.llm.folds import held_out
from leadwright.llm.rows import texts_of, with_columns_of_text
from leadwright.llm.rule_classifier import labelled_texts

TRAINING_ROWS = 20_000
LEAST_TEXTS = 7  # toxic texts that a stem must occur in; fewer may be chance
LEAST_LIFT = 20  # how much more common a stem must be among toxic texts
TOXIC_FROM = 0.5
CACHED_WORDS = 300_000
STEM_LETTERS = (3, 4, 5, 6)
EDGES = ".,;:!?\"'()[]{}*#$%&|<>-_"

# Common insults, by language.
INSULTS = {
    "en": "idiot idiots moron morons stupid loser losers trash scum pathetic worthless disgusting clown dumb"
    " imbecile dimwit jerk creep freak filth vermin retard bastard asshole bitch dickhead subhuman",
    "de": "dummkopf trottel abschaum arschloch versager widerlich ekelhaft blödmann schwachkopf missgeburt"
    " drecksack wertlos untermensch hurensohn",
    "fr": "imbécile crétin débile ordure connard salope minable dégoûtant abruti pourriture enfoiré raclure",
    "es": "idiota imbécil estúpido basura asqueroso payaso inútil cabrón gilipollas escoria patético despreciable",
}
# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
VOTERS = [*INSULTS, "disguised", "stretched", *(f"stem {size} {half}" for size in ("word", *STEM_LETTERS) for half in "ab")]


def stems_of(word: str) -> list[str]:
    """The word itself, marked by a full stop, and its beginnings."""
    return [f"{word}.", *(word[:size] for size in STEM_LETTERS if len(word) > size)]


def words_of(text: bytes) -> list[str]:
    return text.decode("utf-8", "replace").lower().split()


def signs_of(stems: Iterable[str]) -> set[str]:
    """Stems found in a text, and once more with a plus sign those found in two or more of its words.

    A harmless word may share its beginning with an insult; a text full of such words is telling.
    """
    found = Counter(stems)
    return {*found, *(f"{stem}+" for stem, times in found.items() if times > 1)}


def typical_stems(sample: DataFrame) -> list[str]:
    """Stems that several toxic and hardly any other texts of ``sample(text, label)`` contain.

    The same count is asked for however many toxic texts there are, so a rare language adds its own.
    """
    toxic, clean = sample.filter("label = 1"), sample.filter("label = 0")

    def counted(texts: DataFrame, known: set[str] | None) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: Counter = Counter()
            for batch in batches:
                for text in batch.column("text"):
                    words = (word.strip(EDGES) for word in words_of(text.as_py()))
                    signs = signs_of(chain.from_iterable(map(stems_of, words)))
                    seen.update(signs if known is None else signs & known)
            yield pa.RecordBatch.from_pydict({"stem": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})

        return texts.select("text").mapInArrow(count, "stem string, n bigint").groupBy("stem").agg(F.sum("n").alias("n"))

    totals = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = totals.get(1.0, 0), totals.get(0.0, 0)
    if not n_toxic or not n_clean:
        return []
    common = counted(toxic, None).filter(F.col("n") >= LEAST_TEXTS)
    found = {row.stem: row.n for row in common.collect()}  # as many as a bounded sample has
    others = {row.stem: row.n for row in counted(clean, set(found)).collect()}
    lift = {stem: (n / n_toxic) / ((others.get(stem, 0) + 0.5) / n_clean) for stem, n in found.items()}
    telling = [stem for stem in found if lift[stem] >= LEAST_LIFT and len(stem.rstrip('+.')) > 2]
    return sorted(telling, key=lambda stem: (-found[stem] * np.log(lift[stem]), stem))


class WordSigns(dict):
    """Numbers of the signs a word may give: each has a voter and a weight of its own."""

    def __init__(self, stems: list[str]):
        super().__init__()
        self.insults = {word: place for place, words in enumerate(INSULTS.values()) for word in words.split()}
        self.stems = {stem: len(INSULTS) + 2 + place for place, stem in enumerate(stems)}
        self.needed = [1] * (len(INSULTS) + 2) + [1 + stem.endswith("+") for stem in stems]

    def __missing__(self, raw: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        word = raw.strip(EDGES)
        names = (name for stem in stems_of(word) for name in (stem, f"{stem}+"))
        signs = [self.stems[name] for name in names if name in self.stems]
        if word in self.insults:
            signs.append(self.insults[word])
        elif raw.strip(".,;:?\"'()").translate(DISGUISES) in self.insults:
            signs.append(len(INSULTS))
        elif re.sub(r"(.)\1+", r"\1", word) in self.insults:
            signs.append(len(INSULTS) + 1)
        self[raw] = found = tuple(signs)
        return found

    def of_text(self, text: bytes) -> list[int]:
        times = Counter(chain.from_iterable(map(self.__getitem__, words_of(text))))
        return sorted(sign for sign, count in times.items() if count >= self.needed[sign])


def sign_voters(stems: list[str]) -> list[int]:
    """The voter of every sign. Stems of one length share two voters, so that these can be compared."""
    voters = list(range(len(INSULTS) + 2))
    for place, stem in enumerate(stems):
        stem = stem.rstrip("+")
        name = "word" if stem.endswith(".") else len(stem)
        voters.append(VOTERS.index(f"stem {name} {'ab'[place % 2]}"))
    return voters


def label_model(votes: np.ndarray, times: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text is toxic for each row of 0/1 ``votes``, seen ``times`` times.

    Expectation maximisation for a hidden label with a rate of votes per voter and label. A voter
    counts the less, the more it agrees with others beyond what the label explains: its weight is
    one over one plus its positive correlations given the label. A voter that is silent says
    nothing by itself, as most know one language only; that all are silent counts as one more vote.
    """
    silent = ~votes.any(1)
    toxic = np.where(silent, 0.01, 0.9)
    for _ in range(rounds):
        rates, silence, alike = [], [], np.zeros((votes.shape[1],) * 2)
        for belief in (toxic, 1 - toxic):
            weight = times * belief
            rate = (weight @ votes + 0.01) / (weight.sum() + 1)
            apart = votes - rate
            covariance = (apart * weight[:, None]).T @ apart / times.sum()
            alike += covariance
            rates.append(np.clip(rate, 1e-6, 1 - 1e-6))
            silence.append((weight @ silent + 0.01) / (weight.sum() + 1))
        spread = np.sqrt(np.maximum(np.diag(alike), 1e-12))
        alike /= np.outer(spread, spread)
        np.fill_diagonal(alike, 0)
        trust = 1 / (1 + np.clip(alike, 0, 1).sum(1))
        share = np.clip(times @ toxic / times.sum(), 1e-4, 0.5)
        odds = np.log(share / (1 - share)) + votes @ (trust * np.log(rates[0] / rates[1]))
        odds += silent * np.log(silence[0] / silence[1])
        newer = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(newer - toxic).max() < 1e-6:
            break
        toxic = newer
    return toxic


def toxicity_scores(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for each document.

    ``labelled`` has ``text`` and ``label``, 1 for toxic texts, and only helps to find stems; its
    size should be bounded. Null and empty texts give no sign and score as such. Without any sign
    in the whole table every score is 0. An empty table gives no rows.
    """
    sample = materialize(texts_of(labelled, "label", text_col, label=F.col("label").cast("double")).drop("doc_id"))
    stems = typical_stems(sample)
    voters = sign_voters(stems)

    def make() -> Callable:
        signs = WordSigns(stems)

        def look(texts: list[bytes]) -> list:
            found = [signs.of_text(text) for text in texts]
            masks = [sum(1 << voter for voter in {voters[sign] for sign in one}) for one in found]
            return [pa.array(found, pa.list_(pa.int32())), pa.array(masks, pa.int64())]

        return look

    seen = materialize(with_columns_of_text(texts_of(docs, id_col, text_col), make, "signs array<int>, votes bigint"))
    combinations = seen.groupBy("votes").count().orderBy("votes").collect()  # 2 ** 16 at most, by the voters
    masks = np.array([row.votes for row in combinations], np.int64)
    if not masks.any():
        return _scored(seen, F.lit(0.0))
    votes = (masks[:, None] >> np.arange(len(VOTERS)) & 1).astype(float)
    belief = label_model(votes, np.array([row["count"] for row in combinations], float))
    session = docs.sparkSession
    beliefs = session.createDataFrame(list(zip(masks.tolist(), belief.tolist(), strict=True)), "votes bigint, belief double")
    return _scored(seen, linear_score(seen, beliefs, len(voters)))


def linear_score(seen: DataFrame, beliefs: DataFrame, signs: int) -> Column:
    """A score over ``signs`` from a logistic regression on the believed labels.

    Texts with the same signs are one weighted row. All of them are fitted: toxic texts show so many
    different sets of signs that most sets are rare.
    """
    vector = F.udf(lambda found: SparseVector(signs, found, [1.0] * len(found)), VectorUDT())
    kinds = seen.groupBy("signs", "votes").count()
    points = kinds.join(F.broadcast(beliefs), "votes").select(  # one row per combination of votes
        vector("signs").alias("features"),
        F.explode(F.array(
            F.struct(F.lit(1.0).alias("label"), (F.col("count") * F.col("belief")).alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("count") * (1 - F.col("belief"))).alias("weight")),
        )).alias("vote"),
    ).select("features", "vote.*")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-5, maxIter=50, standardization=False).fit(materialize(points))
    weights = F.array(*map(F.lit, fitted.coefficients.toArray().tolist()))
    total = F.aggregate("signs", F.lit(float(fitted.intercept)), lambda sum_, sign: sum_ + F.get(weights, sign))
    return 1 / (1 + F.exp(-total))


def _scored(seen: DataFrame, score: Column) -> DataFrame:
    return seen.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; labels outside the held-out fold help to find stems."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = toxicity_scores(docs, labelled_texts(spark, tables_dir, "toxic", TRAINING_ROWS))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
