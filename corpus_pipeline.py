"""Prepare a document corpus for training: filter, drop near-duplicates, pack into sequences.

Each stage takes all documents its predecessor kept and decides for all of them. A document is
dropped by its id, so rows without an id pass the filters and rows repeating an id go or stay
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadwright.llm.outliers import quality_verdicts
from leadwright.llm.packing import pack_documents
from leadwright.llm.rule_classifier import TRAINING_ROWS, labelled_texts, quality_scores
from leadwright.llm.simhash_dedup import simhash_groups
from leadwright.session import new_run_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and outlying texts."""
    return _without(docs, quality_verdicts(docs).filter("NOT kept"))


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that the classifier, learned from the corpus's labels, takes for bad."""
    labelled = labelled_texts(spark, tables_dir, "quality", TRAINING_ROWS)
    return _without(docs, quality_scores(docs, labelled).filter("predicted = 0"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near-duplicates."""
    return _without(docs, simhash_groups(docs).filter("doc_id <> component_id"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document left in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``, writing what each one keeps."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, tables_dir)
