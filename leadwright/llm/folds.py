"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no label is learned from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``most`` documents outside the held-out fold, chosen by hash."""
    usable = labels.filter(~held_out() & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    one_each = usable.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    return one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
