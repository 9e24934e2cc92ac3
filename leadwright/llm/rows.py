"""Feeding documents to Python functions on executors, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import leadwright.llm

ROWS_AT_ONCE = 512

# Executors need not have this package: its functions travel with their tasks.
cloudpickle.register_pickle_by_value(leadwright.llm)


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **others: Column) -> DataFrame:
    """``doc_id``, ``text`` as UTF-8 bytes, and ``others``; a null text becomes an empty one.

    All other columns are left out, so none of them can clash with what an operator adds.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        text.cast("binary").alias("text"),
        *[column.alias(name) for name, column in others.items()],
    )


def map_texts(docs: DataFrame, make: Callable, schema: str) -> DataFrame:
    """Apply a function of whole texts to every document.

    ``make()`` runs once per task and returns ``f(doc_ids, texts) -> columns``. It gets a list
    of ids and a list of byte strings, and gives one list or array per column of ``schema``.
    Few texts are held as Python objects at a time, whatever the size of an Arrow batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield as_batch(function(part.column(0).to_pylist(), part.column(1).to_pylist()), names)

    names = [field.strip().split()[0] for field in schema.split(",")]
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def as_batch(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [column if isinstance(column, pa.Array) else pa.array(column) for column in columns], names=names
    )


def with_columns_of_text(docs: DataFrame, make: Callable, schema: str) -> DataFrame:
    """``docs`` with the text replaced by columns computed from it, one row per document.

    ``make()`` runs once per task and returns ``f(texts) -> columns``, with a list or array for
    each column of ``schema``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                added = function(part.column("text").to_pylist())
                yield as_batch([*(part.column(name) for name in kept), *added], [*kept, *names])

    names = [field.strip().split()[0] for field in schema.split(", ")]
    fields = [field for field in docs.schema if field.name != "text"]
    kept = [field.name for field in fields]
    kinds = [f"`{field.name}` {field.dataType.simpleString()}" for field in fields]
    return docs.mapInArrow(run, ", ".join([*kinds, schema]))
