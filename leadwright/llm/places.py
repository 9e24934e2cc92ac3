"""Give rows numbered from 0 the values planned for intervals of their numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadwright.functions.ordering import with_position


def planned(rows: DataFrame, order: list, starts: np.ndarray, values: dict[str, np.ndarray]) -> DataFrame:
    """``rows`` with each value of the interval that holds the row's number in ``order``.

    Interval ``i`` covers the numbers from ``starts[i]`` to the next start. Adds ``into``, the
    row's place within its interval. The plan travels with every task, so its size must not
    depend on the number of rows.
    """
    numbered = with_position(rows, order, "into").withColumn("into", F.col("into") - 1)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("into").to_numpy()
            interval = np.searchsorted(starts, number, side="right") - 1
            columns = [*batch.columns[:-1], pa.array(number - starts[interval])]
            columns += [pa.array(column[interval]) for column in values.values()]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *values])

    added = "".join(f", {name} bigint" for name in values)
    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in numbered.schema)
    return numbered.mapInArrow(look_up, kinds + added)
