"""Vectors of whole numbers and their exact squared distances."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1024  # per unit of a component
COMPONENTS = 64
LARGEST = 1 << 27  # of a component: squared distances of 64 of them stay below 2**63


def usable_vectors(table: DataFrame, vector_col: str, components: int = COMPONENTS) -> DataFrame:
    """Rows whose vector has ``components`` components, none null, NaN or infinite."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return table.filter(F.coalesce((F.size(vector_col) == components) & finite, F.lit(False)))


def id_text(vec_id: str) -> Column:
    return F.col(vec_id).cast("string")


def whole_components(column: pa.Array, components: int = COMPONENTS) -> np.ndarray:
    """Rows of ``floor(1024 * x)``, computed in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(STEPS * values)
    if len(whole) and np.abs(whole).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // STEPS} have no exact distance in 64 bits")
    return whole.astype(np.int64).reshape(-1, components)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distance of each point to each other one, as 64-bit integers.

    Doubles hold whole numbers below 2**53 exactly, so components small enough go through a
    matrix product; larger ones are subtracted one by one.
    """
    largest = max((int(np.abs(side).max()) for side in (points, others) if side.size), default=0)
    if 4 * points.shape[1] * largest * largest < 1 << 53:
        a, b = points.astype(np.float64), others.astype(np.float64)
        found = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
        return found.astype(np.int64)
    found = np.empty((len(points), len(others)), np.int64)
    for number, other in enumerate(others):
        away = points - other
        found[:, number] = (away * away).sum(1)
    return found


def floor_means(totals: np.ndarray, counts: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Componentwise floor of sum over count; rows that nothing belongs to stay as ``before``."""
    return np.where(counts[:, None] > 0, totals // np.maximum(counts, 1)[:, None], before)


def decimal_digest(numbers: np.ndarray) -> str:
    """SHA-256 of the numbers in decimal, joined by commas, as lowercase hex."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()
