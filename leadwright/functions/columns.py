"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage codegen."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MICROS_PER_CREDIT


def ntz(value: datetime | date | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone.

    Python datetimes become zoned TIMESTAMP literals in Spark, so the value is
    passed as text and parsed as a wall-clock timestamp instead.
    """
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.to_timestamp_ntz(F.lit(text))


def credits(micro: Column | str) -> Column:
    """Micro-credits to credits; NULL stays NULL."""
    col = F.col(micro) if isinstance(micro, str) else micro
    return (col / F.lit(float(MICROS_PER_CREDIT))).cast("double")


def exact_credits(micro: Column | str) -> Column:
    """Micro-credits to credits as a decimal number, without rounding."""
    col = F.col(micro) if isinstance(micro, str) else micro
    return (col * F.lit(Decimal(1) / MICROS_PER_CREDIT)).cast("decimal(28,6)")


def fold_case(col: Column | str) -> Column:
    """Lower-case for matching only (full Unicode lower-casing, no trimming)."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def contains_any(col: Column, substrings: tuple[str, ...]) -> Column:
    """True when ``col`` contains any of the literal substrings; NULL when col is NULL.

    Uses ``contains`` rather than LIKE so ``_`` and ``%`` in a parameter stay literal.
    """
    if not substrings:
        return F.when(col.isNotNull(), F.lit(False))
    return reduce(lambda a, b: a | b, [col.contains(s) for s in substrings])


def first_match(col: Column, substrings: tuple[str, ...]) -> Column:
    """The first substring in list order that ``col`` contains, else NULL."""
    expr = None
    for s in substrings:
        expr = F.when(col.contains(s), F.lit(s)) if expr is None else expr.when(col.contains(s), F.lit(s))
    return expr if expr is not None else F.lit(None).cast("string")


def iso_utc(ts: Column | str) -> Column:
    """Format a wall-clock UTC timestamp as ``YYYY-MM-DDTHH:MM:SS.sssZ``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def run_index_after(ts: Column, first_run: datetime, clock_offset: timedelta) -> Column:
    """Index k of the first daily run ``first_run + k days`` strictly after ``ts``.

    Runs happen daily at ``clock_offset`` past midnight. Shifting the timestamp
    back by that offset turns "the run after ts" into "the day after ts's day",
    computed with date arithmetic on wall-clock values, so no time zone or
    daylight-saving rule can move a boundary.
    """
    first_day = (first_run - clock_offset).date()
    shifted_day = F.to_date(ts - F.make_dt_interval(secs=F.lit(clock_offset.total_seconds())))
    return F.date_diff(shifted_day, F.lit(first_day)) + F.lit(1)


def run_time(k: Column, first_run: datetime) -> Column:
    """The timestamp of daily run ``k`` (0-based) counted from ``first_run``."""
    return ntz(first_run) + F.make_dt_interval(days=k.cast("int"))
