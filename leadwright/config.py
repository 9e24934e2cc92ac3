"""Run parameters for the lead-qualification jobs.

Every job takes its rules as one frozen object so a run is repeatable: the
clock is captured once as ``as_of`` instead of being read per step.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from decimal import Decimal

# The nine metered capabilities that get their own pivot columns, in output
# order, with the column prefix each one is reported under.
CAPABILITY_PREFIXES: tuple[tuple[str, str], ...] = (
    ("edit", "edit"),
    ("imageToVideo", "i2v"),
    ("outpaint", "outpaint"),
    ("generate", "generate"),
    ("removeObject", "removeobj"),
    ("removeBackground", "removebg"),
    ("upscale", "upscale"),
    ("textToVideo", "t2v"),
    ("vectorize", "vectorize"),
)

# Email substrings that mark staff or test accounts: the operator's two company
# domains and the "+test" address tag.
DEFAULT_BLOCKED_SUBSTRINGS: tuple[str, ...] = ("@inhouse.example", "@inhouse-cam.example", "+test")

MICROS_PER_CREDIT = 1_000_000


@dataclass(frozen=True)
class LeadRules:
    """Parameters of one lead run.

    as_of: the run's clock; the usage window is ``[as_of - lookback, +inf)``.
    threshold: a number, or a setting as text (see ``parse_threshold``); a workspace qualifies when its window credits are strictly above it.
    plan: the free plan, compared after lower-casing (not trimmed).
    created_since: workspaces created before this instant are not eligible.
    blocked_substrings: lower-cased emails containing any of these are dropped.
    capabilities: (capability, column prefix) pairs of the pivot, in order.
    """

    as_of: datetime
    threshold: float | str | None = 60.0
    lookback: timedelta = timedelta(days=7)
    plan: str = "basic"
    created_since: datetime = datetime(2026, 3, 23)
    blocked_substrings: tuple[str, ...] = DEFAULT_BLOCKED_SUBSTRINGS
    capabilities: tuple[tuple[str, str], ...] = CAPABILITY_PREFIXES

    def __post_init__(self) -> None:
        object.__setattr__(self, "threshold", parse_threshold(self.threshold))
        object.__setattr__(self, "blocked_substrings", tuple(s.lower() for s in self.blocked_substrings))

    @property
    def window_start(self) -> datetime:
        return self.as_of - self.lookback

    @property
    def threshold_micros(self) -> int:
        """Largest micro-credit sum that does NOT qualify.

        Sums are integers, so ``sum / 1e6 > threshold`` holds exactly when
        ``sum > floor(threshold * 1e6)``; comparing integers avoids rounding.
        """
        return math.floor(Decimal(repr(self.threshold)) * MICROS_PER_CREDIT)

    def at(self, as_of: datetime) -> "LeadRules":
        return replace(self, as_of=as_of)

    def with_threshold(self, threshold: float) -> "LeadRules":
        return replace(self, threshold=threshold)


def parse_threshold(value: str | float | int | None, default: float = 60.0) -> float:
    """Parse a threshold setting; unset or empty gives the default, junk raises.

    Text must be a plain decimal number: ``float`` would also take ``1_000``.
    """
    if value is None or (isinstance(value, str) and value.strip() == ""):
        return float(default)
    if isinstance(value, str) and not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value.strip()):
        raise ValueError(f"threshold must be a number, got {value!r}")
    result = float(value)
    if math.isnan(result) or math.isinf(result):
        raise ValueError(f"threshold must be a finite number, got {value!r}")
    return result


@dataclass(frozen=True)
class RunSchedule:
    """Daily runs at a fixed clock time, from ``first_run`` to ``last_run`` inclusive."""

    first_run: datetime
    last_run: datetime
    every: timedelta = field(default=timedelta(days=1))

    def __post_init__(self) -> None:
        if self.every != timedelta(days=1):
            raise ValueError("only daily schedules are supported")
        if self.last_run < self.first_run:
            raise ValueError("last_run is before first_run")

    @property
    def n_runs(self) -> int:
        return (self.last_run - self.first_run) // self.every + 1

    @property
    def run_times(self) -> list[datetime]:
        return [self.first_run + i * self.every for i in range(self.n_runs)]

    @property
    def clock_offset(self) -> timedelta:
        """Time of day of the runs, used to bucket timestamps into run days."""
        midnight = datetime(self.first_run.year, self.first_run.month, self.first_run.day)
        return self.first_run - midnight
