"""Fill the placeholders of the equivalent SQL statements with a run's parameters."""

from __future__ import annotations

from datetime import datetime

from ..config import LeadRules, RunSchedule


def _ts(value: datetime) -> str:
    return value.isoformat(sep=" ")


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _blocked(column: str, substrings: tuple[str, ...]) -> str:
    if not substrings:
        return "FALSE"
    return " OR ".join(f"contains(lower({column}), {_quote(s)})" for s in substrings)


def _first_blocked(column: str, substrings: tuple[str, ...]) -> str:
    if not substrings:
        return "CAST(NULL AS VARCHAR)"
    whens = " ".join(f"WHEN contains(lower({column}), {_quote(s)}) THEN {_quote(s)}" for s in substrings)
    return f"CASE {whens} END"


def render(
    template: str,
    rules: LeadRules,
    schedule: RunSchedule | None = None,
    thresholds: tuple[float, ...] = (),
) -> str:
    """Substitute ``{name}`` placeholders with SQL literals for ``rules`` and ``schedule``."""
    values = {
        "as_of": _ts(rules.as_of),
        "window_start": _ts(rules.window_start),
        "threshold_micros": str(rules.threshold_micros),
        "plan": rules.plan.lower().replace("'", "''"),
        "created_since": _ts(rules.created_since),
        "blocked_email": _blocked("email", rules.blocked_substrings),
        "blocked_a_email": _blocked("a.email", rules.blocked_substrings),
        "blocked_y_email": _blocked("y.email", rules.blocked_substrings),
        "first_blocked_email": _first_blocked("email", rules.blocked_substrings),
    }
    if thresholds:
        rows = ", ".join(
            f"(CAST({float(t)!r} AS DOUBLE), {rules.with_threshold(t).threshold_micros})" for t in thresholds
        )
        values["threshold_rows"] = rows
    if schedule is not None:
        values["first_run"] = _ts(schedule.first_run)
        values["n_runs"] = str(schedule.n_runs)
    text = template
    # Placeholders may nest (a filled value can hold another placeholder), so
    # substitute until nothing changes.
    for _ in range(3):
        for key, value in values.items():
            text = text.replace("{" + key + "}", value)
    return text
