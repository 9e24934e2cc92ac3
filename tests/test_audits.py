"""Hand-worked rows for the audits of runs: late usage and the reasons users are no leads."""

from __future__ import annotations

from datetime import datetime, timedelta

from fixtures import AS_OF, RULES, account_row, make_tables, usage_row, workspace_row
from leadwright.config import RunSchedule
from leadwright.plans.lead_views import lead_exclusion_reasons
from leadwright.plans.replay import late_usage_impact

MUCH = 100_000_000
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def test_late_rows_count_for_the_runs_that_missed_them(spark):
    usage = [
        usage_row("late", "a1", "edit", MUCH, AS_OF - HOUR, AS_OF + DAY + HOUR),
        usage_row("on-time", "a1", "edit", MUCH, AS_OF - HOUR),
        usage_row("refunded-late", "a1", "edit", MUCH, AS_OF - 2 * HOUR),
        usage_row("refunded-late", "a1", "edit", -MUCH // 2, AS_OF - HOUR, AS_OF + HOUR),
        usage_row("clock-ahead", "a1", "edit", MUCH, AS_OF + HOUR, AS_OF - HOUR),
        usage_row("too-old", "a1", "edit", MUCH, AS_OF - 8 * DAY, AS_OF + HOUR),
    ]
    schedule = RunSchedule(AS_OF, AS_OF + 2 * DAY)
    found = late_usage_impact(make_tables(spark, usage=usage).usage, schedule, RULES).orderBy("run_at")
    assert [tuple(row) for row in found.collect()] == [
        (AS_OF, 2, 50.0, 3),
        (AS_OF + DAY, 1, 100.0, 1),
        (AS_OF + 2 * DAY, 0, 0.0, 0),
    ]


def test_the_first_rule_that_stops_a_user_is_named(spark):
    no_email = ("no-email", None, "Ada", "Example", None, None, False)
    people = ["new", "sent", "refund", "staff", "blocked", "no-email", "stranger"]
    places = ["paid", "own", "old", "unlisted"]
    tables = make_tables(
        spark,
        usage=[usage_row("free", name, "edit", -1 if name == "refund" else MUCH) for name in people]
        + [usage_row(place, "new", "edit", MUCH) for place in places],
        workspaces=[
            workspace_row("free"),
            workspace_row("free", seats=9),  # a second version of the row must not repeat users
            workspace_row("paid", plan="pro"),
            workspace_row("own", internal=True),
            workspace_row("old", created=datetime(2020, 1, 1)),
        ],
        accounts=[account_row("new"), account_row("sent"), account_row("refund"), account_row("staff", internal=True)]
        + [account_row("blocked", f"ada{RULES.blocked_substrings[0]}"), no_email],
        ledger=["sent"],
    )
    found = [tuple(row) for row in lead_exclusion_reasons(tables, RULES).collect()]
    assert sorted(found) == sorted(
        [
            ("free", "new", "new_lead"),
            ("free", "sent", "already_sent"),
            ("free", "refund", "no_positive_usage"),
            ("free", "staff", "internal_account"),
            ("free", "blocked", "blocked_email"),
            ("free", "no-email", "no_email"),
            ("free", "stranger", "unknown_account"),
            ("paid", "new", "not_free_plan"),
            ("own", "new", "internal_workspace"),
            ("old", "new", "created_too_early"),
            ("unlisted", "new", "unknown_workspace"),
        ]
    )
