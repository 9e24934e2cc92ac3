"""Daily runs replayed in one job.

A scheduled job evaluates a 7-day window every day at 09:00 and remembers
what it sent in the ledger. Replaying a season of runs one by one would scan
the same usage seven times. Instead each usage row is assigned, with date
arithmetic, to the range of runs that would have counted it:

* event time (``[r - 7 days, r)``): runs ``k_c .. k_c + 6``, where ``k_c`` is
  the first run after ``created_at``;
* as loaded (``loaded_at < r`` and ``created_at >= r - 7 days``): runs
  ``k_l .. k_c + 6``, where ``k_l`` is the first run after ``loaded_at``.

Usage is first aggregated per (workspace, account, k_c[, k_l]) - at most one
row per user per day - and only those partial sums are expanded to their
runs, so the expansion never multiplies raw rows. Each run's totals, leads
and suppression then fall out of ordinary grouped aggregates keyed by run.
The run grid (one row per run) is bounded by the schedule, not the data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import CAPABILITY_PREFIXES, LeadRules, RunSchedule
from ..functions.columns import credits, ntz, run_index_after, run_time
from ..functions.materialize import materialize
from ..operators.eligibility import eligible_workspaces
from ..operators.usage import with_positive_usage
from ..schemas import LEAD_COLUMNS
from ..sources.tables import Tables
from .leads import eligible_users, lead_rows_from_users, sent_keys

# Each run looks back 7 days; a row therefore counts in 7 consecutive daily runs.
WINDOW = timedelta(days=7)
WINDOW_RUNS = 7

EVENT_TIME = "event_time"
AS_LOADED = "as_loaded"


def run_grid(spark, schedule: RunSchedule) -> DataFrame:
    """(run_k, run_at) for every run of the schedule."""
    return spark.range(schedule.n_runs).select(
        F.col("id").cast("int").alias("run_k"), run_time(F.col("id"), schedule.first_run).alias("run_at")
    )


def _run_bounds(usage: DataFrame, schedule: RunSchedule, view: str) -> DataFrame:
    """Adds ``_lo`` and ``_hi``: the first and last run index that counts each row."""
    k_c = run_index_after(F.col("created_at"), schedule.first_run, schedule.clock_offset)
    last = schedule.n_runs - 1
    if view == EVENT_TIME:
        lo = k_c
        bounded = usage.where(
            (F.col("created_at") >= ntz(schedule.first_run - WINDOW))
            & (F.col("created_at") < ntz(schedule.last_run))
        )
    elif view == AS_LOADED:
        lo = run_index_after(F.col("loaded_at"), schedule.first_run, schedule.clock_offset)
        bounded = usage.where(
            (F.col("created_at") >= ntz(schedule.first_run - WINDOW))
            & (F.col("loaded_at") < ntz(schedule.last_run))
        )
    else:
        raise ValueError(f"unknown view {view!r}")
    return bounded.withColumn("_lo", F.greatest(lo, F.lit(0))).withColumn(
        "_hi", F.least(k_c + F.lit(WINDOW_RUNS - 1), F.lit(last))
    )


def _expand_runs(pre: DataFrame) -> DataFrame:
    """Repeat each pre-aggregated row once per run in ``[_lo, _hi]``."""
    return pre.where(F.col("_hi") >= F.col("_lo")).withColumn(
        "run_k", F.explode(F.sequence(F.col("_lo"), F.col("_hi")))
    )


def _sum_measures(measures: list[str]) -> list[Column]:
    return [F.sum(m).alias(m) for m in measures]


def workspace_run_micro(usage: DataFrame, schedule: RunSchedule, view: str = EVENT_TIME) -> DataFrame:
    """(workspace_id, run_k, micro_total, actions) for every run with usage."""
    bounded = _run_bounds(usage, schedule, view)
    pre = bounded.groupBy("workspace_id", "_lo", "_hi").agg(
        F.sum("micro_credits").alias("micro_total"), F.count(F.lit(1)).alias("actions")
    )
    return (
        _expand_runs(pre)
        .groupBy("workspace_id", "run_k")
        .agg(*_sum_measures(["micro_total", "actions"]))
    )


def rolling_workspace_credits(usage: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Each workspace's trailing 7-day credits as seen by every daily run."""
    return workspace_run_micro(usage, schedule).select(
        "workspace_id",
        run_time(F.col("run_k"), schedule.first_run).alias("run_at"),
        credits("micro_total").alias("credits"),
        F.col("actions").cast("bigint").alias("actions"),
    )


def first_qualification(usage: DataFrame, schedule: RunSchedule, rules: LeadRules) -> DataFrame:
    """First run at which each workspace exceeded the threshold, and how often it did."""
    over = workspace_run_micro(usage, schedule).where(F.col("micro_total") > F.lit(rules.threshold_micros))
    return over.groupBy("workspace_id").agg(
        run_time(F.min("run_k"), schedule.first_run).alias("first_run_at"),
        credits(F.min_by("micro_total", "run_k")).alias("credits_then"),
        F.count(F.lit(1)).alias("runs_qualified"),
    )


def user_run_usage(
    usage: DataFrame, schedule: RunSchedule, view: str, workspaces: DataFrame, capabilities=CAPABILITY_PREFIXES
) -> DataFrame:
    """Per (workspace, account, run): micro totals, actions and pivot cells.

    Only the ``workspace_id`` values of ``workspaces`` are kept, before any row is
    repeated for its runs.
    """
    bounded = _run_bounds(usage, schedule, view)
    measures = ["user_micro", "user_actions"]
    cells = []
    for capability, prefix in capabilities:
        hit = F.col("capability") == F.lit(capability)
        cells.append(F.sum(F.when(hit, F.col("micro_credits"))).alias(f"{prefix}_micro"))
        cells.append(F.sum(F.when(hit, F.lit(1))).cast("bigint").alias(f"{prefix}_actions"))
        measures += [f"{prefix}_micro", f"{prefix}_actions"]
    pre = bounded.groupBy("workspace_id", "account_id", "_lo", "_hi").agg(
        F.sum("micro_credits").alias("user_micro"), F.count(F.lit(1)).alias("user_actions"), *cells
    )
    return (
        _expand_runs(pre.join(workspaces, "workspace_id", "left_semi"))
        .groupBy("workspace_id", "account_id", "run_k")
        .agg(*_sum_measures(measures))
    )


def positive_run_users(
    tables: Tables, rules: LeadRules, schedule: RunSchedule, view: str, capabilities=(), runs: DataFrame | None = None
) -> DataFrame:
    """Every run's users with positive usage in eligible workspaces that qualify in that run.

    ``runs`` limits the runs evaluated to its ``run_k`` values.
    """
    eligible = eligible_workspaces(tables.workspaces, rules).select("workspace_id")
    users = user_run_usage(tables.usage, schedule, view, eligible, capabilities)
    if runs is not None:
        users = users.join(runs, "run_k", "left_semi")
    users = materialize(users)
    totals = (
        users.groupBy("workspace_id", "run_k")
        .agg(F.sum("user_micro").alias("workspace_micro"))
        .where(F.col("workspace_micro") > F.lit(rules.threshold_micros))
    )
    return with_positive_usage(users.join(totals, ["workspace_id", "run_k"]))


def run_leads(tables: Tables, rules: LeadRules, schedule: RunSchedule, view: str) -> DataFrame:
    """Every run's lead rows before suppression: the 34 lead columns plus run_k."""
    return lead_rows_from_users(
        positive_run_users(tables, rules, schedule, view, rules.capabilities),
        tables.workspaces,
        tables.accounts,
        tables.crm_leads,
        tables.crm_contacts,
        rules,
        extra=("run_k",),
    )


def first_sends(leads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep each new account's rows of its first run only.

    Accounts in the starting ledger are dropped; for the rest the first run is
    a minimum over the account's own lead rows, which keeps every row of that
    run (an account first qualifying in two workspaces keeps both). An
    account's lead rows number at most runs x its workspaces, so the
    per-account window stays small, and it avoids evaluating the lead rows
    twice as a self-join would.
    """
    fresh = leads.join(sent_keys(ledger), "account_id", "left_anti")
    first = F.min("run_k").over(Window.partitionBy("account_id"))
    return fresh.withColumn("_first_k", first).where(F.col("run_k") == F.col("_first_k")).drop("_first_k")


def replay(tables: Tables, rules: LeadRules, schedule: RunSchedule, view: str) -> DataFrame:
    """The rows each daily run would deliver, with run_at."""
    sends = first_sends(run_leads(tables, rules, schedule, view), tables.sent_ledger)
    return sends.select(*LEAD_COLUMNS, run_time(F.col("run_k"), schedule.first_run).alias("run_at"))


def daily_replay(tables: Tables, rules: LeadRules, schedule: RunSchedule) -> DataFrame:
    """Daily runs over the event-time window ``[r - 7 days, r)``."""
    return replay(tables, rules, schedule, EVENT_TIME)


def replay_as_loaded(tables: Tables, rules: LeadRules, schedule: RunSchedule) -> DataFrame:
    """Daily runs seeing only rows already loaded at run time."""
    return replay(tables, rules, schedule, AS_LOADED)


def replay_run_summaries(tables: Tables, rules: LeadRules, schedule: RunSchedule) -> DataFrame:
    """Sent, skipped and total per as-loaded run; every run of the schedule appears."""
    users = positive_run_users(tables, rules, schedule, AS_LOADED)
    leads = eligible_users(users, tables.workspaces, tables.accounts, rules).select("account_id", "run_k")
    keys = sent_keys(tables.sent_ledger).withColumn("_in_ledger", F.lit(True))
    marked = leads.join(keys, "account_id", "left").withColumn(
        "_first_k",
        F.min(F.when(F.col("_in_ledger").isNull(), F.col("run_k"))).over(Window.partitionBy("account_id")),
    )
    per_run = (
        marked.groupBy("run_k")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("_first_k") == F.col("run_k")).alias("sent"),
        )
    )
    grid = run_grid(tables.usage.sparkSession, schedule)
    return grid.join(per_run, "run_k", "left").select(
        "run_at",
        F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
        (F.coalesce("total", F.lit(0)) - F.coalesce("sent", F.lit(0))).cast("bigint").alias("skipped"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
    )


def late_usage_impact(usage: DataFrame, schedule: RunSchedule, rules: LeadRules) -> DataFrame:
    """Per run: usage a live run missed because it landed later, and flipped decisions.

    Run k's event window holds a row from its first run after ``created_at`` on, and
    the live run saw it from the first run after ``loaded_at`` on; a row is late for
    the runs that hold but did not see it. Sums by workspace and those two runs
    answer everything, so usage is read once.
    """
    sums = (
        usage.where(F.col("created_at") >= ntz(schedule.first_run - WINDOW))
        .groupBy(
            "workspace_id",
            run_index_after(F.col("created_at"), schedule.first_run, schedule.clock_offset).alias("_held_from"),
            run_index_after(F.col("loaded_at"), schedule.first_run, schedule.clock_offset).alias("_seen_from"),
        )
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("micro_credits").alias("micro"))
        .withColumn("_lo", F.greatest(F.least("_held_from", "_seen_from"), F.lit(0)))
        .withColumn("_hi", F.least(F.col("_held_from") + (WINDOW_RUNS - 1), F.lit(schedule.n_runs - 1)))
    )
    held = F.col("run_k") >= F.col("_held_from")
    seen = F.coalesce(F.col("run_k") >= F.col("_seen_from"), F.lit(False))

    def above(micro: str) -> Column:
        return F.coalesce(F.col(micro) > F.lit(rules.threshold_micros), F.lit(False))

    per_run = (
        _expand_runs(sums)
        .groupBy("workspace_id", "run_k")
        .agg(
            F.sum(F.when(held, F.col("micro"))).alias("held_micro"),
            F.sum(F.when(seen, F.col("micro"))).alias("seen_micro"),
            F.sum(F.when(held & ~seen, F.col("rows"))).alias("late_rows"),
            F.sum(F.when(held & ~seen, F.col("micro"))).alias("late_micro"),
        )
        .groupBy("run_k")
        .agg(
            F.sum("late_rows").alias("late_rows"),
            F.sum("late_micro").alias("late_micro"),
            F.count_if(above("held_micro") != above("seen_micro")).alias("flipped_workspaces"),
        )
    )
    return run_grid(usage.sparkSession, schedule).join(per_run, "run_k", "left").select(
        "run_at",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce(credits("late_micro"), F.lit(0.0)).alias("late_credits"),
        F.coalesce("flipped_workspaces", F.lit(0)).cast("bigint").alias("flipped_workspaces"),
    )
