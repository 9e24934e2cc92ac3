"""Chance that a workspace under the credit threshold exceeds it within the next week.

The model learns from earlier runs: at each of the last weekly runs, what did the
workspaces then under the threshold look like, and which of them exceeded it at one
of the seven runs that followed? The last of these runs lies a week before ``as_of``,
so every outcome is known and nothing later than ``as_of`` is looked at.

Usage is added up per workspace and day once. Each of these sums goes to the few
weekly runs whose window or outcome it belongs to; all features and outcomes are then
sums over ranges of days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MICROS_PER_CREDIT, LeadRules
from ..functions.columns import credits, ntz, run_index_after
from ..functions.materialize import materialize

LEARNED_WEEKS = 8
HISTORY_DAYS = 28
WINDOW_DAYS = 7
FEATURES = ["last_day", "last_three_days", "last_six_days", "window", "week_before", "history", "usual_action", "is_under_half"]


def _within(first: int, last: int, value: Column) -> Column:
    """Sum over the days from ``first`` to ``last`` before a run; negative days come after it."""
    return F.sum(F.when(F.col("age").between(first, last), value))


def runs_so_far(usage: DataFrame, rules: LeadRules) -> DataFrame:
    """Per workspace under the threshold at ``as_of`` or an earlier weekly run: features and outcome.

    ``week`` is 0 for ``as_of`` and counts backwards. ``crossed`` means nothing for week 0.
    """
    midnight = rules.as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    day = -run_index_after(F.col("created_at"), rules.as_of, rules.as_of - midnight)
    oldest = LEARNED_WEEKS * 7 + HISTORY_DAYS
    days = (
        usage.where(F.col("created_at") < ntz(rules.as_of))
        .groupBy("workspace_id", day.alias("day"))
        .agg(F.sum("micro_credits").alias("micro"), F.count(F.lit(1)).alias("actions"))
        .where(F.col("day") < oldest)
    )
    weeks = F.sequence(F.lit(0), F.lit(LEARNED_WEEKS))
    runs = days.withColumn("week", F.explode(weeks)).withColumn("age", F.col("day") - 7 * F.col("week"))
    runs = runs.where(F.col("age").between(-WINDOW_DAYS, HISTORY_DAYS - 1))
    micro = F.col("micro")
    later = [_within(-j, WINDOW_DAYS - 1 - j, micro) for j in range(1, WINDOW_DAYS + 1)]
    limit = F.lit(rules.threshold_micros)

    def size(first: int, last: int) -> Column:
        return F.log1p(F.greatest(F.coalesce(_within(first, last, micro), F.lit(0)), F.lit(0)) / MICROS_PER_CREDIT)

    actions = F.coalesce(_within(0, HISTORY_DAYS - 1, F.col("actions")), F.lit(0))
    return (
        runs.groupBy("workspace_id", "week")
        .agg(
            _within(0, WINDOW_DAYS - 1, micro).alias("micro"),
            _within(0, WINDOW_DAYS - 1, F.col("actions")).alias("window_actions"),
            reduce(lambda a, b: a | b, [F.coalesce(total > limit, F.lit(False)) for total in later]).cast("double").alias("crossed"),
            size(0, 0).alias("last_day"),
            size(0, 2).alias("last_three_days"),
            size(0, WINDOW_DAYS - 2).alias("last_six_days"),
            size(0, WINDOW_DAYS - 1).alias("window"),
            size(WINDOW_DAYS, 2 * WINDOW_DAYS - 1).alias("week_before"),
            size(0, HISTORY_DAYS - 1).alias("history"),
            F.log1p(actions).alias("usual_action"),
        )
        .where((F.col("window_actions") > 0) & ~F.coalesce(F.col("micro") > limit, F.lit(False)))
        .withColumn("is_under_half", (F.coalesce("micro", F.lit(0)) * 2 < limit).cast("double"))
    )


def threshold_forecast(usage: DataFrame, rules: LeadRules) -> DataFrame:
    """(workspace_id, credits, score) per workspace active in the trailing week and not above the threshold.

    ``score`` is the estimated chance, from 0 to 1, to be above it at one or more
    of the next seven daily runs. If no workspace ever crossed, or all did, the
    score is that share, and 0 without earlier runs.
    """
    runs = materialize(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(runs_so_far(usage, rules)))
    now, learned = runs.where("week = 0"), runs.where("week > 0")
    share = learned.agg(F.avg("crossed")).first()[0] or 0.0
    output = ["workspace_id", credits("micro").alias("credits")]
    if share in (0.0, 1.0):
        return now.select(*output, F.lit(share).alias("score"))
    model = LogisticRegression(labelCol="crossed", regParam=1e-4).fit(learned)
    return model.transform(now).select(*output, vector_to_array("probability")[1].alias("score"))
