"""Run summaries for threshold settings as deployments give them: as text, over catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import LeadRules, parse_threshold
from ..sources.tables import catalog_tables
from .leads import run_summaries

SCHEMA = (
    "setting_no int, setting string, accepted boolean, threshold double, sent bigint, skipped bigint, total bigint"
)


def configured_runs(
    spark: SparkSession, names: dict[str, str], settings: list[str | None], rules: LeadRules
) -> DataFrame:
    """What a run would send under each setting; nothing is delivered or recorded.

    ``names`` maps each input to its catalog table; an unknown table fails the
    job. An unset or empty setting means the default threshold, and one that is
    not a number is reported as not accepted. All settings are answered by one
    pass over the tables.
    """
    tables = catalog_tables(spark, names)
    thresholds = {}
    for number, setting in enumerate(settings, 1):
        try:
            thresholds[number] = parse_threshold(setting)
        except ValueError:
            continue
    wanted = sorted(set(thresholds.values()))
    counts = {threshold: run for threshold, *run in run_summaries(tables, rules, wanted).collect()} if wanted else {}
    rows = []
    for number, setting in enumerate(settings, 1):
        threshold = thresholds.get(number)
        rows.append((number, setting, threshold is not None, threshold, *counts.get(threshold, [None] * 3)))
    return spark.createDataFrame(rows, SCHEMA)
