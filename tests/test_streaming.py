"""Streaming jobs read usage files in load order, stop midway and resume."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from compare import compare, duck
from leadwright import jobs
from leadwright.functions.sqltext import render
from leadwright.plans.replay import replay_as_loaded
from leadwright.sinks.ledger_writer import seed_ledger
from leadwright.sinks.webhook import FolderTransport
from leadwright.sources.tables import load_tables
from leadwright.streaming import stream_sql
from leadwright.streaming.capability_hourly import (
    hourly_capability_table,
    start_capability_hourly,
    too_late_rows,
)
from leadwright.streaming.runs import stream_leads, stream_threshold_alerts
from leadwright.streaming.usage_ingest import stream_usage_ingest
from leadwright.streaming.workspace_credits import current_workspace_credits, start_workspace_credits

PIECES = 6


def land_in_load_order(tables_dir: str, target: str) -> str:
    """Split the usage table into files ordered by loaded_at, oldest file first."""
    table = pq.read_table(os.path.join(tables_dir, "credit_usage.parquet")).sort_by("loaded_at")
    os.makedirs(target)
    step = -(-table.num_rows // PIECES)
    base = time.time() - 1000
    for i in range(PIECES):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (base + i, base + i))
    return target


@pytest.fixture()
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_lead_stream_resumes_and_matches_the_replay(spark, sf001, scratch):
    source = land_in_load_order(sf001, os.path.join(scratch, "source"))
    tables = load_tables(spark, sf001)
    ledger_dir = os.path.join(scratch, "ledger")
    seed_ledger(spark, tables.sent_ledger, ledger_dir)
    args = dict(
        spark=spark,
        source=source,
        tables=tables,
        out_dir=os.path.join(scratch, "out"),
        ledger_dir=ledger_dir,
        checkpoint_dir=os.path.join(scratch, "checkpoint"),
        transport=FolderTransport(os.path.join(scratch, "hook")),
        schedule=jobs.LEAD_SCHEDULE,
        rules=jobs.STANDARD_RULES,
        max_files_per_trigger=1,
        retry_delay_s=0,
    )
    stream_leads(stop_after_batches=2, **args)
    delivered = stream_leads(**args, input_complete=True)
    expected = replay_as_loaded(tables, jobs.STANDARD_RULES, jobs.LEAD_SCHEDULE)
    assert sorted(map(tuple, delivered.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    again = stream_leads(**args, input_complete=True)
    assert again.count() == delivered.count()


def test_threshold_alerts_resume_without_repeats(spark, sf001, scratch):
    source = land_in_load_order(sf001, os.path.join(scratch, "source"))
    args = dict(
        spark=spark,
        source=source,
        out_dir=os.path.join(scratch, "out"),
        checkpoint_dir=os.path.join(scratch, "checkpoint"),
        schedule=jobs.USAGE_SCHEDULE,
        rules=jobs.STANDARD_RULES,
        max_files_per_trigger=1,
    )
    stream_threshold_alerts(stop_after_batches=3, **args)
    alerts = stream_threshold_alerts(**args, input_complete=True)
    sql = render(stream_sql.STREAM_THRESHOLD_ALERTS_SQL, jobs.STANDARD_RULES, jobs.USAGE_SCHEDULE)
    assert compare(alerts, duck(sf001), sql) is None


def test_workspace_credits_stream_updates_windows_with_late_rows(spark, sf001, scratch):
    source = land_in_load_order(sf001, os.path.join(scratch, "source"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    first = start_workspace_credits(spark, source, out, ck, max_files_per_trigger=1)
    first.awaitTermination()
    result = current_workspace_credits(spark, out)
    sql = render(stream_sql.STREAM_WORKSPACE_CREDITS_SQL, jobs.STANDARD_RULES)
    assert compare(result, duck(sf001), sql) is None


def test_capability_hourly_sets_aside_late_rows(spark, sf001, scratch):
    source = land_in_load_order(sf001, os.path.join(scratch, "source"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    start_capability_hourly(spark, source, out, ck, max_files_per_trigger=2).awaitTermination()
    table = hourly_capability_table(spark, out)
    sql = render(stream_sql.STREAM_CAPABILITY_HOURLY_SQL, jobs.STANDARD_RULES)
    assert compare(table, duck(sf001), sql) is None
    counted = table.agg({"actions": "sum"}).first()[0]
    late = too_late_rows(spark, out).count()
    assert counted + late == load_tables(spark, sf001).usage.count()


def test_usage_ingest_stream_is_exactly_once(spark, sf001, scratch):
    source = land_in_load_order(sf001, os.path.join(scratch, "source"))
    args = (spark, source, os.path.join(scratch, "usage"), os.path.join(scratch, "quarantine"), os.path.join(scratch, "ck"))
    stream_usage_ingest(*args, max_files_per_trigger=2)
    landed = stream_usage_ingest(*args, max_files_per_trigger=2)
    sql = render(stream_sql.LANDED_USAGE_SQL, jobs.STANDARD_RULES)
    assert compare(landed, duck(sf001), sql) is None
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine")).count()
    assert landed.count() + quarantined == load_tables(spark, sf001).usage.count()
