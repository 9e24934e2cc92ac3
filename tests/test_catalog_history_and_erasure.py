"""Ledgers in the catalog, workspace history, erased contacts, company usage and retention."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from fixtures import AS_OF, RULES, account_row, make_tables, usage_row, workspace_row
from leadwright import schemas
from leadwright.config import RunSchedule
from leadwright.plans.companies import company_usage
from leadwright.plans.delivery_run import scheduled_delivery_runs
from leadwright.plans.replay import replay_as_loaded
from leadwright.plans.retention import workspace_retention
from leadwright.sinks.erasure import erase_contacts, erased_tables
from leadwright.sinks.ledgers import CatalogLedger
from leadwright.sinks.webhook import DeliveryError, FolderTransport
from leadwright.sources.history import add_snapshot, workspace_history, workspaces_on
from leadwright.sources.tables import load_tables

CREDIT = 1_000_000
DAY = timedelta(days=1)
MOMENT = timedelta(microseconds=1)


@pytest.fixture()
def schema(spark, scratch) -> str:
    name = os.path.basename(scratch).replace("-", "_").lower()
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{scratch}/catalog'")
    return name


# ---- ledger in the catalog ---------------------------------------------------------


class Refusing:
    """A receiver that answers every chunk with an error."""

    def post(self, body, key):
        raise DeliveryError("HTTP 500")


def sends(rows, time):
    return Counter((r.account_id, r.workspace_id, r.email, r[time]) for r in rows)


def test_runs_over_a_catalog_ledger_equal_the_replay(spark, data_root, scratch, schema):
    tables = load_tables(spark, os.path.join(data_root, "sf0.001"))
    tables = replace(tables, sent_ledger=tables.sent_ledger.limit(0))
    schedule = RunSchedule(AS_OF - 2 * DAY, AS_OF)
    ledger = CatalogLedger(f"{schema}.sent_ledger")
    tables.sent_ledger.write.saveAsTable(ledger.table)
    expected = sends(replay_as_loaded(tables, RULES, schedule).collect(), "run_at")
    args = spark, tables, RULES, schedule, ledger, FolderTransport(f"{scratch}/hook"), f"{scratch}/stage"
    for _ in range(2):  # the second time nothing is new
        scheduled_delivery_runs(*args, retry_delay_s=0)
        assert sends(ledger.read(spark).collect(), "sent_at") == expected
    assert expected


def one_lead(spark):
    return make_tables(
        spark,
        usage=[usage_row("w", account, "edit", 70 * CREDIT) for account in ("a", "b")],
        workspaces=[workspace_row("w")],
        accounts=[account_row("a"), account_row("b")],
    )


def test_others_may_extend_the_catalog_ledger(spark, scratch, schema):
    tables, ledger = one_lead(spark), CatalogLedger(f"{schema}.sent_ledger")
    spark.sql(f"CREATE TABLE {ledger.table} (note STRING, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.SENT_LEDGER)}) USING parquet")
    args = spark, tables, RULES, RunSchedule(AS_OF, AS_OF), ledger
    with pytest.raises(Exception, match="HTTP 500"):
        scheduled_delivery_runs(*args, Refusing(), f"{scratch}/refused", retry_delay_s=0)
    assert ledger.read(spark).count() == 0
    spark.sql(f"INSERT INTO {ledger.table} (note, account_id) VALUES ('by hand', 'b'), ('no key', NULL)")
    scheduled_delivery_runs(*args, FolderTransport(f"{scratch}/hook"), f"{scratch}/stage", retry_delay_s=0)
    rows = {(r.note, r.account_id, r.total_credits, r.sent_at) for r in spark.table(ledger.table).collect()}
    assert rows == {("by hand", "b", None, None), ("no key", None, None, None), (None, "a", 70.0, AS_OF)}


def test_a_ledger_that_cannot_be_read_fails_the_run(spark, scratch, schema):
    spark.sql(f"CREATE TABLE {schema}.keyless (workspace_id STRING) USING parquet")
    for table, problem in (("keyless", "account_id"), ("absent", "(?i)not.found|cannot be found")):
        with pytest.raises(Exception, match=problem):
            scheduled_delivery_runs(
                spark, one_lead(spark), RULES, RunSchedule(AS_OF, AS_OF), CatalogLedger(f"{schema}.{table}"),
                FolderTransport(f"{scratch}/hook"), f"{scratch}/{table}", retry_delay_s=0,
            )
    assert not os.path.exists(f"{scratch}/hook")


# ---- workspace history -------------------------------------------------------------


def test_history_follows_rows_through_snapshots(spark, scratch):
    free, paid, odd = workspace_row("w1"), workspace_row("w1", plan="pro"), ("w2", None, None, None, None, None)
    days = [date(2026, 5, 1), date(2026, 5, 8), date(2026, 6, 1)]
    snapshots = [[free, free, odd], [paid, odd], [free, paid]]
    folder = f"{scratch}/history"
    assert workspace_history(spark, folder).count() == 0
    frames = [spark.createDataFrame(rows, schemas.WORKSPACES) for rows in snapshots]
    for day, frame in zip(days, frames, strict=True):
        assert add_snapshot(spark, frame, day, folder)
        assert not add_snapshot(spark, frame, day, folder)
    history = workspace_history(spark, folder)
    assert Counter(map(tuple, history.collect())) == Counter([
        (*free, days[0], days[1]), (*free, days[2], None), (*paid, days[1], None), (*odd, days[0], days[2]),
    ])
    for day, rows in zip(days, snapshots, strict=True):
        assert sorted(map(repr, map(tuple, workspaces_on(history, day + DAY).collect()))) == sorted(map(repr, set(rows)))
    assert workspaces_on(history, days[0] - DAY).count() == 0
    with pytest.raises(ValueError, match="in order"):
        add_snapshot(spark, frames[0], days[1], folder)
    with pytest.raises(ValueError, match="another snapshot"):
        add_snapshot(spark, frames[0], days[2], folder)


# ---- erased contacts ---------------------------------------------------------------


def test_erasing_leaves_the_suppression_key_alone(spark, scratch):
    tables = make_tables(
        spark,
        accounts=[account_row("a", " Ada@x.example"), account_row("a", ""), account_row("b"), account_row("b"), account_row(None, "n@x.example")],
        crm_leads=[("l1", "ada@X.example ", None), ("l2", "", None), ("l3", None, None), ("l4", "\tada@x.example", None)],
        crm_contacts=[("c1", "ADA@x.example", None), ("c2", "b@mail.example", None)],
    )
    ledger = [(who, "w", "e", "f", "l", "d", 1.0, "L", "C", AS_OF) for who in ("a", "a", "b", None)]
    tables = replace(tables, sent_ledger=spark.createDataFrame(ledger, schemas.SENT_LEDGER))
    asked = spark.createDataFrame([("a",), ("a",), (None,), ("unknown",)], "account_id string")
    erase_contacts(tables, asked, scratch)
    written = {name: spark.read.parquet(f"{scratch}/{name}.parquet") for name in erased_tables(tables, asked)}
    left = {name: Counter(map(tuple, rows.collect())) for name, rows in written.items()}
    assert left["accounts"] == Counter([account_row("b"), account_row("b"), account_row(None, "n@x.example")])
    assert {row[0] for row in left["crm_leads"]} == {"l2", "l3", "l4"}
    assert {row[0] for row in left["crm_contacts"]} == {"c2"}
    blank = ("a", "w", None, None, None, None, 1.0, None, None, AS_OF)
    assert left["sent_ledger"] == Counter([blank, blank, ledger[2], ledger[3]])
    again = erased_tables(replace(tables, **written), asked)
    assert {name: Counter(map(tuple, rows.collect())) for name, rows in again.items()} == left


# ---- companies and retention ---------------------------------------------------------


def test_company_usage_counts_people_once(spark):
    tables = make_tables(
        spark,
        usage=[
            usage_row("w1", "a", "edit", 2 * CREDIT), usage_row("w1", "a", "edit", 2 * CREDIT), usage_row("w2", "a", "edit", None),
            usage_row("w2", "b", "edit", CREDIT), usage_row("paid", "b", "edit", CREDIT), usage_row("w1", "free", "edit", CREDIT),
            usage_row("w1", "b", "edit", CREDIT, created=AS_OF - 7 * DAY - MOMENT), usage_row("w1", "c", "edit", None),
        ],
        workspaces=[workspace_row("w1"), workspace_row("w1", seats=9), workspace_row("w2"), workspace_row("paid", plan="pro")],
        accounts=[
            account_row("a", "A@One.example"), account_row("a", "a+x@one.example"), account_row("b", "b@one.example"),
            account_row("b", "b@two.example"), account_row("free", "f@mail.example"), account_row("c", "c@three.example"),
        ],
        crm_leads=[("l1", "x@ONE.example", None), ("l2", None, None)],
        crm_contacts=[("c1", "y@one.example", None)],
        ledger=["a", "a", None],
    )
    rows = {tuple(row) for row in company_usage(tables, RULES).collect()}
    assert rows == {("one.example", 2, 2, 5.0, 1, 2), ("two.example", 1, 1, 1.0, 0, 0), ("three.example", 1, 1, None, 0, 0)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_retention_counts_weeks_from_creation(spark, zone):
    start = datetime(2026, 6, 10, 13, 30)  # a Wednesday; two of its weeks are over by the run
    week = 7 * DAY
    usage = [
        usage_row("w1", "a", "edit", 9 * CREDIT, created=start - MOMENT), usage_row("w1", "a", "edit", CREDIT, created=start),
        usage_row("w1", None, "edit", None, created=start + week - MOMENT), usage_row("w1", "a", "edit", 9 * CREDIT, created=start + 2 * week),
        usage_row("w2", "a", "edit", None, created=AS_OF - week),
    ]
    workspaces = [
        workspace_row("w1", created=start), workspace_row("w1", created=start + DAY), workspace_row("w2", created=AS_OF - week),
        workspace_row("w3", created=AS_OF - week + MOMENT), workspace_row("w4", created=datetime(2026, 6, 14, 23, 59)),
    ]
    tables = make_tables(spark, usage=usage, workspaces=workspaces)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = {tuple(row) for row in workspace_retention(tables.usage, tables.workspaces, RULES).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == {(date(2026, 6, 8), 0, 2, 1, 1.0), (date(2026, 6, 8), 1, 2, 0, 0.0), (date(2026, 6, 22), 0, 1, 1, 0.0)}
