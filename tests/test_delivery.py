"""Delivery run, payload chunks and the once-only ledger append."""

from __future__ import annotations

import glob
import json
import os
from dataclasses import dataclass

import pytest

from fixtures import RULES, account_row, make_tables, usage_row, workspace_row
from leadwright.plans.delivery_run import lead_delivery_run
from leadwright.plans.leads import net_new_leads
from leadwright.sinks.ledger_writer import append_ledger, seed_ledger
from leadwright.sinks.payload import lead_payload
from leadwright.sinks.webhook import DeliveryError, FolderTransport, deliver
from leadwright.sources.tables import load_tables, read_table

BIG = 100_000_000


@dataclass(frozen=True)
class RefusingTransport:
    """A receiver that always answers with an error status."""

    def post(self, body: str, key: str) -> None:
        raise DeliveryError("HTTP 503: unavailable")


def _tables_with_ledger(spark, folder, scratch):
    ledger_dir = os.path.join(scratch, "ledger")
    seed_ledger(spark, load_tables(spark, folder).sent_ledger, ledger_dir)
    return load_tables(spark, folder, ledger_path=ledger_dir), ledger_dir


def test_run_delivers_records_and_rerun_sends_nothing(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    tables, ledger_dir = _tables_with_ledger(spark, folder, scratch)
    expected_new = net_new_leads(tables, RULES).count()
    before = read_table(spark, ledger_dir, "sent_ledger").count()
    transport = FolderTransport(os.path.join(scratch, "hook"))

    first = lead_delivery_run(spark, tables, RULES, ledger_dir, transport, os.path.join(scratch, "stage"), retry_delay_s=0).first()
    assert first["sent"] == expected_new and first["sent"] + first["skipped"] == first["total"]
    assert read_table(spark, ledger_dir, "sent_ledger").count() == before + first["sent"]

    delivered = []
    for path in glob.glob(os.path.join(scratch, "hook", "*.json")):
        with open(path, encoding="utf-8") as handle:
            delivered += json.load(handle)
    assert len(delivered) == first["sent"]
    assert all(len(obj) == 34 for obj in delivered)

    tables_again = load_tables(spark, folder, ledger_path=ledger_dir)
    second = lead_delivery_run(
        spark, tables_again, RULES, ledger_dir, transport, os.path.join(scratch, "stage2"), retry_delay_s=0
    ).first()
    assert (second["sent"], second["skipped"], second["total"]) == (0, first["total"], first["total"])
    assert read_table(spark, ledger_dir, "sent_ledger").count() == before + first["sent"]


def test_failed_delivery_leaves_the_ledger_unchanged(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    tables, ledger_dir = _tables_with_ledger(spark, folder, scratch)
    before = read_table(spark, ledger_dir, "sent_ledger").count()
    with pytest.raises(DeliveryError):
        lead_delivery_run(
            spark, tables, RULES, ledger_dir, RefusingTransport(), os.path.join(scratch, "stage"), retry_delay_s=0
        )
    assert read_table(spark, ledger_dir, "sent_ledger").count() == before


def test_missing_target_fails_before_any_work(spark, data_root, scratch):
    tables, ledger_dir = _tables_with_ledger(spark, os.path.join(data_root, "sf0.001"), scratch)
    with pytest.raises(ValueError):
        lead_delivery_run(spark, tables, RULES, ledger_dir, None, os.path.join(scratch, "stage"))
    assert not os.path.exists(os.path.join(scratch, "stage"))


def test_no_candidates_reads_no_ledger_and_writes_nothing(spark, scratch):
    tables = make_tables(spark, workspaces=[workspace_row("w1")], accounts=[account_row("a1")])
    missing_ledger = os.path.join(scratch, "no-ledger-here")
    hook = os.path.join(scratch, "hook")
    summary = lead_delivery_run(
        spark, tables, RULES, missing_ledger, FolderTransport(hook), os.path.join(scratch, "stage"), retry_delay_s=0
    ).first()
    assert (summary["sent"], summary["skipped"], summary["total"]) == (0, 0, 0)
    assert not os.path.exists(hook)


def test_payload_chunks_round_trip(spark, data_root):
    leads = net_new_leads(load_tables(spark, os.path.join(data_root, "sf0.01")), RULES)
    n = leads.count()
    chunks = lead_payload(leads, chunk_rows=5).collect()
    assert len(chunks) == -(-n // 5)
    assert sum(c["row_count"] for c in chunks) == n
    objects = [obj for c in chunks for obj in json.loads(c["payload"])]
    by_account = {}
    for c in chunks:
        for obj in json.loads(c["payload"]):
            by_account.setdefault(obj["account_id"], set()).add(c["chunk_no"])
    assert all(len(v) == 1 for v in by_account.values())
    expected = sorted((r["workspace_id"], r["account_id"], r["user_credits"]) for r in leads.collect())
    assert sorted((o["workspace_id"], o["account_id"], o["user_credits"]) for o in objects) == expected
    sample = objects[0]
    assert set(sample) == set(leads.columns)
    if sample["workspace_created_at"] is not None:
        assert sample["workspace_created_at"].endswith("Z") and "T" in sample["workspace_created_at"]


def test_single_chunk_keeps_delivery_order(spark, data_root):
    leads = net_new_leads(load_tables(spark, os.path.join(data_root, "sf0.01")), RULES)
    chunks = lead_payload(leads, chunk_rows=10_000).collect()
    assert len(chunks) == 1
    objects = json.loads(chunks[0]["payload"])
    keys = [(-o["workspace_total_credits"], -o["user_credits"], o["workspace_id"], o["account_id"]) for o in objects]
    assert keys == sorted(keys)


def test_ledger_append_happens_once_per_run(spark, scratch):
    tables = make_tables(
        spark,
        usage=[usage_row("w1", "a1", "edit", BIG)],
        workspaces=[workspace_row("w1")],
        accounts=[account_row("a1")],
    )
    leads = net_new_leads(tables, RULES)
    ledger_dir = os.path.join(scratch, "ledger")
    assert append_ledger(spark, leads, ledger_dir, "r1", RULES.as_of) is True
    assert append_ledger(spark, leads, ledger_dir, "r1", RULES.as_of) is False
    rows = read_table(spark, ledger_dir, "sent_ledger").collect()
    assert len(rows) == 1 and rows[0]["total_credits"] == 100.0 and rows[0]["sent_at"] == RULES.as_of


def test_retry_then_give_up(spark, scratch):
    payloads = spark.createDataFrame([(0, 1, "[]")], "chunk_no int, row_count bigint, payload string")
    with pytest.raises(DeliveryError):
        deliver(payloads, RefusingTransport(), "r1", attempts=2, retry_delay_s=0)
    statuses = deliver(payloads, FolderTransport(os.path.join(scratch, "hook")), "r1", attempts=2, retry_delay_s=0)
    assert [(s["chunk_no"], s["attempts"], s["ok"]) for s in statuses] == [(0, 1, True)]
