"""Merged usage, workspace groups, forecasts, repeats, audits of sends, CRM standing and payload text."""

from __future__ import annotations

import json
import os
import random
from datetime import date, datetime, timedelta

import pytest

from fixtures import AS_OF, IN_WINDOW, RULES, account_row, make_tables, usage_row, workspace_row
from leadwright import schemas
from leadwright.config import RunSchedule
from leadwright.functions.components import connected_components
from leadwright.plans.crm_standing import lead_crm_status
from leadwright.plans.forecast import threshold_forecast
from leadwright.plans.leads import qualified_leads
from leadwright.plans.outreach import outreach_outcomes, send_audit
from leadwright.plans.repeats import repeat_usage_leads
from leadwright.plans.replay import rolling_workspace_credits
from leadwright.plans.workspace_groups import workspace_groups
from leadwright.sinks.payload_text import json_decimal, lead_payload_text, with_json
from leadwright.sources.merge import merge_usage, merged_usage
from leadwright.sources.tables import load_tables

CREDIT = 1_000_000
DAY = timedelta(days=1)
MOMENT = timedelta(microseconds=1)


def usage_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.USAGE)


def ledger_frame(spark, sends):
    rows = [(account, workspace, *[None] * 7, sent_at) for account, workspace, sent_at in sends]
    return spark.createDataFrame(rows, schemas.SENT_LEDGER)


# ---- merged usage ----------------------------------------------------------------


def action(cid, day, loaded, micro=1, account="a"):
    return (cid, "w", account, "edit", micro, datetime(2026, 6, day, 12), datetime(2026, 6, loaded))


def table_rows(spark, folder):
    rows = merged_usage(spark, folder).collect()
    return {r.consumption_id: (r.usage_date.day, r.micro_credits, r.account_id, r.first_loaded_at.day, r.deliveries) for r in rows}


def test_a_merge_replaces_moves_and_counts_actions(spark, scratch):
    first = [action("c1", 1, 2), action("c1", 1, 2), action("c2", 1, 2), action("c3", 5, 6), action("c4", 9, 10)]
    later = [action("c1", 1, 12, None, None), action("c2", 5, 12, 7), action("c5", 5, 12)]
    table = f"{scratch}/usage"
    assert merged_usage(spark, table).count() == 0
    assert sorted(merge_usage(spark, usage_frame(spark, first), table)) == [date(2026, 6, day) for day in (1, 5, 9)]
    # The day that nothing in the load belongs to, now or before, stays as it is.
    assert sorted(merge_usage(spark, usage_frame(spark, later), table)) == [date(2026, 6, 1), date(2026, 6, 5)]
    expected = {"c1": (1, None, None, 2, 2), "c2": (5, 7, "a", 2, 2), "c3": (5, 1, "a", 6, 1), "c4": (9, 1, "a", 10, 1), "c5": (5, 1, "a", 12, 1)}
    assert table_rows(spark, table) == expected
    assert merge_usage(spark, usage_frame(spark, later), table) == merge_usage(spark, usage_frame(spark, first), table) == []
    assert table_rows(spark, table) == expected
    assert merged_usage(spark, table, since=date(2026, 6, 5)).count() == 4


def test_a_day_that_loses_its_last_action_is_empty(spark, scratch):
    table = f"{scratch}/usage"
    for rows in ([action("c1", 1, 2)], [action("c1", 3, 4)], [action("c1", 2, 3)]):  # the last one comes late
        merge_usage(spark, usage_frame(spark, rows), table)
    assert table_rows(spark, table) == {"c1": (3, 1, "a", 2, 3)}


def test_a_merge_next_to_another_one_is_refused(spark, scratch, monkeypatch):
    from leadwright.sources import merge

    table = f"{scratch}/usage"
    commit = merge.commit_batch

    def after_another_writer(spark_, staging, table_dir, name):
        monkeypatch.setattr(merge, "commit_batch", commit)
        merge_usage(spark, usage_frame(spark, [action("c2", 2, 3)]), table)
        return commit(spark_, staging, table_dir, name)

    monkeypatch.setattr(merge, "commit_batch", after_another_writer)
    with pytest.raises(RuntimeError, match="merge this load again"):
        merge_usage(spark, usage_frame(spark, [action("c1", 1, 2)]), table)
    assert set(table_rows(spark, table)) == {"c2"}


def test_whole_rows_are_not_kept_between_the_steps_of_a_merge(spark, scratch, monkeypatch):
    from leadwright.sources import merge

    kept, materialize = [], merge.materialize
    monkeypatch.setattr(merge, "materialize", lambda rows: kept.append(materialize(rows)) or kept[-1])
    merge_usage(spark, usage_frame(spark, [action(f"c{n}", 1 + n % 2, 3) for n in range(500)]), f"{scratch}/usage")
    assert [rows.count() for rows in kept] == [2]  # a count for each date
    assert len(table_rows(spark, f"{scratch}/usage")) == 500


def test_merges_equal_plain_replacing(spark, scratch, monkeypatch):
    monkeypatch.setattr("leadwright.sources.merge.ROWS_PER_FILE", 7, raising=False)
    random.seed(8)
    rows = {}
    for n in range(300):  # many actions move between dates, some to none
        key = (f"c{random.randrange(60)}", random.randrange(1, 29))
        row = action(key[0], random.randrange(1, 6), key[1], n)
        rows[key] = row if n % 9 else (*row[:5], None, row[6])
    loads = [list(rows.values())[start::3] for start in range(3)]
    for load in [*loads, loads[0]]:
        merge_usage(spark, usage_frame(spark, load + load[:5]), f"{scratch}/usage")
    expected = {}
    for (cid, _), row in sorted(rows.items()):
        times = [loaded for other, loaded in rows if other == cid]
        expected[cid] = (row[5] and row[5].date(), row[4], datetime(2026, 6, min(times)), len(times))
    found = merged_usage(spark, f"{scratch}/usage").collect()
    assert len(found) == len(expected)
    assert {r.consumption_id: (r.usage_date, r.micro_credits, r.first_loaded_at, r.deliveries) for r in found} == expected


# ---- groups ----------------------------------------------------------------------


def plain_components(links):
    parent = {}

    def root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {node: root(node) for node in parent}


def test_components_equal_plain_merging(spark):
    random.seed(4)
    links = [(f"n{random.randrange(400):03}", f"n{random.randrange(400):03}") for _ in range(260)]
    links += [(f"chain{i:03}", f"chain{i + 1:03}") for i in range(90)] + [("hub", f"spoke{i}") for i in range(200)]
    links = [link for link in links if link[0] != link[1]]
    frame = spark.createDataFrame([*links, links[0], ("n001", "n001"), (None, "n001")], "a string, b string")
    assert dict(connected_components(frame).collect()) == plain_components(links)
    assert connected_components(frame.limit(0)).count() == 0


def test_workspaces_are_grouped_by_shared_users(spark):
    old = IN_WINDOW - 60 * DAY
    usage = [
        usage_row("w3", "a1", "edit", 40 * CREDIT), usage_row("w2", "a1", "edit", 1, old), usage_row("w2", "a2", "edit", 15 * CREDIT),
        usage_row("w1", "a2", "edit", 5 * CREDIT), usage_row("w1", "staff", "edit", 1), usage_row("w4", "staff", "edit", 1),
        usage_row("w5", "a3", "edit", None), usage_row("w6", "a3", "edit", 61 * CREDIT), usage_row("paid", "a3", "edit", 1),
        usage_row("paid", "a1", "edit", 1), usage_row("w7", None, "edit", 1), usage_row("w8", None, "edit", 1),
    ]
    workspaces = [workspace_row(f"w{i}", created=datetime(2020, 1, 1)) for i in range(1, 9)] + [workspace_row("paid", plan="pro")]
    accounts = [account_row(a) for a in ("a1", "a2", "a3")] + [account_row("staff", internal=True)]
    found = {tuple(row) for row in workspace_groups(make_tables(spark, usage, [*workspaces, workspaces[0]], accounts), RULES).collect()}
    # Together w1, w2 and w3 have 60 credits and one micro-credit, from a row of a staff account.
    assert found == {
        ("w1", "w1", 3, 5.000001, 60.000001, True), ("w2", "w1", 3, 15.0, 60.000001, True), ("w3", "w1", 3, 40.0, 60.000001, True),
        ("w5", "w5", 2, 0.0, 61.0, False), ("w6", "w5", 2, 61.0, 61.0, False),
    }


def test_a_user_of_thousands_of_workspaces(spark):
    names = [f"w{i:04}" for i in range(4000)]
    usage = usage_frame(spark, [usage_row("w0000", "a1", "edit", 0)])
    usage = spark.createDataFrame([(name,) for name in names], "w string").crossJoin(usage).drop("workspace_id").withColumnRenamed("w", "workspace_id")
    tables = make_tables(spark, workspaces=[workspace_row(name) for name in names], accounts=[account_row("a1")])
    tables = type(tables)(**{**tables.__dict__, "usage": usage.select(*schemas.USAGE.fieldNames())})
    assert workspace_groups(tables, RULES).where("group_id = 'w0000' AND group_workspaces = 4000").count() == 4000


# ---- forecast --------------------------------------------------------------------


def test_a_forecast_ranks_and_ignores_what_comes_later(spark, data_root):
    as_of = AS_OF - 7 * DAY
    usage = load_tables(spark, os.path.join(data_root, "sf0.1")).usage
    rules = RULES.at(as_of)
    found = {row.workspace_id: (row.credits, row.score) for row in threshold_forecast(usage, rules).collect()}
    runs = rolling_workspace_credits(usage, RunSchedule(as_of, as_of + 7 * DAY)).collect()
    now = {row.workspace_id: row.credits for row in runs if row.run_at == as_of and not (row.credits or 0) > 60}
    assert {workspace: credits for workspace, (credits, _) in found.items()} == now
    crossing = {row.workspace_id for row in runs if row.run_at > as_of and (row.credits or 0) > 60} & set(now)
    scores = [(found[workspace][1], workspace in crossing) for workspace in now]
    high, low = ([score for score, crossed in scores if crossed is side] for side in (True, False))
    assert len(high) >= 30 and len(low) >= 30
    assert sum((a > b) + (a == b) / 2 for a in high for b in low) >= 0.85 * len(high) * len(low)
    share = len(high) / len(scores)
    assert sum((score - crossed) ** 2 for score, crossed in scores) / len(scores) < share * (1 - share)

    before = usage.where(usage.created_at < as_of)
    again = {row.workspace_id: (row.credits, row.score) for row in threshold_forecast(before, rules).collect()}
    assert again.keys() == found.keys() and all(again[w] == pytest.approx(found[w], abs=1e-6) for w in again)


def test_a_forecast_without_earlier_runs(spark):
    usage = usage_frame(spark, [usage_row("w1", "a", "edit", 60 * CREDIT), usage_row("w2", "a", "edit", None), usage_row("w3", "a", "edit", 61 * CREDIT)])
    assert {tuple(row) for row in threshold_forecast(usage, RULES).collect()} == {("w1", 60.0, 0.0), ("w2", None, 0.0)}
    assert threshold_forecast(usage.limit(0), RULES).count() == 0


# ---- outreach --------------------------------------------------------------------


def test_outcomes_count_both_weeks_to_the_microsecond(spark):
    sent = datetime(2026, 6, 22, 9)
    times = [sent - 7 * DAY - MOMENT, sent - 7 * DAY, sent - MOMENT, sent, sent + 7 * DAY - MOMENT, sent + 7 * DAY]
    usage = [usage_row("w", "a1", "edit", 10**i * CREDIT, created) for i, created in enumerate(times)]
    crm = [("L1", "A1@mail.example", sent), ("L2", "a2@mail.example", sent - MOMENT), ("L3", "a3@mail.example", None), ("L4", "", None)]
    tables = make_tables(spark, [*usage, usage[2]], accounts=[account_row(f"a{i}") for i in range(1, 5)], crm_leads=crm)
    sends = [("a1", "w", sent + DAY), ("a1", "w", sent), ("a2", "w", sent + MOMENT), ("a3", "w", sent), ("a4", "w", sent), (None, "w", sent)]
    tables = type(tables)(**{**tables.__dict__, "sent_ledger": ledger_frame(spark, sends)})
    found = {row.account_id: tuple(row)[1:] for row in outreach_outcomes(tables, sent + 7 * DAY).collect()}
    assert found == {
        "a1": (sent, 210.0, 11000.0, 3, 2, True, "added_after"),
        "a2": (sent + MOMENT, 0.0, 0.0, 0, 0, False, "known_before"),
        "a3": (sent, 0.0, 0.0, 0, 0, True, "known_before"),
        "a4": (sent, 0.0, 0.0, 0, 0, True, "none"),
    }


def test_sends_are_judged_by_what_their_run_saw(spark):
    run = datetime(2026, 6, 20, 9)
    usage = [
        usage_row("w1", "a1", "edit", 61 * CREDIT, run - DAY),
        usage_row("w2", "a2", "edit", 61 * CREDIT, run - DAY, loaded=run),  # landed too late for the run
        usage_row("w3", "a3", "edit", 61 * CREDIT, run - 7 * DAY),
        usage_row("w3", "a4", "edit", 1, run - 7 * DAY - MOMENT),
    ]
    tables = make_tables(spark, usage, [workspace_row(f"w{i}") for i in (1, 2, 3)], [account_row(f"a{i}") for i in (1, 2, 3, 4)])
    sends = [
        ("a1", "w1", run), ("a1", "w1", run + DAY - MOMENT), ("a1", "w9", run + DAY), ("a2", "w2", run), ("a2", None, run + DAY),
        ("a3", "w3", run + timedelta(hours=1)), ("a3", "w1", run), ("a4", "w3", run), (None, "w1", run), (None, "w1", run), (None, None, run - MOMENT),
    ]
    tables = type(tables)(**{**tables.__dict__, "sent_ledger": ledger_frame(spark, sends)})
    found = {(r.account_id, r.workspace_id, (r.run_at - run).days): (r.records, r.verdict) for r in send_audit(tables, RULES).collect()}
    assert found == {
        ("a1", "w1", 0): (2, "qualified"), ("a1", "w9", 1): (1, "already_sent"),
        ("a2", "w2", 0): (1, "unexplained"), ("a2", None, 1): (1, "already_sent"),
        ("a3", "w3", 0): (1, "qualified"), ("a3", "w1", 0): (1, "unexplained"), ("a4", "w3", 0): (1, "unexplained"),
        (None, "w1", 0): (2, "no_account"), (None, None, -1): (1, "no_account"),
    }
    assert send_audit(make_tables(spark), RULES).count() == 0


def test_records_of_all_sends_are_counted(spark, data_root):
    tables = load_tables(spark, os.path.join(data_root, "sf0.01"))
    assert send_audit(tables, RULES).agg({"records": "sum"}).first()[0] == tables.sent_ledger.count()


def test_leads_that_repeats_made_or_hid(spark):
    loaded = IN_WINDOW + DAY
    usage = [
        usage_row("w1", "a1", "edit", 40 * CREDIT, cid="c1"), usage_row("w1", "a1", "edit", 40 * CREDIT, cid="c1"),
        usage_row("w2", "a2", "edit", 90 * CREDIT, cid="c2"), usage_row("w2", "a2", "edit", -20 * CREDIT, cid="c3"),
        usage_row("w2", "a2", "edit", -20 * CREDIT, loaded=loaded, cid="c3"),
        usage_row("w3", "a3", "edit", 70 * CREDIT, cid="c4"), usage_row("w3", "a3", "edit", 65 * CREDIT, loaded=loaded, cid="c4"),
        usage_row("w4", "a4", "edit", 70 * CREDIT, cid="c5"), usage_row("w4", "a4", "edit", 70 * CREDIT, IN_WINDOW - 30 * DAY, loaded, "c5"),
    ]
    people = [account_row(f"a{i}") for i in (1, 2, 3, 4)]
    tables = make_tables(spark, usage, [workspace_row(f"w{i}") for i in (1, 2, 3, 4)], [*people, account_row("a3", phone="1")])
    found = {tuple(row)[1:] for row in repeat_usage_leads(tables, RULES).collect()}
    assert found == {
        ("a1", "lost", 80.0, None, 80.0, None), ("a2", "gained", None, 70.0, None, 70.0),
        ("a3", "kept", 135.0, 65.0, 135.0, 65.0), ("a4", "lost", 140.0 - 70.0, None, 70.0, None),
    }


# ---- CRM standing and payload text ------------------------------------------------


def test_crm_standing(spark):
    emails = {
        "a1": "Ann@acme.example", "a2": " Bob+news@acme.example", "a3": "cleo@acme.example", "a4": "dan@mail.example",
        "a5": "no-at-sign", "a6": "eve@", "a7": "fay@new.example", "a8": "x@y@Acme.example",
    }
    usage = [usage_row("w", account, "edit", 70 * CREDIT) for account in emails]
    leads = [("L1", "ANN@acme.example", None), ("L2", "bob@ACME.example ", None), ("L3", "bob+a+b@acme.example", None), ("L4", None, None)]
    contacts = [("C1", "other@mail.example", None), ("C2", "eve@ ", None), ("C3", "", None)]
    tables = make_tables(spark, usage, [workspace_row("w")], [account_row(*pair) for pair in emails.items()], leads, contacts)
    found = {r.account_id: (r.crm_status, r.company_records) for r in lead_crm_status(qualified_leads(tables, RULES), tables.crm_leads, tables.crm_contacts).collect()}
    assert found == {
        "a1": ("known", 3), "a2": ("respelled", 3), "a3": ("company", 3), "a4": ("new", 0),
        "a5": ("new", 0), "a6": ("new", 0), "a7": ("new", 0), "a8": ("company", 3),
    }


def test_json_text_byte_for_byte(spark):
    control = "".join(map(chr, range(32)))
    texts = ["plain", "", None, 'quote " slash / back \\ \\n', control, "Zoë 😀 \x7f ", "a\\u0001b"]
    rows = spark.createDataFrame([(i, text, text) for i, text in enumerate(texts)], "n bigint, s string, t string")
    rows = rows.selectExpr("*", "TIMESTAMP_NTZ'2026-06-29 09:00:00.999999' AS at", "CAST(n - 1.000001 AS decimal(28,6)) AS d")
    short = {"\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f", "\r": "\\r", '"': '\\"', "\\": "\\\\"}

    def quoted(text):
        return "null" if text is None else '"' + "".join(short.get(c) or (f"\\u{ord(c):04x}" if c < " " else c) for c in text) + '"'

    decimals = ["-1.000001", "-0.000001", *(f"{i}.999999" for i in range(5))]
    expected = [
        f'{{"n":{i},"s":{quoted(text)},"t":{quoted(text)},"at":"2026-06-29T09:00:00.999Z","d":{decimals[i]}}}'
        for i, text in enumerate(texts)
    ]
    found = [row.json for row in with_json(rows, ["n", "s", "t", "at", "d"], "json").orderBy("n").collect()]
    assert found == expected
    assert [json.loads(text)["s"] for text in found] == texts
    amounts = spark.sql("SELECT CAST(v AS decimal(28,6)) AS v FROM VALUES (60), (0.25), (0), (-1.000001), (100), (9000000000000.5) AS t(v)")
    assert [row[0] for row in amounts.select(json_decimal(amounts.v)).collect()] == ["60", "0.25", "0", "-1.000001", "100", "9000000000000.5"]


def test_payload_texts_hold_exact_amounts_in_delivery_order(spark):
    from leadwright.functions.columns import exact_credits

    usage = [usage_row("w1", "a1", "edit", 70_000_001), usage_row("w2", "a2", "upscale", 80 * CREDIT), usage_row("w2", "a3", "generate", 250_000)]
    tables = make_tables(spark, usage, [workspace_row("w1"), workspace_row("w2", seats=None)], [account_row(f"a{i}") for i in (1, 2, 3)])
    texts = lead_payload_text(qualified_leads(tables, RULES, amount=exact_credits)).orderBy("position").collect()
    assert [row.position for row in texts] == [1, 2, 3]
    leads = [json.loads(row.lead_json) for row in texts]
    assert [lead["account_id"] for lead in leads] == ["a2", "a3", "a1"] and list(leads[0]) == schemas.LEAD_COLUMNS
    assert '"workspace_total_credits":80.25,"user_credits":0.25,"user_actions":1,' in texts[1].lead_json
    assert '"edit_credits":70.000001,"edit_actions":1,"i2v_credits":null' in texts[2].lead_json
    assert '"workspace_created_at":"2026-04-01T00:00:00.000Z","billable_accounts":null,' in texts[0].lead_json
