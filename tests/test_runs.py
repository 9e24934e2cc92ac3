"""Runs repeated, interrupted and fed late: every lead is delivered and recorded once."""

from __future__ import annotations

import io
import json
import os
import urllib.request
import urllib.response
from dataclasses import dataclass
from datetime import timedelta
from email.message import Message

import pytest
from pyspark.errors import StreamingQueryException

from fixtures import AS_OF, IN_WINDOW, RULES, account_row, make_tables, usage_row, workspace_row
from leadwright import schemas
from leadwright.config import LeadRules, RunSchedule
from leadwright.operators.reports import approx_active_accounts
from leadwright.plans.configured import configured_runs
from leadwright.plans.delivery_run import lead_delivery_run
from leadwright.plans.lead_views import threshold_sweep
from leadwright.plans.leads import net_new_leads, run_summary, sent_keys
from leadwright.plans.replay import daily_replay
from leadwright.sinks.ledger_writer import commit_batch, seed_ledger, stage_batch, write_batch_once
from leadwright.sinks.payload import lead_payload
from leadwright.sinks.webhook import DeliveryError, FolderTransport, HttpTransport, post_with_retry
from leadwright.sources.audit import source_audit
from leadwright.sources.ingest import ingest_usage
from leadwright.sources.tables import read_table
from leadwright.streaming.runs import stream_leads, stream_threshold_alerts

MUCH = 100_000_000
DAY = timedelta(days=1)


def tables_of(spark, usage, ledger=()):
    return make_tables(
        spark,
        usage=usage,
        workspaces=[workspace_row(ws) for ws in sorted({row[1] for row in usage})],
        accounts=[account_row(acct) for acct in sorted({row[2] for row in usage})],
        ledger=ledger,
    )


def posted(folder):
    return {name: json.load(open(os.path.join(folder, name))) for name in sorted(os.listdir(folder))}


def test_a_second_run_at_the_same_time_records_late_leads(spark, scratch):
    first = [usage_row("w1", "a1", "edit", MUCH)]
    late = [*first, usage_row("w2", "a2", "edit", MUCH)]
    ledger, hook = f"{scratch}/ledger", f"{scratch}/hook"
    seed_ledger(spark, make_tables(spark).sent_ledger, ledger)

    def run(usage):
        args = (RULES, ledger, FolderTransport(f"file:{hook}"), f"{scratch}/stage")
        return tuple(lead_delivery_run(spark, tables_of(spark, usage), *args, retry_delay_s=0).first())

    assert [run(first), run(late), run(late)] == [(1, 0, 1), (1, 1, 2), (0, 2, 2)]
    assert sorted(row.account_id for row in read_table(spark, ledger, "sent_ledger").collect()) == ["a1", "a2"]
    assert sorted(lead["account_id"] for batch in posted(hook).values() for lead in batch) == ["a1", "a2"]
    assert len(posted(hook)) == 2 and not os.path.exists("file:")


@dataclass(frozen=True)
class FailsOnce:
    """Writes to a folder, but refuses one run's payloads until a marker file exists."""

    folder: str
    run: str

    def post(self, body: str, key: str) -> None:
        marker = f"{self.folder}.failed"
        if self.run in key and not os.path.exists(marker):
            open(marker, "w").close()
            raise ConnectionError("refused for the test")
        FolderTransport(self.folder).post(body, key)


def stream_args(spark, scratch, first_run=AS_OF):
    schedule = RunSchedule(first_run, first_run + 2 * DAY)
    return {
        "spark": spark, "source": f"{scratch}/source", "out_dir": f"{scratch}/out",
        "checkpoint_dir": f"{scratch}/checkpoint", "schedule": schedule, "rules": RULES,
    }


def land(spark, scratch, rows):
    spark.createDataFrame(rows, schemas.USAGE).coalesce(1).write.mode("append").parquet(f"{scratch}/source")


def test_usage_landing_between_two_calls_still_counts(spark, scratch):
    args = stream_args(spark, scratch)
    land(spark, scratch, [usage_row("w1", "a1", "edit", MUCH)])
    assert stream_threshold_alerts(**args).count() == 0  # no row shows that the first run is due
    land(spark, scratch, [usage_row("w2", "a2", "edit", MUCH, loaded=AS_OF + timedelta(hours=1))])
    assert [tuple(row)[:2] for row in stream_threshold_alerts(**args).collect()] == [("w1", AS_OF)]
    alerts = stream_threshold_alerts(**args, input_complete=True).collect()
    assert sorted(tuple(row)[:2] for row in alerts) == [("w1", AS_OF), ("w2", AS_OF + DAY)]


def test_runs_before_a_failed_one_are_not_posted_again(spark, scratch):
    args = stream_args(spark, scratch)
    usage = [
        usage_row(f"w{n}", f"a{n}", "edit", MUCH, created=IN_WINDOW + n * DAY, loaded=IN_WINDOW + n * DAY) for n in range(3)
    ]
    land(spark, scratch, usage)
    tables, ledger, hook = tables_of(spark, usage), f"{scratch}/ledger", f"{scratch}/hook"
    seed_ledger(spark, tables.sent_ledger, ledger)
    args |= {"tables": tables, "ledger_dir": ledger, "transport": FailsOnce(hook, "-1-chunk"), "retry_delay_s": 0, "input_complete": True}

    with pytest.raises(StreamingQueryException, match="refused for the test"):
        stream_leads(**args, attempts=1)
    before = {name: os.stat(f"{hook}/{name}").st_mtime_ns for name in posted(hook)}
    assert len(before) == 1
    sent = stream_leads(**args).collect()
    assert sorted((row.account_id, row.run_at) for row in sent) == [(f"a{n}", AS_OF + n * DAY) for n in range(3)]
    assert [len(batch) for batch in posted(hook).values()] == [1, 1, 1]
    assert all(os.stat(f"{hook}/{name}").st_mtime_ns == time for name, time in before.items())
    assert read_table(spark, ledger, "sent_ledger").count() == 3


def test_a_replay_equals_single_runs(spark):
    usage = [
        usage_row(f"w{n % 3}", f"a{n % 5}", "edit", MUCH * (-1 if n == 6 else 1), created=IN_WINDOW + n * DAY / 2) for n in range(12)
    ]
    schedule, sent, expected = RunSchedule(AS_OF, AS_OF + 5 * DAY), ["a4"], []
    for run_at in schedule.run_times:
        seen = [row for row in usage if row[5] < run_at]
        new = net_new_leads(tables_of(spark, seen, sent), RULES.at(run_at)).collect()
        expected += [(row.account_id, row.workspace_id, row.user_credits, run_at) for row in new]
        sent = [*sent, *(row.account_id for row in new)]
    found = daily_replay(tables_of(spark, usage, ["a4"]), RULES, schedule).collect()
    assert sorted((row.account_id, row.workspace_id, row.user_credits, row.run_at) for row in found) == sorted(expected)


@pytest.mark.parametrize(("chunk_rows", "chunks"), [(1, 14), (2, 7), (3, 5), (100, 1)])
def test_chunks_are_as_many_as_the_rows_need(spark, chunk_rows, chunks):
    leads = net_new_leads(tables_of(spark, [usage_row("w1", f"a{n}", "edit", MUCH) for n in range(14)]), RULES)
    sizes = [row.row_count for row in lead_payload(leads, chunk_rows).collect()]
    assert len(sizes) == chunks and sum(sizes) == 14 and max(sizes) <= chunk_rows


def test_small_groups_are_estimated_closely(spark):
    rows = spark.range(15 * 3000).selectExpr("id % 3000 AS workspace_id", "concat('user', id) AS account_id")
    assert {row.active_accounts for row in approx_active_accounts(rows).selectExpr("round(active_accounts) AS active_accounts").collect()} == {15.0}


def test_a_threshold_listed_twice_counts_once(spark):
    tables = tables_of(spark, [usage_row("w1", "a1", "edit", MUCH)])
    once, twice = (threshold_sweep(tables, RULES, limits).collect() for limits in ([10, 60], [60, 10, 60.0]))
    assert sorted(once) == sorted(twice)


def test_files_that_lack_a_column_are_refused(spark, scratch):
    rows = spark.createDataFrame([usage_row("w1", "a1", "edit", 1)], schemas.USAGE)
    rows.write.parquet(f"{scratch}/usage")
    rows.drop("micro_credits").write.mode("append").parquet(f"{scratch}/usage")
    with pytest.raises(ValueError, match="micro_credits"):
        ingest_usage(spark, f"{scratch}/usage", f"{scratch}/table", f"{scratch}/quarantine")
    ledger = make_tables(spark, ledger=["a1"]).sent_ledger
    ledger.write.parquet(f"{scratch}/ledger")
    assert sent_keys(read_table(spark, f"{scratch}/ledger", "sent_ledger")).count() == 1
    ledger.drop("account_id").write.mode("append").parquet(f"{scratch}/ledger")
    with pytest.raises(Exception, match="no column account_id"):
        sent_keys(read_table(spark, f"{scratch}/ledger", "sent_ledger")).collect()


def test_of_two_writers_of_one_batch_one_wins(spark, scratch):
    staged = [stage_batch(spark.range(n), scratch, "run-1") for n in (3, 5)]
    assert [commit_batch(spark, folder, scratch, "run-1") for folder in staged] == [True, False]
    assert spark.read.option("recursiveFileLookup", "true").parquet(scratch).count() == 3
    assert not write_batch_once(spark, spark.range(7), scratch, "run-1")


def test_a_chosen_batch_is_put_in_place_by_the_next_writer(spark, scratch):
    staged = [stage_batch(spark.range(n), scratch, "run-1") for n in (3, 5)]
    os.mkdir(f"{scratch}/_commits")
    with open(f"{scratch}/_commits/run-1", "w", encoding="utf-8") as marker:
        marker.write(staged[0])
    assert not commit_batch(spark, staged[1], scratch, "run-1")
    assert spark.read.option("recursiveFileLookup", "true").parquet(scratch).count() == 3


class Answers(urllib.request.BaseHandler):
    """Answers requests within this process, in the order given."""

    def __init__(self, *answers):
        self.answers, self.requests = list(answers), []

    def http_open(self, request):
        self.requests.append(request)
        answer = self.answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        response = urllib.response.addinfourl(io.BytesIO(b"made-up answer"), Message(), request.full_url, answer)
        response.msg = "status"
        return response


def test_http_answers(monkeypatch):
    answers = Answers(200, 204, 500, 302, OSError("no route"))
    opener = urllib.request.OpenerDirector()
    for handler in (answers, urllib.request.HTTPErrorProcessor(), urllib.request.HTTPDefaultErrorHandler()):
        opener.add_handler(handler)
    monkeypatch.setattr(urllib.request, "_opener", opener)
    target = HttpTransport("http://hooks.example/leads")
    target.post('[{"name": "é"}]', "run-1-chunk-0")
    sent = answers.requests[0]
    assert (sent.get_method(), sent.data) == ("POST", '[{"name": "é"}]'.encode())
    assert sent.get_header("Idempotency-key") == "run-1-chunk-0"
    assert post_with_retry(target, "[]", "k", 1, 0) == (1, None)
    assert post_with_retry(target, "[]", "k", 1, 0)[1].endswith("answered 500 status: made-up answer")
    with pytest.raises(DeliveryError, match="302"):
        target.post("[]", "k")
    with pytest.raises(Exception, match="no route"):
        target.post("[]", "k")


def test_an_audit_reports_the_whole_error(spark, scratch):
    row = source_audit(spark, {"accounts": f"{scratch}/{'long/' * 300}missing"}).first()
    assert not row.ok and row.row_count is None and "missing" in row.error and len(row.error) > 1000


def test_threshold_settings(spark):
    assert [LeadRules(AS_OF, threshold).threshold for threshold in (None, "", "0", "12.5")] == [60, 60, 0, 12.5]
    tables = tables_of(spark, [usage_row("w1", "a1", "edit", MUCH), usage_row("w2", "a2", "edit", 20_000_000)], ["a1"])
    names = {}
    for name, table in zip(schemas.TABLE_SCHEMAS, (tables.usage, tables.workspaces, tables.accounts, tables.crm_leads, tables.crm_contacts, tables.sent_ledger), strict=True):
        names[name] = f"configured_{name}"
        table.createOrReplaceTempView(names[name])
    found = [tuple(row) for row in configured_runs(spark, names, [None, "12.5", "abc"], RULES).orderBy("setting_no").collect()]
    assert found == [(1, None, True, 60.0, 0, 1, 1), (2, "12.5", True, 12.5, 1, 1, 2), (3, "abc", False, None, None, None, None)]
    assert tuple(run_summary(tables, RULES).first()) == (0, 1, 1)
    for junk in ("1_000", "１", "nan", "inf", "0x10", "1,5"):
        with pytest.raises(ValueError, match="threshold"):
            LeadRules(AS_OF, junk)
    with pytest.raises(Exception, match="no_such_table"):
        configured_runs(spark, names | {"accounts": "no_such_table"}, ["1"], RULES)


def test_further_thresholds_need_no_further_pass(spark):
    tables = tables_of(spark, [usage_row("w1", "a1", "edit", MUCH), usage_row("w2", "a2", "edit", 20_000_000)], [])
    names = {name: f"passes_{name}" for name in schemas.TABLE_SCHEMAS}
    for name, table in zip(schemas.TABLE_SCHEMAS, (tables.usage, tables.workspaces, tables.accounts, tables.crm_leads, tables.crm_contacts, tables.sent_ledger), strict=True):
        table.createOrReplaceTempView(names[name])

    def jobs(label, settings):
        spark.sparkContext.setJobGroup(label, label)
        rows = configured_runs(spark, names, settings, RULES).orderBy("setting_no").collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return [row.total for row in rows], len(spark.sparkContext.statusTracker().getJobIdsForGroup(label))

    one, jobs_of_one = jobs("one setting", ["1"])
    four, jobs_of_four = jobs("four settings", ["1", "20", "19.5", "1e9"])
    assert (one, four) == ([2], [2, 1, 2, 0])
    assert 0 < jobs_of_four < 2 * jobs_of_one
