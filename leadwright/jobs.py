"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
input tables (``<name>.parquet``) and returns a DataFrame.

They evaluate the standard reporting run configured below: the daily 09:00
run of 2026-06-29 with the default rules, and daily replays over the spring
of 2026. Pass other parameters to the underlying functions for other runs.
"""

from __future__ import annotations

import os
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import LeadRules, RunSchedule
from .functions.columns import exact_credits, ntz
from .functions.materialize import materialize
from .operators import crm as crm_ops
from .operators import eligibility as elig
from .operators import ledger as ledger_ops
from .operators import quality, reports
from .operators import usage as usage_ops
from .plans import (
    companies,
    configured,
    crm_standing,
    delivery_run,
    forecast,
    lead_views,
    outreach,
    repeats,
    replay,
    retention,
)
from .plans import leads as lead_plans
from .plans import workspace_groups as groups
from .schemas import TABLE_SCHEMAS
from .session import new_run_dir
from .sinks import erasure, ledger_writer, payload, payload_text, webhook
from .sinks.ledgers import CatalogLedger
from .sources import audit, ingest, merge
from .sources.tables import Tables, load_tables, read_table, table_path
from .streaming import capability_hourly, usage_ingest
from .streaming import runs as stream_runs
from .streaming import workspace_credits as stream_credits

# The standard run: as_of, and the two replay schedules (lead replays start
# with the first sends; usage series start two weeks earlier).
STANDARD_RULES = LeadRules(as_of=datetime(2026, 6, 29, 9, 0, 0))
LEAD_SCHEDULE = RunSchedule(first_run=datetime(2026, 3, 23, 9, 0, 0), last_run=datetime(2026, 6, 29, 9, 0, 0))
USAGE_SCHEDULE = RunSchedule(first_run=datetime(2026, 3, 9, 9, 0, 0), last_run=datetime(2026, 6, 29, 9, 0, 0))
SWEEP_THRESHOLDS = (0.0, 10.0, 30.0, 60.0, 100.0, 250.0, 1000.0)
CHUNK_ROWS = 10_000
FORECAST_AS_OF = datetime(2026, 6, 22, 9, 0, 0)
LOAD_CUTS = (datetime(2026, 6, 1), datetime(2026, 6, 22, 9, 0, 0))
LEDGER_WEEK = RunSchedule(first_run=datetime(2026, 6, 23, 9, 0, 0), last_run=datetime(2026, 6, 29, 9, 0, 0))
ERASED_DOMAIN = "tallpine.example"
THRESHOLD_SETTINGS = [None, "", "0", "60", "12.5", "abc"]


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return load_tables(spark, tables_dir)


def _window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_ops.trailing_window(_tables(spark, tables_dir).usage, STANDARD_RULES)


# ---- usage --------------------------------------------------------------


def trailing_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _window(spark, tables_dir)


def workspace_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_ops.workspace_credits(_window(spark, tables_dir))


def workspaces_above_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_ops.workspaces_above_threshold(_window(spark, tables_dir), STANDARD_RULES)


def qualifying_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_ops.qualifying_usage(_window(spark, tables_dir), STANDARD_RULES)


def capability_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_ops.capability_usage(_window(spark, tables_dir), STANDARD_RULES)


def user_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_ops.user_totals(_window(spark, tables_dir), STANDARD_RULES)


def capability_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_ops.capability_pivot(_window(spark, tables_dir), STANDARD_RULES)


def positive_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_ops.positive_users(_window(spark, tables_dir), STANDARD_RULES)


# ---- dimensions and CRM -------------------------------------------------


def eligible_workspaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elig.eligible_workspaces(_tables(spark, tables_dir).workspaces, STANDARD_RULES)


def eligible_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elig.eligible_accounts(_tables(spark, tables_dir).accounts, STANDARD_RULES)


def blocked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elig.blocked_accounts(_tables(spark, tables_dir).accounts, STANDARD_RULES)


def earliest_crm_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crm_ops.earliest_crm_lead(_tables(spark, tables_dir).crm_leads)


def earliest_crm_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crm_ops.earliest_crm_contact(_tables(spark, tables_dir).crm_contacts)


def account_crm_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return crm_ops.account_crm_match(t.accounts, t.crm_leads, t.crm_contacts)


def crm_duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return crm_ops.crm_duplicate_emails(t.crm_leads, t.crm_contacts)


# ---- leads --------------------------------------------------------------


def qualified_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_plans.qualified_leads(_tables(spark, tables_dir), STANDARD_RULES)


def net_new_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_plans.net_new_leads(_tables(spark, tables_dir), STANDARD_RULES)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_plans.run_summary(_tables(spark, tables_dir), STANDARD_RULES)


def ordered_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_views.ordered_leads(lead_plans.qualified_leads(_tables(spark, tables_dir), STANDARD_RULES))


def lead_crm_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_views.lead_crm_coverage(lead_plans.qualified_leads(_tables(spark, tables_dir), STANDARD_RULES))


def multi_workspace_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_views.multi_workspace_leads(
        lead_plans.qualified_leads(_tables(spark, tables_dir), STANDARD_RULES)
    )


def workspace_lead_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return lead_views.workspace_lead_summary(lead_plans.qualified_leads(t, STANDARD_RULES), t.sent_ledger)


def capability_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.capability_adoption(lead_plans.qualified_leads(_tables(spark, tables_dir), STANDARD_RULES))


def lead_exclusion_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_views.lead_exclusion_reasons(_tables(spark, tables_dir), STANDARD_RULES)


def lead_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_views.lead_funnel(_tables(spark, tables_dir), STANDARD_RULES)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_views.threshold_sweep(_tables(spark, tables_dir), STANDARD_RULES, SWEEP_THRESHOLDS)


def top_users_per_workspace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_users_per_workspace(usage_ops.positive_users(_window(spark, tables_dir), STANDARD_RULES))


def workspace_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.workspace_groups(_tables(spark, tables_dir), STANDARD_RULES)


def threshold_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.threshold_forecast(_tables(spark, tables_dir).usage, STANDARD_RULES.at(FORECAST_AS_OF))


def repeat_usage_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeats.repeat_usage_leads(_tables(spark, tables_dir), STANDARD_RULES)


def lead_crm_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    leads = lead_plans.qualified_leads(t, STANDARD_RULES)
    return crm_standing.lead_crm_status(leads, t.crm_leads, t.crm_contacts)


def company_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_usage(_tables(spark, tables_dir), STANDARD_RULES)


def workspace_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return retention.workspace_retention(t.usage, t.workspaces, STANDARD_RULES)


# ---- ledger -------------------------------------------------------------


def outreach_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outreach.outreach_outcomes(_tables(spark, tables_dir), STANDARD_RULES.as_of)


def send_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outreach.send_audit(_tables(spark, tables_dir), STANDARD_RULES)


def sent_account_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.sent_account_keys(_tables(spark, tables_dir).sent_ledger)


def ledger_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.ledger_resends(_tables(spark, tables_dir).sent_ledger)


# ---- usage reports and audits ------------------------------------------


def workspace_daily_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.workspace_daily_credits(_tables(spark, tables_dir).usage)


def capability_daily_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.capability_daily_credits(_tables(spark, tables_dir).usage)


def workspace_capability_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.workspace_capability_credits(_window(spark, tables_dir))


def workspace_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.workspace_activity(usage_ops.trailing_window(t.usage, STANDARD_RULES), t.workspaces)


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.refund_summary(_window(spark, tables_dir))


def approx_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_active_accounts(_window(spark, tables_dir))


def approx_credit_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_credit_quantiles(_window(spark, tables_dir))


def orphan_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.orphan_usage(t.usage, t.workspaces, t.accounts)


def dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.dimension_conflicts(t.workspaces, t.accounts)


def usage_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.usage_redeliveries(_tables(spark, tables_dir).usage)


def usage_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.usage_quality_report(_tables(spark, tables_dir).usage)


# ---- daily runs replayed -------------------------------------------------


def rolling_workspace_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay.rolling_workspace_credits(_tables(spark, tables_dir).usage, USAGE_SCHEDULE)


def first_qualification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay.first_qualification(_tables(spark, tables_dir).usage, USAGE_SCHEDULE, STANDARD_RULES)


def late_usage_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay.late_usage_impact(_tables(spark, tables_dir).usage, USAGE_SCHEDULE, STANDARD_RULES)


def daily_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay.daily_replay(_tables(spark, tables_dir), STANDARD_RULES, LEAD_SCHEDULE)


def replay_as_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay.replay_as_loaded(_tables(spark, tables_dir), STANDARD_RULES, LEAD_SCHEDULE)


def replay_run_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay.replay_run_summaries(_tables(spark, tables_dir), STANDARD_RULES, LEAD_SCHEDULE)


# ---- delivery, ledger and sources ----------------------------------------


def _seeded_ledger(spark: SparkSession, tables_dir: str, run_dir: str) -> str:
    """A writable ledger folder under ``run_dir``, starting from the given ledger."""
    ledger_dir = f"{run_dir}/ledger"
    ledger_writer.seed_ledger(spark, _tables(spark, tables_dir).sent_ledger, ledger_dir)
    return ledger_dir


def lead_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = materialize(lead_plans.net_new_leads(_tables(spark, tables_dir), STANDARD_RULES))
    return payload.lead_payload(leads, CHUNK_ROWS)


def lead_payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = lead_plans.net_new_leads(_tables(spark, tables_dir), STANDARD_RULES, amount=exact_credits)
    return payload_text.lead_payload_text(leads)


def deliver_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the standard run's payload chunks to a folder receiver; one status row per chunk."""
    run_dir = new_run_dir(spark, "deliver-leads")
    chunks = lead_payload(spark, tables_dir)
    statuses = webhook.deliver(chunks, webhook.FolderTransport(f"{run_dir}/webhook"), "standard", retry_delay_s=300.0)
    return spark.createDataFrame([tuple(s) for s in statuses], webhook.STATUS_SCHEMA)


def append_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after recording the standard run's net-new leads (once)."""
    run_dir = new_run_dir(spark, "append-ledger")
    ledger_dir = _seeded_ledger(spark, tables_dir, run_dir)
    tables = load_tables(spark, tables_dir, ledger_path=ledger_dir)
    new_path = f"{run_dir}/new_leads"
    lead_plans.net_new_leads(tables, STANDARD_RULES).write.parquet(new_path)
    new = spark.read.parquet(new_path)
    ledger_writer.append_ledger(spark, new, ledger_dir, "standard", STANDARD_RULES.as_of)
    return read_table(spark, ledger_dir, "sent_ledger")


def lead_delivery_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full run at the standard as_of, delivering to a folder receiver."""
    run_dir = new_run_dir(spark, "lead-run")
    ledger_dir = _seeded_ledger(spark, tables_dir, run_dir)
    tables = load_tables(spark, tables_dir, ledger_path=ledger_dir)
    return delivery_run.lead_delivery_run(
        spark,
        tables,
        STANDARD_RULES,
        ledger_dir,
        webhook.FolderTransport(f"{run_dir}/webhook"),
        f"{run_dir}/stage",
        chunk_rows=CHUNK_ROWS,
    )


def ledger_in_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A week of runs over a ledger kept as a catalog table; the table after the last run."""
    run_dir = new_run_dir(spark, "catalog-ledger")
    schema = os.path.basename(run_dir).replace("-", "_")
    tables = _tables(spark, tables_dir)
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{run_dir}/catalog'")
    ledger = CatalogLedger(f"{schema}.sent_ledger")
    tables.sent_ledger.write.saveAsTable(ledger.table)
    delivery_run.scheduled_delivery_runs(
        spark,
        tables,
        STANDARD_RULES,
        LEDGER_WEEK,
        ledger,
        webhook.FolderTransport(f"{run_dir}/webhook"),
        f"{run_dir}/stage",
        chunk_rows=CHUNK_ROWS,
    )
    return ledger.read(spark)


def erase_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of ids and addresses in each table after everybody at one company asked to be erased."""
    target = new_run_dir(spark, "erase-contacts")
    tables = _tables(spark, tables_dir)
    erasure.erase_contacts(tables, tables.accounts.where(F.col("domain") == ERASED_DOMAIN).select("account_id"), target)
    ids = {"accounts": "account_id", "crm_leads": "lead_id", "crm_contacts": "contact_id", "sent_ledger": "account_id"}
    left = [
        read_table(spark, table_path(target, name), name).select(F.lit(name).alias("table_name"), F.col(key).alias("id"), "email")
        for name, key in ids.items()
    ]
    return reduce(DataFrame.unionAll, left)


def configured_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summaries for several threshold settings, over tables named in the catalog."""
    names = {}
    for name in TABLE_SCHEMAS:
        names[name] = f"leadwright_{name}"
        spark.read.parquet(table_path(tables_dir, name)).createOrReplaceTempView(names[name])
    return configured.configured_runs(spark, names, THRESHOLD_SETTINGS, STANDARD_RULES)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["credit_usage", "workspaces", "accounts", "crm_leads", "crm_contacts", "sent_ledger"]
    return audit.source_audit(spark, {n: table_path(tables_dir, n) for n in names})


def ingest_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "ingest-usage")
    return ingest.ingest_usage(
        spark, table_path(tables_dir, "credit_usage"), f"{run_dir}/usage", f"{run_dir}/usage_quarantine"
    )


def merge_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected usage table after merging the usage in the order it was loaded, a few weeks at a time."""
    table = f"{new_run_dir(spark, 'merge-usage')}/usage"
    usage = _tables(spark, tables_dir).usage
    for start, end in zip([None, *LOAD_CUTS], [*LOAD_CUTS, None], strict=True):
        load = usage if start is None else usage.where(F.col("loaded_at") >= ntz(start))
        merge.merge_usage(spark, load if end is None else load.where(F.col("loaded_at") < ntz(end)), table)
    return merge.merged_usage(spark, table)


def ingest_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "ingest-dimensions")
    return ingest.ingest_dimensions(spark, tables_dir, f"{run_dir}/snapshots")


# ---- streaming -------------------------------------------------------------


def stream_usage_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream-usage-ingest")
    return usage_ingest.stream_usage_ingest(
        spark,
        table_path(tables_dir, "credit_usage"),
        f"{run_dir}/usage",
        f"{run_dir}/usage_quarantine",
        f"{run_dir}/checkpoints",
    )


def stream_workspace_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream-workspace-credits")
    return stream_credits.stream_workspace_credits(
        spark, table_path(tables_dir, "credit_usage"), f"{run_dir}/out", f"{run_dir}/checkpoint"
    )


def stream_capability_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream-capability-hourly")
    return capability_hourly.stream_capability_hourly(
        spark, table_path(tables_dir, "credit_usage"), f"{run_dir}/out", f"{run_dir}/checkpoint"
    )


def stream_threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream-threshold-alerts")
    return stream_runs.stream_threshold_alerts(
        spark,
        table_path(tables_dir, "credit_usage"),
        f"{run_dir}/out",
        f"{run_dir}/checkpoint",
        USAGE_SCHEDULE,
        STANDARD_RULES,
        input_complete=True,
    )


def stream_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream-leads")
    ledger_dir = _seeded_ledger(spark, tables_dir, run_dir)
    return stream_runs.stream_leads(
        spark,
        table_path(tables_dir, "credit_usage"),
        _tables(spark, tables_dir),
        f"{run_dir}/out",
        ledger_dir,
        f"{run_dir}/checkpoint",
        webhook.FolderTransport(f"{run_dir}/webhook"),
        LEAD_SCHEDULE,
        STANDARD_RULES,
        chunk_rows=CHUNK_ROWS,
        input_complete=True,
    )
