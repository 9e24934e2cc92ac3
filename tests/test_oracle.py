"""Each job against its equivalent SQL, run by DuckDB over the same parquet tables."""

from __future__ import annotations

import os

import pytest

from compare import compare, duck
from leadwright import jobs
from leadwright.functions.sqltext import render
from leadwright.operators import usage_sql as U
from leadwright.plans import audience_sql as A
from leadwright.plans import outreach_sql as O
from leadwright.streaming import stream_sql as S

R = jobs.STANDARD_RULES

CASES = {
    "trailing_usage": (jobs.trailing_usage, lambda: render(U.TRAILING_USAGE_SQL, R)),
    "workspace_credits": (jobs.workspace_credits, lambda: render(U.WORKSPACE_CREDITS_SQL, R)),
    "workspaces_above_threshold": (
        jobs.workspaces_above_threshold,
        lambda: render(U.WORKSPACES_ABOVE_THRESHOLD_SQL, R),
    ),
    "qualifying_usage": (jobs.qualifying_usage, lambda: render(U.QUALIFYING_USAGE_SQL, R)),
    "capability_usage": (jobs.capability_usage, lambda: render(U.CAPABILITY_USAGE_SQL, R)),
    "user_totals": (jobs.user_totals, lambda: render(U.USER_TOTALS_SQL, R)),
    "capability_pivot": (jobs.capability_pivot, lambda: render(U.CAPABILITY_PIVOT_SQL, R)),
    "positive_users": (jobs.positive_users, lambda: render(U.POSITIVE_USERS_SQL, R)),
    "top_users_per_workspace": (jobs.top_users_per_workspace, lambda: render(U.TOP_USERS_PER_WORKSPACE_SQL, R)),
    "eligible_workspaces": (jobs.eligible_workspaces, lambda: render(U.ELIGIBLE_WORKSPACES_SQL, R)),
    "eligible_accounts": (jobs.eligible_accounts, lambda: render(U.ELIGIBLE_ACCOUNTS_SQL, R)),
    "blocked_accounts": (jobs.blocked_accounts, lambda: render(U.BLOCKED_ACCOUNTS_SQL, R)),
    "earliest_crm_lead": (jobs.earliest_crm_lead, lambda: render(U.EARLIEST_CRM_LEAD_SQL, R)),
    "earliest_crm_contact": (jobs.earliest_crm_contact, lambda: render(U.EARLIEST_CRM_CONTACT_SQL, R)),
    "account_crm_match": (jobs.account_crm_match, lambda: render(U.ACCOUNT_CRM_MATCH_SQL, R)),
    "crm_duplicate_emails": (jobs.crm_duplicate_emails, lambda: render(U.CRM_DUPLICATE_EMAILS_SQL, R)),
    "dimension_conflicts": (jobs.dimension_conflicts, lambda: render(U.DIMENSION_CONFLICTS_SQL, R)),
    "orphan_usage": (jobs.orphan_usage, lambda: render(U.ORPHAN_USAGE_SQL, R)),
    "sent_account_keys": (jobs.sent_account_keys, lambda: render(U.SENT_ACCOUNT_KEYS_SQL, R)),
    "ledger_resends": (jobs.ledger_resends, lambda: render(U.LEDGER_RESENDS_SQL, R)),
    "workspace_daily_credits": (jobs.workspace_daily_credits, lambda: render(U.WORKSPACE_DAILY_CREDITS_SQL, R)),
    "capability_daily_credits": (jobs.capability_daily_credits, lambda: render(U.CAPABILITY_DAILY_CREDITS_SQL, R)),
    "workspace_capability_credits": (
        jobs.workspace_capability_credits,
        lambda: render(U.WORKSPACE_CAPABILITY_CREDITS_SQL, R),
    ),
    "workspace_activity": (jobs.workspace_activity, lambda: render(U.WORKSPACE_ACTIVITY_SQL, R)),
    "refund_summary": (jobs.refund_summary, lambda: render(U.REFUND_SUMMARY_SQL, R)),
    "usage_redeliveries": (jobs.usage_redeliveries, lambda: render(U.USAGE_REDELIVERIES_SQL, R)),
    "usage_quality_report": (jobs.usage_quality_report, lambda: render(U.USAGE_QUALITY_REPORT_SQL, R)),
    "rolling_workspace_credits": (
        jobs.rolling_workspace_credits,
        lambda: render(U.ROLLING_WORKSPACE_CREDITS_SQL, R, jobs.USAGE_SCHEDULE),
    ),
    "first_qualification": (
        jobs.first_qualification,
        lambda: render(U.FIRST_QUALIFICATION_SQL, R, jobs.USAGE_SCHEDULE),
    ),
    "late_usage_impact": (jobs.late_usage_impact, lambda: render(U.LATE_USAGE_IMPACT_SQL, R, jobs.USAGE_SCHEDULE)),
    "lead_exclusion_reasons": (jobs.lead_exclusion_reasons, lambda: render(U.LEAD_EXCLUSION_REASONS_SQL, R)),
    "merge_usage": (jobs.merge_usage, lambda: render(O.MERGED_USAGE_SQL, R)),
    "outreach_outcomes": (jobs.outreach_outcomes, lambda: render(O.OUTREACH_OUTCOMES_SQL, R)),
    "company_usage": (jobs.company_usage, lambda: render(A.COMPANY_USAGE_SQL, R)),
    "workspace_retention": (jobs.workspace_retention, lambda: render(A.WORKSPACE_RETENTION_SQL, R)),
    "erase_contacts": (jobs.erase_contacts, lambda: A.contacts_left_sql(jobs.ERASED_DOMAIN)),
    "source_audit": (jobs.source_audit, lambda: render(S.SOURCE_AUDIT_SQL, R)),
    "ingest_usage": (jobs.ingest_usage, lambda: render(S.LANDED_USAGE_SQL, R)),
    "ingest_dimensions": (jobs.ingest_dimensions, lambda: render(S.INGEST_DIMENSIONS_SQL, R)),
    "stream_usage_ingest": (jobs.stream_usage_ingest, lambda: render(S.LANDED_USAGE_SQL, R)),
    "stream_workspace_credits": (jobs.stream_workspace_credits, lambda: render(S.STREAM_WORKSPACE_CREDITS_SQL, R)),
    "stream_capability_hourly": (jobs.stream_capability_hourly, lambda: render(S.STREAM_CAPABILITY_HOURLY_SQL, R)),
    "stream_threshold_alerts": (
        jobs.stream_threshold_alerts,
        lambda: render(S.STREAM_THRESHOLD_ALERTS_SQL, R, jobs.USAGE_SCHEDULE),
    ),
}

# The tables with NULLs, repeated rows and repeated keys exercise every job;
# the regular tables recheck a few.
ODD = sorted(CASES)
REGULAR = ["capability_pivot", "late_usage_impact", "lead_exclusion_reasons", "outreach_outcomes"]


def _odd_dir(root: str) -> str:
    folder = os.path.join(root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables next to the scale folders")
    return folder


@pytest.mark.parametrize("name", ODD)
def test_matches_equivalent_sql_on_odd_rows(spark, data_root, name):
    job, sql = CASES[name]
    folder = _odd_dir(data_root)
    problem = compare(job(spark, folder), duck(folder), sql())
    assert problem is None, problem


@pytest.mark.parametrize("name", REGULAR)
def test_matches_equivalent_sql_at_sf001(spark, data_root, name):
    job, sql = CASES[name]
    folder = os.path.join(data_root, "sf0.01")
    problem = compare(job(spark, folder), duck(folder), sql())
    assert problem is None, problem
