"""Equivalent SQL for company usage, workspace retention and erased contacts."""

from .crm_standing import FREE_MAIL_DOMAINS

_FREE_MAIL = ", ".join(f"'{domain}'" for domain in FREE_MAIL_DOMAINS)
_DOMAIN = "nullif(regexp_extract(trim(lower(email), ' '), '@([^@]+)$', 1), '')"

COMPANY_USAGE_SQL = f"""
WITH people AS (
    SELECT DISTINCT account_id, {_DOMAIN} AS company FROM accounts
    WHERE is_internal_account = FALSE AND email IS NOT NULL AND NOT ({{blocked_email}})
        AND {_DOMAIN} NOT IN ({_FREE_MAIL})
), used AS (
    SELECT p.company, u.* FROM credit_usage u JOIN people p ON p.account_id = u.account_id
    WHERE u.created_at >= TIMESTAMP '{{window_start}}' AND u.workspace_id IN (
        SELECT workspace_id FROM workspaces WHERE is_internal_workspace = FALSE AND lower(plan) = '{{plan}}')
), records AS (
    SELECT {_DOMAIN} AS company, COUNT(*) AS n
    FROM (SELECT email FROM crm_leads UNION ALL SELECT email FROM crm_contacts) GROUP BY 1
)
SELECT used.company, COUNT(DISTINCT account_id) AS people, COUNT(DISTINCT workspace_id) AS workspaces,
    CAST(SUM(micro_credits) AS DOUBLE) / 1e6 AS credits,
    COUNT(DISTINCT account_id) FILTER (account_id IN (SELECT account_id FROM sent_ledger WHERE account_id IS NOT NULL))
        AS people_sent,
    COALESCE(ANY_VALUE(records.n), 0) AS crm_records
FROM used LEFT JOIN records ON records.company = used.company GROUP BY used.company
"""

WORKSPACE_RETENTION_SQL = """
WITH members AS (
    SELECT workspace_id, MIN(workspace_created_at) AS c FROM workspaces
    WHERE is_internal_workspace = FALSE AND lower(plan) = '{plan}' AND workspace_created_at >= TIMESTAMP '{created_since}'
    GROUP BY workspace_id
), weeks AS (
    SELECT workspace_id, CAST(date_trunc('week', c) AS DATE) AS cohort_week, CAST(k AS INTEGER) AS week_no,
        c + to_days(CAST(7 * k AS INTEGER)) AS week_start, c + to_days(CAST(7 * k + 7 AS INTEGER)) AS week_end
    FROM members, range(60) AS r(k)
    WHERE c + to_days(CAST(7 * k + 7 AS INTEGER)) <= TIMESTAMP '{as_of}'
), lived AS (
    SELECT w.workspace_id, cohort_week, week_no, COUNT(u.workspace_id) AS n, SUM(u.micro_credits) AS micro
    FROM weeks w LEFT JOIN credit_usage u
        ON u.workspace_id = w.workspace_id AND u.created_at >= week_start AND u.created_at < week_end
    GROUP BY ALL
)
SELECT cohort_week, week_no, COUNT(*) AS workspaces, COUNT(*) FILTER (n > 0) AS active,
    COALESCE(CAST(SUM(micro) AS DOUBLE) / 1e6, 0) AS credits
FROM lived GROUP BY cohort_week, week_no
"""


def contacts_left_sql(domain: str) -> str:
    """Ids and addresses left in the contact tables without the people of ``domain``."""
    erased = f"(SELECT account_id FROM accounts WHERE domain = '{domain}')"
    known = f"(SELECT trim(lower(email), ' ') FROM accounts WHERE account_id IN {erased} AND trim(email, ' ') <> '')"
    crm = "SELECT '{0}', {1}, email FROM {0} WHERE (trim(lower(email), ' ') IN " + known + ") IS NOT TRUE"
    return f"""
SELECT 'accounts' AS table_name, account_id AS id, email FROM accounts WHERE account_id NOT IN {erased}
UNION ALL {crm.format("crm_leads", "lead_id")}
UNION ALL {crm.format("crm_contacts", "contact_id")}
UNION ALL SELECT 'sent_ledger', account_id, CASE WHEN (account_id IN {erased}) IS NOT TRUE THEN email END FROM sent_ledger
"""
