"""Equivalent SQL for the streaming, ingest and audit jobs.

Each statement gives the final table the job reaches once all input has been
read, over the input tables registered as views under their names.
Placeholders in braces are filled by ``leadwright.functions.sqltext.render``.
"""

LANDED_USAGE_SQL = """
SELECT consumption_id, workspace_id, account_id, capability, micro_credits, created_at, loaded_at,
  CAST(created_at AS DATE) AS usage_date
FROM credit_usage WHERE workspace_id IS NOT NULL AND created_at IS NOT NULL
"""

SOURCE_AUDIT_SQL = """
SELECT 'credit_usage' AS source, TRUE AS ok, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS error
FROM credit_usage
UNION ALL SELECT 'workspaces', TRUE, CAST(COUNT(*) AS BIGINT), NULL FROM workspaces
UNION ALL SELECT 'accounts', TRUE, CAST(COUNT(*) AS BIGINT), NULL FROM accounts
UNION ALL SELECT 'crm_leads', TRUE, CAST(COUNT(*) AS BIGINT), NULL FROM crm_leads
UNION ALL SELECT 'crm_contacts', TRUE, CAST(COUNT(*) AS BIGINT), NULL FROM crm_contacts
UNION ALL SELECT 'sent_ledger', TRUE, CAST(COUNT(*) AS BIGINT), NULL FROM sent_ledger
"""

INGEST_DIMENSIONS_SQL = """
SELECT 'workspaces' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
  CAST(COUNT(workspace_id) AS BIGINT) AS rows_written, CAST(COUNT(*) - COUNT(workspace_id) AS BIGINT) AS rows_quarantined
FROM workspaces
UNION ALL SELECT 'accounts', COUNT(*), COUNT(account_id), COUNT(*) - COUNT(account_id) FROM accounts
UNION ALL SELECT 'crm_leads', COUNT(*), COUNT(lead_id), COUNT(*) - COUNT(lead_id) FROM crm_leads
UNION ALL SELECT 'crm_contacts', COUNT(*), COUNT(contact_id), COUNT(*) - COUNT(contact_id) FROM crm_contacts
"""

STREAM_WORKSPACE_CREDITS_SQL = """
WITH bounds AS (
  SELECT CAST(CAST(MIN(created_at) AS DATE) AS TIMESTAMP) - INTERVAL 1 DAY AS lo,
         CAST(CAST(MAX(created_at) AS DATE) AS TIMESTAMP) + INTERVAL 9 DAY AS hi FROM credit_usage
),
ends AS (
  SELECT lo + INTERVAL 9 HOUR + i * INTERVAL 1 DAY AS window_end
  FROM bounds, range(CAST(date_diff('day', lo, hi) AS BIGINT)) t(i)
)
SELECT u.workspace_id, e.window_end, CAST(SUM(u.micro_credits) AS DOUBLE) / 1e6 AS credits,
  CAST(COUNT(*) AS BIGINT) AS actions
FROM ends e JOIN credit_usage u
  ON u.created_at >= e.window_end - INTERVAL 7 DAY AND u.created_at < e.window_end
GROUP BY u.workspace_id, e.window_end
"""

STREAM_CAPABILITY_HOURLY_SQL = """
WITH per AS (SELECT loaded_at, MAX(created_at) AS mc FROM credit_usage GROUP BY loaded_at),
pr AS (SELECT loaded_at, MAX(mc) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
       FROM per)
SELECT date_trunc('hour', u.created_at) AS hour_start, u.capability, CAST(COUNT(*) AS BIGINT) AS actions,
  CAST(SUM(u.micro_credits) AS DOUBLE) / 1e6 AS credits
FROM credit_usage u JOIN pr ON u.loaded_at = pr.loaded_at
WHERE pr.m IS NULL OR NOT (u.created_at < pr.m - INTERVAL 2 HOUR)
GROUP BY 1, 2
"""

STREAM_THRESHOLD_ALERTS_SQL = """
WITH runs AS (SELECT i AS run_k, TIMESTAMP '{first_run}' + i * INTERVAL 1 DAY AS run_at FROM range({n_runs}) t(i)),
t AS (
  SELECT u.workspace_id, r.run_at, SUM(u.micro_credits) AS m
  FROM runs r JOIN credit_usage u ON u.loaded_at < r.run_at AND u.created_at >= r.run_at - INTERVAL 7 DAY
  GROUP BY u.workspace_id, r.run_at
  HAVING SUM(u.micro_credits) > {threshold_micros}
)
SELECT workspace_id, MIN(run_at) AS alert_run_at, CAST(arg_min(m, run_at) AS DOUBLE) / 1e6 AS credits
FROM t GROUP BY workspace_id
"""
