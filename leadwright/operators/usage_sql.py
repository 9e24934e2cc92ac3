"""Equivalent SQL for the usage, dimension, CRM, ledger and audit jobs.

Each statement restates what the matching DataFrame job returns, over the
input tables registered as views under their names. Placeholders in braces
are filled by ``leadwright.functions.sqltext.render``.
"""

WINDOW_ROWS = "SELECT * FROM credit_usage WHERE created_at >= TIMESTAMP '{window_start}'"

TRAILING_USAGE_SQL = WINDOW_ROWS

WORKSPACE_CREDITS_SQL = (
    "SELECT workspace_id, CAST(SUM(micro_credits) AS DOUBLE) / 1e6 AS workspace_total_credits, "
    "CAST(COUNT(*) AS BIGINT) AS actions FROM (" + WINDOW_ROWS + ") w GROUP BY workspace_id"
)

WORKSPACES_ABOVE_THRESHOLD_SQL = (
    "SELECT workspace_id, CAST(SUM(micro_credits) AS DOUBLE) / 1e6 AS workspace_total_credits "
    "FROM (" + WINDOW_ROWS + ") w GROUP BY workspace_id HAVING SUM(micro_credits) > {threshold_micros}"
)

QUALIFYING_USAGE_SQL = (
    "SELECT w.* FROM (" + WINDOW_ROWS + ") w WHERE w.workspace_id IN "
    "(SELECT workspace_id FROM (" + WINDOW_ROWS + ") x GROUP BY workspace_id "
    "HAVING SUM(micro_credits) > {threshold_micros})"
)

CAPABILITY_USAGE_SQL = (
    "SELECT workspace_id, account_id, capability, CAST(SUM(micro_credits) AS DOUBLE) / 1e6 AS credits, "
    "CAST(COUNT(*) AS BIGINT) AS actions FROM (" + QUALIFYING_USAGE_SQL + ") q "
    "GROUP BY workspace_id, account_id, capability"
)

USER_TOTALS_SQL = (
    "SELECT workspace_id, account_id, CAST(SUM(micro_credits) AS DOUBLE) / 1e6 AS user_credits, "
    "CAST(COUNT(*) AS BIGINT) AS user_actions FROM (" + QUALIFYING_USAGE_SQL + ") q "
    "GROUP BY workspace_id, account_id"
)


def _pivot_cells() -> str:
    # capability spelling -> column prefix, as in the lead row
    pairs = [
        ("edit", "edit"),
        ("imageToVideo", "i2v"),
        ("outpaint", "outpaint"),
        ("generate", "generate"),
        ("removeObject", "removeobj"),
        ("removeBackground", "removebg"),
        ("upscale", "upscale"),
        ("textToVideo", "t2v"),
        ("vectorize", "vectorize"),
    ]
    cells = []
    for cap, prefix in pairs:
        cells.append(f"MAX(CASE WHEN capability = '{cap}' THEN credits END) AS {prefix}_credits")
        cells.append(f"MAX(CASE WHEN capability = '{cap}' THEN actions END) AS {prefix}_actions")
    return ", ".join(cells)


CAPABILITY_PIVOT_SQL = (
    "SELECT workspace_id, account_id, " + _pivot_cells() + " FROM (" + CAPABILITY_USAGE_SQL + ") c "
    "GROUP BY workspace_id, account_id"
)

POSITIVE_USERS_SQL = (
    "WITH q AS (" + QUALIFYING_USAGE_SQL + "), "
    "t AS (SELECT workspace_id, SUM(micro_credits) AS m FROM q GROUP BY workspace_id), "
    "u AS (SELECT workspace_id, account_id, SUM(micro_credits) AS m, COUNT(*) AS n FROM q "
    "WHERE account_id IS NOT NULL GROUP BY workspace_id, account_id) "
    "SELECT u.workspace_id, u.account_id, CAST(t.m AS DOUBLE) / 1e6 AS workspace_total_credits, "
    "CAST(u.m AS DOUBLE) / 1e6 AS user_credits, CAST(u.n AS BIGINT) AS user_actions "
    "FROM u JOIN t ON u.workspace_id = t.workspace_id WHERE u.m > 0"
)

TOP_USERS_PER_WORKSPACE_SQL = (
    "SELECT workspace_id, CAST(rank AS INTEGER) AS rank, account_id, user_credits FROM ("
    "SELECT workspace_id, account_id, user_credits, ROW_NUMBER() OVER (PARTITION BY workspace_id "
    "ORDER BY user_credits DESC, account_id) AS rank FROM (" + POSITIVE_USERS_SQL + ") p) r WHERE rank <= 3"
)

ELIGIBLE_WORKSPACES_SQL = (
    "SELECT DISTINCT * FROM workspaces WHERE is_internal_workspace = FALSE AND lower(plan) = '{plan}' "
    "AND workspace_created_at >= TIMESTAMP '{created_since}'"
)

ELIGIBLE_ACCOUNTS_SQL = (
    "SELECT DISTINCT * FROM accounts WHERE is_internal_account = FALSE AND email IS NOT NULL "
    "AND NOT ({blocked_email})"
)

BLOCKED_ACCOUNTS_SQL = (
    "SELECT DISTINCT account_id, email, {first_blocked_email} AS matched FROM accounts "
    "WHERE is_internal_account = FALSE AND email IS NOT NULL AND ({blocked_email})"
)

EARLIEST_CRM_LEAD_SQL = (
    "SELECT email_key, lead_id, created_at FROM (SELECT lower(email) AS email_key, lead_id, created_at, "
    "ROW_NUMBER() OVER (PARTITION BY lower(email) ORDER BY created_at ASC NULLS FIRST, lead_id) AS rn "
    "FROM crm_leads WHERE email IS NOT NULL AND email <> '') r WHERE rn = 1"
)

EARLIEST_CRM_CONTACT_SQL = (
    "SELECT email_key, contact_id, created_at FROM (SELECT lower(email) AS email_key, contact_id, created_at, "
    "ROW_NUMBER() OVER (PARTITION BY lower(email) ORDER BY created_at ASC NULLS FIRST, contact_id) AS rn "
    "FROM crm_contacts WHERE email IS NOT NULL AND email <> '') r WHERE rn = 1"
)

ACCOUNT_CRM_MATCH_SQL = (
    "WITH a AS (SELECT DISTINCT account_id, email FROM accounts), l AS (" + EARLIEST_CRM_LEAD_SQL + "), "
    "c AS (" + EARLIEST_CRM_CONTACT_SQL + ") "
    "SELECT a.account_id, a.email, l.lead_id AS crm_lead_id, c.contact_id AS crm_contact_id FROM a "
    "LEFT JOIN l ON lower(a.email) = l.email_key LEFT JOIN c ON lower(a.email) = c.email_key"
)

CRM_DUPLICATE_EMAILS_SQL = """
WITH r AS (
  SELECT 'lead' AS source, lower(email) AS email_key, email, created_at FROM crm_leads
  WHERE email IS NOT NULL AND email <> ''
  UNION ALL
  SELECT 'contact', lower(email), email, created_at FROM crm_contacts
  WHERE email IS NOT NULL AND email <> ''
),
g AS (
  SELECT source, email_key, COUNT(*) AS records, COUNT(DISTINCT email) AS spellings,
         COUNT(*) FILTER (WHERE created_at IS NULL) AS null_times, MIN(created_at) AS first_time
  FROM r GROUP BY source, email_key
)
SELECT g.source, g.email_key, CAST(g.records AS BIGINT) AS records, CAST(g.spellings AS BIGINT) AS spellings,
  CAST(g.null_times AS BIGINT) AS null_times,
  (g.null_times = 0 AND (SELECT COUNT(*) FROM r WHERE r.source = g.source AND r.email_key = g.email_key
                         AND r.created_at = g.first_time) >= 2) AS tied_first
FROM g WHERE g.records > 1
"""

DIMENSION_CONFLICTS_SQL = """
SELECT 'workspace' AS kind, workspace_id AS id, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS versions
FROM (SELECT workspace_id, workspace_name, plan, workspace_created_at, billable_accounts, is_internal_workspace,
             COUNT(*) AS n FROM workspaces GROUP BY ALL) v
GROUP BY workspace_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'account', account_id, CAST(SUM(n) AS BIGINT), CAST(COUNT(*) AS BIGINT)
FROM (SELECT account_id, email, first_name, last_name, phone, domain, is_internal_account,
             COUNT(*) AS n FROM accounts GROUP BY ALL) v
GROUP BY account_id HAVING COUNT(*) > 1
"""

ORPHAN_USAGE_SQL = """
SELECT 'workspace' AS kind, workspace_id AS id, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(SUM(micro_credits) AS DOUBLE) / 1e6 AS credits, MIN(created_at) AS first_seen, MAX(created_at) AS last_seen
FROM credit_usage u WHERE NOT EXISTS (SELECT 1 FROM workspaces w WHERE w.workspace_id = u.workspace_id)
GROUP BY workspace_id
UNION ALL
SELECT 'account', account_id, CAST(COUNT(*) AS BIGINT), CAST(SUM(micro_credits) AS DOUBLE) / 1e6,
  MIN(created_at), MAX(created_at)
FROM credit_usage u WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = u.account_id)
GROUP BY account_id
"""

SENT_ACCOUNT_KEYS_SQL = """
SELECT account_id, CAST(COUNT(*) AS BIGINT) AS records, CAST(COUNT(DISTINCT workspace_id) AS BIGINT) AS workspaces,
  MIN(sent_at) AS first_sent_at, MAX(sent_at) AS last_sent_at
FROM sent_ledger WHERE account_id IS NOT NULL GROUP BY account_id
"""

LEDGER_RESENDS_SQL = """
WITH l AS (SELECT * FROM sent_ledger WHERE account_id IS NOT NULL),
v AS (SELECT account_id, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM l) d GROUP BY account_id),
ws AS (SELECT account_id, COUNT(*) AS workspaces FROM (SELECT DISTINCT account_id, workspace_id FROM l) d
       GROUP BY account_id)
SELECT l.account_id, CAST(COUNT(*) AS BIGINT) AS records, CAST(MAX(ws.workspaces) AS BIGINT) AS workspaces,
  CAST(COUNT(*) - MAX(v.versions) AS BIGINT) AS identical_repeats,
  MIN(l.sent_at) AS first_sent_at, MAX(l.sent_at) AS last_sent_at
FROM l JOIN v ON l.account_id = v.account_id JOIN ws ON l.account_id = ws.account_id
GROUP BY l.account_id HAVING COUNT(*) >= 2
"""

WORKSPACE_DAILY_CREDITS_SQL = """
SELECT workspace_id, CAST(created_at AS DATE) AS usage_date, CAST(SUM(micro_credits) AS DOUBLE) / 1e6 AS credits,
  CAST(COUNT(*) AS BIGINT) AS actions, CAST(COUNT(DISTINCT account_id) AS BIGINT) AS active_accounts
FROM credit_usage GROUP BY workspace_id, CAST(created_at AS DATE)
"""

CAPABILITY_DAILY_CREDITS_SQL = """
SELECT CAST(created_at AS DATE) AS usage_date, capability, CAST(SUM(micro_credits) AS DOUBLE) / 1e6 AS credits,
  CAST(COUNT(*) AS BIGINT) AS actions, CAST(COUNT(DISTINCT account_id) AS BIGINT) AS users,
  CAST(COUNT(DISTINCT workspace_id) AS BIGINT) AS workspaces
FROM credit_usage GROUP BY CAST(created_at AS DATE), capability
"""

WORKSPACE_CAPABILITY_CREDITS_SQL = (
    "WITH w AS (" + WINDOW_ROWS + "), "
    "c AS (SELECT workspace_id, capability, SUM(micro_credits) AS m, COUNT(*) AS n FROM w "
    "GROUP BY workspace_id, capability), "
    "t AS (SELECT workspace_id, SUM(micro_credits) AS m FROM w GROUP BY workspace_id) "
    "SELECT c.workspace_id, c.capability, CAST(c.m AS DOUBLE) / 1e6 AS credits, CAST(c.n AS BIGINT) AS actions, "
    "CASE WHEN t.m <> 0 THEN (CAST(c.m AS DOUBLE) / 1e6) / (CAST(t.m AS DOUBLE) / 1e6) END AS share "
    "FROM c JOIN t ON c.workspace_id = t.workspace_id"
)

WORKSPACE_ACTIVITY_SQL = (
    "WITH w AS (" + WINDOW_ROWS + ") "
    "SELECT workspace_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT account_id) AS BIGINT) AS active_accounts, "
    "CAST(COUNT(DISTINCT capability) AS BIGINT) AS capabilities, MIN(created_at) AS first_seen, "
    "MAX(created_at) AS last_seen, (SELECT MAX(billable_accounts) FROM workspaces ws "
    "WHERE ws.workspace_id = w.workspace_id) AS billable_accounts FROM w GROUP BY workspace_id"
)

REFUND_SUMMARY_SQL = (
    "WITH w AS (" + WINDOW_ROWS + ") "
    "SELECT workspace_id, CAST(COUNT(*) FILTER (WHERE micro_credits < 0) AS BIGINT) AS refund_rows, "
    "CAST(SUM(micro_credits) FILTER (WHERE micro_credits < 0) AS DOUBLE) / 1e6 AS refund_credits, "
    "CAST(COALESCE(SUM(micro_credits) FILTER (WHERE micro_credits > 0), 0) AS DOUBLE) / 1e6 AS gross_credits, "
    "CAST(COALESCE(SUM(micro_credits) FILTER (WHERE micro_credits > 0), 0) "
    "+ SUM(micro_credits) FILTER (WHERE micro_credits < 0) AS DOUBLE) / 1e6 AS net_credits "
    "FROM w GROUP BY workspace_id HAVING COUNT(*) FILTER (WHERE micro_credits < 0) > 0"
)

USAGE_REDELIVERIES_SQL = """
WITH g AS (SELECT consumption_id, COUNT(*) AS rows, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
           FROM credit_usage GROUP BY consumption_id HAVING COUNT(*) > 1),
v AS (SELECT consumption_id, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM credit_usage) d GROUP BY consumption_id),
a AS (SELECT consumption_id, COUNT(*) AS value_versions FROM (SELECT DISTINCT consumption_id, workspace_id,
        account_id, capability, micro_credits, created_at FROM credit_usage) d GROUP BY consumption_id),
f AS (SELECT consumption_id, micro_credits, ROW_NUMBER() OVER (PARTITION BY consumption_id ORDER BY loaded_at) AS rn
      FROM credit_usage)
SELECT g.consumption_id, CAST(g.rows AS BIGINT) AS rows, CAST(v.versions AS BIGINT) AS versions,
  a.value_versions = 1 AS values_agree, g.first_loaded_at, g.last_loaded_at,
  CAST((g.rows - 1) * f.micro_credits AS DOUBLE) / 1e6 AS extra_credits
FROM g JOIN v USING (consumption_id) JOIN a USING (consumption_id)
JOIN f ON f.consumption_id = g.consumption_id AND f.rn = 1
"""

USAGE_QUALITY_REPORT_SQL = """
SELECT
  CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_account,
  CAST(COUNT(*) FILTER (WHERE micro_credits IS NULL) AS BIGINT) AS null_amount,
  CAST(COUNT(*) FILTER (WHERE capability IS NULL) AS BIGINT) AS null_capability,
  CAST(COUNT(*) FILTER (WHERE micro_credits < 0) AS BIGINT) AS negative_amount,
  CAST(COUNT(*) FILTER (WHERE micro_credits = 0) AS BIGINT) AS zero_amount,
  CAST(COUNT(*) FILTER (WHERE capability IS NOT NULL AND capability NOT IN ('edit', 'imageToVideo', 'outpaint',
    'generate', 'removeObject', 'removeBackground', 'upscale', 'textToVideo', 'vectorize')) AS BIGINT)
    AS unlisted_capability,
  CAST(COUNT(*) FILTER (WHERE created_at > loaded_at) AS BIGINT) AS future_dated,
  CAST(COUNT(*) FILTER (WHERE loaded_at > created_at + INTERVAL 1 HOUR) AS BIGINT) AS late_loaded,
  CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM credit_usage) d) AS BIGINT) AS repeated_rows,
  CAST((SELECT COUNT(*) FROM (SELECT consumption_id FROM (SELECT DISTINCT * FROM credit_usage) d
        GROUP BY consumption_id HAVING COUNT(*) > 1) x) AS BIGINT) AS redelivered_ids
FROM credit_usage
"""

ROLLING_WORKSPACE_CREDITS_SQL = """
WITH runs AS (SELECT i AS run_k, TIMESTAMP '{first_run}' + i * INTERVAL 1 DAY AS run_at FROM range({n_runs}) t(i))
SELECT u.workspace_id, r.run_at, CAST(SUM(u.micro_credits) AS DOUBLE) / 1e6 AS credits,
  CAST(COUNT(*) AS BIGINT) AS actions
FROM runs r JOIN credit_usage u ON u.created_at >= r.run_at - INTERVAL 7 DAY AND u.created_at < r.run_at
GROUP BY u.workspace_id, r.run_at
"""

FIRST_QUALIFICATION_SQL = (
    "WITH rc AS (SELECT u.workspace_id, r.run_at, SUM(u.micro_credits) AS m FROM "
    "(SELECT i AS run_k, TIMESTAMP '{first_run}' + i * INTERVAL 1 DAY AS run_at FROM range({n_runs}) t(i)) r "
    "JOIN credit_usage u ON u.created_at >= r.run_at - INTERVAL 7 DAY AND u.created_at < r.run_at "
    "GROUP BY u.workspace_id, r.run_at), q AS (SELECT * FROM rc WHERE m > {threshold_micros}) "
    "SELECT workspace_id, MIN(run_at) AS first_run_at, CAST(arg_min(m, run_at) AS DOUBLE) / 1e6 AS credits_then, "
    "CAST(COUNT(*) AS BIGINT) AS runs_qualified FROM q GROUP BY workspace_id"
)

LATE_USAGE_IMPACT_SQL = """
WITH runs AS (SELECT i AS run_k, TIMESTAMP '{first_run}' + i * INTERVAL 1 DAY AS run_at FROM range({n_runs}) t(i)),
late AS (
  SELECT r.run_k, COUNT(*) AS n, SUM(u.micro_credits) AS m
  FROM runs r JOIN credit_usage u ON u.created_at >= r.run_at - INTERVAL 7 DAY AND u.created_at < r.run_at
                                  AND u.loaded_at >= r.run_at
  GROUP BY r.run_k
),
ev AS (
  SELECT r.run_k, u.workspace_id, SUM(u.micro_credits) > {threshold_micros} AS q
  FROM runs r JOIN credit_usage u ON u.created_at >= r.run_at - INTERVAL 7 DAY AND u.created_at < r.run_at
  GROUP BY r.run_k, u.workspace_id
),
al AS (
  SELECT r.run_k, u.workspace_id, SUM(u.micro_credits) > {threshold_micros} AS q
  FROM runs r JOIN credit_usage u ON u.loaded_at < r.run_at AND u.created_at >= r.run_at - INTERVAL 7 DAY
  GROUP BY r.run_k, u.workspace_id
),
fl AS (
  SELECT COALESCE(ev.run_k, al.run_k) AS run_k, COUNT(*) AS n
  FROM ev FULL OUTER JOIN al ON ev.run_k = al.run_k AND ev.workspace_id = al.workspace_id
  WHERE COALESCE(ev.q, FALSE) <> COALESCE(al.q, FALSE)
  GROUP BY 1
)
SELECT runs.run_at, CAST(COALESCE(late.n, 0) AS BIGINT) AS late_rows,
  COALESCE(CAST(late.m AS DOUBLE) / 1e6, 0.0) AS late_credits,
  CAST(COALESCE(fl.n, 0) AS BIGINT) AS flipped_workspaces
FROM runs LEFT JOIN late ON runs.run_k = late.run_k LEFT JOIN fl ON runs.run_k = fl.run_k
"""

LEAD_EXCLUSION_REASONS_SQL = """
WITH w AS (SELECT * FROM credit_usage WHERE created_at >= TIMESTAMP '{window_start}'),
wc AS (SELECT workspace_id FROM w GROUP BY workspace_id HAVING SUM(micro_credits) > {threshold_micros}),
ut AS (SELECT workspace_id, account_id, SUM(micro_credits) AS m FROM w
       WHERE workspace_id IN (SELECT workspace_id FROM wc) AND account_id IS NOT NULL
       GROUP BY workspace_id, account_id)
SELECT ut.workspace_id, ut.account_id,
  CASE
    WHEN ut.m IS NULL OR ut.m <= 0 THEN 'no_positive_usage'
    WHEN NOT EXISTS (SELECT 1 FROM workspaces x WHERE x.workspace_id = ut.workspace_id) THEN 'unknown_workspace'
    WHEN NOT EXISTS (SELECT 1 FROM workspaces x WHERE x.workspace_id = ut.workspace_id
                     AND x.is_internal_workspace = FALSE) THEN 'internal_workspace'
    WHEN NOT EXISTS (SELECT 1 FROM workspaces x WHERE x.workspace_id = ut.workspace_id
                     AND x.is_internal_workspace = FALSE AND lower(x.plan) = '{plan}') THEN 'not_free_plan'
    WHEN NOT EXISTS (SELECT 1 FROM workspaces x WHERE x.workspace_id = ut.workspace_id
                     AND x.is_internal_workspace = FALSE AND lower(x.plan) = '{plan}'
                     AND x.workspace_created_at >= TIMESTAMP '{created_since}') THEN 'created_too_early'
    WHEN NOT EXISTS (SELECT 1 FROM accounts y WHERE y.account_id = ut.account_id) THEN 'unknown_account'
    WHEN NOT EXISTS (SELECT 1 FROM accounts y WHERE y.account_id = ut.account_id
                     AND y.is_internal_account = FALSE) THEN 'internal_account'
    WHEN NOT EXISTS (SELECT 1 FROM accounts y WHERE y.account_id = ut.account_id
                     AND y.is_internal_account = FALSE AND y.email IS NOT NULL) THEN 'no_email'
    WHEN NOT EXISTS (SELECT 1 FROM accounts y WHERE y.account_id = ut.account_id
                     AND y.is_internal_account = FALSE AND y.email IS NOT NULL
                     AND NOT ({blocked_y_email})) THEN 'blocked_email'
    WHEN ut.account_id IN (SELECT account_id FROM sent_ledger WHERE account_id IS NOT NULL) THEN 'already_sent'
    ELSE 'new_lead'
  END AS reason
FROM ut
"""
