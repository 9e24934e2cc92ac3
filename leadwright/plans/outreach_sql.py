"""Equivalent SQL for the merged usage table and the outreach outcomes."""

MERGED_USAGE_SQL = """
WITH actions AS (
    SELECT consumption_id, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
        COUNT(DISTINCT loaded_at) AS deliveries
    FROM credit_usage GROUP BY consumption_id
)
SELECT DISTINCT u.*, CAST(u.created_at AS DATE) AS usage_date, a.first_loaded_at, a.deliveries
FROM credit_usage u JOIN actions a ON u.consumption_id = a.consumption_id AND u.loaded_at = a.last_loaded_at
"""

OUTREACH_OUTCOMES_SQL = """
WITH sends AS (
    SELECT account_id, MIN(sent_at) AS first_sent_at FROM sent_ledger WHERE account_id IS NOT NULL GROUP BY account_id
), around AS (
    SELECT s.account_id,
        SUM(CASE WHEN u.created_at < s.first_sent_at THEN u.micro_credits END) AS micro_before,
        SUM(CASE WHEN u.created_at >= s.first_sent_at THEN u.micro_credits END) AS micro_after,
        COUNT(*) FILTER (u.created_at < s.first_sent_at) AS actions_before,
        COUNT(*) FILTER (u.created_at >= s.first_sent_at) AS actions_after
    FROM sends s JOIN credit_usage u ON u.account_id = s.account_id
        AND u.created_at >= s.first_sent_at - INTERVAL 7 DAY AND u.created_at < s.first_sent_at + INTERVAL 7 DAY
    GROUP BY s.account_id
), records AS (
    SELECT lower(email) AS email_key, created_at FROM crm_leads WHERE email <> ''
    UNION ALL SELECT lower(email), created_at FROM crm_contacts WHERE email <> ''
), entries AS (
    SELECT s.account_id, MAX(CASE WHEN r.created_at IS NULL OR r.created_at < s.first_sent_at THEN 1 ELSE 0 END) AS early
    FROM sends s JOIN accounts a ON a.account_id = s.account_id JOIN records r ON r.email_key = lower(a.email)
    GROUP BY s.account_id
)
SELECT s.account_id, s.first_sent_at,
    COALESCE(CAST(micro_before AS DOUBLE) / 1e6, 0) AS credits_before,
    COALESCE(CAST(micro_after AS DOUBLE) / 1e6, 0) AS credits_after,
    COALESCE(actions_before, 0) AS actions_before, COALESCE(actions_after, 0) AS actions_after,
    s.first_sent_at + INTERVAL 7 DAY <= TIMESTAMP '{as_of}' AS week_over,
    CASE early WHEN 1 THEN 'known_before' WHEN 0 THEN 'added_after' ELSE 'none' END AS crm_status
FROM sends s LEFT JOIN around USING (account_id) LEFT JOIN entries USING (account_id)
"""
