"""The report queries in plain DuckDB SQL over the standard input tables."""

_IS_VALID_ALERT = "transaction_id IS NOT NULL AND alert_type IS NOT NULL"
_HISTORY_CTE = """
history AS (
    SELECT transaction_id, found_in, transaction_date, account_id, amount
    FROM (SELECT *, 'live' AS found_in FROM bank_transactions
          UNION ALL SELECT *, 'archive' FROM bank_archive)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY found_in = 'live' DESC, transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
                 account_id DESC NULLS LAST) = 1)"""

REJECTED_ALERTS = f"""
SELECT alert_id,
       concat_ws(', ', CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
                       CASE WHEN alert_id IS NULL THEN 'alert_id' END,
                       CASE WHEN alert_type IS NULL THEN 'alert_type' END) AS missing_fields
FROM bank_alerts WHERE NOT ({_IS_VALID_ALERT} AND alert_id IS NOT NULL)
"""

EXTERNAL_REPORTS = f"""
SELECT alert_id AS report_id, transaction_id, alert_type AS activity_description, missing_fields,
       written.* EXCLUDE (alert_id)
FROM bank_alerts LEFT JOIN ({REJECTED_ALERTS}) USING (alert_id) LEFT JOIN (
    SELECT alert_id, '2024-02-10 00:00:00' AS report_date, 'John Doe' AS subject_name,
           '1234567890' AS account_number,
           'Automatically generated SAR for suspicious activity.' AS comments,
           'SAR_' || alert_id || '.html' AS file_name
    FROM bank_alerts WHERE {_IS_VALID_ALERT}) written USING (alert_id)
"""

ENRICHED_ALERTS = f"""
WITH {_HISTORY_CTE}
SELECT alert_id, transaction_id, alert_type, coalesce(found_in, 'none') AS found_in,
       transaction_date, account_id, amount
FROM bank_alerts LEFT JOIN history USING (transaction_id)
"""

REPORT_BODIES = f"""
SELECT alert_id AS report_id, concat(
    '<p><strong>Transaction ID:</strong> ', transaction_id, '</p>', chr(10),
    '<p><strong>Date:</strong> ', strftime(transaction_date, '%Y-%m-%d %H:%M:%S'), '</p>', chr(10),
    '<p><strong>Account ID:</strong> ', account_id, '</p>', chr(10),
    '<p><strong>Amount:</strong> $', amount, '</p>', chr(10),
    '<p><strong>Alert Type:</strong> ',
    replace(replace(replace(replace(replace(alert_type,
        '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;'), '</p>', chr(10),
    '<p><strong>Description:</strong> Automatically generated SAR for suspicious activity.</p>'
) AS body
FROM ({ENRICHED_ALERTS}) WHERE {_IS_VALID_ALERT}
"""

ALERT_OUTCOMES = f"""
SELECT alert_id, 'written' AS status, 'SAR_' || alert_id || '.html' AS file_name,
       transaction_date, account_id, amount
FROM ({ENRICHED_ALERTS}) WHERE {_IS_VALID_ALERT}
UNION ALL SELECT alert_id, 'rejected', NULL, NULL, NULL, NULL FROM bank_alerts WHERE NOT ({_IS_VALID_ALERT})
"""

ACCOUNT_CASES = f"""
WITH {_HISTORY_CTE},
found AS (
    FROM bank_alerts JOIN history USING (transaction_id) WHERE {_IS_VALID_ALERT} AND account_id IS NOT NULL),
of_alerts AS (
    SELECT account_id,
           arg_max(subject_name, alert_id) FILTER (subject_name IS NOT NULL) AS subject_name,
           count(*) AS alerts, list_sort(list(DISTINCT alert_type)) AS alert_types
    FROM found GROUP BY account_id),
of_transactions AS (
    SELECT account_id, count(*) AS alerted_transactions,
           coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_sum,
           min(transaction_date) AS first_at, max(transaction_date) AS last_at
    FROM history SEMI JOIN found USING (transaction_id) GROUP BY account_id)
FROM of_alerts JOIN of_transactions USING (account_id)
"""

ACTIVITY_CONTEXT = f"""
WITH {_HISTORY_CTE},
context AS (
    SELECT transaction_id, account_id, count(*) OVER before AS prior_count,
           coalesce(sum(amount) OVER before, 0)::DECIMAL(28,2) AS prior_sum,
           max(amount) OVER before AS prior_largest
    FROM history WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW before AS (
        PARTITION BY account_id ORDER BY transaction_date
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
FROM context WHERE transaction_id IN (SELECT transaction_id FROM bank_alerts WHERE {_IS_VALID_ALERT})
"""

CRYPTO_REPORT_RECORDS = """
SELECT report_id, '2024-02-10 00:00:00' AS report_date, transaction_id, alerts, risk_score,
       t.transaction_id IS NOT NULL AS is_found,
       from_address, to_address, value_usd, transaction_date, blockchain
FROM (SELECT transaction_id, min(alert_id) AS report_id, count(*) AS alerts,
             max(risk_score) AS risk_score
      FROM crypto_alerts WHERE transaction_id IS NOT NULL AND alert_type = 'High Risk' GROUP BY 1)
LEFT JOIN crypto_transactions t USING (transaction_id)
"""
