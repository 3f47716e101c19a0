"""DuckDB reference SQL for the bank queries, using the standard inputs and default settings."""

from tallywatch.settings import HIGH_RISK_COUNTRIES

_HIGH_RISK_COUNTRIES_SQL = ", ".join(f"'{country}'" for country in HIGH_RISK_COUNTRIES)
_ACCOUNT_WINDOW = "OVER (PARTITION BY account_id ORDER BY transaction_date NULLS FIRST, transaction_id)"
_GAP_SECONDS = f"""
    date_diff('second', date_trunc('second', lag(transaction_date) {_ACCOUNT_WINDOW}),
              date_trunc('second', transaction_date))"""
_DAILY_COUNT = "count(*) OVER (PARTITION BY account_id, transaction_date::DATE)"


def _build_rule_alerts_sql(table: str, partition_prefix: str = "") -> str:
    """Build SQL that evaluates the five rules over ``table``.

    ``partition_prefix`` lists columns, with a trailing comma, to prepend to the output and to every
    window's partition keys.
    """
    window_exprs = f"""
        {_GAP_SECONDS} AS gap, {_DAILY_COUNT} AS day_rows,
        count(*) OVER (PARTITION BY account_id, payee_id) AS pair_rows"""
    return f"""
    SELECT * FROM (
        SELECT {partition_prefix} transaction_id, unnest([
            CASE WHEN country IN ({_HIGH_RISK_COUNTRIES_SQL}) THEN 'High-Risk Country' END,
            CASE WHEN trunc(amount) % 1000 = 0 THEN 'Round Amount' END,
            CASE WHEN gap < 60 THEN 'Rapid Succession' END,
            CASE WHEN day_rows > 10 THEN 'High Frequency' END,
            CASE WHEN pair_rows = 1 AND account_id IS NOT NULL AND payee_id IS NOT NULL
                 THEN 'New Payee' END]) AS alert_type
        FROM (SELECT *, {window_exprs.replace("PARTITION BY", f"PARTITION BY {partition_prefix}")} FROM {table})
    ) WHERE alert_type IS NOT NULL"""


RULE_ALERTS = _build_rule_alerts_sql("bank_transactions")

UNLOGGED_ALERTS = (
    f"FROM ({RULE_ALERTS}) ANTI JOIN bank_alerts USING (transaction_id, alert_type)"
)

LOG_AUDIT = f"""
WITH found AS ({RULE_ALERTS}),
logged AS (
    SELECT DISTINCT transaction_id, alert_type FROM bank_alerts
    WHERE transaction_id IS NOT NULL AND alert_type IS NOT NULL),
checkable AS (FROM logged SEMI JOIN bank_transactions USING (transaction_id))
SELECT alert_type, count(*) FILTER (outcome = 1) AS confirmed,
       count(*) FILTER (outcome = 2) AS unsupported, count(*) FILTER (outcome = 3) AS not_live,
       count(*) FILTER (outcome = 4) AS unlogged
FROM (SELECT *, 1 AS outcome FROM (FROM logged INTERSECT FROM found)
      UNION ALL SELECT *, 2 FROM (FROM checkable EXCEPT FROM found)
      UNION ALL SELECT *, 3 FROM (FROM logged EXCEPT FROM checkable)
      UNION ALL SELECT *, 4 FROM (FROM found EXCEPT FROM logged))
GROUP BY alert_type
"""

MONITOR_REPLAY = f"""
WITH cycles AS (SELECT DISTINCT transaction_date::DATE AS cycle_day FROM bank_transactions),
seen AS (
    SELECT * FROM cycles JOIN bank_transactions
    ON transaction_date::DATE BETWEEN cycle_day - 30 AND cycle_day)
SELECT transaction_id, alert_type, min(cycle_day) AS logged_on
FROM ({_build_rule_alerts_sql("seen", "cycle_day,")}) GROUP BY ALL
"""

ALERTS_WITH_EXPIRY = f"""
WITH cycles AS (SELECT TIMESTAMP '2024-01-05' + to_days(4 * range::INT) AS run_at FROM range(10)),
entered AS (
    SELECT *, coalesce((SELECT min(run_at) FROM cycles WHERE run_at > arrived_at),
                       TIMESTAMP '2024-02-10') AS entered_at
    FROM bank_transactions LEFT JOIN bank_arrivals USING (transaction_id)),
seen AS (
    FROM (SELECT DISTINCT entered_at AS run_at FROM entered) JOIN entered
    ON entered_at = run_at
       OR entered_at < run_at AND coalesce(transaction_date >= run_at - INTERVAL 34 DAY, true))
SELECT transaction_id, alert_type, min(run_at) AS alert_date
FROM ({_build_rule_alerts_sql("seen", "run_at,")}) GROUP BY ALL
"""

TABLE_AFTER_LOADS = """
WITH RECURSIVE sound AS (
    SELECT row_number() OVER (ORDER BY load_id) AS turn, load_id,
           coalesce(list(transaction_id) FILTER (transaction_id IS NOT NULL), []) AS ids
    FROM bank_loads LEFT JOIN bank_transactions t USING (transaction_id) GROUP BY load_id
    HAVING count(transaction_id) = count(DISTINCT transaction_id) AND count(t.transaction_id) = 0),
turns(turn, accepted, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT sound.turn, IF(list_has_any(taken, ids), NULL, load_id),
           IF(list_has_any(taken, ids), taken, taken || ids)
    FROM turns JOIN sound ON sound.turn = turns.turn + 1),
largest AS (
    SELECT coalesce(max(transaction_id), 0)
    FROM (SELECT transaction_id FROM bank_loads UNION SELECT transaction_id FROM bank_transactions))
SELECT *, NULL::BIGINT AS load_id FROM bank_transactions
UNION ALL
SELECT coalesce(transaction_id, (FROM largest) + row_number() OVER (
           PARTITION BY transaction_id ORDER BY load_id, line_id)),
       * EXCLUDE (line_id, load_id, transaction_id), false, load_id
FROM bank_loads WHERE load_id IN (SELECT accepted FROM turns)
"""

RULE_OVERLAP = f"""
SELECT coalesce(names, 'none') AS alert_types, count(*) AS transaction_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_sum
FROM bank_transactions LEFT JOIN (
    SELECT transaction_id, string_agg(alert_type, '+' ORDER BY alert_type) AS names
    FROM ({RULE_ALERTS}) GROUP BY transaction_id) USING (transaction_id)
GROUP BY 1
"""

TOP_ACCOUNTS = f"""
WITH hits AS (
    SELECT * FROM ({RULE_ALERTS}) JOIN bank_transactions USING (transaction_id)),
breadth AS (SELECT account_id, count(DISTINCT alert_type)::INT AS rules_hit FROM hits GROUP BY 1),
volume AS (
    SELECT account_id, count(*) AS flagged,
           coalesce(sum(amount), 0)::DECIMAL(28,2) AS flagged_amount
    FROM (SELECT DISTINCT transaction_id, account_id, amount FROM hits) GROUP BY 1)
SELECT (row_number() OVER (ORDER BY rules_hit DESC, flagged_amount DESC, account_id))::INT AS place,
       account_id, rules_hit, flagged, flagged_amount
FROM breadth JOIN volume USING (account_id) ORDER BY place LIMIT 100
"""

THRESHOLD_SWEEP = f"""
WITH settings AS (
    SELECT 'Large Amount' AS alert_type, unnest([5000, 10000, 20000, 50000]) AS setting
    UNION ALL SELECT 'Round Amount', unnest([100, 500, 1000, 5000])
    UNION ALL SELECT 'Rapid Succession', unnest([10, 30, 60, 300])
    UNION ALL SELECT 'High Frequency', unnest([5, 10, 20, 50])),
measured AS (SELECT *, {_GAP_SECONDS} AS gap, {_DAILY_COUNT} AS day_rows FROM bank_transactions)
SELECT alert_type, setting, count(transaction_id) AS flagged, count(DISTINCT account_id) AS accounts
FROM settings LEFT JOIN measured ON CASE alert_type
    WHEN 'Large Amount' THEN amount > setting
    WHEN 'Round Amount' THEN trunc(amount) % setting = 0
    WHEN 'Rapid Succession' THEN gap < setting
    ELSE day_rows > setting END
GROUP BY ALL
"""

VALIDATION_ISSUES = """
SELECT transaction_id, 'invalid_amount' AS issue, amount
FROM bank_transactions WHERE NOT processed AND amount <= 0
UNION ALL
SELECT transaction_id, 'missing_data', amount FROM bank_transactions
WHERE NOT processed AND (transaction_date IS NULL OR amount IS NULL OR account_id IS NULL)
"""

LARGE_AMOUNTS = """
SELECT transaction_id, 'Large Amount' AS alert_type, account_id, amount, transaction_date
FROM bank_transactions WHERE amount > 10000
"""

ROUND_AMOUNTS = """
SELECT transaction_id, account_id, amount, amount % 1000 = 0 AS is_exact
FROM bank_transactions WHERE trunc(amount) % 1000 = 0
"""

RAPID_SUCCESSION = f"""
SELECT transaction_id, account_id, lag(transaction_id) {_ACCOUNT_WINDOW} AS previous_id,
       {_GAP_SECONDS} AS gap_seconds
FROM bank_transactions QUALIFY gap_seconds < 60
"""

PAYEE_COUNTS = """
SELECT account_id, payee_id, count(*) AS payments,
       CASE WHEN count(*) = 1 AND account_id IS NOT NULL AND payee_id IS NOT NULL
            THEN min(transaction_id) END AS new_payee_transaction_id
FROM bank_transactions GROUP BY account_id, payee_id
"""

COUNTRY_EXPOSURE = f"""
SELECT listed_country, transaction_date::DATE AS activity_day,
       count(*) FILTER (country = listed_country) AS alerted,
       count(*) FILTER (country <> listed_country) AS missed,
       count(DISTINCT account_id) AS accounts,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_sum
FROM bank_transactions JOIN (SELECT unnest([{_HIGH_RISK_COUNTRIES_SQL}]) AS listed_country)
ON lower(trim(country, ' ')) = lower(listed_country)
WHERE strlen(country) = length(country)
GROUP BY ALL
"""

FIRST_PAYMENTS = """
WITH history AS (
    SELECT *, true AS is_live FROM bank_transactions
    UNION ALL SELECT *, false FROM bank_archive ANTI JOIN bank_transactions USING (transaction_id))
SELECT account_id, payee_id, transaction_id, transaction_date, amount,
       count(DISTINCT transaction_id) OVER (PARTITION BY account_id, payee_id) - 1 AS later_payments
FROM history
WHERE account_id IS NOT NULL AND payee_id IS NOT NULL AND transaction_date IS NOT NULL
QUALIFY is_live AND row_number() OVER (
    PARTITION BY account_id, payee_id ORDER BY transaction_date, transaction_id) = 1
"""

ROLLING_FREQUENCY = f"""
SELECT *, same_day <= 10 AS missed_by_daily_rule FROM (
    SELECT transaction_id, account_id,
           count(*) OVER (PARTITION BY account_id ORDER BY epoch_us(transaction_date)
                          RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS last_24h,
           {_DAILY_COUNT} AS same_day
    FROM bank_transactions WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL)
WHERE last_24h > 10
"""

SPLIT_AMOUNTS = """
SELECT account_id, transaction_date::DATE AS activity_day, count(*) AS payments,
       sum(amount)::DECIMAL(28,2) AS amount_sum, max(amount) AS largest_amount,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM bank_transactions
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0 AND amount <= 10000
GROUP BY ALL HAVING sum(amount) > 10000
"""

SHARED_PAYEE_GROUPS = f"""
WITH RECURSIVE paid AS (
    SELECT DISTINCT account_id, payee_id FROM bank_transactions
    WHERE country IN ({_HIGH_RISK_COUNTRIES_SQL}) AND account_id IS NOT NULL AND payee_id IS NOT NULL),
labels(account_id, group_id) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, account_id FROM paid
    UNION ALL
    SELECT theirs.account_id, min(changed.group_id)
    FROM labels changed
    JOIN paid ours ON ours.account_id = changed.account_id
    JOIN paid theirs ON theirs.payee_id = ours.payee_id
    JOIN recurring.labels known ON known.account_id = theirs.account_id
    WHERE changed.group_id < known.group_id GROUP BY 1),
sizes AS (
    SELECT group_id, count(DISTINCT account_id) AS group_accounts,
           count(DISTINCT payee_id) AS group_payees
    FROM labels JOIN paid USING (account_id) GROUP BY 1)
SELECT account_id, group_id, group_accounts, group_payees
FROM labels JOIN sizes USING (group_id) WHERE group_accounts > 1
"""

BUSY_ACCOUNT_DAYS = """
SELECT account_id, transaction_date::DATE AS activity_day, count(*) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_sum
FROM bank_transactions GROUP BY ALL HAVING count(*) > 10
"""

BURSTS = f"""
WITH gaps AS (
    SELECT *, {_GAP_SECONDS} AS gap FROM bank_transactions
    WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL),
numbered AS (SELECT *, sum(CASE WHEN gap < 60 THEN 0 ELSE 1 END) {_ACCOUNT_WINDOW} AS burst FROM gaps)
SELECT account_id, min(transaction_date) AS started_at, max(transaction_date) AS ended_at,
       count(*) AS payments, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_sum
FROM numbered GROUP BY account_id, burst HAVING count(*) > 1
"""

TABLES_AFTER_RETENTION = """
SELECT CASE WHEN transaction_date < TIMESTAMP '2024-01-11' THEN 'archive' ELSE 'live' END
       AS stored_in, * FROM bank_transactions
UNION ALL SELECT 'archive', * FROM bank_archive
"""

MARKED_TRANSACTIONS = """
SELECT * EXCLUDE (is_listed)
         REPLACE (CASE WHEN is_listed THEN true ELSE processed END AS processed),
       is_listed AND processed IS NOT TRUE AS changed
FROM (SELECT *, EXISTS (FROM bank_alerts a WHERE a.transaction_id = t.transaction_id) AS is_listed
      FROM bank_transactions t)
"""

COMPACTED_ALERT_LOG = """
SELECT alert_id, transaction_id, alert_type, alert_date,
       max(alert_date) OVER pair AS last_logged_at, count(*) OVER pair AS entries
FROM bank_alerts WHERE transaction_id IS NOT NULL AND alert_type IS NOT NULL
WINDOW pair AS (PARTITION BY transaction_id, alert_type)
QUALIFY alert_id = min(alert_id) OVER pair
"""
