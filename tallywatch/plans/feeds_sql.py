"""The feed and compliance queries in plain DuckDB SQL over the standard input tables."""

_DATE_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
_NUMBER_PATTERN = r"-?\d{1,20}(\.\d{1,8})?"


def _build_timestamp_sql(expr: str) -> str:
    return f"""
    CASE WHEN regexp_full_match(trim({expr}, ' '), '{_DATE_PATTERN}') AND trim({expr}, ' ') >= '0001'
         THEN try_cast(trim({expr}, ' ') AS TIMESTAMP) END"""


CONFORMED_FEED = f"""
SELECT line_id, transaction_id, account_id,
       try_cast(try_cast(round_even(f.amount * 100, 0) AS BIGINT)::DECIMAL(20,0) * 0.01
                AS DECIMAL(18,2)) AS amount,
       {_build_timestamp_sql("f.transaction_date")} AS transaction_date,
       country, transaction_type, payee_id, false AS processed, memo,
       CASE WHEN coalesce(trim(f.transaction_date, ' '), '') = '' THEN 'missing'
            WHEN {_build_timestamp_sql("f.transaction_date")} IS NULL THEN 'unreadable'
            ELSE 'ok' END AS date_status
FROM branch_feed f
"""

_PARSEABLE_FEED_CTE = (
    f"readable AS (FROM ({CONFORMED_FEED}) WHERE date_status <> 'unreadable')"
)

FEED_THROUGH_CSV = """
SELECT * REPLACE (
    CASE WHEN NOT isnan(amount) THEN amount END AS amount,
    nullif(transaction_date, '') AS transaction_date, nullif(country, '') AS country,
    nullif(transaction_type, '') AS transaction_type, nullif(memo, '') AS memo)
FROM branch_feed
"""

DUPLICATE_KEYS = """
SELECT transaction_id, count(*) AS feed_rows, count(t.transaction_id) > 0 AS is_live,
       count(*) - CASE WHEN count(t.transaction_id) > 0 THEN 0 ELSE 1 END AS rejected_rows,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM branch_feed LEFT JOIN bank_transactions t USING (transaction_id)
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING rejected_rows > 0
"""

MERGED_LIVE_TABLE = f"""
WITH {_PARSEABLE_FEED_CTE},
winners AS (
    SELECT transaction_id, account_id, amount, transaction_date, country, transaction_type, payee_id
    FROM readable WHERE transaction_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY transaction_id)),
changes AS (FROM winners EXCEPT SELECT * EXCLUDE (processed) FROM bank_transactions)
SELECT *, false AS processed,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM bank_transactions) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM changes
UNION ALL SELECT *, 'unchanged' FROM bank_transactions ANTI JOIN changes USING (transaction_id)
"""

STAGED_SOURCES = f"""
SELECT 'feed' AS origin, line_id AS origin_id, transaction_id, account_id, amount, transaction_date,
       country, transaction_type, payee_id, NULL::BOOLEAN AS processed, memo
FROM ({FEED_THROUGH_CSV})
UNION ALL
SELECT 'table', transaction_id, transaction_id, account_id, amount::DOUBLE,
       strftime(transaction_date, '%Y-%m-%d %H:%M:%S.%f'), nullif(country, ''),
       nullif(transaction_type, ''), payee_id, processed, NULL
FROM bank_transactions WHERE NOT processed
"""

REPORTABLE_TRANSACTIONS = f"""
WITH {_PARSEABLE_FEED_CTE}
SELECT origin, origin_id, transaction_id, account_id, amount, transaction_date,
       nullif(country, '') AS country, nullif(transaction_type, '') AS transaction_type, payee_id,
       nullif(memo, '') AS memo
FROM (SELECT 'feed' AS origin, line_id AS origin_id, * FROM readable
      UNION ALL BY NAME
      SELECT 'table' AS origin, transaction_id AS origin_id, *
      FROM bank_transactions WHERE NOT processed)
WHERE amount > 1000
"""

SOURCE_OUTCOMES = f"""
SELECT origin,
       CASE WHEN processed IS NOT false THEN 'not_pending'
            WHEN date_status = 'unreadable' THEN 'bad_date'
            WHEN amount IS NULL THEN 'no_amount' WHEN NOT is_positive THEN 'not_positive'
            WHEN amount <= 1000 THEN 'under_floor'
            WHEN transaction_type <> '' THEN 'reported' ELSE 'untyped' END AS fate,
       count(*) AS source_rows, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_sum
FROM (SELECT 'feed' AS origin, c.*, f.amount > 0 AS is_positive
      FROM ({CONFORMED_FEED}) c JOIN branch_feed f USING (line_id)
      UNION ALL BY NAME
      SELECT 'table' AS origin, *, amount > 0 AS is_positive FROM bank_transactions)
GROUP BY ALL
"""

DAILY_SUMMARY = f"""
SELECT transaction_date::DATE AS activity_day, transaction_type,
       sum(amount)::DECIMAL(28,2) AS amount_sum, count(*) AS amount_count
FROM ({REPORTABLE_TRANSACTIONS})
WHERE origin = 'feed' AND transaction_type IS NOT NULL GROUP BY ALL
"""

DOUBLE_COUNTING = f"""
SELECT transaction_type, count(*) AS reported_count, sum(amount)::DECIMAL(28,2) AS reported_sum,
       count(*) FILTER (is_excess) AS excess_count,
       coalesce(sum(amount) FILTER (is_excess), 0)::DECIMAL(28,2) AS excess_sum
FROM (SELECT *, transaction_id IS NOT NULL AND row_number() OVER (
                    PARTITION BY transaction_id ORDER BY origin = 'table' DESC, origin_id DESC) > 1
                AS is_excess
      FROM ({REPORTABLE_TRANSACTIONS}) WHERE transaction_type IS NOT NULL)
GROUP BY transaction_type
"""

PARSED_CRYPTO_LINES = f"""
WITH judged AS (
    SELECT *, string_split(raw_line, ',') AS f,
           CASE WHEN len(f) <> 7 THEN 'bad_layout'
                WHEN f[1] = 'transaction_id' THEN 'header'
                WHEN f[1] = '' THEN 'no_id'
                WHEN NOT regexp_full_match(f[4], '({_NUMBER_PATTERN})?')
                  OR NOT regexp_full_match(f[5], '({_NUMBER_PATTERN})?') THEN 'bad_number'
                WHEN trim(f[6], ' ') <> '' AND {_build_timestamp_sql("f[6]")} IS NULL THEN 'bad_date'
                ELSE 'ok' END AS status
    FROM crypto_feed)
SELECT line_id, file_name, status, nullif(g[1], '') AS transaction_id,
       nullif(g[2], '') AS from_address, nullif(g[3], '') AS to_address,
       nullif(g[4], '')::DECIMAL(28,8) AS value_usd,
       nullif(g[5], '')::DECIMAL(28,8) AS transaction_fee,
       {_build_timestamp_sql("g[6]")} AS transaction_date, nullif(g[7], '') AS blockchain
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS g FROM judged)
"""

INGESTED_TRANSFERS = f"""
SELECT * EXCLUDE (line_id, file_name, status), false AS processed, line_id
FROM ({PARSED_CRYPTO_LINES}) ANTI JOIN crypto_transactions USING (transaction_id)
WHERE status = 'ok' QUALIFY line_id = min(line_id) OVER (PARTITION BY transaction_id)
"""
