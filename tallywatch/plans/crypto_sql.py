"""The crypto queries in plain DuckDB SQL over the standard input tables, with default settings."""

_WATCHLIST_CTE = "listed AS (SELECT DISTINCT address FROM address_watchlist WHERE address IS NOT NULL)"
_HAS_BOTH_ADDRESSES = "from_address IS NOT NULL AND to_address IS NOT NULL"
_SENDER_WINDOW = "OVER (PARTITION BY from_address ORDER BY transaction_date NULLS FIRST, transaction_id)"
_GAP_MICROS = (
    f"epoch_us(transaction_date) - epoch_us(lag(transaction_date) {_SENDER_WINDOW})"
)
_SIDES_CTE = """
sides AS (
    SELECT from_address AS address, to_address AS partner, true AS is_sender, *
    FROM crypto_transactions WHERE from_address IS NOT NULL
    UNION ALL SELECT to_address, from_address, false, *
    FROM crypto_transactions WHERE to_address IS NOT NULL)"""
_FLOW_AGGREGATES = """
    count(*) FILTER (is_sender) AS sent, count(*) FILTER (NOT is_sender) AS received,
    coalesce(sum(value_usd) FILTER (is_sender), 0) AS sent_usd,
    coalesce(sum(value_usd) FILTER (NOT is_sender), 0) AS received_usd"""
_WEIGHTED_EDGES_CTE = """
links AS (
    SELECT from_address AS a, to_address AS b, sum(value_usd) AS weight FROM crypto_transactions
    WHERE from_address <> to_address AND value_usd > 0 GROUP BY ALL)"""


def _build_edges_sql(table: str, scope: str = "0") -> str:
    return f"""
    SELECT {scope} AS scope, from_address AS a, to_address AS b FROM {table} WHERE {_HAS_BOTH_ADDRESSES}
    UNION SELECT {scope}, to_address, from_address FROM {table} WHERE {_HAS_BOTH_ADDRESSES}"""


def _build_component_ctes(name: str, table: str, scope: str = "0") -> str:
    """Build CTEs that label the connected components of ``table`` by propagating the minimum address."""
    return f"""
{name}_edges AS MATERIALIZED ({_build_edges_sql(table, scope)}),
{name}_labels(scope, address, component_id) USING KEY (scope, address) AS (
    SELECT DISTINCT scope, a, a FROM {name}_edges
    UNION ALL
    SELECT e.scope, e.b, min(changed.component_id)
    FROM {name}_labels changed
    JOIN {name}_edges e ON e.scope = changed.scope AND e.a = changed.address
    JOIN recurring.{name}_labels known ON known.scope = e.scope AND known.address = e.b
    WHERE changed.component_id < known.component_id GROUP BY 1, 2),
{name} AS (
    SELECT *, count(*) OVER (PARTITION BY scope, component_id) AS component_size
    FROM {name}_labels)"""


def _build_screening_ctes(condition: str) -> str:
    return f"""
WITH RECURSIVE {_WATCHLIST_CTE}, batch AS (FROM crypto_transactions WHERE {condition}),
{_build_component_ctes("components", "batch")},
tested AS (
    SELECT transaction_id, blockchain, coalesce(value_usd > 10000, false) AS is_large,
           coalesce(from_address IN (FROM listed) OR to_address IN (FROM listed), false)
               AS is_listed,
           coalesce(from_address IS NOT NULL AND {_GAP_MICROS} < 600000000, false) AS is_rapid,
           coalesce(to_address IS NOT NULL AND component_size > 5, false) AS is_clustered
    FROM batch LEFT JOIN components ON address = from_address),
screened AS (
    SELECT *, (30 * is_large::INT + 50 * is_listed::INT + 20 * is_clustered::INT)::DECIMAL(5,2)
              AS risk_score,
           CASE WHEN risk_score >= 70 THEN 'High Risk'
                WHEN risk_score > 0 OR is_rapid THEN 'Moderate Risk' END AS alert_type
    FROM tested)
"""


RISK_SCORES = (
    _build_screening_ctes("true") + "SELECT * EXCLUDE (blockchain) FROM screened"
)

CURRENT_ALERTS = f"""{_build_screening_ctes("true")}
SELECT transaction_id, risk_score, alert_type FROM screened WHERE alert_type IS NOT NULL
"""

UNLOGGED_ALERTS = f"""{_build_screening_ctes("NOT processed")}
SELECT transaction_id, alert_type, risk_score
FROM screened ANTI JOIN crypto_alerts USING (transaction_id) WHERE alert_type IS NOT NULL
"""

DETECTION_COUNTS = f"""{_build_screening_ctes("NOT processed")}
SELECT blockchain, count(*) AS transfers, count(*) FILTER (is_large) AS large,
       count(*) FILTER (is_listed) AS listed, count(*) FILTER (is_rapid) AS rapid,
       count(*) FILTER (is_clustered) AS clustered, count(alert_type) AS flagged
FROM screened GROUP BY blockchain
"""

VALIDATION_ISSUES = f"""
SELECT transaction_id, 'invalid_value' AS issue, value_usd
FROM crypto_transactions WHERE NOT processed AND value_usd <= 0
UNION ALL
SELECT transaction_id, 'missing_data', value_usd FROM crypto_transactions
WHERE NOT processed AND (transaction_date IS NULL OR value_usd IS NULL OR NOT ({_HAS_BOTH_ADDRESSES}))
"""

RAPID_TRANSFERS = f"""
SELECT transaction_id, from_address, lag(transaction_id) {_SENDER_WINDOW} AS previous_id,
       {_GAP_MICROS} AS gap_micros
FROM crypto_transactions WHERE from_address IS NOT NULL QUALIFY gap_micros < 600000000
"""

HEAVY_SENDERS = """
SELECT from_address, count(*) AS transfers, (sum(count(*)) OVER ())::BIGINT AS total
FROM crypto_transactions WHERE from_address IS NOT NULL
GROUP BY from_address QUALIFY transfers * 1000 >= total
"""

UNALERTED_WATCHLIST_HITS = """
SELECT transaction_id,
       CASE WHEN bool_or(address = from_address) AND bool_or(address = to_address) THEN 'both'
            WHEN bool_or(address = from_address) THEN 'sender' ELSE 'receiver' END AS listed_side,
       min(w.listed_at) AS listed_at, transaction_date < min(w.listed_at) AS before_listing,
       value_usd
FROM crypto_transactions ANTI JOIN crypto_alerts USING (transaction_id)
JOIN address_watchlist w ON address = from_address OR address = to_address
WHERE processed GROUP BY transaction_id, transaction_date, value_usd
"""

WATCHLIST_DAILY_TOTALS = f"""
WITH {_WATCHLIST_CTE}, {_SIDES_CTE}
SELECT address, transaction_date::DATE AS activity_day, {_FLOW_AGGREGATES}
FROM sides JOIN listed USING (address) GROUP BY 1, 2
"""

ADDRESS_EDGES = f"""
SELECT least(from_address, to_address) AS address_a,
       greatest(from_address, to_address) AS address_b,
       count(*) AS transfers, coalesce(sum(value_usd), 0) AS value_sum
FROM crypto_transactions WHERE {_HAS_BOTH_ADDRESSES} GROUP BY 1, 2
"""

ADDRESS_COMPONENTS = f"""
WITH RECURSIVE {_build_component_ctes("components", "crypto_transactions")}
SELECT address, component_id, component_size, component_size > 5 AS is_large FROM components
"""

CLUSTER_TRANSFERS = f"""
WITH RECURSIVE batch AS (FROM crypto_transactions WHERE NOT processed AND {_HAS_BOTH_ADDRESSES}),
{_build_component_ctes("components", "batch")}
SELECT transaction_id, from_address, to_address, value_usd, component_id, component_size
FROM batch JOIN components ON address = to_address WHERE component_size > 5
"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {_build_component_ctes("components", "crypto_transactions")},
settings AS (
    SELECT 'large' AS test, unnest([5000, 10000, 20000, 50000]) AS setting
    UNION ALL SELECT 'rapid', unnest([60, 300, 600, 1800])
    UNION ALL SELECT 'clustered', unnest([3, 5, 20, 100])),
measured AS (
    SELECT *, {_GAP_MICROS} AS gap FROM crypto_transactions LEFT JOIN components ON address = to_address)
SELECT test, setting, count(transaction_id) AS flagged, count(DISTINCT from_address) AS senders
FROM settings LEFT JOIN measured ON CASE test
    WHEN 'large' THEN value_usd > setting
    WHEN 'rapid' THEN from_address IS NOT NULL AND gap < setting::BIGINT * 1000000
    ELSE from_address IS NOT NULL AND component_size > setting END
GROUP BY ALL
"""

CLUSTER_SUMMARY = f"""
WITH RECURSIVE {_WATCHLIST_CTE}, {_build_component_ctes("components", "crypto_transactions")},
members AS (
    SELECT component_id, count(*) AS addresses, count(listed.address) AS listed_addresses
    FROM components LEFT JOIN listed USING (address) GROUP BY 1 HAVING count(*) > 5)
SELECT component_id, addresses, listed_addresses, count(*) AS transfers,
       coalesce(sum(value_usd), 0) AS value_sum,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM crypto_transactions JOIN components ON address = from_address JOIN members USING (component_id)
WHERE {_HAS_BOTH_ADDRESSES} GROUP BY 1, 2, 3
"""

DAILY_CLUSTERS = f"""
WITH RECURSIVE dated AS (FROM crypto_transactions WHERE transaction_date IS NOT NULL AND {_HAS_BOTH_ADDRESSES}),
{_build_component_ctes("components", "dated", "transaction_date::DATE")}
SELECT scope AS activity_day, component_id, component_size AS addresses, count(*) AS transfers,
       coalesce(sum(value_usd), 0) AS value_sum
FROM dated JOIN components ON address = from_address AND scope = transaction_date::DATE
WHERE component_size > 5 GROUP BY 1, 2, 3
"""

CLUSTERS_WITHOUT_HUBS = f"""
WITH RECURSIVE edges AS ({_build_edges_sql("crypto_transactions")}),
hubs AS (SELECT a FROM edges WHERE a <> b GROUP BY a HAVING count(*) > 20),
remaining AS (
    FROM crypto_transactions
    WHERE from_address NOT IN (FROM hubs) AND to_address NOT IN (FROM hubs)),
{_build_component_ctes("components", "remaining")}
SELECT address, component_id, component_size,
       (SELECT count(*) FROM edges WHERE edges.a = address AND b IN (FROM hubs)) AS hub_links
FROM components WHERE component_size > 5
"""

CHANGED_LABELS = f"""
WITH RECURSIVE earlier AS (FROM crypto_transactions WHERE processed),
{_build_component_ctes("was", "earlier")}, {_build_component_ctes("now", "crypto_transactions")}
SELECT address, was.component_id AS old_component_id, now.component_id, now.component_size
FROM now LEFT JOIN was USING (address) WHERE was.component_id IS DISTINCT FROM now.component_id
"""

ADDRESS_PROFILES = f"""
WITH {_WATCHLIST_CTE}, {_SIDES_CTE}
SELECT address, {_FLOW_AGGREGATES},
       count(DISTINCT partner) FILTER (is_sender AND partner <> address) AS fan_out,
       count(DISTINCT partner) FILTER (NOT is_sender AND partner <> address) AS fan_in,
       count(DISTINCT partner) FILTER (partner <> address AND partner IN (FROM listed))
           AS listed_partners,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM sides GROUP BY address
"""

PASS_THROUGH = """
WITH moves AS (
    FROM crypto_transactions
    WHERE from_address <> to_address AND transaction_date IS NOT NULL AND value_usd > 0),
receipts AS (
    FROM moves QUALIFY row_number() OVER (
        PARTITION BY to_address, transaction_date ORDER BY transaction_id DESC) = 1)
SELECT s.transaction_id, s.from_address AS address, r.transaction_id AS receipt_id,
       epoch_us(s.transaction_date) - epoch_us(r.transaction_date) AS gap_micros,
       (r.value_usd - s.value_usd)::DECIMAL(28,8) AS kept_usd
FROM moves s ASOF JOIN receipts r
ON s.from_address = r.to_address AND s.transaction_date > r.transaction_date
WHERE gap_micros < 600000000 AND s.value_usd <= r.value_usd AND 10 * s.value_usd >= 9 * r.value_usd
"""

_FORWARDING_CTES = """
moves AS (
    FROM crypto_transactions
    WHERE from_address <> to_address AND transaction_date IS NOT NULL AND value_usd > 0),
receipts AS (
    FROM moves QUALIFY row_number() OVER (
        PARTITION BY to_address, transaction_date ORDER BY transaction_id DESC) = 1),
forwards AS MATERIALIZED (
    SELECT s.*, r.transaction_id AS receipt_id, r.from_address AS source_address
    FROM moves s ASOF JOIN receipts r
    ON s.from_address = r.to_address AND s.transaction_date > r.transaction_date
    WHERE s.value_usd <= r.value_usd AND 10 * s.value_usd >= 9 * r.value_usd)"""

LAYERING_CHAINS = f"""
WITH RECURSIVE {_FORWARDING_CTES},
places(transaction_id, chain_id, hops) AS (
    SELECT transaction_id, transaction_id, 1::BIGINT
    FROM moves ANTI JOIN forwards USING (transaction_id)
    UNION ALL
    SELECT f.transaction_id, chain_id, hops + 1
    FROM places JOIN forwards f ON f.receipt_id = places.transaction_id)
SELECT chain_id, o.from_address AS origin_address, o.value_usd AS origin_usd,
       o.transaction_date AS started_at, hops, count(*) OVER (PARTITION BY chain_id) AS transfers,
       e.to_address AS end_address, e.value_usd AS end_usd, e.transaction_date AS ended_at
FROM places JOIN moves e USING (transaction_id) JOIN moves o ON o.transaction_id = chain_id
QUALIFY hops >= 3
    AND row_number() OVER (PARTITION BY chain_id ORDER BY hops DESC, e.transaction_id DESC) = 1
"""

SCATTER_GATHER = f"""
WITH {_FORWARDING_CTES}
SELECT source_address, to_address AS target_address, count(DISTINCT from_address) AS go_betweens,
       count(*) AS transfers, sum(value_usd) AS gathered_usd,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM forwards WHERE source_address <> to_address GROUP BY ALL HAVING go_betweens >= 3
"""

ROUND_TRIPS = f"""
WITH {_WEIGHTED_EDGES_CTE}
SELECT x.a AS address_a, x.b AS address_b, NULL::VARCHAR AS address_c,
       least(x.weight, y.weight) AS weakest_usd
FROM links x JOIN links y ON y.a = x.b AND y.b = x.a WHERE x.a < x.b
UNION ALL
SELECT x.a, y.a, z.a, least(x.weight, y.weight, z.weight)
FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = y.b AND z.b = x.a
WHERE x.a < y.a AND x.a < z.a
"""

WATCHLIST_HOPS = f"""
WITH RECURSIVE {_WATCHLIST_CTE}, edges AS ({_build_edges_sql("crypto_transactions")}),
walks(address, hops, nearest_listed) AS (
    SELECT address, 0, address FROM listed WHERE address IN (SELECT a FROM edges)
    UNION SELECT b, hops + 1, nearest_listed FROM walks JOIN edges ON a = address WHERE hops < 6)
FROM walks QUALIFY row_number() OVER (PARTITION BY address ORDER BY hops, nearest_listed) = 1
"""

TRACED_FUNDS = f"""
WITH RECURSIVE {_WATCHLIST_CTE},
moves AS (
    FROM crypto_transactions WHERE {_HAS_BOTH_ADDRESSES} AND transaction_date IS NOT NULL AND value_usd > 0),
trails(address, arrival, transfers) AS (
    SELECT to_address, transaction_date, 1 FROM moves WHERE from_address IN (FROM listed)
    UNION
    SELECT to_address, transaction_date, transfers + 1
    FROM trails JOIN moves ON from_address = address AND transaction_date > arrival
    WHERE transfers < 6)
SELECT address, min(arrival) AS earliest_arrival, min(transfers) AS fewest_transfers
FROM trails ANTI JOIN listed USING (address) GROUP BY address
"""

_RISK_STEP_CTES = ",".join(
    f"""
risk_{step} AS MATERIALIZED (
    SELECT address, is_listed, CASE WHEN is_listed THEN 1 ELSE coalesce(mean, 0) END AS risk
    FROM risk_0 LEFT JOIN (
        SELECT b, sum(weight::DOUBLE * risk) / sum(weight::DOUBLE) AS mean
        FROM links JOIN risk_{step - 1} ON address = a GROUP BY b) ON b = address)"""
    for step in range(1, 11)
)

SPREAD_RISK = f"""
WITH {_WATCHLIST_CTE}, {_WEIGHTED_EDGES_CTE},
risk_0 AS MATERIALIZED (
    SELECT address, address IN (FROM listed) AS is_listed,
           (address IN (FROM listed))::DOUBLE AS risk
    FROM (SELECT a AS address FROM links UNION SELECT b FROM links)),
{_RISK_STEP_CTES}
FROM risk_10
"""

TABLES_AFTER_RETENTION = """
SELECT CASE WHEN transaction_date < TIMESTAMP '2024-01-11' THEN 'archive' ELSE 'live' END
       AS stored_in, * FROM crypto_transactions
"""
