"""The scoring request queries in plain DuckDB SQL over the standard input tables."""

from tallywatch.schemas import CARD_FEATURES

_REQUEST_CTES = f"""
WITH training AS (
    SELECT feature, avg(x) FILTER (isfinite(x)) AS train_mean,
           stddev_pop(x) FILTER (isfinite(x)) AS train_deviation
    FROM (SELECT unnest({list(CARD_FEATURES)}) AS feature, unnest([{", ".join(CARD_FEATURES)}]) AS x
          FROM card_transactions
          UNION ALL SELECT unnest({list(CARD_FEATURES)}), NULL)
    GROUP BY feature),
requests AS (
    SELECT DISTINCT request_id,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM score_requests),
members AS (
    SELECT request_id, e.key AS feature,
           CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(e.value::VARCHAR AS DOUBLE) END AS x
    FROM requests, json_each(body) e
    QUALIFY row_number() OVER (PARTITION BY request_id, e.key ORDER BY e.id DESC) = 1),
numbers AS (
    FROM members JOIN training USING (feature) WHERE isfinite(x)
    QUALIFY count(*) OVER (PARTITION BY request_id) = {len(CARD_FEATURES)})
"""

FEATURE_VECTORS = f"""{_REQUEST_CTES},
vectors AS (
    SELECT request_id,
           list(CASE WHEN feature IN ('time_sec', 'amount')
                     THEN (x - train_mean) / coalesce(nullif(train_deviation, 0), 1) ELSE x END
                ORDER BY list_position({list(CARD_FEATURES)}, feature)) AS features
    FROM numbers GROUP BY request_id)
SELECT request_id,
       CASE WHEN body IS NULL THEN 'malformed' WHEN features IS NULL THEN 'bad_feature'
            ELSE 'ok' END AS status,
       features
FROM requests LEFT JOIN vectors USING (request_id)
"""

FEATURE_DRIFT = f"""{_REQUEST_CTES}
SELECT feature, t.train_mean, t.train_deviation, count(x) AS requests, avg(x) AS request_mean,
       stddev_pop(x) AS request_deviation,
       (avg(x) - t.train_mean) / coalesce(nullif(t.train_deviation, 0), 1) AS shift
FROM training t LEFT JOIN numbers USING (feature) GROUP BY 1, 2, 3
"""
