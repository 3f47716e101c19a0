"""The score quality queries in plain DuckDB SQL over the standard input tables."""

_IS_VALID_OUTCOME = "coalesce(isfinite(score) AND fraud_class IN (0, 1), false)"
_CONFUSION_AGGREGATES = f"""
    count(*) FILTER ({_IS_VALID_OUTCOME} AND fraud_class = 1 AND score > 0.5) AS tp,
    count(*) FILTER ({_IS_VALID_OUTCOME} AND fraud_class = 0 AND score > 0.5) AS fp,
    count(*) FILTER ({_IS_VALID_OUTCOME} AND fraud_class = 1 AND score <= 0.5) AS fn,
    count(*) FILTER ({_IS_VALID_OUTCOME} AND fraud_class = 0 AND score <= 0.5) AS tn"""
_CONFUSION_COUNTS_CTE = f"counts AS (SELECT model_name, {_CONFUSION_AGGREGATES} FROM score_outcomes WHERE {_IS_VALID_OUTCOME} GROUP BY 1)"
_CURVE_POINTS_CTE = f"""
points AS (
    SELECT model_name, score AS threshold, row_number() OVER downwards AS place,
           count(*) OVER downwards AS flagged, (sum(fraud_class) OVER downwards)::BIGINT AS caught,
           count(*) OVER model AS payments, sum(fraud_class) OVER model AS frauds,
           caught / flagged AS precision_score,
           coalesce(caught / nullif(frauds, 0), 0) AS recall_score
    FROM score_outcomes WHERE {_IS_VALID_OUTCOME}
    WINDOW model AS (PARTITION BY model_name),
           downwards AS (PARTITION BY model_name ORDER BY score DESC))"""

CONFUSION_MATRIX = f"""
WITH {_CONFUSION_COUNTS_CTE}
SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([tn, fp, fn, tp]) AS payments
FROM counts
"""

CLASSIFICATION_REPORT = f"""
WITH {_CONFUSION_COUNTS_CTE},
classes AS (
    SELECT model_name, entry, coalesce(correct / nullif(predicted, 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support
    FROM (SELECT model_name, unnest(['0', '1']) AS entry, unnest([tn, tp]) AS correct,
                 unnest([tn + fn, tp + fp]) AS predicted, unnest([tn + fp, tp + fn]) AS support
          FROM counts))
SELECT model_name, entry, p AS precision_score, r AS recall_score, f AS f1_score, support
FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, (tp + tn) / (tp + fp + fn + tn), tp + fp + fn + tn
FROM counts
"""

ROC_AUC = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS middle_rank
    FROM score_outcomes WHERE {_IS_VALID_OUTCOME})
SELECT model_name, tp + fn AS positives, tn + fp AS negatives,
       (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS auc_scores,
       (tp / nullif(positives, 0) + tn / nullif(negatives, 0)) / 2 AS auc_labels
FROM (SELECT model_name, {_CONFUSION_AGGREGATES}, sum(middle_rank * fraud_class) AS rank_sum
      FROM ranked GROUP BY 1)
"""

PRECISION_RECALL_CURVE = f"""
WITH {_CURVE_POINTS_CTE}
SELECT model_name, threshold, precision_score, recall_score FROM points
UNION SELECT model_name, NULL, 1, 0 FROM points
"""

CURVE_FOR_PLOT = f"""
WITH {_CURVE_POINTS_CTE},
wanted AS (
    SELECT model_name AS name, unnest(range(1, 101))::INT AS top_percent
    FROM (SELECT DISTINCT model_name FROM points))
SELECT model_name, top_percent, threshold, flagged, precision_score, recall_score
FROM points JOIN wanted ON model_name IS NOT DISTINCT FROM name
WHERE place = (top_percent * payments + 99) // 100
"""

BEST_THRESHOLDS = f"""
WITH {_CURVE_POINTS_CTE}
SELECT model_name, threshold, flagged, caught, precision_score, recall_score,
       2 * caught / (flagged + frauds) AS f1_score
FROM points WHERE frauds > 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, threshold DESC) = 1
"""

DAILY_QUALITY = f"""
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score
FROM (SELECT model_name, scored_at::DATE AS activity_day, {_CONFUSION_AGGREGATES},
             count(*) FILTER (NOT {_IS_VALID_OUTCOME}) AS unusable
      FROM score_outcomes GROUP BY 1, 2)
"""
