"""DuckDB SQL for the exact model performance and traffic queries."""

from keelwatch.plans.defaults import PROTECTED_ATTRIBUTES
from keelwatch.plans.fragments_sql import (
    ACTIVE_MODELS,
    LABELLED,
    NOW,
    band,
    cells,
    class_scores,
    finite_or_null,
    json_number,
    json_field,
    ranking_scores,
    weighted_scores,
)

_LATENCY = f"nullif({finite_or_null('response_time_ms')}, 0)"
_DAILY_LABELLED_ROWS = f"(SELECT *, prediction_time::DATE AS metric_date FROM {LABELLED} WHERE model_id IN {ACTIVE_MODELS})"
_LABELLED_CLASSIFIER_ROWS = f"(FROM {LABELLED} WHERE model_id IN (SELECT model_id FROM model_registry WHERE len(target_names) >= 2))"
ROWS_WITH_PROBABILITIES = """(
    SELECT model_id, actual_value, prediction_probability AS chances
    FROM prediction_log JOIN (SELECT model_id, len(target_names) AS k FROM model_registry) USING (model_id)
    WHERE k >= 2 AND list_contains(range(k)::DOUBLE[], actual_value) AND len(chances) = k
      AND len(list_filter(chances, lambda p: isfinite(p))) = k
)"""


def metrics_per_group(relation: str, group_by: str) -> str:
    """Return SQL for classification or regression metrics per group with at least ten labelled rows."""
    return f"""
    WITH labelled AS (
        SELECT *, actual_value - prediction AS miss, actual_value = 1 AS positive,
               coalesce({finite_or_null("prediction_probability[2]")}, 0.5) AS score
        FROM {relation}
    ),
    sizes AS (
        SELECT {group_by}, count(*) AS num_predictions, avg({_LATENCY}) AS avg_response_time_ms,
               CASE WHEN bool_and(actual_value = floor(actual_value)) THEN 'classification' ELSE 'regression'
                      END AS task,
               list_sort(list(DISTINCT actual_value)) = [0, 1] AS is_binary
        FROM labelled GROUP BY ALL HAVING count(*) >= 10
    ),
    errors AS (
        SELECT {group_by}, 'regression' AS task, avg(abs(miss)) AS mae, avg(miss ** 2) AS mse, sqrt(mse) AS rmse,
               coalesce(1 - mse / nullif(var_pop(actual_value), 0), (mse = 0)::DOUBLE) AS r2_score
        FROM labelled GROUP BY {group_by}
    )
    SELECT {group_by}, task, num_predictions, accuracy, precision, recall, f1_score,
           CASE WHEN is_binary THEN roc_auc END AS auc_roc, mae, mse, rmse, r2_score, avg_response_time_ms
    FROM sizes
    LEFT JOIN (SELECT *, 'classification' AS task FROM {weighted_scores("labelled", group_by)}) USING ({group_by}, task)
    LEFT JOIN errors USING ({group_by}, task)
    LEFT JOIN {ranking_scores("labelled", group_by)} USING ({group_by})
    """


PERFORMANCE_METRICS_JOB = metrics_per_group(
    _DAILY_LABELLED_ROWS, "model_id, metric_date"
)

PERFORMANCE_SKIPS = f"""
SELECT model_id, prediction_time::DATE AS metric_date,
       sum((isfinite(actual_value) AND isfinite(prediction)) IS TRUE)::BIGINT AS labelled_rows,
       CASE WHEN metric_date IS NULL THEN 'no_predictions' WHEN labelled_rows = 0 THEN 'no_labels'
            ELSE 'insufficient_labels' END AS reason
FROM {ACTIVE_MODELS} LEFT JOIN prediction_log USING (model_id) GROUP BY model_id, metric_date HAVING labelled_rows < 10
"""

PERFORMANCE_ALERTS = f"""
SELECT model_id, metric_date, metric, name AS model_name, current_value, threshold,
       100 * (threshold - current_value) / threshold AS degradation_percent,
       'performance_degradation' AS alert_type, 'medium' AS severity
FROM (
    SELECT model_id, metric_date, unnest(['accuracy', 'precision', 'recall']) AS metric,
           unnest([accuracy, precision, recall]) AS current_value, unnest([0.8, 0.75, 0.75]::DOUBLE[]) AS threshold
    FROM ({PERFORMANCE_METRICS_JOB})
) JOIN model_registry USING (model_id)
WHERE current_value < threshold - 1e-9
"""

MODEL_VALIDATION_JOB = f"""
WITH labelled AS {_LABELLED_CLASSIFIER_ROWS},
absent AS (
    SELECT model_id, feature FROM (SELECT model_id, unnest(input_schema, recursive := true) FROM model_registry)
    WHERE feature IS NOT NULL
    EXCEPT SELECT model_id, feature FROM {cells("labelled")}
),
figures AS (
    SELECT model_id, num_rows, accuracy, avg_latency_ms,
           CASE WHEN is_binary THEN one.precision ELSE every.precision END AS precision,
           CASE WHEN is_binary THEN one.recall ELSE every.recall END AS recall
    FROM (SELECT model_id, avg({_LATENCY}) AS avg_latency_ms,
                 list_sort(list(DISTINCT actual_value)) = [0, 1] AS is_binary
          FROM labelled GROUP BY ALL)
    JOIN {weighted_scores("labelled", "model_id")} every USING (model_id)
    LEFT JOIN (FROM {class_scores("labelled", "model_id")} WHERE class_label = 1) one USING (model_id)
)
SELECT *, failures = '' AS is_valid
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN model_id IN (SELECT model_id FROM absent) THEN 'features' END,
        CASE WHEN accuracy < 0.8 - 1e-9 THEN 'accuracy' END,
        CASE WHEN precision < 0.75 - 1e-9 THEN 'precision' END,
        CASE WHEN recall < 0.75 - 1e-9 THEN 'recall' END,
        CASE WHEN avg_latency_ms > 100 + 1e-9 THEN 'latency' END) AS failures
    FROM figures
)
"""

MODEL_VERSION_COMPARISON = f"""
WITH rivals AS (
    SELECT name, lag(model_id) OVER age AS primary_id, model_id AS candidate_id,
           CASE WHEN target_names IS NULL THEN 'mae' ELSE 'accuracy' END AS metric
    FROM model_registry WHERE status = 'active'
    WINDOW age AS (PARTITION BY name ORDER BY created_at, model_id) QUALIFY lead(model_id) OVER age IS NULL
),
compared AS (
    SELECT rivals.*, prediction_time::DATE AS day, model_id = candidate_id AS is_candidate,
           CASE metric WHEN 'mae' THEN abs(actual_value - prediction) ELSE (actual_value = prediction)::INT END AS score
    FROM rivals JOIN {LABELLED} ON model_id IN (primary_id, candidate_id)
    QUALIFY count(DISTINCT model_id) OVER (PARTITION BY name, day) = 2
)
SELECT name, primary_id, candidate_id, count(DISTINCT day) AS shared_days,
       count(*) FILTER (NOT is_candidate) AS primary_rows, count(*) FILTER (is_candidate) AS candidate_rows, metric,
       avg(score) FILTER (NOT is_candidate) AS primary_score, avg(score) FILTER (is_candidate) AS candidate_score,
       candidate_score - primary_score AS difference
FROM compared GROUP BY name, primary_id, candidate_id, metric
"""

CONFUSION_MATRIX = f"""
WITH classes AS {class_scores(_LABELLED_CLASSIFIER_ROWS, "model_id")}
SELECT a.model_id, a.class_label AS actual, p.class_label AS predicted, count(prediction_id) AS num_rows
FROM classes a JOIN classes p USING (model_id)
LEFT JOIN {_LABELLED_CLASSIFIER_ROWS} r ON r.model_id = a.model_id AND actual_value = a.class_label AND prediction = p.class_label
GROUP BY 1, 2, 3
"""

CLASSIFICATION_REPORT = f"""
SELECT c.* EXCLUDE (hits), accuracy, avg(c.precision) OVER model AS macro_precision,
       avg(c.recall) OVER model AS macro_recall, avg(c.f1_score) OVER model AS macro_f1,
       w.precision AS weighted_precision, w.recall AS weighted_recall, w.f1_score AS weighted_f1
FROM {class_scores(_LABELLED_CLASSIFIER_ROWS, "model_id")} c JOIN {weighted_scores(_LABELLED_CLASSIFIER_ROWS, "model_id")} w USING (model_id)
WINDOW model AS (PARTITION BY model_id)
"""

FAIRNESS_BY_GROUP = f"""
SELECT model_id, feature AS attribute, text AS group_value, count(*) AS num_rows,
       avg((prediction = actual_value)::INT) AS accuracy
FROM {cells(_LABELLED_CLASSIFIER_ROWS)} WHERE feature IN {PROTECTED_ATTRIBUTES} AND text IS NOT NULL GROUP BY ALL
"""

AUC_METRICS = f"""
WITH per_class AS (
    SELECT *, actual_value = class_index AS positive
    FROM (SELECT *, (generate_subscripts(chances, 1) - 1)::INT AS class_index, unnest(chances) AS score
          FROM {ROWS_WITH_PROBABILITIES})
)
SELECT *, sum(roc_auc * support) OVER model / sum(support) OVER model AS weighted_auc
FROM {ranking_scores("per_class", "model_id, class_index")} WHERE support > 0 WINDOW model AS (PARTITION BY model_id)
"""

REGRESSION_METRICS = f"""
SELECT model_id, count(*) AS num_rows, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
       100 * avg(abs(e) / greatest(abs(y), 1e-8)) AS mape,
       coalesce(1 - mse / nullif(var_pop(y), 0), (mse = 0)::DOUBLE) AS r2_score,
       1 - var_pop(e) / nullif(var_pop(y), 0) AS explained_variance
FROM (SELECT model_id, actual_value AS y, actual_value - prediction AS e FROM {LABELLED})
WHERE model_id IN (SELECT model_id FROM model_registry WHERE target_names IS NULL) GROUP BY model_id
"""

PREDICTION_OVERVIEW = f"""
SELECT model_id, name, status, count(prediction_id) AS predictions,
       count(*) FILTER (prediction_time::DATE = {NOW}::DATE - 1) AS predictions_today,
       coalesce(avg({_LATENCY}), 0) AS avg_response_time_ms,
       coalesce(avg(100 * ({finite_or_null("drift_score")} > 0.05)::INT), 0) AS drift_percent,
       {band("drift_percent", 10, 20)} AS band
FROM model_registry LEFT JOIN prediction_log USING (model_id) GROUP BY model_id, name, status
"""

PREDICTION_HISTORY_PAGE = f"""
SELECT prediction_id, model_id,
       row_number() OVER (PARTITION BY model_id ORDER BY prediction_time DESC, prediction_id) AS position,
       ceil(position / 100)::INT AS page, count(*) OVER (PARTITION BY model_id) AS total,
       prediction_time, prediction, response_time_ms, drift_score
FROM prediction_log
WHERE model_id IN {ACTIVE_MODELS} AND prediction_time BETWEEN {NOW} - INTERVAL 6 DAY AND {NOW} - INTERVAL 1 DAY
QUALIFY position <= 200
"""

MODEL_LEADERBOARD = f"""
SELECT model_id, name, version, status, test_score, last_used,
       CASE WHEN test_score IS NOT NULL THEN rank() OVER (ORDER BY test_score DESC NULLS LAST) END::INT AS score_rank,
       CASE WHEN test_score IS NOT NULL
            THEN rank() OVER (PARTITION BY name ORDER BY test_score DESC NULLS LAST) END::INT AS name_rank,
       row_number() OVER (ORDER BY last_used DESC NULLS LAST, created_at DESC, model_id)::INT AS usage_rank,
       count(*) OVER (PARTITION BY status) AS models_in_status
FROM (SELECT *, {json_number(json_field("metrics", "test_score"))} AS test_score FROM model_registry)
LEFT JOIN (SELECT model_id, max(prediction_time) AS last_used FROM prediction_log GROUP BY ALL) USING (model_id)
"""
