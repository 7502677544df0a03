"""DuckDB batch queries that reproduce the final results of the streaming jobs."""

from keelwatch.plans.drift_sql import PSI_SEVERITY, psi_ctes
from keelwatch.plans.fragments_sql import ACTIVE_MODELS, LABELLED, NOW, cells
from keelwatch.plans.performance_sql import metrics_per_group
from keelwatch.plans.quality_sql import DATA_QUALITY_JOB
from keelwatch.plans.scoring_sql import SCORING_CTES
from keelwatch.plans.telemetry_sql import (
    ALERT_RULE_CONDITIONS,
    DISTINCT_RECORDS,
    SERVING_RECORDS,
    SERVING_TOTALS,
)


def _sliding_windows_sql(relation: str, window_end_column: str) -> str:
    return f"""(
        SELECT *, date_trunc('hour', prediction_time) + to_hours(unnest(range(1, 25))) AS {window_end_column}
        FROM {relation} WHERE model_id IN {ACTIVE_MODELS}
    )"""


_LOGGED_FEATURE_VALUES = cells(
    "(SELECT model_id, prediction_time, input_data FROM prediction_log)"
)

STREAM_DRIFT = f"""
WITH {psi_ctes(_sliding_windows_sql(_LOGGED_FEATURE_VALUES, "period"))},
sizes AS (SELECT model_id, period, count(*) AS num_samples FROM {_sliding_windows_sql("prediction_log", "period")} GROUP BY ALL)
SELECT model_id, period AS window_end, feature, num_samples, current_size, psi, psi > 0.2 AS is_drift,
       {PSI_SEVERITY} AS severity
FROM stability JOIN sizes USING (model_id, period) WHERE num_samples >= 10
"""

STREAM_PERFORMANCE = metrics_per_group(
    _sliding_windows_sql(LABELLED, "window_end"), "model_id, window_end"
)

STREAM_DATA_QUALITY = DATA_QUALITY_JOB

STREAM_SCORING = f"""
WITH {SCORING_CTES}
SELECT model_id, date_trunc('hour', prediction_time) AS hour_start, count(*) FILTER (status = 'scored') AS scored,
       count(*) FILTER (status <> 'scored') AS refused, avg(prediction) AS mean_prediction,
       avg(confidence) AS mean_confidence,
       CASE WHEN mean_confidence >= 0.8 THEN 'high' WHEN mean_confidence >= 0.6 THEN 'medium'
            WHEN mean_confidence IS NOT NULL THEN 'low' ELSE 'unknown' END AS confidence_level
FROM scored GROUP BY model_id, hour_start
"""

STREAM_MODEL_USAGE = f"""
SELECT model_name, {SERVING_TOTALS},
       coalesce(sum(processing_time_ms * weight) / sum(weight), 0) AS avg_processing_time_ms,
       count(*) FILTER (drift_detected) AS drift_count, max(recorded_at) AS last_seen
FROM (
    SELECT *, CASE WHEN isfinite(processing_time_ms) AND request_count > 0 THEN request_count END AS weight
    FROM {SERVING_RECORDS}
)
WHERE model_name IS NOT NULL GROUP BY model_name
"""


def _invalid_fields_sql(
    struct: str, fields: str, low: float = 0, high: float = 1e308, required: bool = True
) -> str:
    """Build CASE expressions that return a field's name if it is out of range, or required but null."""
    return ", ".join(
        f"CASE WHEN coalesce(isnan({value}) OR {value} NOT BETWEEN {low} AND {high}, {required}) THEN '{name}' END"
        for name, value in (
            (name, f"{struct}['{name}']::DOUBLE") for name in fields.split()
        )
    )


_MISSING_MODEL_NAME_CHECK = (
    "CASE WHEN coalesce(model_name, '') = '' THEN 'model_name' END"
)

TELEMETRY_INGEST_STREAM = f"""
SELECT record_id, metric_type, list_count(offenders) = 0 AS accepted,
       coalesce(array_to_string(list_sort(offenders), ','), '') AS reasons
FROM (
    SELECT *, CASE metric_type
        WHEN 'prediction' THEN CASE WHEN serving IS NULL THEN ['serving'] ELSE [
            {_MISSING_MODEL_NAME_CHECK},
            {_invalid_fields_sql("serving", "request_count prediction_count processing_time_ms")},
            {_invalid_fields_sql("serving", "average_confidence", high=1)},
            {_invalid_fields_sql("serving", "error_count", required=False)}] END
        WHEN 'system' THEN CASE WHEN resources IS NULL THEN ['resources'] ELSE [
            {_invalid_fields_sql("resources", "cpu_usage_percent memory_usage_percent disk_usage_percent", high=100)},
            {_invalid_fields_sql("resources", "memory_usage_mb network_bytes_sent network_bytes_received active_threads")}] END
        WHEN 'performance' THEN CASE WHEN scores IS NULL THEN ['scores'] ELSE [
            {_MISSING_MODEL_NAME_CHECK},
            {_invalid_fields_sql("scores", "accuracy precision recall f1_score auc_roc", high=1, required=False)},
            {_invalid_fields_sql("scores", "mse mae", required=False)},
            {_invalid_fields_sql("scores", "r2_score", low=-1e308, required=False)}] END
        ELSE ['metric_type'] END AS offenders
    FROM {DISTINCT_RECORDS}
)
"""

ALERT_MONITORING_STREAM = f"""
SELECT rule_name, min(tick) AS triggered_at, severity, arg_min(value, tick) AS trigger_value,
       CASE WHEN max(tick) < {NOW} THEN max(tick) + INTERVAL 30 SECOND END AS resolved_at,
       CASE WHEN max(tick) < {NOW} THEN 'resolved' ELSE 'active' END AS status
FROM ({ALERT_RULE_CONDITIONS}) JOIN alert_rules USING (rule_name) WHERE firing
GROUP BY rule_name, severity, tick - to_seconds(held_seconds)
"""
