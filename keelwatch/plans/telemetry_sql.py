"""DuckDB SQL equivalents of the telemetry, metric and alert queries."""

from keelwatch.plans.fragments_sql import (
    NOW,
    band,
    finite_or_null,
    json_string,
    json_field,
)

DISTINCT_RECORDS = "(SELECT DISTINCT * FROM telemetry_records)"
SERVING_RECORDS = f"(SELECT model_name, recorded_at, serving.* FROM {DISTINCT_RECORDS} WHERE metric_type = 'prediction')"
_SYSTEM_RECORDS = f"(SELECT record_id, host, recorded_at, resources.* FROM {DISTINCT_RECORDS} WHERE metric_type = 'system')"
_CPU = finite_or_null("cpu_usage_percent")
_MEMORY = finite_or_null("memory_usage_percent")

SERVING_TOTALS = """
    coalesce(sum(request_count), 0)::BIGINT AS total_requests,
    coalesce(sum(prediction_count), 0)::BIGINT AS total_predictions,
    coalesce(sum(error_count), 0)::BIGINT AS total_errors
"""
_SERVING_MEANS = f"""
    coalesce(avg({finite_or_null("processing_time_ms")}) FILTER (processing_time_ms > 0), 0) AS avg_processing_time_ms,
    coalesce(avg({finite_or_null("average_confidence")}) FILTER (average_confidence > 0), 0) AS avg_confidence,
    avg(coalesce(drift_detected, false)::INT) AS drift_rate
"""
_UTILIZATION_AGGREGATES = f"""
    avg({_CPU}) AS avg_cpu, max({_CPU}) AS max_cpu, avg({_MEMORY}) AS avg_memory, max({_MEMORY}) AS max_memory,
    avg({finite_or_null("disk_usage_percent")}) AS avg_disk
"""


def _counter_increase_sql(counter: str) -> str:
    previous_value = f"lag({counter} IGNORE NULLS) OVER (PARTITION BY host ORDER BY recorded_at, record_id)"
    return f"CASE WHEN {counter} < {previous_value} THEN {counter} ELSE {counter} - {previous_value} END"


def _moving_average_sql(name: str, size: int) -> str:
    window_spec = (
        f"(PARTITION BY host ORDER BY recorded_at, record_id ROWS {size - 1} PRECEDING)"
    )
    return f"CASE WHEN count(*) OVER {window_spec} = {size} THEN avg({name}) OVER {window_spec} END AS {name}_{size}"


PREDICTION_SUMMARY = f"""
SELECT * EXCLUDE (total_errors),
       CASE WHEN total_requests > 0 THEN total_errors / total_requests ELSE 0 END AS error_rate,
       total_requests / 60 AS requests_per_minute, {band("error_rate", 0, 0.05)} AS error_band,
       {band("drift_rate", 0.1, 0.2)} AS drift_band
FROM (
    SELECT model_name, date_trunc('hour', recorded_at) AS hour_start, {SERVING_TOTALS}, {_SERVING_MEANS}
    FROM {SERVING_RECORDS} WHERE model_name IS NOT NULL GROUP BY ALL
)
"""

SYSTEM_SUMMARY = f"""
SELECT host, date_trunc('hour', recorded_at) AS hour_start, count(*) AS samples, {_UTILIZATION_AGGREGATES},
       max({finite_or_null("memory_usage_mb")}) AS max_memory_mb, avg(active_threads) AS avg_threads,
       max(active_threads) AS max_threads, coalesce(sum(sent), 0) / 1048576 AS sent_mb,
       coalesce(sum(received), 0) / 1048576 AS received_mb,
       {band("round(avg_cpu, 6)", 60, 80)} AS cpu_band, {band("round(avg_memory, 6)", 60, 80)} AS memory_band
FROM (
    SELECT *, {_counter_increase_sql("network_bytes_sent")} AS sent, {_counter_increase_sql("network_bytes_received")} AS received
    FROM {_SYSTEM_RECORDS} WHERE host IS NOT NULL
)
GROUP BY host, hour_start
"""

HOST_HEALTH = f"""
WITH latest AS (
    SELECT host, recorded_at AS sampled_at, {_CPU} AS cpu, {_MEMORY} AS memory
    FROM {_SYSTEM_RECORDS} WHERE recorded_at BETWEEN {NOW} - INTERVAL 5 MINUTE AND {NOW}
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY recorded_at DESC, record_id DESC) = 1
)
SELECT *, CASE WHEN sampled_at IS NULL THEN 'no_data' WHEN cpu > 90 OR memory > 90 THEN 'warning'
               ELSE 'healthy' END AS status
FROM (SELECT DISTINCT host FROM {_SYSTEM_RECORDS} WHERE host IS NOT NULL) LEFT JOIN latest USING (host)
"""

UTILIZATION_SIGNAL = f"""
SELECT record_id, host, {", ".join(_moving_average_sql(name, size) for size in (5, 10) for name in ("cpu", "memory"))},
       coalesce(round(cpu_5, 6) > 80 OR round(memory_5, 6) > 80, false) AS is_high,
       coalesce(round(cpu_10, 6) < 30 AND round(memory_10, 6) < 50, false) AS is_low
FROM (SELECT *, {_CPU} AS cpu, {_MEMORY} AS memory FROM {_SYSTEM_RECORDS})
WHERE host IS NOT NULL AND cpu IS NOT NULL AND memory IS NOT NULL
"""

PERFORMANCE_TREND = f"""
WITH reports AS (
    SELECT model_name, count(*) AS data_points, max(recorded_at) AS latest_at,
           list(scores ORDER BY recorded_at DESC, record_id DESC) AS history
    FROM {DISTINCT_RECORDS} WHERE metric_type = 'performance' AND model_name IS NOT NULL GROUP BY model_name
)
""" + " UNION ALL ".join(
    f"""SELECT model_name, '{name}' AS metric, data_points, latest_at,
           {finite_or_null(f"history[1]['{name}']")} AS latest_value,
               {finite_or_null(f"history[2]['{name}']")} AS previous_value, latest_value - previous_value AS trend
        FROM reports"""
    for name in (
        "accuracy",
        "precision",
        "recall",
        "f1_score",
        "mse",
        "mae",
        "r2_score",
    )
)

METRICS_EXPORT_JOB = f"""
WITH prediction_metrics AS (
    SELECT 'all' AS subject, {SERVING_TOTALS}, {_SERVING_MEANS}, total_requests / 1440 AS requests_per_minute
    FROM {SERVING_RECORDS} WHERE recorded_at >= {NOW} - INTERVAL 1 DAY
),
system_metrics AS (SELECT 'all' AS subject, {_UTILIZATION_AGGREGATES} FROM {_SYSTEM_RECORDS} WHERE recorded_at >= {NOW} - INTERVAL 1 DAY),
model_stats AS (SELECT model_name AS subject, {SERVING_TOTALS} FROM {SERVING_RECORDS} WHERE model_name IS NOT NULL GROUP BY ALL),
raw_data AS (
    SELECT subject, count(record_id) AS records FROM unnest(['prediction', 'system', 'performance']) types(subject)
    LEFT JOIN {DISTINCT_RECORDS} ON metric_type = subject AND recorded_at >= {NOW} - INTERVAL 1 DAY GROUP BY subject
)
""" + " UNION ALL ".join(
    f"""SELECT '{section}' AS section, subject, measure, coalesce(figure, 0)::DOUBLE AS value
        FROM {section} UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (subject))))"""
    for section in ("prediction_metrics", "system_metrics", "model_stats", "raw_data")
)

METRIC_AGGREGATE = f"""
SELECT metric_name, span, nullif(count(x), 0) AS count_value, sum(x) AS sum_value, avg(x) AS avg_value,
       min(x) AS min_value, max(x) AS max_value
FROM (
    SELECT metric_name, span,
           CASE WHEN recorded_at BETWEEN coalesce({NOW} - to_minutes(length), recorded_at) AND {NOW}
                THEN {finite_or_null("value")} END AS x
    FROM metric_points, (VALUES ('5m', 5), ('1h', 60), ('24h', 1440), ('all', NULL)) spans(span, length)
)
GROUP BY metric_name, span
"""

LATEST_POINTS = f"""
SELECT metric_name, row_number() OVER (PARTITION BY metric_name
       ORDER BY recorded_at DESC, point_id DESC)::INT AS recency,
       point_id, recorded_at, {finite_or_null("value")} AS value
FROM metric_points QUALIFY recency <= 10000
"""

_LABEL_COLUMNS = ", ".join(
    f"coalesce({json_string(json_field('labels', name))}, 'unknown') AS {name}"
    for name in ("method", "endpoint", "status")
)

REQUEST_STATS = f"""
SELECT method, endpoint, status, upper_bound, count(*) FILTER (value <= upper_bound) AS at_most,
       count(*) AS requests, sum(value) AS total_seconds
FROM (
    SELECT value, {_LABEL_COLUMNS},
           unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10]::DOUBLE[]) AS upper_bound
    FROM metric_points WHERE metric_name = 'http_request_duration_seconds' AND isfinite(value)
)
GROUP BY ALL
"""

ALERT_RULE_CONDITIONS = f"""
WITH covered AS (
    SELECT *, unnest(generate_series(date_trunc('minute', recorded_at), recorded_at + INTERVAL 5 MINUTE,
                                     INTERVAL 30 SECOND)) AS tick
    FROM (SELECT metric_name, recorded_at, value AS x FROM metric_points WHERE isfinite(value))
),
evaluated AS (
    SELECT rule_name, tick, duration_seconds, count(*) AS num_points,
           CASE aggregation WHEN 'avg' THEN avg(x) WHEN 'sum' THEN sum(x) WHEN 'min' THEN min(x)
                            WHEN 'max' THEN max(x) WHEN 'count' THEN count(*) END AS value,
           CASE comparison WHEN 'gt' THEN value - threshold >= 1e-9 WHEN 'lt' THEN threshold - value >= 1e-9
                           WHEN 'eq' THEN abs(value - threshold) < 1e-9 WHEN 'ne' THEN abs(value - threshold) >= 1e-9
           END AS condition_met
    FROM covered JOIN alert_rules USING (metric_name) WHERE tick BETWEEN recorded_at AND {NOW}
    GROUP BY rule_name, tick, aggregation, comparison, threshold, duration_seconds
),
islands AS (
    SELECT *, epoch(tick) - 30 * row_number() OVER (PARTITION BY rule_name, condition_met ORDER BY tick) AS island
    FROM evaluated WHERE condition_met IS NOT NULL
)
SELECT rule_name, tick, num_points, value, condition_met,
       CASE WHEN condition_met
            THEN epoch(tick - min(tick) OVER (PARTITION BY rule_name, condition_met, island))::BIGINT
                   END AS held_seconds,
       coalesce(held_seconds >= duration_seconds, false) AS firing
FROM islands
"""

ALERT_STATUS = """
WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY event_time, event_id) AS place
    FROM (SELECT DISTINCT * FROM alert_events)
),
since_raised AS (SELECT * FROM events
       QUALIFY place >= min(place) FILTER (action = 'raised') OVER (PARTITION BY alert_id)),
lives AS (
    SELECT * FROM since_raised
    QUALIFY place <= coalesce(min(place) FILTER (action = 'resolved') OVER (PARTITION BY alert_id), place)
)
SELECT alert_id, min(event_time) AS created_at, first(model_id ORDER BY place) AS model_id,
       first(alert_type ORDER BY place) AS alert_type, first(severity ORDER BY place) AS severity,
       CASE WHEN bool_or(action = 'resolved') THEN 'resolved' WHEN bool_or(action = 'acknowledged') THEN 'acknowledged'
            ELSE 'active' END AS status,
       max(event_time) FILTER (action = 'acknowledged') AS acknowledged_at,
       last(actor ORDER BY place) FILTER (action = 'acknowledged') AS acknowledged_by,
       max(event_time) FILTER (action = 'resolved') AS resolved_at
FROM lives GROUP BY alert_id
"""

OVERDUE_CRITICAL_ALERTS = f"""
SELECT * FROM ({ALERT_STATUS})
WHERE severity = 'critical' AND resolved_at IS NULL AND created_at <= {NOW} - INTERVAL 1 DAY
"""

ALERT_OVERVIEW = f"""
SELECT coalesce(raised_on, 'all') AS day, coalesce(level, 'all') AS severity, count(*) AS alerts,
       count(*) FILTER (is_open) AS open_alerts, count(*) FILTER (NOT is_open) AS resolved_alerts,
       count(*) FILTER (is_open AND is_critical) AS open_critical, {band("open_alerts", 5, 10)} AS band
FROM (
    SELECT strftime(created_at, '%Y-%m-%d') AS raised_on, status <> 'resolved' AS is_open,
           CASE WHEN severity IN ('low', 'medium', 'high', 'critical') THEN severity ELSE 'unknown' END AS level,
           level = 'critical' AS is_critical
    FROM ({ALERT_STATUS})
)
GROUP BY CUBE (raised_on, level) HAVING count(*) > 0
"""
