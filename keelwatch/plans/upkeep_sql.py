"""DuckDB queries that reproduce the results of the maintenance jobs that do not use sampling."""

from keelwatch.plans.fragments_sql import NOW, finite_or_null

FEEDBACK_MERGE_JOB = f"""
WITH winners AS (
    SELECT prediction_id, feedback_id, actual_value AS reported, count(*) OVER (PARTITION BY prediction_id) AS reports
    FROM (SELECT DISTINCT * FROM prediction_feedback WHERE isfinite(actual_value))
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY received_at DESC, feedback_id DESC) = 1
)
SELECT prediction_id, model_id, coalesce(reported, logged) AS actual_value,
       CASE WHEN reported IS NOT NULL THEN 'feedback' WHEN logged IS NOT NULL THEN 'log' ELSE 'none' END AS source,
       feedback_id, coalesce(reports, 0) AS feedback_count
FROM (SELECT prediction_id, model_id, {finite_or_null("actual_value")} AS logged FROM prediction_log)
LEFT JOIN winners USING (prediction_id)
"""

RETENTION_CLEANUP_JOB = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, {NOW} - INTERVAL {retention_days} DAY AS cutoff, count(*) AS rows_before,
               count(*) FILTER (expires) AS rows_deleted, count(*) FILTER (NOT expires) AS rows_kept,
               min({time_column}) FILTER (NOT expires) AS oldest_kept
        FROM (SELECT {time_column}, {retention_start_expr or time_column} < {NOW} - INTERVAL {retention_days} DAY AS expires FROM {table_name})"""
    for table_name, retention_days, time_column, retention_start_expr in (
        ("prediction_log", 30, "prediction_time", None),
        (
            "alert_events",
            30,
            "event_time",
            "min(event_time) OVER (PARTITION BY alert_id)",
        ),
        ("telemetry_records", 1, "recorded_at", None),
        ("metric_points", 90, "recorded_at", None),
    )
)
