"""Queries for serving telemetry, host health, metrics and alert status."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.clock import DAY
from keelwatch.jobs.alert_book import AlertStore
from keelwatch.jobs.exports import export_telemetry
from keelwatch.jobs.loads import split_by_time
from keelwatch.jobs.monitoring import run_host_check
from keelwatch.operators import alert_lifecycle, alert_rules, metrics, telemetry
from keelwatch.operators.columns import stack
from keelwatch.operators.staging import create_literal_df
from keelwatch.plans.defaults import AS_OF, LOAD_CUTOFFS
from keelwatch.session import new_scratch_path
from keelwatch.sources.catalog import read_table
from keelwatch.sources.store import Store

_TOTAL_COLUMNS = ("total_requests", "total_predictions", "total_errors")
_SUMMARY_METRICS = {
    "prediction_metrics": (
        *_TOTAL_COLUMNS,
        "avg_processing_time_ms",
        "avg_confidence",
        "drift_rate",
        "requests_per_minute",
    ),
    "system_metrics": ("avg_cpu", "max_cpu", "avg_memory", "max_memory", "avg_disk"),
}


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, latency, errors, drift and confidence per model and hour, with status bands."""
    return telemetry.hourly_serving(_read_telemetry_records(spark, data_dir)).drop(
        "total_errors"
    )


def system_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resource utilization and network traffic per host and hour, with status bands."""
    return telemetry.hourly_resources(_read_telemetry_records(spark, data_dir))


def host_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check each host's current health and raise an alert if it is overloaded or has no recent telemetry."""
    return run_host_check(data_dir, Store.scratch(spark), as_of)


def utilization_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each resource sample where the host's moving average utilization is high or low."""
    return telemetry.utilization_signal(_read_telemetry_records(spark, data_dir))


def performance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest self-reported metrics and their change since the previous report."""
    return telemetry.performance_trend(_read_telemetry_records(spark, data_dir))


def metrics_export_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the last day of telemetry as JSON, including raw records, and return the summary metrics."""
    export = export_telemetry(
        _read_telemetry_records(spark, data_dir),
        new_scratch_path(spark, "export"),
        as_of,
        include_raw=True,
    )
    summary_rows = [
        (section, "all", measure, float(getattr(export, section)[measure]))
        for section, measures in _SUMMARY_METRICS.items()
        for measure in measures
    ]
    summary_rows += [
        ("raw_data", metric_type, "records", float(count))
        for metric_type, count in export.raw_records.items()
    ]
    per_model = export.model_stats.select(
        F.lit("model_stats").alias("section"),
        F.col("model_name").alias("subject"),
        stack(
            _TOTAL_COLUMNS,
            lambda name: {"value": F.col(name).cast("double")},
            "measure",
        ),
    )
    overall = create_literal_df(
        spark,
        summary_rows,
        "section string, subject string, measure string, value double",
    )
    return overall.unionByName(per_model)


def metric_aggregate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate each metric over trailing 5-minute, 1-hour and 24-hour windows, and over all time."""
    return metrics.trailing_aggregates(_read_metric_points(spark, data_dir), as_of)


def latest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 10,000 points for each metric, ranked from newest to oldest."""
    return metrics.latest_points(_read_metric_points(spark, data_dir))


def request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per method, endpoint and status, with a cumulative latency histogram."""
    return metrics.request_histogram(_read_metric_points(spark, data_dir))


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies based on how far each point exceeds its metric's mean over the trailing hour."""
    return metrics.detect_anomalies(_read_metric_points(spark, data_dir))


def alert_rule_conditions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay the stored metric points and return each alert rule's value and state at every evaluation."""
    rules = read_table(spark, data_dir, "alert_rules")
    states = alert_rules.evaluate_conditions(
        alert_rules.tick_summaries(_read_metric_points(spark, data_dir), rules),
        rules,
        until=as_of,
    )
    return states.drop("severity", "held_since")


def alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all alert events to a new alerts table and return each alert's current state."""
    alert_store = AlertStore(Store.scratch(spark))
    for batch in split_by_time(
        read_table(spark, data_dir, "alert_events"), "event_time", LOAD_CUTOFFS
    ):
        alert_store.apply(batch)
    return alert_store.states()


def overdue_critical_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return unresolved critical alerts that are at least a day old."""
    states = alert_lifecycle.alert_states(read_table(spark, data_dir, "alert_events"))
    return alert_lifecycle.find_alerts(
        states, until=as_of - DAY, is_resolved=False, severity="critical"
    )


def alert_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and resolved alerts per day and severity, with totals and a status band."""
    return alert_lifecycle.alert_overview(read_table(spark, data_dir, "alert_events"))


def _read_telemetry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_records")


def _read_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")
