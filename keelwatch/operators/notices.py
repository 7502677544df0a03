"""Build rows for the alerts table. Alert keys are derived from the cause, so raising an alert is idempotent."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import timestamp_literal

MAX_FEATURES_PER_ALERT = 5


def build_drift_alerts(reports: DataFrame, models: DataFrame) -> DataFrame:
    """Build one alert per report with detected drift, listing up to ``MAX_FEATURES_PER_ALERT`` drifted features."""
    feature_names = F.array_join(
        F.slice("drifted_features", 1, MAX_FEATURES_PER_ALERT), ", "
    )
    return _build_alerts(
        reports.where("drift_detected").join(
            models.select("model_id", "name"), "model_id"
        ),
        alert_type="drift_detected",
        cause=["model_id", "day"],
        severity=F.col("alert_severity"),
        title=F.format_string("Inputs of %s have drifted", "name"),
        message=F.format_string(
            "The drift score is %.4f. Drifted features: %s",
            "drift_score",
            feature_names,
        ),
        details=["drift_score", "drifted_features", "num_samples"],
    )


def build_performance_alerts(breaches: DataFrame) -> DataFrame:
    """Build one alert per model, day and metric that is below its threshold."""
    return _build_alerts(
        breaches.withColumnRenamed("metric_date", "day"),
        alert_type="performance_degradation",
        cause=["model_id", "day", "metric"],
        severity=F.col("severity"),
        title=F.format_string("%s performs below its threshold", "model_name"),
        message=F.format_string(
            "Its %s is %.4f; %.4f is required", "metric", "current_value", "threshold"
        ),
        details=["metric", "current_value", "threshold", "degradation_percent"],
    )


def build_host_alerts(health: DataFrame, as_of: datetime) -> DataFrame:
    """Build one alert per host that is unhealthy at ``as_of``."""
    unhealthy_hosts = health.where(F.col("status") != "healthy").withColumns(
        {
            "component": F.col("host"),
            "checked_at": timestamp_literal(as_of),
            "day": F.lit(as_of.date()),
            "model_id": F.lit(None).cast("long"),
        }
    )
    return _build_alerts(
        unhealthy_hosts,
        alert_type="system_health",
        cause=["component", "checked_at"],
        severity=F.lit("medium"),
        title=F.format_string("Host %s needs attention", "component"),
        message=F.format_string("Its status is %s", "status"),
        details=["component", "status", "cpu", "memory"],
    )


def _build_alerts(
    df: DataFrame,
    *,
    alert_type: str,
    cause: Sequence[str],
    severity: Column,
    title: Column,
    message: Column,
    details: Sequence[str],
) -> DataFrame:
    return df.select(
        F.concat_ws(
            "/", F.lit(alert_type), *(F.col(name).cast("string") for name in cause)
        ).alias("alert_key"),
        F.lit(alert_type).alias("alert_type"),
        "model_id",
        "day",
        severity.alias("severity"),
        title.alias("title"),
        message.alias("message"),
        F.to_json(F.struct(*details)).alias("details"),
    )
