"""Streaming jobs. Each writes to a new store and runs until all available input has been processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keelwatch.plans.defaults import AS_OF
from keelwatch.sources.catalog import read_table, stream_table
from keelwatch.sources.store import Store
from keelwatch.streaming import model_health, rule_alerts, scoring, telemetry


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of each active model's inputs over a 24-hour window sliding hourly."""
    store = Store.scratch(spark)
    predictions = stream_table(spark, data_dir, "prediction_log")
    models, baselines = (
        read_table(spark, data_dir, name)
        for name in ("model_registry", "reference_rows")
    )
    model_health.watch_drift(predictions, models, baselines, store).awaitTermination()
    return store.table("trailing_drift").read()


def stream_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active model's performance metrics over a 24-hour window sliding hourly."""
    store = Store.scratch(spark)
    predictions = stream_table(spark, data_dir, "prediction_log")
    model_health.watch_performance(
        predictions, read_table(spark, data_dir, "model_registry"), store
    ).awaitTermination()
    return store.table("trailing_performance").read()


def stream_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each active model's daily input quality scores from the prediction stream."""
    store = Store.scratch(spark)
    predictions = stream_table(spark, data_dir, "prediction_log")
    model_health.watch_quality(
        predictions, read_table(spark, data_dir, "model_registry"), store
    ).awaitTermination()
    return store.table("daily_quality").read()


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the logged requests as a stream and return counts and confidence per model and hour."""
    store = Store.scratch(spark)
    requests = stream_table(spark, data_dir, "prediction_log")
    scoring.score_stream(
        requests, read_table(spark, data_dir, "model_registry"), store
    ).awaitTermination()
    return scoring.get_hourly_confidence(store)


def telemetry_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the telemetry stream and return each record's validation result."""
    store = Store.scratch(spark)
    telemetry.ingest_telemetry(
        stream_table(spark, data_dir, "telemetry_records"), store
    ).awaitTermination()
    return telemetry.read_ingested_records(store)


def stream_model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's cumulative totals and mean latency from the telemetry stream."""
    store = Store.scratch(spark)
    telemetry.track_model_usage(
        stream_table(spark, data_dir, "telemetry_records"), store
    ).awaitTermination()
    return store.table("model_usage").read()


def alert_monitoring_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Evaluate alert rules on the metric stream and return the resulting active and resolved alerts."""
    store = Store.scratch(spark)
    points = stream_table(spark, data_dir, "metric_points")
    rule_alerts.watch_rules(
        points, read_table(spark, data_dir, "alert_rules"), store, as_of
    ).awaitTermination()
    return store.table("rule_alerts").read()
