"""Scheduled checks for input drift, input quality, model performance and host health.

Each job reads from a data directory or from a store with the same table names, such as the model serving store.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import in_date_range
from keelwatch.jobs.baselines import get_current_baselines
from keelwatch.jobs.scope import Scope
from keelwatch.operators import notices, performance
from keelwatch.operators.drift.models import check_daily_drift, filter_completed_reports
from keelwatch.operators.input_quality import check_daily_quality
from keelwatch.operators.staging import stage
from keelwatch.operators.telemetry import host_health
from keelwatch.session import run_concurrently
from keelwatch.sources.catalog import read_table
from keelwatch.sources.store import Store

_REPORT_KEY = ["model_id", "day"]


def run_drift_check(
    data_dir: str | Store,
    store: Store,
    scope: Scope = Scope(),
    feature_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Check daily inputs for drift, and return one row per active model and day with traffic.

    Inserts into ``drift_reports``, ``drift_results`` (one row per feature and test) and ``alerts``. Existing reports
    for a model and day are not overwritten. Baselines in the store take precedence over those in ``data_dir``.
    """
    spark = store.spark
    models = scope.read(spark, data_dir, "model_registry")
    reports, results = check_daily_drift(
        models,
        scope.narrow(
            get_current_baselines(
                read_table(spark, data_dir, "reference_rows", spread=True), store
            )
        ),
        scope.read(spark, data_dir, "prediction_log", spread=True),
        feature_types,
    )
    run_concurrently(
        spark,
        [
            lambda: store.table("drift_results", "day").insert_new(
                results, _REPORT_KEY
            ),
            lambda: store.table("drift_reports").insert_new(
                filter_completed_reports(reports), _REPORT_KEY
            ),
            lambda: _insert_alerts(store, notices.build_drift_alerts(reports, models)),
        ],
    )
    return reports


def run_quality_check(
    data_dir: str | Store, store: Store, scope: Scope = Scope()
) -> DataFrame:
    """Score the quality of daily inputs, and return one row per active model and day with enough traffic.

    Inserts into ``quality_reports`` and ``quality_findings`` (one row per feature). Existing reports for a model
    and day are not overwritten.
    """
    spark = store.spark
    reports, findings = check_daily_quality(
        scope.read(spark, data_dir, "model_registry"),
        scope.read(spark, data_dir, "prediction_log", spread=True),
    )
    run_concurrently(
        spark,
        [
            lambda: store.table("quality_findings", "day").insert_new(
                findings, _REPORT_KEY
            ),
            lambda: store.table("quality_reports").insert_new(reports, _REPORT_KEY),
        ],
    )
    return reports


def run_performance_metrics(
    data_dir: str | Store,
    store: Store,
    scope: Scope = Scope(),
    log: DataFrame | None = None,
) -> DataFrame:
    """Compute daily performance metrics, and return one row per active model and day with enough labels.

    Metrics are upserted into ``model_performance`` because labels can arrive late. ``performance_skips`` records
    which models and days were skipped when last processed, and why. Pass a ``log`` with merged feedback to
    override the prediction log in ``data_dir``.
    """
    spark = store.spark
    models = scope.read(spark, data_dir, "model_registry")
    log = scope.narrow(
        read_table(spark, data_dir, "prediction_log") if log is None else log
    )

    def upsert_metrics() -> DataFrame:
        metrics = stage(performance.daily_performance(models, log))
        store.table("model_performance").upsert(metrics, ["model_id", "metric_date"])
        return metrics

    def record_skipped_days() -> None:
        table = store.table("performance_skips")
        skipped_df = performance.skipped_days(models, log)
        if table.exists():
            day = F.col("metric_date").cast("timestamp_ntz")
            in_scope_df = scope.narrow(table.read()).where(
                day.isNull() | in_date_range(day, scope.first_day, scope.last_day)
            )
            skipped_df = skipped_df.unionByName(table.read().exceptAll(in_scope_df))
        table.replace(skipped_df)

    return run_concurrently(spark, [upsert_metrics, record_skipped_days])[0]


def run_performance_alerts(
    data_dir: str | Store,
    store: Store,
    scope: Scope = Scope(),
    thresholds: Mapping[str, float] = performance.THRESHOLDS,
) -> DataFrame:
    """Add an alert to ``alerts`` for every daily metric below its threshold, and return those metrics."""
    models = scope.read(store.spark, data_dir, "model_registry")
    log = scope.read(store.spark, data_dir, "prediction_log")
    breaches = stage(performance.daily_threshold_breaches(models, log, thresholds))
    _insert_alerts(store, notices.build_performance_alerts(breaches))
    return breaches


def run_host_check(data_dir: str | Store, store: Store, as_of: datetime) -> DataFrame:
    """Add an alert to ``alerts`` for every overloaded or non-reporting host, and return the health of all hosts."""
    health_df = stage(
        host_health(read_table(store.spark, data_dir, "telemetry_records"), as_of)
    )
    _insert_alerts(store, notices.build_host_alerts(health_df, as_of))
    return health_df


def _insert_alerts(store: Store, alerts: DataFrame) -> None:
    store.table("alerts").insert_new(alerts, ["alert_key"])
