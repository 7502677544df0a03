"""Drift checks and reports for registered models, comparing logged inputs against their baselines."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.grading import DRIFT_PERCENT_BAND, status_band
from keelwatch.functions.numeric import safe_divide
from keelwatch.operators.drift.samples import Samples
from keelwatch.operators.drift.verdicts import run_applicable_tests, summarise_results
from keelwatch.operators.payloads import feature_values
from keelwatch.operators.registry import MIN_DAILY_ROWS, filter_active_models, with_day
from keelwatch.operators.staging import stage_lookup, stage

FEATURE_KEYS = ("model_id", "feature")

# A report with drift raises a high alert if more than this fraction of its features drifted, otherwise a medium one.
HIGH_ALERT_SCORE = 0.1


class DriftCheck(NamedTuple):
    """Drift reports (one per model and day) and the underlying test results."""

    reports: DataFrame
    results: DataFrame


def build_input_samples(
    baselines: DataFrame,
    log_df: DataFrame,
    period: Sequence[str] = (),
    *,
    strings: bool = True
) -> Samples:
    """Build per-feature samples from each model's logged inputs and active baseline rows."""
    return Samples.of(
        feature_values(baselines.where("is_active"), ["model_id"], strings=strings),
        feature_values(log_df, ["model_id", *period], strings=strings),
        FEATURE_KEYS,
        period,
    )


def check_daily_drift(
    models: DataFrame,
    baselines: DataFrame,
    log_df: DataFrame,
    feature_types: Mapping[str, str] | None = None,
    min_rows: int = MIN_DAILY_ROWS,
) -> DriftCheck:
    """Run drift tests per active model and day. ``drift_score`` is the fraction of tested features that drifted.

    Skipped days still get a report row, with the reason in ``status``.
    """
    keys = ["model_id", "day"]
    log_df = with_day(filter_active_models(log_df, models))
    baselines = filter_active_models(baselines, models).where("is_active")
    models_with_baseline = baselines.select(
        "model_id", F.lit(True).alias("has_baseline")
    ).distinct()
    status = (
        F.when(F.col("has_baseline").isNull(), "no_reference_data")
        .when(F.col("num_samples") < min_rows, "insufficient_data")
        .otherwise("completed")
    )
    daily_status = stage_lookup(
        log_df.groupBy(*keys)
        .agg(F.count("*").alias("num_samples"))
        .join(models_with_baseline, "model_id", "left")
        .select(*keys, status.alias("status"), "num_samples")
    )
    is_completed = F.col("status") == "completed"
    eligible_df = log_df.join(daily_status.where(is_completed), keys, "left_semi")
    results = run_applicable_tests(
        build_input_samples(baselines, eligible_df, ["day"]), feature_types
    )

    score = safe_divide("drift_count", "features_tested")
    report_cols = {
        "features_tested": F.coalesce("features_tested", F.lit(0)),
        "drifted_features": F.coalesce("drifted_features", F.array()),
        "drift_score": score,
        "drift_detected": score > 0,
        "alert_severity": F.when(score > HIGH_ALERT_SCORE, "high").when(
            score > 0, "medium"
        ),
    }
    reports = daily_status.join(summarise_results(results, keys), keys, "left").select(
        *daily_status.columns,
        *(F.when(is_completed, expr).alias(name) for name, expr in report_cols.items())
    )
    return DriftCheck(stage(reports), results)


def filter_completed_reports(reports: DataFrame) -> DataFrame:
    """Return only the reports for completed checks."""
    return reports.where(F.col("status") == "completed")


def drift_overview(reports: DataFrame, recent_from: date) -> DataFrame:
    """Aggregate all completed reports into a single row of summary metrics."""
    drifted_count = F.count_if("drift_detected")
    return filter_completed_reports(reports).agg(
        F.count("*").alias("reports"),
        drifted_count.alias("drifted"),
        safe_divide(100 * drifted_count, F.count("*")).alias("drift_percent"),
        F.avg("drift_score").alias("mean_score"),
        F.count_if(F.col("day") >= recent_from).alias("recent_reports"),
        F.count_distinct("model_id").alias("models"),
    )


def drift_trend(reports: DataFrame) -> DataFrame:
    """Return the number of reports with drift, the mean drift score and the cumulative model count per day."""
    is_first_report = F.col("day") == F.min("day").over(Window.partitionBy("model_id"))
    return (
        filter_completed_reports(reports)
        .withColumn("is_debut", is_first_report)
        .groupBy("day")
        .agg(
            F.count("*").alias("reports"),
            F.count_if("drift_detected").alias("drifted"),
            (100 * F.count_if("drift_detected") / F.count("*")).alias("drift_percent"),
            F.avg("drift_score").alias("mean_score"),
            F.count_if(F.col("alert_severity") == "high").alias("high_alerts"),
            F.count_if(F.col("alert_severity") == "medium").alias("medium_alerts"),
            F.count_if("is_debut").alias("debuts"),
        )
        .withColumn("band", status_band("drift_percent", DRIFT_PERCENT_BAND))
        .withColumn("models_so_far", F.sum("debuts").over(Window.orderBy("day")))
        .drop("debuts")
    )


def top_drifting_features(reports: DataFrame, limit: int = 10) -> DataFrame:
    """Return the features that drifted in the most reports across all models."""
    sort_cols = [F.desc("drift_count"), F.asc("feature")]
    return (
        reports.select(
            "model_id", "day", F.explode("drifted_features").alias("feature")
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("drift_count"),
            F.count_distinct("model_id").alias("models"),
            F.max("day").alias("last_day"),
        )
        .orderBy(*sort_cols)
        .limit(limit)
        .withColumn("rank", F.row_number().over(Window.orderBy(*sort_cols)))
        .select("feature", "rank", "drift_count", "models", "last_day")
    )
