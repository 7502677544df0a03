"""Drift queries that compare the data models receive with their baseline data."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.numeric import safe_divide
from keelwatch.jobs.datasets import run_dataset_drift
from keelwatch.jobs.monitoring import run_drift_check
from keelwatch.operators import notices
from keelwatch.operators.drift import (
    cohorts,
    detectors,
    distances,
    models,
    rolling,
    verdicts,
    windows,
)
from keelwatch.operators.drift.models import FEATURE_KEYS
from keelwatch.operators.payloads import feature_values
from keelwatch.operators.registry import with_day
from keelwatch.plans.defaults import (
    AS_OF,
    CATEGORY_COLUMNS,
    INPUT_COLUMNS,
    NUMERIC_COLUMNS,
)
from keelwatch.sources.catalog import read_table
from keelwatch.sources.store import Store

_SIZE_COLUMNS = ("reference_size", "current_size")
_VERDICT_COLUMNS = ("p_value", "is_drift", "severity")
_FULL_TEST_NAMES = {"ks": "kolmogorov_smirnov", "psi": "population_stability_index"}


class Wasserstein(detectors.DistributionDetector):
    """Example custom detector: the area between the empirical CDFs, normalised by the value range."""

    name = "wasserstein"

    def aggregates(self) -> Mapping[str, Column]:
        distance = F.sum(
            F.abs(F.col("reference_below") - F.col("current_below")) * F.col("width")
        )
        return {
            "distance": distance,
            "statistic": safe_divide(distance, F.max("number") - F.min("number")),
        }


def drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each model's inputs, binned by baseline decile or category."""
    results = detectors.PopulationStabilityIndex().detect(
        models.build_input_samples(*_read_baselines_and_log(spark, data_dir))
    )
    return results.select(
        *FEATURE_KEYS,
        *_SIZE_COLUMNS,
        F.col("statistic").alias("psi"),
        *_VERDICT_COLUMNS
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact two-sample Kolmogorov-Smirnov test on each model's numeric inputs."""
    samples = models.build_input_samples(
        *_read_baselines_and_log(spark, data_dir), strings=False
    ).staged()
    results = samples.with_moments(detectors.KolmogorovSmirnov().detect(samples))
    moment_columns = ("reference_mean", "current_mean", "reference_std", "current_std")
    return results.select(
        *FEATURE_KEYS, *_SIZE_COLUMNS, *moment_columns, "statistic", *_VERDICT_COLUMNS
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test on each model's categorical inputs."""
    samples = models.build_input_samples(
        *_read_baselines_and_log(spark, data_dir)
    ).where(verdicts.is_categorical())
    return (
        detectors.ChiSquare()
        .detect(samples)
        .select(
            *FEATURE_KEYS, *_SIZE_COLUMNS, "categories", "statistic", *_VERDICT_COLUMNS
        )
    )


def drift_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and expected counts per category used by the chi-square test."""
    samples = models.build_input_samples(
        *_read_baselines_and_log(spark, data_dir)
    ).where(verdicts.is_categorical())
    return detectors.ChiSquare().table(samples)


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance between baseline and current histograms of each model's numeric inputs."""
    samples = models.build_input_samples(
        *_read_baselines_and_log(spark, data_dir), strings=False
    )
    results = detectors.JensenShannon().detect(samples)
    return results.select(
        *FEATURE_KEYS,
        *_SIZE_COLUMNS,
        F.col("statistic").alias("distance"),
        *_VERDICT_COLUMNS
    )


def drift_custom_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the custom :class:`Wasserstein` detector on each model's numeric inputs, like a built-in detector."""
    samples = models.build_input_samples(
        *_read_baselines_and_log(spark, data_dir), strings=False
    )
    return (
        Wasserstein()
        .detect(samples)
        .select(*FEATURE_KEYS, *_SIZE_COLUMNS, "distance", "statistic", "is_drift")
    )


def drift_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistic, drift flag and severity of every applicable test per model and feature."""
    return verdicts.run_applicable_tests(
        models.build_input_samples(*_read_baselines_and_log(spark, data_dir))
    )


def drift_auto_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the applicable feature-level tests into one drift result per model."""
    return _format_drifted_features(
        verdicts.summarise_results(drift_test_results(spark, data_dir), ["model_id"])
    )


def drift_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily drift check over all models and days, storing its reports and alerts."""
    return _format_drifted_features(run_drift_check(data_dir, Store.scratch(spark)))


def drift_alerts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the alerts raised by the daily drift checks, with title and message."""
    return notices.build_drift_alerts(
        _get_daily_reports(spark, data_dir, store),
        read_table(spark, data_dir, "model_registry"),
    )


def drift_overview(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Return summary metrics for all daily drift checks, including the number of reports since yesterday."""
    return models.drift_overview(
        _get_daily_reports(spark, data_dir, store), as_of.date() - timedelta(days=1)
    )


def drift_trend(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Count the checks that detected drift on each day."""
    return models.drift_trend(_get_daily_reports(spark, data_dir, store))


def top_drifting_features(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the ten features flagged most often by the daily drift checks."""
    return models.top_drifting_features(_get_daily_reports(spark, data_dir, store))


def drift_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric input's daily Kolmogorov-Smirnov distance to within 0.005, without sorting the log."""
    baselines, log = _read_baselines_and_log(spark, data_dir)
    return distances.approximate_ks(
        feature_values(baselines.where("is_active"), ["model_id"], strings=False),
        feature_values(with_day(log), ["model_id", "day"], strings=False),
        FEATURE_KEYS,
        ["day"],
    )


def drift_rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each day's numeric inputs against the same model's previous 30 days."""
    return rolling.rolling_baseline_drift(
        read_table(spark, data_dir, "prediction_log", spread=True)
    )


def drift_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in sliding windows of 100 predictions, alerting after three in a row and at most hourly."""
    return windows.count_window_drift(
        read_table(spark, data_dir, "reference_rows"),
        read_table(spark, data_dir, "prediction_log"),
    )


def output_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect prediction and concept drift on each day of the last week, using data before that week as the baseline."""
    start_date = as_of.date() - timedelta(weeks=1)
    results = windows.output_drift(
        read_table(spark, data_dir, "prediction_log"), start_date
    )
    return results.select(
        "model_id",
        "signal",
        "day",
        *_SIZE_COLUMNS,
        F.col("statistic").alias("psi"),
        "is_drift"
    )


def drift_psi_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recent subscribers with the training cohort using PSI on equal-width bins."""
    examples = read_table(spark, data_dir, "churn_examples")
    results = cohorts.cohort_psi(
        examples, [*NUMERIC_COLUMNS, *CATEGORY_COLUMNS], "train", ["recent"]
    )
    return results.withColumnRenamed("statistic", "psi").select(
        "column_name",
        "out_of_range",
        "psi",
        "reference_entropy",
        "current_entropy",
        *_VERDICT_COLUMNS
    )


def drift_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test and recent cohorts with the training cohort using both Kolmogorov-Smirnov and PSI."""
    examples = read_table(spark, data_dir, "churn_examples")
    return cohorts.cohort_drift_suite(
        examples, NUMERIC_COLUMNS, "train", ["test", "recent"]
    )


def dataset_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each column's applicable tests on recent subscribers against the training cohort, with drift direction."""
    examples = read_table(spark, data_dir, "churn_examples")
    baseline, current = (
        examples.where(F.col("cohort") == cohort).select(
            *INPUT_COLUMNS, "churn", "next_spend"
        )
        for cohort in ("train", "recent")
    )
    results = run_dataset_drift(baseline, current, Store.scratch(spark)).replace(
        _FULL_TEST_NAMES, subset="test"
    )
    result_columns = [
        "statistic",
        "p_value",
        "threshold",
        "is_drift",
        "severity",
        "p_greater",
        "p_less",
    ]
    return results.select(
        "feature", F.col("test").alias("test_name"), *_SIZE_COLUMNS, *result_columns
    )


def _read_baselines_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "reference_rows", spread=True),
        read_table(spark, data_dir, "prediction_log", spread=True),
    )


def _get_daily_reports(
    spark: SparkSession, data_dir: str, store: Store | None
) -> DataFrame:
    """Read the daily drift reports from ``store``, or compute them if no store is given."""
    if store:
        return store.table("drift_reports").read()
    registry = read_table(spark, data_dir, "model_registry")
    return models.check_daily_drift(
        registry, *_read_baselines_and_log(spark, data_dir)
    ).reports


def _format_drifted_features(reports: DataFrame) -> DataFrame:
    return reports.withColumn("drifted_features", F.array_join("drifted_features", ","))
