"""Performance and traffic queries for deployed models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keelwatch.functions.clock import DAY, in_time_range
from keelwatch.jobs import monitoring
from keelwatch.operators import evaluation, performance, registry, traffic
from keelwatch.plans.defaults import AS_OF, PROTECTED_ATTRIBUTES
from keelwatch.sources.catalog import read_table
from keelwatch.sources.store import Store

_MODEL_KEYS = ["model_id"]


def performance_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store daily performance metrics for each active model."""
    return monitoring.run_performance_metrics(data_dir, Store.scratch(spark))


def performance_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active models and days for which metrics cannot be computed, with the skip reason."""
    return performance.skipped_days(*_read_models_and_log(spark, data_dir))


def performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each day on which a model's accuracy, precision or recall is below its threshold."""
    return monitoring.run_performance_alerts(data_dir, Store.scratch(spark))


def model_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each classifier's features, accuracy, precision, recall and latency."""
    return performance.validate_classifiers(*_read_models_and_log(spark, data_dir))


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's latest version with the previous one on the days both served traffic."""
    return performance.compare_versions(*_read_models_and_log(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix for each classifier."""
    return evaluation.confusion_matrix(
        evaluation.confusion_counts(
            _read_labelled_classifier_rows(spark, data_dir), _MODEL_KEYS
        ),
        _MODEL_KEYS,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's per-class precision, recall and F1, plus accuracy and macro and weighted averages."""
    return evaluation.classification_report(
        evaluation.confusion_counts(
            _read_labelled_classifier_rows(spark, data_dir), _MODEL_KEYS
        ),
        _MODEL_KEYS,
    )


def fairness_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's accuracy by region and by age band."""
    return evaluation.accuracy_by_attribute(
        _read_labelled_classifier_rows(spark, data_dir, spread=True),
        _MODEL_KEYS,
        PROTECTED_ATTRIBUTES,
    )


def auc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact one-vs-rest ROC AUC and average precision for each classifier."""
    models, prediction_log = _read_models_and_log(spark, data_dir)
    valid_predictions = evaluation.filter_valid_probabilities(
        registry.filter_classifiers(prediction_log, models)
    )
    return evaluation.one_vs_rest_scores(
        valid_predictions, _MODEL_KEYS, "prediction_probability"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics, R-squared and explained variance for each regression model."""
    models, prediction_log = _read_models_and_log(spark, data_dir)
    return evaluation.regression_scores(
        registry.filter_regressors(registry.labelled(prediction_log), models),
        _MODEL_KEYS,
    )


def prediction_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return summary metrics for each registered model, including its volume on the last complete day."""
    return traffic.prediction_overview(
        *_read_models_and_log(spark, data_dir), today=as_of.date() - DAY
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and approximate median and tail latency per model and day."""
    return traffic.latency_percentiles(read_table(spark, data_dir, "prediction_log"))


def prediction_history_page(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the first two pages of each active model's predictions from six days to one day before ``as_of``."""
    models, prediction_log = _read_models_and_log(spark, data_dir)
    display_columns = [
        "prediction_time",
        "prediction",
        "response_time_ms",
        "drift_score",
    ]
    predictions = registry.filter_active_models(
        prediction_log.where(
            in_time_range("prediction_time", as_of - 6 * DAY, as_of - DAY)
        ),
        models,
    )
    pages = traffic.paginate_history(
        predictions.select("prediction_id", "model_id", *display_columns), pages=(1, 2)
    )
    return pages.select(
        "prediction_id", "model_id", "page", "position", "total", *display_columns
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank registered models by test score and by most recent use."""
    return traffic.leaderboard(*_read_models_and_log(spark, data_dir))


def _read_models_and_log(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_registry"), read_table(
        spark, data_dir, "prediction_log", spread=spread
    )


def _read_labelled_classifier_rows(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    models, prediction_log = _read_models_and_log(spark, data_dir, spread)
    return registry.filter_classifiers(registry.labelled(prediction_log), models)
