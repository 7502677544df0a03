"""Live performance metrics for deployed models, computed from logged predictions with ground truth labels."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions import json_values as js
from keelwatch.functions.numeric import (
    LIMIT_TOLERANCE,
    finite_or_null,
    is_finite,
    is_whole,
    concat_matching_names,
    non_zero_or_null,
    total,
)
from keelwatch.operators import evaluation
from keelwatch.operators.columns import stack
from keelwatch.operators.payloads import PAYLOAD, expected_inputs
from keelwatch.operators.registry import (
    MIN_DAILY_ROWS,
    active,
    labelled,
    filter_active_models,
    filter_classifiers,
    with_day,
)
from keelwatch.operators.staging import join_group_summary, null_safe_join, stage
from keelwatch.session import run_concurrently

# Minimum acceptable metric values for a classifier.
THRESHOLDS = MappingProxyType({"accuracy": 0.8, "precision": 0.75, "recall": 0.75})

_DAY_KEYS = ["model_id", "metric_date"]


def aggregate_outcomes(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute mergeable aggregates of labelled rows per (actual, predicted) class. Non-integers get a null class."""
    actual = F.col("actual_value")
    prediction = F.col("prediction")
    error = actual - prediction
    latency = non_zero_or_null("response_time_ms")
    return df.groupBy(
        *group_cols,
        F.when(is_whole(actual), actual).alias("actual"),
        F.when(is_whole(actual) & is_whole(prediction), prediction).alias("predicted"),
    ).agg(
        F.count("*").alias("num_rows"),
        F.sum(F.abs(error)).alias("absolute_error"),
        F.sum(error * error).alias("squared_error"),
        F.avg(actual).alias("mean"),
        F.var_pop(actual).alias("variance"),
        F.min(actual).alias("low"),
        F.max(actual).alias("high"),
        F.sum(latency).alias("latency"),
        F.count(latency).alias("timed_rows"),
    )


def binary_score_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute mergeable counts of labels 0 and 1 per positive-class probability, which defaults to 0.5 if missing."""
    score = F.coalesce(finite_or_null(F.get("prediction_probability", 1)), F.lit(0.5))
    actual = F.col("actual_value")
    return evaluation.score_counts(
        df.where(actual.isin(0, 1)), group_cols, score, actual == 1
    )


def metrics_from_aggregates(
    aggregates: DataFrame,
    compute_auc: Callable[[], DataFrame],
    group_cols: Sequence[str],
    min_rows: int,
) -> DataFrame:
    """Merge partial aggregates into metrics for each group with at least ``min_rows`` rows.

    ``compute_auc`` returns each group's ``roc_auc``. A group is treated as classification if all of its labels
    are integers, and as regression otherwise. Metrics that do not apply to the task are null.
    """
    aggregates, auc_scores = run_concurrently(
        aggregates.sparkSession, [lambda: stage(aggregates), compute_auc]
    )
    classification_metrics = evaluation.weighted_scores(
        evaluation.class_scores(aggregates, group_cols), group_cols
    ).drop("num_rows")

    n = F.col("num_rows")
    means = aggregates.groupBy(*group_cols).agg(
        (F.sum(n * F.col("mean")) / F.sum(n)).alias("overall")
    )
    variance = F.sum(
        n * (F.col("variance") + (F.col("mean") - F.col("overall")) ** 2)
    ) / F.sum(n)
    mse = F.sum("squared_error") / F.sum(n)
    error_metrics = (
        join_group_summary(aggregates, means, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("num_predictions"),
            F.bool_and(F.col("actual").isNotNull()).alias("has_classes"),
            ((F.min("low") == 0) & (F.max("high") == 1)).alias("is_binary"),
            (F.sum("absolute_error") / F.sum(n)).alias("mae"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            evaluation.r_squared(mse, variance, F.min("low") == F.max("high")).alias(
                "r2_score"
            ),
            F.try_divide(F.sum("latency"), F.sum("timed_rows")).alias(
                "avg_response_time_ms"
            ),
        )
        .where(F.col("num_predictions") >= min_rows)
    )
    is_classification = F.col("has_classes")
    return null_safe_join(
        null_safe_join(error_metrics, classification_metrics, group_cols),
        auc_scores,
        group_cols,
        "left",
    ).select(
        *group_cols,
        F.when(is_classification, "classification")
        .otherwise("regression")
        .alias("task"),
        "num_predictions",
        *(
            F.when(is_classification, F.col(name)).alias(name)
            for name in ("accuracy", *evaluation.CLASS_SCORES)
        ),
        F.when(is_classification & F.col("is_binary"), F.col("roc_auc")).alias(
            "auc_roc"
        ),
        *(
            F.when(~is_classification, F.col(name)).alias(name)
            for name in ("mae", "mse", "rmse", "r2_score")
        ),
        "avg_response_time_ms",
    )


def daily_performance(
    models: DataFrame, prediction_log: DataFrame, min_rows: int = MIN_DAILY_ROWS
) -> DataFrame:
    """Compute metrics for each active model and day with at least ``min_rows`` labelled predictions."""
    labelled_df = _active_log_with_date(models, labelled(prediction_log))
    compute_auc = partial(
        evaluation.ranking_scores,
        binary_score_counts(labelled_df, _DAY_KEYS),
        _DAY_KEYS,
    )
    return metrics_from_aggregates(
        aggregate_outcomes(labelled_df, _DAY_KEYS), compute_auc, _DAY_KEYS, min_rows
    )


def skipped_days(
    models: DataFrame, prediction_log: DataFrame, min_rows: int = MIN_DAILY_ROWS
) -> DataFrame:
    """Return the active models and days that :func:`daily_performance` skips, with the reason."""
    labelled_count_agg = F.count_if(
        is_finite("actual_value") & is_finite("prediction")
    ).alias("labelled_rows")
    labelled_count = F.col("labelled_rows")
    reason = F.when(F.col("metric_date").isNull(), "no_predictions").when(
        labelled_count == 0, "no_labels"
    )
    return (
        active(models)
        .select("model_id")
        .join(
            _active_log_with_date(models, prediction_log)
            .groupBy(*_DAY_KEYS)
            .agg(labelled_count_agg),
            "model_id",
            "left",
        )
        .fillna({"labelled_rows": 0})
        .where(labelled_count < min_rows)
        .withColumn("reason", reason.otherwise("insufficient_labels"))
    )


def daily_threshold_breaches(
    models: DataFrame,
    prediction_log: DataFrame,
    thresholds: Mapping[str, float] = THRESHOLDS,
    min_rows: int = MIN_DAILY_ROWS,
) -> DataFrame:
    """Return one row per active classifier, day and metric that is below its threshold."""
    class_scores = evaluation.class_scores(
        aggregate_outcomes(
            _active_log_with_date(models, labelled(prediction_log)), _DAY_KEYS
        ),
        _DAY_KEYS,
    )
    is_classification = F.bool_and(
        F.col("class_label").isNotNull() | (F.col("support") == 0)
    ).alias("has_classes")
    value = F.col("current_value")
    threshold = F.col("threshold")

    def build_metric_columns(name: str) -> dict[str, Column]:
        return {
            "current_value": F.col(name),
            "threshold": F.lit(float(thresholds[name])),
        }

    return (
        evaluation.weighted_scores(class_scores, _DAY_KEYS, is_classification)
        .where(F.col("has_classes") & (F.col("num_rows") >= min_rows))
        .select(*_DAY_KEYS, stack(list(thresholds), build_metric_columns, "metric"))
        .where(value < threshold - LIMIT_TOLERANCE)
        .join(models.select("model_id", F.col("name").alias("model_name")), "model_id")
        .select(
            *_DAY_KEYS,
            "metric",
            "model_name",
            value,
            threshold,
            (100 * (threshold - value) / threshold).alias("degradation_percent"),
            F.lit("performance_degradation").alias("alert_type"),
            F.lit("medium").alias("severity"),
        )
    )


@dataclass(frozen=True)
class ValidationCriteria:
    """Classifier validation thresholds. ``min_importance`` is the minimum absolute weight of a saved model's terms."""

    accuracy: float = THRESHOLDS["accuracy"]
    precision: float = THRESHOLDS["precision"]
    recall: float = THRESHOLDS["recall"]
    max_latency_ms: float = 100.0
    min_importance: float = 0.0

    def __post_init__(self) -> None:
        for name, limit in asdict(self).items():
            if (
                isinstance(limit, bool)
                or not isinstance(limit, (int, float))
                or math.isnan(limit)
                or limit < 0
            ):
                raise ValueError(
                    f"The limit {name} must be a number of at least 0, not {limit!r}"
                )


def validate_classifiers(
    models: DataFrame,
    prediction_log: DataFrame,
    criteria: ValidationCriteria = ValidationCriteria(),
) -> DataFrame:
    """Validate each classifier that has labelled predictions, listing the criteria it fails.

    For binary 0/1 labels, precision and recall refer to the positive class; otherwise they are weighted averages.
    """
    group_cols = ["model_id"]
    labelled_df = labelled(filter_classifiers(prediction_log, models))
    label = F.col("class_label")
    has_support = F.col("support") > 0
    scores = evaluation.weighted_scores(
        evaluation.class_scores(
            evaluation.confusion_counts(labelled_df, group_cols), group_cols
        ),
        group_cols,
        (
            (F.count_if(has_support) == 2)
            & (F.count_if(has_support & label.isin(0, 1)) == 2)
        ).alias("is_binary"),
        *(
            F.max(F.when(label == 1, F.col(name))).alias(f"binary_{name}")
            for name in ("precision", "recall")
        ),
    ).withColumns(
        {
            name: F.when(F.col("is_binary"), F.col(f"binary_{name}")).otherwise(
                F.col(name)
            )
            for name in ("precision", "recall")
        }
    )
    latency = labelled_df.groupBy(*group_cols).agg(
        F.avg(non_zero_or_null("response_time_ms")).alias("avg_latency_ms")
    )
    observed_features = labelled_df.select(
        *group_cols, F.explode(F.map_keys(js.members(PAYLOAD))).alias("feature")
    ).distinct()
    missing_feature_counts = (
        expected_inputs(models)
        .join(observed_features, [*group_cols, "feature"], "left_anti")
        .groupBy(*group_cols)
        .count()
    )
    min_weights = models.select(
        *group_cols,
        F.array_min(F.transform("artifact.terms.weight", F.abs)).alias("weakest"),
    )
    failures = concat_matching_names(
        [
            ("features", F.col("count") > 0),
            *(
                (name, F.col(name) < getattr(criteria, name) - LIMIT_TOLERANCE)
                for name in THRESHOLDS
            ),
            (
                "latency",
                F.col("avg_latency_ms") > criteria.max_latency_ms + LIMIT_TOLERANCE,
            ),
            (
                "importance",
                F.col("weakest") < criteria.min_importance - LIMIT_TOLERANCE,
            ),
        ]
    )
    return (
        scores.join(latency, group_cols)
        .join(missing_feature_counts, group_cols, "left")
        .join(min_weights, group_cols)
        .select(
            *group_cols,
            "num_rows",
            *THRESHOLDS,
            "avg_latency_ms",
            failures.alias("failures"),
        )
        .withColumn("is_valid", F.col("failures") == "")
    )


def compare_versions(models: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Compare each model's latest active version (the candidate) with the previous one, on days both have labels.

    The metric is mean absolute error if the candidate is a regression model, and accuracy otherwise.
    """
    recency_window = Window.partitionBy("name").orderBy(
        F.desc("created_at"), F.desc("model_id")
    )
    latest_versions = (
        active(models)
        .select(
            "name",
            "model_id",
            F.row_number().over(recency_window).alias("age"),
            F.first(F.col("target_names").isNull())
            .over(recency_window)
            .alias("is_regression"),
        )
        .where(F.col("age") <= 2)
    )
    roles = {"primary": F.col("age") == 2, "candidate": F.col("age") == 1}
    error = F.abs(F.col("actual_value") - F.col("prediction"))
    score = F.when(F.col("is_regression"), error).otherwise((error == 0).cast("double"))
    shared_days = (
        with_day(labelled(prediction_log))
        .join(latest_versions, "model_id")
        .groupBy("name", "is_regression", "day")
        .agg(
            *(
                F.max(F.when(is_role, F.col("model_id"))).alias(f"{role}_id")
                for role, is_role in roles.items()
            ),
            *(
                F.count_if(is_role).alias(f"{role}_rows")
                for role, is_role in roles.items()
            ),
            *(
                total(F.when(is_role, score)).alias(f"{role}_sum")
                for role, is_role in roles.items()
            ),
        )
        .where("primary_rows > 0 AND candidate_rows > 0")
    )
    return (
        shared_days.groupBy("name")
        .agg(
            *(F.max(f"{role}_id").alias(f"{role}_id") for role in roles),
            F.count("*").alias("shared_days"),
            *(F.sum(f"{role}_rows").alias(f"{role}_rows") for role in roles),
            F.when(F.bool_or("is_regression"), "mae")
            .otherwise("accuracy")
            .alias("metric"),
            *(
                (F.sum(f"{role}_sum") / F.sum(f"{role}_rows")).alias(f"{role}_score")
                for role in roles
            ),
        )
        .withColumn("difference", F.col("candidate_score") - F.col("primary_score"))
    )


def _active_log_with_date(models: DataFrame, prediction_log: DataFrame) -> DataFrame:
    return with_day(filter_active_models(prediction_log, models), "metric_date")
