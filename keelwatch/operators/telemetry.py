"""Typed telemetry: serving metrics per model, resource samples per host and self-reported scores.

Records that share a ``record_id`` are duplicates, so operators select the fields they need and then
deduplicate the rows.
"""

import sys
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from keelwatch.functions.clock import HOUR, MINUTE, floor_time, in_time_range
from keelwatch.functions.grading import (
    DRIFT_RATE_BAND,
    ERROR_RATE_BAND,
    RESOURCE_PERCENT_BAND,
    status_band,
)
from keelwatch.functions.numeric import (
    finite_or_null,
    is_finite,
    concat_matching_names,
    positive_or_null,
    safe_divide,
    total,
)
from keelwatch.operators.columns import stack
from keelwatch.operators.ordering import (
    CumulativeAggregator,
    running,
    range_partition,
    with_rolling_columns,
)

# The struct column populated by each metric type.
STRUCT_BY_METRIC_TYPE = {
    "prediction": "serving",
    "system": "resources",
    "performance": "scores",
}
# Nullable fields, in addition to every field in ``scores``.
OPTIONAL_FIELDS = ("drift_detected", "error_count")
# Fields that must be between 0 and 1.
RATIO_FIELDS = (
    "average_confidence",
    "accuracy",
    "precision",
    "recall",
    "f1_score",
    "auc_roc",
)
TREND_METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1_score",
    "mse",
    "mae",
    "r2_score",
)

HEALTH_WINDOW = timedelta(minutes=5)
OVERLOAD_PERCENT = 90
BYTES_PER_MB = 2**20

_RECORD_ORDER = ["recorded_at", "record_id"]
_COUNTERS = {"sent_mb": "network_bytes_sent", "received_mb": "network_bytes_received"}


def flatten_records_of_type(
    records: DataFrame, metric_type: str, *extra_columns: str
) -> DataFrame:
    """Filter records to one metric type and flatten its struct into columns."""
    filtered = records.where(F.col("metric_type") == metric_type)
    return filtered.select(
        "record_id",
        "recorded_at",
        *extra_columns,
        f"{STRUCT_BY_METRIC_TYPE[metric_type]}.*",
    )


def validate_records(
    records: DataFrame, one_prediction_per_request: bool = False
) -> DataFrame:
    """Add ``reasons``, the sorted names of a record's invalid fields, and ``accepted``, true if there are none.

    A request may contain many rows, so having more predictions than requests is only invalid when
    ``one_prediction_per_request`` is set.
    """

    def build_rejection_reasons(metric_type: str, struct_name: str) -> Column:
        checks = {
            field.name: _is_invalid_field(struct_name, field)
            for field in records.schema[struct_name].dataType
        }
        if metric_type != "system":
            checks["model_name"] = F.coalesce(F.col("model_name") == "", F.lit(True))
        if metric_type == "prediction" and one_prediction_per_request:
            checks["prediction_count"] |= F.col("serving.prediction_count") > F.col(
                "serving.request_count"
            )
        invalid_fields = concat_matching_names(
            (name, checks[name]) for name in sorted(checks)
        )
        return F.when(
            F.col("metric_type") == metric_type,
            F.when(F.col(struct_name).isNull(), struct_name).otherwise(invalid_fields),
        )

    reasons = F.coalesce(
        *(build_rejection_reasons(*entry) for entry in STRUCT_BY_METRIC_TYPE.items()),
        F.lit("metric_type"),
    )
    return records.withColumn("reasons", reasons).withColumn(
        "accepted", F.col("reasons") == ""
    )


def _is_invalid_field(struct_name: str, field: StructField) -> Column:
    """Check whether a field is required but null, or out of range. NaN and infinities are always out of range."""
    value = F.col(struct_name)[field.name]
    is_required = struct_name != "scores" and field.name not in OPTIONAL_FIELDS
    if not isinstance(field.dataType, NumericType):
        return value.isNull() & is_required
    lower_bound = -sys.float_info.max if field.name == "r2_score" else 0
    upper_bound = (
        100
        if field.name.endswith("_percent")
        else 1 if field.name in RATIO_FIELDS else sys.float_info.max
    )
    return F.coalesce(~value.between(lower_bound, upper_bound), F.lit(is_required))


def serving_totals() -> list[Column]:
    """Return expressions that sum requests, predictions and errors over flattened prediction records."""
    return [
        total(f"{name}_count").alias(f"total_{name}s")
        for name in ("request", "prediction", "error")
    ]


def serving_aggregates(window_duration: timedelta) -> list[Column]:
    """Return aggregate expressions for the flattened prediction records in a time window."""
    total_requests = total("request_count")
    return [
        *serving_totals(),
        F.coalesce(F.avg(positive_or_null("processing_time_ms")), F.lit(0.0)).alias(
            "avg_processing_time_ms"
        ),
        F.coalesce(F.avg(positive_or_null("average_confidence")), F.lit(0.0)).alias(
            "avg_confidence"
        ),
        safe_divide(total("error_count"), positive_or_null(total_requests)).alias(
            "error_rate"
        ),
        safe_divide(F.count_if("drift_detected"), F.count("*")).alias("drift_rate"),
        (total_requests / (window_duration / MINUTE)).alias("requests_per_minute"),
    ]


def hourly_serving(records: DataFrame) -> DataFrame:
    """Aggregate volume, latency, errors, drift and confidence per model and hour, with status bands."""
    return (
        _distinct_identified_records(records, "prediction", "model_name")
        .groupBy("model_name", floor_time("recorded_at", HOUR).alias("hour_start"))
        .agg(*serving_aggregates(HOUR))
        .withColumn("error_band", status_band("error_rate", ERROR_RATE_BAND))
        .withColumn("drift_band", status_band("drift_rate", DRIFT_RATE_BAND))
    )


def model_usage(serving_records: DataFrame) -> DataFrame:
    """Compute lifetime totals per model from deduplicated, flattened prediction records."""
    return usage_summary(usage_tallies(serving_records))


def usage_tallies(serving_records: DataFrame) -> DataFrame:
    """Compute the mergeable partial aggregates used by :func:`model_usage`."""
    weight = F.when(is_finite("processing_time_ms"), positive_or_null("request_count"))
    return (
        serving_records.where(F.col("model_name").isNotNull())
        .groupBy("model_name")
        .agg(
            *serving_totals(),
            F.sum(weight * F.col("processing_time_ms")).alias("weighted_time"),
            F.sum(weight).alias("weight"),
            F.count_if("drift_detected").alias("drift_count"),
            F.max("recorded_at").alias("last_seen"),
        )
    )


def merged_usage(tallies: DataFrame) -> DataFrame:
    """Merge the :func:`usage_tallies` of several batches into one row per model."""
    sums = (
        F.sum(name).alias(name)
        for name in tallies.drop("model_name", "last_seen").columns
    )
    return tallies.groupBy("model_name").agg(
        *sums, F.max("last_seen").alias("last_seen")
    )


def usage_summary(tallies: DataFrame) -> DataFrame:
    """Convert partial aggregates, one row per model, into totals and mean latency."""
    summary = tallies.withColumn(
        "weighted_time", safe_divide("weighted_time", "weight")
    ).drop("weight")
    return summary.withColumnRenamed("weighted_time", "avg_processing_time_ms")


def with_network_deltas(samples: DataFrame) -> DataFrame:
    """Add the megabytes sent and received since the host's previous reading to each flattened system record.

    The counters are cumulative. A decrease indicates a counter reset, so the current value is used as the delta.
    """
    readings = {
        name: F.when(
            F.col(counter).isNotNull() & F.col("host").isNotNull(),
            F.struct(*_RECORD_ORDER, counter),
        )
        for name, counter in _COUNTERS.items()
    }
    with_previous = running(
        range_partition(samples, "host", *_RECORD_ORDER),
        CumulativeAggregator(["host"], _RECORD_ORDER, peaks=readings, exclusive=True),
    )

    def compute_delta_mb(name: str, counter: str) -> Column:
        current = F.col(counter)
        previous = F.col(name)[counter]
        return (
            F.when(current < previous, current).otherwise(
                F.try_subtract(current, previous)
            )
            / BYTES_PER_MB
        )

    return with_previous.withColumns(
        {name: compute_delta_mb(name, counter) for name, counter in _COUNTERS.items()}
    )


def resource_aggregates() -> list[Column]:
    """Return aggregate expressions for the system records produced by :func:`with_network_deltas`."""
    cpu = finite_or_null("cpu_usage_percent")
    memory = finite_or_null("memory_usage_percent")
    return [
        F.count("*").alias("samples"),
        F.avg(cpu).alias("avg_cpu"),
        F.max(cpu).alias("max_cpu"),
        F.avg(memory).alias("avg_memory"),
        F.max(memory).alias("max_memory"),
        F.max(finite_or_null("memory_usage_mb")).alias("max_memory_mb"),
        F.avg(finite_or_null("disk_usage_percent")).alias("avg_disk"),
        F.avg("active_threads").alias("avg_threads"),
        F.max("active_threads").alias("max_threads"),
        *(total(name).alias(name) for name in _COUNTERS),
    ]


def hourly_resources(records: DataFrame) -> DataFrame:
    """Aggregate resource usage and network traffic per host and hour, with status bands."""
    return (
        with_network_deltas(_distinct_identified_records(records, "system", "host"))
        .groupBy("host", floor_time("recorded_at", HOUR).alias("hour_start"))
        .agg(*resource_aggregates())
        .withColumn(
            "cpu_band", status_band(F.round("avg_cpu", 6), RESOURCE_PERCENT_BAND)
        )
        .withColumn(
            "memory_band", status_band(F.round("avg_memory", 6), RESOURCE_PERCENT_BAND)
        )
    )


def host_health(records: DataFrame, as_of: datetime) -> DataFrame:
    """Classify each host as healthy or warning by its latest sample in ``HEALTH_WINDOW``, or no_data if it has none."""
    sample = F.struct(
        *_RECORD_ORDER,
        finite_or_null("cpu_usage_percent").alias("cpu"),
        finite_or_null("memory_usage_percent").alias("memory"),
    )
    latest = F.max(
        F.when(in_time_range("recorded_at", as_of - HEALTH_WINDOW, as_of), sample)
    )
    status = (
        F.when(latest.isNull(), "no_data")
        .when(F.greatest(latest["cpu"], latest["memory"]) > OVERLOAD_PERCENT, "warning")
        .otherwise("healthy")
    )
    return (
        flatten_records_of_type(records, "system", "host")
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            status.alias("status"),
            latest["recorded_at"].alias("sampled_at"),
            latest["cpu"].alias("cpu"),
            latest["memory"].alias("memory"),
        )
    )


def utilization_signal(records: DataFrame) -> DataFrame:
    """Flag high (5-sample rolling mean) and low (10-sample rolling mean) host utilization at every sample."""
    usage_fields = {"cpu": "cpu_usage_percent", "memory": "memory_usage_percent"}
    samples = (
        flatten_records_of_type(records, "system", "host")
        .select(
            "host",
            *_RECORD_ORDER,
            *(
                finite_or_null(field).alias(name)
                for name, field in usage_fields.items()
            ),
        )
        .dropna()
        .distinct()
    )

    def build_rolling_means(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_{size}": F.when(
                F.col("position") >= size,
                F.avg(name).over(window.rowsBetween(1 - size, 0)),
            )
            for size in (5, 10)
            for name in usage_fields
        }

    is_high = (F.round("cpu_5", 6) > 80) | (F.round("memory_5", 6) > 80)
    is_low = (F.round("cpu_10", 6) < 30) & (F.round("memory_10", 6) < 50)
    return with_rolling_columns(
        samples, ["host"], _RECORD_ORDER, 9, build_rolling_means
    ).select(
        "record_id",
        "host",
        "cpu_5",
        "memory_5",
        "cpu_10",
        "memory_10",
        F.coalesce(is_high, F.lit(False)).alias("is_high"),
        F.coalesce(is_low, F.lit(False)).alias("is_low"),
    )


def performance_trend(records: DataFrame) -> DataFrame:
    """Return each model's latest self-reported scores and their change since the previous report."""
    reports = _distinct_identified_records(records, "performance", "model_name")
    # Spark applies a limit this small within each task before the shuffle, so a high-volume model causes no skew.
    position = F.row_number().over(
        Window.partitionBy("model_name").orderBy(*map(F.desc, _RECORD_ORDER))
    )
    latest_reports = reports.withColumn("position", position).where("position <= 2")
    latest, previous = (
        F.max(F.when(F.col("position") == rank, F.col("value"))) for rank in (1, 2)
    )
    return (
        latest_reports.join(reports.groupBy("model_name").count(), "model_name")
        .select(
            "*",
            stack(
                TREND_METRICS, lambda name: {"value": finite_or_null(name)}, "metric"
            ),
        )
        .groupBy("model_name", "metric")
        .agg(
            F.max("count").alias("data_points"),
            F.max("recorded_at").alias("latest_at"),
            latest.alias("latest_value"),
            previous.alias("previous_value"),
            (latest - previous).alias("trend"),
        )
    )


def _distinct_identified_records(
    records: DataFrame, metric_type: str, key_column: str
) -> DataFrame:
    """Flatten and deduplicate records of one metric type, dropping those with a null model or host key."""
    return (
        flatten_records_of_type(records, metric_type, key_column)
        .where(F.col(key_column).isNotNull())
        .distinct()
    )
