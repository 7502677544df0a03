"""Time series operators for points with a ``metric_name``, a ``recorded_at`` timestamp and a ``value``."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import json_values as js
from keelwatch.functions.clock import (
    DAY,
    HOUR,
    floor_time,
    interval_literal,
    in_time_range,
)
from keelwatch.functions.numeric import finite_or_null, is_finite
from keelwatch.operators.columns import labelled_structs
from keelwatch.operators.ordering import (
    CumulativeAggregator,
    latest_n_per_group,
    running,
    range_partition,
)
from keelwatch.operators.staging import join_group_summary, stage

# Trailing window durations by name; ``None`` means unbounded.
TRAILING_WINDOWS = MappingProxyType(
    {"5m": timedelta(minutes=5), "1h": HOUR, "24h": DAY, "all": None}
)

REQUEST_METRIC = "http_request_duration_seconds"
REQUEST_LABELS = ("method", "endpoint", "status")
# Upper bounds, in seconds, of the standard request latency histogram buckets.
LATENCY_BUCKETS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

_ANOMALY_TOLERANCE = 1e-6


def trailing_aggregates(
    points: DataFrame,
    as_of: datetime,
    windows: Mapping[str, timedelta | None] = TRAILING_WINDOWS,
) -> DataFrame:
    """Compute count, sum, mean, min and max per metric and window in one pass. All are null for an empty window."""

    def build_aggregates(window_name: str) -> dict[str, Column]:
        start = None if windows[window_name] is None else as_of - windows[window_name]
        value = F.when(
            in_time_range("recorded_at", start, as_of), finite_or_null("value")
        )
        return {
            "count_value": F.nullif(F.count(value), F.lit(0)),
            "sum_value": F.sum(value),
            "avg_value": F.avg(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    per_metric = points.groupBy("metric_name").agg(
        labelled_structs(list(windows), build_aggregates, "span").alias("spans")
    )
    return per_metric.select("metric_name", F.inline("spans"))


def latest_points(points: DataFrame, limit: int = 10_000) -> DataFrame:
    """Return each metric's most recent points, ranked by ``recency`` with 1 as the latest."""
    projected = points.select(
        "metric_name", "point_id", "recorded_at", finite_or_null("value").alias("value")
    )
    return latest_n_per_group(
        projected, ["metric_name"], "recorded_at", F.desc("point_id"), limit
    ).select(
        "metric_name",
        F.col("position").cast("int").alias("recency"),
        "point_id",
        "recorded_at",
        "value",
    )


def request_histogram(
    points: DataFrame, bounds: Sequence[float] = LATENCY_BUCKETS
) -> DataFrame:
    """Compute request counts and a cumulative latency histogram per method, endpoint and status."""
    buckets = F.array(
        *(
            F.struct(
                F.lit(bound).alias("upper_bound"),
                F.count_if(F.col("value") <= bound).alias("at_most"),
            )
            for bound in bounds
        )
    )
    return (
        points.where((F.col("metric_name") == REQUEST_METRIC) & is_finite("value"))
        .withColumn("labels", js.extract_string_fields("labels", *REQUEST_LABELS))
        .groupBy(
            *(
                F.coalesce(F.col("labels")[name], F.lit("unknown")).alias(name)
                for name in REQUEST_LABELS
            )
        )
        .agg(
            buckets.alias("buckets"),
            F.count("*").alias("requests"),
            F.sum("value").alias("total_seconds"),
        )
        .select(*REQUEST_LABELS, F.inline("buckets"), "requests", "total_seconds")
    )


def detect_anomalies(
    points: DataFrame, lookback: timedelta = HOUR, min_history: int = 11
) -> DataFrame:
    """Assign each point a severity: medium if over 3 standard deviations above its trailing mean, high if over 4."""
    points = points.where(is_finite("value")).select(
        "point_id", "metric_name", "recorded_at", "value"
    )

    def get_threshold(num_std: int) -> Column:
        return F.when(
            F.col("history_size") >= min_history, F.col("mean") + num_std * F.col("std")
        )

    def exceeds_threshold(num_std: int) -> Column:
        return F.col("value") - get_threshold(num_std) > _ANOMALY_TOLERANCE

    return points.join(
        trailing_moments(points, lookback), ["metric_name", "recorded_at"]
    ).select(
        "point_id",
        "metric_name",
        "history_size",
        get_threshold(3).alias("threshold"),
        F.when(exceeds_threshold(4), "high")
        .when(exceeds_threshold(3), "medium")
        .otherwise("none")
        .alias("severity"),
    )


def trailing_moments(points: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute the rolling count, mean and population standard deviation per distinct timestamp, bounds inclusive.

    A sliding range frame would re-aggregate the entire frame for every row. Instead, time is split into blocks
    of length ``lookback``, so each window is a suffix of one block plus a prefix of the next: two cumulative
    sums. Values are never subtracted from the sums, so a spike leaves no rounding error once it exits the window.
    """
    block_keys = ["metric_name", "block"]
    per_timestamp = stage(
        points.groupBy("metric_name", "recorded_at").agg(
            F.count("*").alias("n"),
            F.avg("value").alias("level"),
            F.var_pop("value").alias("variance"),
        )
    )
    is_unshifted = F.col("is_own")
    events = (
        per_timestamp.withColumn("is_own", F.explode(F.lit([True, False])))
        .withColumn(
            "at",
            F.when(is_unshifted, F.col("recorded_at")).otherwise(
                F.col("recorded_at") + interval_literal(lookback)
            ),
        )
        .withColumn("block", floor_time("at", lookback))
    )
    # Sums of squares lose precision far from zero, so center each block on its per-timestamp mean closest to zero.
    origins = events.groupBy(*block_keys).agg(
        F.min_by("level", F.abs("level")).alias("origin")
    )
    events = range_partition(
        join_group_summary(events, origins, block_keys), "metric_name", "at"
    )

    n = F.col("n")
    offset = F.col("level") - F.col("origin")
    moment_terms = [n, n * offset, n * (offset * offset + F.col("variance"))]
    prefix_sums = {
        f"head_{power}": F.when(is_unshifted, term).otherwise(0)
        for power, term in enumerate(moment_terms)
    }
    suffix_sums = {
        f"tail_{power}": F.when(is_unshifted, 0).otherwise(term)
        for power, term in enumerate(moment_terms)
    }
    events = running(
        events,
        CumulativeAggregator(block_keys, ["at"], prefix_sums),
        CumulativeAggregator(
            block_keys, [F.desc("at"), "is_own"], suffix_sums, reverse=True
        ),
    )

    size, sum_offsets, sum_squares = (
        F.col(prefix) + F.col(suffix)
        for prefix, suffix in zip(prefix_sums, suffix_sums)
    )
    return events.where(is_unshifted).select(
        "metric_name",
        "recorded_at",
        size.alias("history_size"),
        (F.col("origin") + sum_offsets / size).alias("mean"),
        F.sqrt(
            F.greatest(sum_squares / size - (sum_offsets / size) ** 2, F.lit(0.0))
        ).alias("std"),
    )
