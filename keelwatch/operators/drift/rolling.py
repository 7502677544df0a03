"""Daily drift detection against a rolling baseline of the preceding days.

Each value belongs to the baselines of many later days. Replicating it for each one would multiply the shuffle size, so
the daily counts are sorted by value only once. Each segment of the sorted data is summarised independently, and the
segment summaries are then merged.
"""

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.clock import in_date_range
from keelwatch.functions.distributions import ks_asymptotic_p_value
from keelwatch.operators.drift.models import FEATURE_KEYS
from keelwatch.operators.payloads import feature_values
from keelwatch.operators.registry import with_day
from keelwatch.operators.staging import join_group_summary, stage

_SIZE_COLUMNS = ["reference_size", "current_size"]
_SUMMARY_SCHEMA = """
    model_id bigint, feature string, day_number int, piece double, n bigint,
    reference_size bigint, current_size bigint, greater double, less double
"""


def rolling_baseline_drift(
    log_df: DataFrame,
    lookback_days: int = 30,
    threshold: float = 0.05,
    min_reference_size: int = 1_000,
    min_current_size: int = 10,
    first_day: date | None = None,
) -> DataFrame:
    """Run daily Kolmogorov-Smirnov tests of numeric inputs against the model's preceding days, from ``first_day`` on.

    The threshold is divided by the number of features tested per model and day (Bonferroni correction). Samples below
    the minimum sizes get a statistic, but null ``p_value`` and ``is_drift``.
    """
    log_df = log_df.where(
        in_date_range(
            "prediction_time", first_day and first_day - timedelta(lookback_days)
        )
    )
    values = feature_values(with_day(log_df), ["model_id", "day"], strings=False)
    counts = values.groupBy(
        *FEATURE_KEYS, F.unix_date("day").alias("day_number"), "number"
    ).agg(F.count("*").alias("n"))
    distances = _merge_segment_summaries(
        _summarise_segments(stage(counts), lookback_days), lookback_days
    )
    if first_day:
        distances = distances.where(F.col("day") >= first_day)

    n = F.col("reference_size")
    m = F.col("current_size")
    p_value = F.col("p_value")
    has_enough_data = (n >= min_reference_size) & (m >= min_current_size)
    daily_test_count = F.count(p_value).over(Window.partitionBy("model_id", "day"))
    results = distances.withColumn(
        "p_value",
        F.when(has_enough_data, ks_asymptotic_p_value(F.col("statistic"), n, m)),
    )
    return results.withColumn(
        "is_drift", p_value < F.try_divide(F.lit(threshold), daily_test_count)
    )


def _summarise_segments(counts: DataFrame, lookback_days: int) -> DataFrame:
    """Compute the count and maximum CDF differences per feature, segment and day, relative to the segment start."""
    baseline_window = (
        Window.partitionBy(*FEATURE_KEYS)
        .orderBy("day_number")
        .rangeBetween(-lookback_days, -1)
    )
    sizes = (
        counts.groupBy(*FEATURE_KEYS, "day_number")
        .agg(F.sum("n").alias("current_size"))
        .withColumn(
            "reference_size",
            F.coalesce(F.sum("current_size").over(baseline_window), F.lit(0)),
        )
    )

    def summarise_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for segment in _rebatch_by_value(batches):
            groups = segment.groupby(list(FEATURE_KEYS), sort=False)
            yield pd.DataFrame(
                [
                    (*key, *summary)
                    for key, pdf in groups
                    for summary in _summarise_days(pdf, lookback_days)
                ]
            )

    sorted_counts = join_group_summary(
        counts, sizes, [*FEATURE_KEYS, "day_number"]
    ).orderBy(*FEATURE_KEYS, "number")
    return sorted_counts.mapInPandas(summarise_partition, _SUMMARY_SCHEMA)


def _rebatch_by_value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rebatch sorted input so that all rows for a feature value (one per day) stay in the same batch."""
    carryover = None
    for batch in batches:
        pdf = pd.concat([carryover, batch], ignore_index=True)
        is_last_value = np.logical_and.reduce(
            [pdf[name] == pdf[name].iloc[-1] for name in (*FEATURE_KEYS, "number")]
        )
        carryover = pdf[is_last_value]
        if not is_last_value.all():
            yield pdf[~is_last_value]
    if carryover is not None:
        yield carryover


def _summarise_days(pdf: pd.DataFrame, lookback_days: int) -> Iterator[tuple]:
    day, number, n = (pdf[name].to_numpy() for name in ("day_number", "number", "n"))
    sizes = pdf[_SIZE_COLUMNS].to_numpy()
    is_value_end = np.append(number[1:] != number[:-1], True)
    for test_day, first_index in zip(*np.unique(day, return_index=True)):
        reference_size, current_size = sizes[first_index]
        reference_n = n * ((test_day - lookback_days <= day) & (day < test_day))
        current_n = n * (day == test_day)
        diffs = (
            reference_n.cumsum() / max(reference_size, 1)
            - current_n.cumsum() / current_size
        )[is_value_end]
        yield test_day, number[0], current_n.sum(), reference_size, current_size, max(
            diffs.max(), 0
        ), max(-diffs.min(), 0)


def _merge_segment_summaries(summaries: DataFrame, lookback_days: int) -> DataFrame:
    """Offset each segment's CDF differences by the cumulative difference of earlier segments and take the maximum.

    The maximum occurs at or just below one of the test day's values, so segments without any only contribute counts.
    """
    is_test_day = F.col("tested") == F.col("day_number")
    segments = (
        summaries.withColumn(
            "tested",
            F.explode(F.sequence("day_number", F.col("day_number") + lookback_days)),
        )
        .groupBy(*FEATURE_KEYS, F.date_from_unix_date("tested").alias("day"), "piece")
        .agg(
            F.sum(F.when(is_test_day, 0).otherwise(F.col("n"))).alias("reference_n"),
            F.sum(F.when(is_test_day, F.col("n")).otherwise(0)).alias("current_n"),
            *(
                F.max(F.when(is_test_day, F.col(name))).alias(name)
                for name in (*_SIZE_COLUMNS, "greater", "less")
            ),
        )
    )
    cumulative_window = Window.partitionBy(*FEATURE_KEYS, "day").orderBy("piece")
    reference_cdf, current_cdf = (
        F.try_divide(
            F.sum(f"{side}_n").over(cumulative_window) - F.col(f"{side}_n"),
            f"{side}_size",
        )
        for side in ("reference", "current")
    )
    max_cdf_diff = F.greatest(
        F.col("greater") + F.col("opening"), F.col("less") - F.col("opening")
    )
    return (
        segments.withColumn("opening", reference_cdf - current_cdf)
        .where(F.col("opening").isNotNull())
        .groupBy(*FEATURE_KEYS, "day", *_SIZE_COLUMNS)
        .agg(F.max(max_cdf_diff).alias("statistic"))
    )
