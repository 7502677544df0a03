"""Derived feature columns: calendar features, ratios and group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numeric import as_column, finite_or_null
from keelwatch.operators.staging import join_group_summary

# Added to the denominator so that dividing by zero yields a very large ratio instead of null.
RATIO_EPSILON = 1e-8

GROUP_STATISTICS = {
    "mean": F.avg,
    "std": F.stddev_samp,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "count": F.count,
}


def with_calendar_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add year, month, day, day of the week (Monday is 0), hour and a weekend flag for each timestamp column."""
    extractors = {
        "year": F.year,
        "month": F.month,
        "day": F.dayofmonth,
        "dayofweek": F.weekday,
        "hour": F.hour,
    }
    features = {}
    for name in columns:
        timestamp = as_column(name)
        features |= {
            f"{name}_{part}": extract(timestamp) for part, extract in extractors.items()
        }
        features[f"{name}_is_weekend"] = F.when(F.weekday(timestamp) >= 5, 1).otherwise(
            0
        )
    return df.withColumns(features)


def with_ratio_features(
    df: DataFrame, numerators: Sequence[str], denominators: Sequence[str]
) -> DataFrame:
    """Add ``A_ratio_B`` for each pair of distinct columns. The ratio is null if either input is null or non-finite."""
    return df.withColumns(
        {
            f"{num}_ratio_{denom}": F.try_divide(
                finite_or_null(num), finite_or_null(denom) + RATIO_EPSILON
            )
            for num in numerators
            for denom in denominators
            if num != denom
        }
    )


def with_group_features(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    statistics: Sequence[str] = ("mean", "std", "min", "max"),
) -> DataFrame:
    """Add ``COLUMN_STATISTIC_by_KEY`` aggregates over finite values, grouping by each key separately.

    Rows with a null key are excluded from that key's aggregation.
    """
    result_df = df
    for key in keys:
        agg_exprs = [
            GROUP_STATISTICS[statistic](finite_or_null(name)).alias(
                f"{name}_{statistic}_by_{key}"
            )
            for name in columns
            for statistic in statistics
        ]
        group_stats = (
            df.where(as_column(key).isNotNull()).groupBy(as_column(key)).agg(*agg_exprs)
        )
        result_df = join_group_summary(result_df, group_stats, [key], "left")
    return result_df
