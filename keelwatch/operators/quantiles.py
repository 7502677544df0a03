"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here the order statistics
are derived from cumulative counts, so no task processes more than one range partition of a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.ordering import CumulativeAggregator, running, range_partition
from keelwatch.operators.staging import join_group_summary

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

# Spark bounds the relative rank error of an approximate quantile by 1 / accuracy. A bracket spans several times that.
_SKETCH_ACCURACY = 5_000
_BRACKET_ERROR_MULTIPLIER = 5


def cut_points(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, num_bins: int
) -> DataFrame:
    """Compute ``cuts``, the array of quantiles that split each group into equal-frequency bins.

    ``counts`` holds the frequency ``n`` of each value and must be range-partitioned by value. Quantile q is linearly
    interpolated at position (n - 1) * q of the sorted values.
    """
    n, x = F.col("n"), F.col(value_col)
    ranked = running(
        counts,
        CumulativeAggregator(
            group_cols, [value_col], sums={"_upto": n}, totals={"_size": n}
        ),
    )
    first_rank = F.col("_upto") - n

    def interpolate_quantile(index: int) -> Column:
        position = (F.col("_size") - 1) * index / num_bins
        lower = F.max(F.when(first_rank <= F.floor(position), x))
        upper = F.max(F.when(first_rank <= F.ceil(position), x))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*group_cols).agg(
        F.array(*map(interpolate_quantile, range(1, num_bins))).alias("cuts")
    )


def quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_bins: int,
    accuracy: int = _SKETCH_ACCURACY,
) -> DataFrame:
    """Compute exact :func:`cut_points` from raw values: 2 bins give the median, 4 the quartiles, 10 the deciles.

    For large groups, a sketch first brackets each quantile. Values outside the brackets only need to be counted,
    so they are snapped to a bracket edge, leaving a fraction of a percent of the distinct values to sort.
    """
    x = F.col(value_col)
    bin_index = F.col("_place")
    margin = _BRACKET_ERROR_MULTIPLIER / accuracy
    df = df.where(x.isNotNull())
    percentiles = [
        index / num_bins + sign * margin
        for index in range(1, num_bins)
        for sign in (-1, 1)
    ]
    if 2 * margin < 1 / num_bins:
        sketch = F.when(
            F.count(x) >= accuracy, F.percentile_approx(x, percentiles, accuracy)
        )
        bracketed = join_group_summary(
            df, df.groupBy(*group_cols).agg(sketch.alias("_brackets")), group_cols
        )
        edge = F.when(
            bin_index % 2 == 0, F.get("_brackets", F.greatest(bin_index - 1, F.lit(0)))
        )
        df = with_bin(bracketed, "_place", x, "_brackets", len(percentiles)).withColumn(
            value_col, F.coalesce(edge, x)
        )
    counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("n"))
    return cut_points(
        range_partition(counts, *group_cols, value_col), group_cols, value_col, num_bins
    )


def iqr_bounds(quartiles: Column) -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds for an array of three quartiles."""
    margin = IQR_MULTIPLIER * (quartiles[2] - quartiles[0])
    return quartiles[0] - margin, quartiles[2] + margin


def with_bin(
    df: DataFrame, output_col: str, value: Column, edges_col: str, max_edges: int
) -> DataFrame:
    """Add a bin index: the number of ascending edges in ``edges_col`` that are <= ``value``, or 0 if there are none.

    The binary search is unrolled into projections, which support codegen, whereas array lambdas are interpreted.
    Stage the result before filtering on it, or the optimizer will inline each step into the next.
    """
    df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range(max_edges.bit_length())):
        probe = F.col(output_col) + 2**power
        df = df.withColumn(
            output_col,
            F.when(F.get(edges_col, probe - 1) <= value, probe).otherwise(
                F.col(output_col)
            ),
        )
    return df
