"""Distances between empirical cumulative distribution functions (CDFs)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.operators.ordering import (
    RANGE_PARTITION_ID,
    CumulativeAggregator,
    running,
    range_partition,
)
from keelwatch.operators.quantiles import with_bin
from keelwatch.operators.staging import join_group_summary, union_all

_GRID_EDGES = 255
_GRID_ACCURACY = 2_000


def ks_statistics(
    counts: DataFrame, series: Sequence[str], period: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``statistic`` and sample sizes for each comparison with both samples.

    ``counts`` must contain ``is_current``, ``number`` and ``n``, be range-partitioned by value, and have one current
    row per comparison and value. The maximum CDF difference occurs at a current value (``less``) or just below one
    (``greater``), so a single pass over a series' baseline covers all of its periods.
    """
    keys = [*series, *period]
    n, is_current = F.col("n"), F.col("is_current")
    reference_n = F.when(is_current, 0).otherwise(n)
    current_n = F.when(is_current, n).otherwise(0)
    sort_cols = ["number", "is_current"]
    cumulative = running(
        counts,
        CumulativeAggregator(
            series,
            sort_cols,
            sums={"reference_upto": reference_n},
            totals={"reference_size": reference_n},
        ),
        CumulativeAggregator(
            keys,
            sort_cols,
            sums={"current_upto": current_n},
            totals={"current_size": current_n},
        ),
    )

    tie_window = Window.partitionBy(*series, RANGE_PARTITION_ID, "number")
    reference_size = F.col("reference_size")
    current_size = F.col("current_size")
    reference_cumsum = F.col("reference_upto")
    current_cumsum = F.col("current_upto")
    cdf_diff_below = (reference_cumsum - F.col("tied")) / reference_size - (
        current_cumsum - n
    ) / current_size
    cdf_diff_at = current_cumsum / current_size - reference_cumsum / reference_size
    return (
        cumulative.withColumn("tied", F.sum(reference_n).over(tie_window))
        .where(is_current & (reference_size > 0))
        .groupBy(*keys, reference_size, current_size)
        .agg(
            F.greatest(F.max(cdf_diff_below), F.lit(0.0)).alias("greater"),
            F.greatest(F.max(cdf_diff_at), F.lit(0.0)).alias("less"),
        )
        .withColumn("statistic", F.greatest("greater", "less"))
    )


def union_baseline_and_current(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Union the baseline and current rows, adding an ``is_current`` flag."""
    return union_all(
        [
            baseline.withColumn("is_current", F.lit(False)),
            current.withColumn("is_current", F.lit(True)),
        ]
    )


def approximate_ks(
    baseline: DataFrame,
    current: DataFrame,
    series: Sequence[str],
    period: Sequence[str] = (),
) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov ``statistic`` without sorting raw values, underestimating by at most 0.005.

    Both samples are bucketed by approximate baseline quantiles. Each edge gets its own bucket, so ties
    do not reduce accuracy, and less than 0.5% of the baseline falls between adjacent edges.
    """
    probabilities = [index / (_GRID_EDGES + 1) for index in range(1, _GRID_EDGES + 1)]
    grid = baseline.groupBy(*series).agg(
        F.array_distinct(
            F.percentile_approx("number", probabilities, _GRID_ACCURACY)
        ).alias("edges")
    )
    number = F.col("number")
    binned = with_bin(
        join_group_summary(union_baseline_and_current(baseline, current), grid, series),
        "bin",
        number,
        "edges",
        _GRID_EDGES,
    )
    bucket = F.col("bin") + F.when(
        F.get("edges", F.col("bin") - 1) == number, 0.0
    ).otherwise(0.5)
    counts = binned.groupBy(*series, *period, "is_current", bucket.alias("number")).agg(
        F.count("*").alias("n")
    )
    return ks_statistics(
        range_partition(counts, *series, "number"), series, period
    ).select(*series, *period, "reference_size", "current_size", "statistic")
