"""Poisson and binomial CDF lookup tables, built using only Spark SQL functions.

Spark has no log-gamma function, so each table takes the cumulative product of successive probability ratios in log
space and then normalizes. It covers every value whose CDF differs from both 0 and 1 in double precision, so its size
grows only with the square root of the mean. :func:`cdf_at` also handles values outside that range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.operators.staging import null_safe_join

# Lower cutoff, in multiples of sqrt(mean) below the mean. By the Chernoff bound, the tail mass beyond it is less than
# exp(-39 ** 2 / 2), which underflows to 0.
_ROOTS_BELOW = 39
# Upper cutoff, in standard deviations above the mean plus a fixed margin. The tail mass beyond it is less than 1e-20.
_DEVIATIONS, _MARGIN = 12, 40


def poisson_cdf(params: DataFrame, key: str, mean: Column) -> DataFrame:
    """Expand each row into rows of ``k`` and ``cdf`` = P(X <= k). ``key`` must be unique and ``mean`` positive."""
    return _build_cdf_table(params, key, mean, mean, None, F.log(mean) - F.log("k"))


def binomial_cdf(
    params: DataFrame, key: str, trials: Column, success_prob: float
) -> DataFrame:
    """Expand each row into rows of ``k`` and ``cdf`` = P(at most k successes in ``trials``). ``key`` must be unique."""
    ratio_numerator = (trials - F.col("k") + 1) * (success_prob / (1 - success_prob))
    return _build_cdf_table(
        params,
        key,
        trials * success_prob,
        trials * success_prob * (1 - success_prob),
        trials,
        F.log(ratio_numerator) - F.log("k"),
    )


def cdf_at(df: DataFrame, cdf_table: DataFrame, key: str, value: Column) -> DataFrame:
    """Join each row to its distribution's columns and the ``cdf`` at a non-negative integer ``value``.

    Values outside the table's range are clamped to the nearest bound.
    """
    bounds = cdf_table.groupBy(key).agg(
        F.min("k").alias("_first"), F.max("k").alias("_last")
    )
    clamped = null_safe_join(df, bounds, [key]).withColumn(
        "_k", F.least(F.greatest(value, "_first"), "_last")
    )
    return null_safe_join(
        clamped, cdf_table.withColumnRenamed("k", "_k"), [key, "_k"]
    ).drop("_first", "_last", "_k")


def _build_cdf_table(
    params: DataFrame,
    key: str,
    mean: Column,
    variance: Column,
    support_max: Column | None,
    log_ratio: Column,
) -> DataFrame:
    min_k = F.greatest(F.floor(mean - _ROOTS_BELOW * F.sqrt(mean)), F.lit(0))
    max_k = F.least(
        F.ceil(mean + _DEVIATIONS * F.sqrt(variance) + _MARGIN), F.lit(support_max)
    )
    cumulative_window = Window.partitionBy(key).orderBy("k")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        params.withColumn("k", F.explode(F.sequence(min_k, max_k)))
        .withColumn(
            "_mass",
            F.sum(F.when(F.col("k") > min_k, log_ratio).otherwise(0.0)).over(
                cumulative_window
            ),
        )
        .withColumn("_mass", F.exp(F.col("_mass") - F.max("_mass").over(full_window)))
        .withColumn(
            "cdf",
            F.sum("_mass").over(cumulative_window) / F.sum("_mass").over(full_window),
        )
        .drop("_mass")
    )
