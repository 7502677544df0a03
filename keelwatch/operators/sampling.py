"""Seeded splits and samples of exact size. Assignment depends only on the seed and the row keys."""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.randomness import DEFAULT_SEED, random_sort_key
from keelwatch.operators.ordering import (
    CumulativeAggregator,
    top_n_per_group,
    with_row_number,
    running,
    range_partition,
)
from keelwatch.operators.payloads import PAYLOAD
from keelwatch.operators.staging import (
    join_group_summary,
    null_safe_join,
    stage_lookup,
    union_all,
)

MAX_BASELINE_ROWS = 10_000

_RANDOM_BUCKET_BITS = 12


def with_split(
    df: DataFrame,
    key_col: str,
    output_col: str = "split",
    test_share: float = 0.2,
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row to the train or test split, with exactly ``ceil(n * test_share)`` test rows.

    Test rows are allocated proportionally across strata, to within one row.
    """
    if not 0 < test_share < 1:
        raise ValueError(
            f"The test share must lie strictly between 0 and 1, not {test_share}"
        )
    fraction = Fraction(test_share).limit_denominator(10_000)

    def compute_test_quota(prefix_count: Column, total_count: Column) -> list[Column]:
        test_count = F.ceil(total_count * fraction.numerator / fraction.denominator)
        return [
            F.call_function(
                "div", prefix_count.cast("decimal(19,0)") * test_count, total_count
            )
        ]

    assigned_df = _assign_stratified_splits(
        df, key_col, output_col, strata, seed, compute_test_quota
    )
    return assigned_df.withColumn(
        output_col, F.when(F.col(output_col) == 0, "test").otherwise("train")
    )


def with_fold(
    df: DataFrame,
    key_col: str,
    output_col: str = "fold",
    num_folds: int = 5,
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign rows to zero-indexed folds whose sizes differ by at most 1, overall and within each stratum."""
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")

    def compute_fold_quotas(n: Column, _: Column) -> list[Column]:
        return [
            F.floor(n / num_folds) * count + F.least(n % num_folds, F.lit(count))
            for count in range(1, num_folds)
        ]

    return _assign_stratified_splits(
        df, key_col, output_col, strata, seed, compute_fold_quotas
    )


def _assign_stratified_splits(
    df: DataFrame,
    key_col: str,
    output_col: str,
    strata: Sequence[str],
    seed: int,
    quota_fn: Callable[[Column, Column], list[Column]],
) -> DataFrame:
    """Assign each row a zero-based split index by dividing each randomly ordered stratum according to its quotas.

    With rows ordered by stratum, ``quota_fn(n, total)`` returns how many of the first ``n`` rows belong to the
    first split, the first two splits, and so on. Rows are counted per bucket of their random sort key, and only the
    few buckets that span a split boundary are sorted. All other rows are assigned without sorting.
    """
    df = df.withColumn(
        "_lot", random_sort_key(seed, F.lit(output_col), key_col)
    ).withColumn("_band", _band())
    bucket_cols = [*strata, "_band"]
    count = F.col("count")
    counts = running(
        range_partition(df.groupBy(*bucket_cols).count(), *bucket_cols),
        CumulativeAggregator(
            [], bucket_cols, sums={"_overall": count}, totals={"_everything": count}
        ),
        CumulativeAggregator(
            strata, ["_band"], sums={"_last": count}, totals={"_size": count}
        ),
    )
    start = F.col("_overall") - F.col("_last")
    total = F.col("_everything")
    cutoffs = [
        end - before
        for before, end in zip(
            quota_fn(start, total), quota_fn(start + F.col("_size"), total)
        )
    ]
    buckets = counts.select(
        *bucket_cols,
        "_last",
        (F.col("_last") - count).alias("_ahead"),
        F.array(*cutoffs).alias("_cuts"),
    )

    def get_split_index(position: Column) -> Column:
        return sum(
            (position > F.col("_cuts")[index]).cast("int")
            for index in range(len(cutoffs))
        )

    df = join_group_summary(df, buckets, bucket_cols).withColumn(
        output_col, get_split_index(F.col("_last"))
    )
    is_single_split = F.col(output_col) == get_split_index(F.col("_ahead") + 1)
    boundary_df = with_row_number(
        df.where(~is_single_split),
        bucket_cols,
        ["_lot", key_col],
        position="_position",
        total="_total",
    )
    boundary_df = boundary_df.withColumn(
        output_col, get_split_index(F.col("_ahead") + F.col("_position"))
    ).drop("_position", "_total")
    return (
        df.where(is_single_split)
        .unionByName(boundary_df)
        .drop("_lot", "_band", "_last", "_ahead", "_cuts")
    )


def _band() -> Column:
    """Return the row's bucket ID: the leading bits of its random sort key."""
    return F.shiftright("_lot", 64 - _RANDOM_BUCKET_BITS)


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    size: Column | int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement, adding ``position`` and the group's ``total``."""
    return top_n_per_group(
        df.withColumn("_lot", random_sort_key(seed, key_col)),
        group_cols,
        ["_lot", key_col],
        size,
        _band(),
    ).drop("_lot")


def sample_baselines(
    predictions: DataFrame, size: int = MAX_BASELINE_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a drift baseline for each model from its logged inputs."""
    inputs = predictions.select("model_id", "prediction_id", PAYLOAD)
    return sample_per_group(inputs, ["model_id"], "prediction_id", size, seed).select(
        "model_id",
        "position",
        F.col("total").alias("source_rows"),
        "prediction_id",
        PAYLOAD,
    )


def refresh_baselines(
    baselines: DataFrame,
    predictions: DataFrame,
    replace_fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace the oldest ``replace_fraction`` of each model's active baseline with inputs sampled from the log.

    A baseline is left unchanged if the log has too few rows. Models without a baseline get a new sample.
    """
    if not 0 <= replace_fraction <= 1:
        raise ValueError(
            f"The share to replace must lie between 0 and 1, not {replace_fraction}"
        )
    old_df = baselines.where("is_active").select(
        "model_id", "added_at", "reference_row_id", PAYLOAD
    )
    new_df = predictions.select("model_id", "prediction_id", PAYLOAD)

    fraction = Fraction(replace_fraction).limit_denominator(10_000)
    old_count = F.count("reference_row_id")
    new_count = F.count("prediction_id")
    replace_count = F.floor(old_count * fraction.numerator / fraction.denominator)
    drop_count = F.when(new_count >= replace_count, replace_count).otherwise(0)
    refresh_counts = stage_lookup(
        union_all([old_df, new_df])
        .groupBy("model_id")
        .agg(
            drop_count.alias("dropped"),
            (old_count - drop_count).alias("kept"),
            F.when(old_count == 0, MAX_BASELINE_ROWS)
            .otherwise(drop_count)
            .alias("drawn"),
        )
    )
    retained_df = (
        null_safe_join(
            with_row_number(old_df, ["model_id"], ["added_at", "reference_row_id"]),
            refresh_counts,
            ["model_id"],
        )
        .withColumns(
            {"position": F.col("position") - F.col("dropped"), "origin": F.lit("kept")}
        )
        .where(F.col("position") > 0)
    )
    candidates = null_safe_join(new_df, refresh_counts, ["model_id"])
    sampled_df = sample_per_group(
        candidates, ["model_id", "drawn"], "prediction_id", F.col("drawn"), seed
    ).withColumns(
        {"position": F.col("position") + F.col("kept"), "origin": F.lit("new")}
    )
    return union_all([retained_df, sampled_df]).select(
        "model_id", "position", "origin", "reference_row_id", "prediction_id", PAYLOAD
    )
