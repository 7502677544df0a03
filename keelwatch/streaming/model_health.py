"""Streaming drift and performance over 24-hour windows that slide hourly, plus daily input quality.

Each micro-batch is reduced to hourly partial aggregates, which are stored. Only the windows that contain one of
its hours are then recomputed from those aggregates. Unlike with a watermark, arbitrarily late rows are
included, and no state accumulates in executor memory.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelwatch.functions.clock import DAY, HOUR, floor_time, interval_literal
from keelwatch.functions.numeric import total
from keelwatch.operators import input_quality, performance
from keelwatch.operators.drift.bins import BaselineBins
from keelwatch.operators.drift.detectors import PopulationStabilityIndex
from keelwatch.operators.drift.models import FEATURE_KEYS
from keelwatch.operators.drift.samples import Baseline, count_values, with_unit_weights
from keelwatch.operators.ordering import CumulativeAggregator, running, range_partition
from keelwatch.operators.payloads import feature_values
from keelwatch.operators.registry import (
    MIN_DAILY_ROWS,
    labelled,
    filter_active_models,
    with_day,
)
from keelwatch.operators.staging import (
    null_safe_join,
    anti_join,
    stage_lookup,
    semi_join,
    stage,
)
from keelwatch.session import run_concurrently
from keelwatch.sources.store import Store, Table, day_partition
from keelwatch.streaming.runner import append_and_compact, start

_HOURLY_KEYS = ["model_id", "hour"]
_WINDOW_KEYS = ["model_id", "window_end"]


def watch_drift(
    log: DataFrame,
    models: DataFrame,
    baselines: DataFrame,
    store: Store,
    detector: PopulationStabilityIndex = PopulationStabilityIndex(),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the PSI of each active model's features into ``trailing_drift``.

    A model whose first baseline is added later is picked up when the stream restarts.
    """
    bins = _get_or_fit_bins(baselines, store, detector.bins)
    traffic = store.table("hourly_traffic", day_partition("hour"))
    bin_counts = store.table("hourly_bin_counts", day_partition("hour"))

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        df = _with_hour(filter_active_models(batch_df, models))
        affected, *_ = run_concurrently(
            store.spark,
            [
                lambda: _TouchedWindows.of(df),
                lambda: append_and_compact(
                    traffic, df.groupBy(*_HOURLY_KEYS).count(), load_id
                ),
                lambda: append_and_compact(
                    bin_counts,
                    bins.count(
                        with_unit_weights(feature_values(df, _HOURLY_KEYS)), ["hour"]
                    ),
                    load_id,
                ),
            ],
        )
        sample_sizes = (
            affected.tallies(traffic)
            .groupBy(*_WINDOW_KEYS)
            .agg(F.sum("count").alias("num_samples"))
        )
        psi_df = bins.stability(
            count_values(affected.tallies(bin_counts), [*FEATURE_KEYS, "window_end"]),
            ["window_end"],
        )
        results = (
            detector.judge(psi_df.withColumn("statistic", F.col("psi")))
            .join(
                sample_sizes.where(F.col("num_samples") >= MIN_DAILY_ROWS), _WINDOW_KEYS
            )
            .select(
                *_WINDOW_KEYS,
                "feature",
                "num_samples",
                "current_size",
                "psi",
                "is_drift",
                "severity",
            )
        )
        store.table("trailing_drift", day_partition("window_end")).upsert(
            stage(results), [*_WINDOW_KEYS, "feature"]
        )

    return start(log, store, "drift", process_batch, every)


def watch_performance(
    log: DataFrame, models: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that upserts each active model's metrics into ``trailing_performance``."""
    outcomes = store.table("hourly_outcomes", day_partition("hour"))
    scores = store.table("hourly_scores", day_partition("hour"))

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        df = _with_hour(filter_active_models(labelled(batch_df), models))
        affected, *_ = run_concurrently(
            store.spark,
            [
                lambda: _TouchedWindows.of(df),
                lambda: append_and_compact(
                    outcomes, performance.aggregate_outcomes(df, _HOURLY_KEYS), load_id
                ),
                lambda: append_and_compact(
                    scores, performance.binary_score_counts(df, _HOURLY_KEYS), load_id
                ),
            ],
        )
        compute_auc = partial(
            _trailing_auc, scores.read(affected.days), affected.windows
        )
        results = performance.metrics_from_aggregates(
            affected.tallies(outcomes), compute_auc, _WINDOW_KEYS, MIN_DAILY_ROWS
        )
        store.table("trailing_performance", day_partition("window_end")).upsert(
            stage(results), _WINDOW_KEYS
        )

    return start(log, store, "performance", process_batch, every)


def watch_quality(
    log: DataFrame, models: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that upserts each active model's daily quality scores into ``daily_quality``.

    Quartiles and duplicate counts are not additive, so each day in a micro-batch is rescored from its stored counts.
    """
    keys = ["model_id", "day"]
    input_counts = store.table("daily_input_tallies", "day")

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop("n").columns).agg(F.sum("n").alias("n"))

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        df = with_day(filter_active_models(batch_df, models))
        append_and_compact(
            input_counts, input_quality.count_inputs(df), load_id, merge_counts
        )
        affected = semi_join(
            input_counts.read(input_counts.partitions_of(df)), df, keys
        )
        store.table("daily_quality").upsert(
            input_quality.score_quality_from_counts(
                merge_counts(affected), models
            ).reports,
            keys,
        )

    return start(log, store, "quality", process_batch, every)


@dataclass(frozen=True)
class _TouchedWindows:
    """The sliding windows affected by a batch, and the day partitions needed to recompute them."""

    windows: DataFrame
    days: set[date]

    @classmethod
    def of(cls, df: DataFrame) -> "_TouchedWindows":
        windows = stage_lookup(
            _explode_sliding_windows(df.select(*_HOURLY_KEYS).distinct())
            .select(*_WINDOW_KEYS)
            .distinct()
        )
        end_dates = [
            row[0]
            for row in windows.selectExpr(day_partition("window_end"))
            .distinct()
            .collect()
        ]
        return cls(
            windows,
            {day for end_date in end_dates for day in (end_date - DAY, end_date)},
        )

    def tallies(self, hourly_table: Table) -> DataFrame:
        """Return each stored hourly aggregate once per affected window that contains its hour."""
        return null_safe_join(
            _explode_sliding_windows(hourly_table.read(self.days)),
            self.windows,
            _WINDOW_KEYS,
            "left_semi",
        )


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", floor_time("prediction_time", HOUR))


def _explode_sliding_windows(hourly_df: DataFrame) -> DataFrame:
    window_ends = F.sequence(
        F.col("hour") + interval_literal(HOUR),
        F.col("hour") + interval_literal(DAY),
        interval_literal(HOUR),
    )
    return hourly_df.withColumn("window_end", F.explode(window_ends))


def _get_or_fit_bins(baselines: DataFrame, store: Store, num_bins: int) -> BaselineBins:
    """Fit bins for models that have none. Existing bins are reused because the stored counts depend on them."""
    rules = store.table("drift_bin_rules")
    shares = store.table("drift_bin_shares")
    active_baselines = baselines.where("is_active")

    def fit_and_save(df: DataFrame) -> BaselineBins:
        bins = BaselineBins.fit(
            Baseline.of(feature_values(df, ["model_id"]), FEATURE_KEYS), num_bins
        )
        rules.upsert(bins.rules, FEATURE_KEYS)
        shares.append(bins.shares)
        return bins

    if not shares.exists():
        return fit_and_save(active_baselines)
    if not (
        unbinned := anti_join(active_baselines, shares.read(), ["model_id"])
    ).isEmpty():
        fit_and_save(unbinned)
    return BaselineBins(
        FEATURE_KEYS, num_bins, stage_lookup(rules.read()), stage_lookup(shares.read())
    )


def _trailing_auc(scores: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute the exact ``roc_auc`` of the given windows from hourly counts per score.

    The 24 windows that end on a given day span only that day and the previous one. Each score is therefore sorted
    twice, and a single pass over the sorted scores computes cumulative counts for all 24 windows.
    """
    hour = F.hour("hour")
    day = F.col("hour").cast("date")
    end_hours = range(DAY // HOUR)
    scores_by_end_day = scores.withColumn("day", F.explode(F.array(day, day + 1)))
    keys = ["model_id", "day"]
    order_by = [F.desc("score")]

    def mask_to_window(name: str, end_hour: int) -> Column:
        return F.when((hour < end_hour) == (F.col("day") == day), F.col(name))

    counts = (
        semi_join(
            scores_by_end_day,
            windows.withColumn("day", F.col("window_end").cast("date")),
            keys,
        )
        .groupBy(*keys, "score")
        .agg(
            *(
                F.sum(mask_to_window(name, end_hour)).alias(f"{name}_{end_hour}")
                for name in ("positives", "negatives")
                for end_hour in end_hours
            )
        )
    )
    aggregator = CumulativeAggregator(
        keys,
        order_by,
        sums={
            f"found_{end_hour}": F.col(f"positives_{end_hour}")
            for end_hour in end_hours
        },
    )

    def compute_auc(end_hour: int) -> Column:
        positives, negatives, cum_positives = (
            F.col(f"{name}_{end_hour}") for name in ("positives", "negatives", "found")
        )
        u_statistic = total(negatives * (cum_positives - F.zeroifnull(positives) / 2))
        return F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        )

    auc_df = (
        running(range_partition(counts, *keys, *order_by), aggregator)
        .groupBy(*keys)
        .agg(F.array(*map(compute_auc, end_hours)).alias("areas"))
    )
    window_end = F.col("day").cast("timestamp_ntz") + interval_literal(HOUR) * F.col(
        "end"
    )
    return auc_df.select(*keys, F.posexplode("areas").alias("end", "roc_auc")).select(
        "model_id", window_end.alias("window_end"), "roc_auc"
    )
