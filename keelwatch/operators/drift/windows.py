"""Drift detection over count-based sliding windows and daily model outputs."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import DAY, in_date_range
from keelwatch.functions.numeric import finite_or_null
from keelwatch.operators.columns import stack
from keelwatch.operators.cooldown import apply_cooldown
from keelwatch.operators.drift.bins import BaselineBins
from keelwatch.operators.drift.detectors import PopulationStabilityIndex
from keelwatch.operators.drift.models import FEATURE_KEYS
from keelwatch.operators.drift.samples import (
    Baseline,
    Samples,
    count_values,
    with_unit_weights,
)
from keelwatch.operators.ordering import (
    CumulativeAggregator,
    latest_n_per_group,
    with_row_number,
    running,
    range_partition,
)
from keelwatch.operators.payloads import PAYLOAD, feature_values
from keelwatch.operators.registry import with_day
from keelwatch.operators.staging import semi_join, stage
from keelwatch.session import run_concurrently


@dataclass(frozen=True)
class CountWindowConfig:
    """Configuration for sliding windows of ``size`` predictions and their drift alerts."""

    size: int = 100
    step: int = 50
    baseline_rows: int = 1_000
    threshold: float = 0.2
    alert_after: int = 3
    cooldown: timedelta = timedelta(minutes=60)

    def __post_init__(self) -> None:
        if self.step <= 0 or self.size % self.step:
            raise ValueError("The size of a window must be a multiple of its step")


def count_window_drift(
    baselines: DataFrame,
    log: DataFrame,
    config: CountWindowConfig = CountWindowConfig(),
) -> DataFrame:
    """Return the maximum PSI, consecutive drifted window count and alert flag for each complete window."""
    windows = range_partition(
        _max_psi_per_window(baselines, log, config), "model_id", "window_index"
    )
    index = F.col("window_index")
    is_drift = F.col("max_psi") > config.threshold
    streaks = stage(
        running(
            windows,
            CumulativeAggregator(
                ["model_id"], [index], peaks={"last_calm": F.when(~is_drift, index)}
            ),
        ).select(
            "model_id",
            index,
            "window_end",
            "max_psi",
            is_drift.alias("is_drift"),
            (index - F.coalesce("last_calm", F.lit(-1))).alias("streak"),
        )
    )
    alert_candidates = (
        streaks.where(F.col("streak") >= config.alert_after)
        .groupBy("model_id", "window_end")
        .agg(F.min(index).alias("window_index"))
    )
    alerts = apply_cooldown(
        alert_candidates, ["model_id"], "window_end", config.cooldown
    )
    return streaks.join(
        alerts.select("model_id", index, F.lit(True).alias("alerted")),
        ["model_id", "window_index"],
        "left",
    ).fillna({"alerted": False})


def _max_psi_per_window(
    baselines: DataFrame, log: DataFrame, config: CountWindowConfig
) -> DataFrame:
    active_baselines = baselines.where("is_active").select(
        "model_id", "added_at", "reference_row_id", PAYLOAD
    )

    def fit_bins() -> BaselineBins:
        latest = latest_n_per_group(
            active_baselines,
            ["model_id"],
            "added_at",
            F.desc("reference_row_id"),
            config.baseline_rows,
        )
        return BaselineBins.fit(
            Baseline.of(
                feature_values(latest, ["model_id"], strings=False), FEATURE_KEYS
            )
        )

    def assign_row_numbers() -> DataFrame:
        monitored_log = semi_join(log, active_baselines, ["model_id"])
        order_by = ["prediction_time", "prediction_id"]
        return with_row_number(
            monitored_log.select("model_id", *order_by), ["model_id"], order_by
        )

    bins, numbered_rows = run_concurrently(
        log.sparkSession, [fit_bins, assign_row_numbers]
    )
    position = F.col("position")
    window_ends = numbered_rows.where(
        (position >= config.size) & (position % config.step == 0)
    ).select(
        "model_id",
        F.floor((position - config.size) / config.step).alias("window_index"),
        F.col("prediction_time").alias("window_end"),
    )
    steps = numbered_rows.select(
        "prediction_id", F.floor((position - 1) / config.step).alias("step")
    )
    log_with_steps = log.join(steps, "prediction_id")
    step_counts = bins.count(
        with_unit_weights(
            feature_values(log_with_steps, ["model_id", "step"], strings=False)
        ),
        ["step"],
    )
    window_indices = F.sequence(
        F.col("step") - (config.size // config.step - 1), F.col("step")
    )
    window_counts = count_values(
        step_counts.withColumn("window_index", F.explode(window_indices)),
        [*FEATURE_KEYS, "window_index"],
    )
    max_psi = (
        bins.stability(window_counts, ["window_index"])
        .groupBy("model_id", "window_index")
        .agg(F.max("psi").alias("max_psi"))
    )
    return window_ends.join(max_psi, ["model_id", "window_index"], "left").fillna(
        {"max_psi": 0.0}
    )


def output_drift(
    log: DataFrame, first_day: date, min_current_size: int = 10
) -> DataFrame:
    """Compare daily predictions and errors from ``first_day`` onward against a baseline of all data before it.

    A shift in the predictions is prediction drift. A shift in the errors indicates concept drift: the
    relationship between the inputs and the target has changed.
    """
    signals = {
        "prediction": finite_or_null("prediction"),
        "error": F.round(
            finite_or_null("prediction") - finite_or_null("actual_value"), 6
        ),
    }

    def unpivot_signals(df: DataFrame) -> DataFrame:
        return (
            with_day(df)
            .select(
                "model_id",
                "day",
                stack(list(signals), lambda name: {"number": signals[name]}, "signal"),
            )
            .where(F.col("number").isNotNull())
            .withColumn("text", F.lit(None).cast("string"))
        )

    samples = Samples.of(
        unpivot_signals(
            log.where(in_date_range("prediction_time", last_day=first_day - DAY))
        ),
        unpivot_signals(log.where(in_date_range("prediction_time", first_day))),
        series=["model_id", "signal"],
        period=["day"],
    )
    return (
        PopulationStabilityIndex()
        .detect(samples)
        .where(F.col("current_size") >= min_current_size)
    )
