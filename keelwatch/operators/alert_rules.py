"""Evaluate alert rules on metric points. A rule fires when its trailing-window condition holds for a set duration.

Rules are evaluated at every tick. Points are pre-aggregated per metric and tick, so downstream steps
scale with the time range and the number of rules rather than the number of points.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.clock import (
    floor_time,
    interval_literal,
    timestamp_literal,
    seconds_between,
    in_time_range,
)
from keelwatch.functions.numeric import (
    LIMIT_TOLERANCE,
    is_finite,
    concat_matching_names,
)

EVALUATION_INTERVAL = timedelta(seconds=30)
WINDOW = timedelta(minutes=5)
AGGREGATIONS = ("avg", "sum", "min", "max", "count")
COMPARISONS = ("gt", "lt", "eq", "ne")


def unusable_rules(rules: DataFrame) -> DataFrame:
    """Return rules that cannot be evaluated, with the invalid fields listed in ``at_fault``."""
    return rules.withColumn("at_fault", _invalid_rule_fields()).where(
        F.col("at_fault") != ""
    )


def tick_summaries(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Pre-aggregate finite points of the rules' metrics by the first and last tick whose window contains them."""
    floored_time = floor_time("recorded_at", EVALUATION_INTERVAL)
    first_tick = F.when(floored_time == F.col("recorded_at"), floored_time).otherwise(
        floored_time + interval_literal(EVALUATION_INTERVAL)
    )
    return (
        points.where(is_finite("value"))
        .join(rules, "metric_name", "left_semi")
        .groupBy(
            "metric_name",
            first_tick.alias("first_tick"),
            (floored_time + interval_literal(WINDOW)).alias("last_tick"),
        )
        .agg(
            F.count("*").alias("count"),
            F.sum("value").alias("sum"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )


def evaluate_conditions(
    summaries: DataFrame,
    rules: DataFrame,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Compute each valid rule's value and state at every tick in the time range that has a non-empty window.

    ``held_since`` starts the current run of consecutive ticks that meet the condition; an empty window ends a run.
    """
    tick = F.col("tick")
    condition_met = F.col("condition_met")
    window_aggregates = (
        summaries.withColumn(
            "tick",
            F.explode(
                F.sequence(
                    "first_tick", "last_tick", interval_literal(EVALUATION_INTERVAL)
                )
            ),
        )
        .where(in_time_range(tick, since, until))
        .groupBy("metric_name", tick)
        .agg(
            F.sum("count").alias("count"),
            F.sum("sum").alias("sum"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
        )
        .withColumn("avg", F.col("sum") / F.col("count"))
    )
    value = F.coalesce(
        *(F.when(F.col("aggregation") == name, F.col(name)) for name in AGGREGATIONS)
    )
    rule_window = Window.partitionBy("rule_name").orderBy(tick)
    previous_tick_met = (
        F.lag(F.when(condition_met, tick))
        .over(rule_window)
        .eqNullSafe(tick - interval_literal(EVALUATION_INTERVAL))
    )
    return (
        window_aggregates.join(rules.where(_invalid_rule_fields() == ""), "metric_name")
        .withColumn("value", value)
        .withColumn(
            "condition_met", _is_condition_met(F.col("value") - F.col("threshold"))
        )
        .withColumn("run_start", F.when(condition_met & ~previous_tick_met, tick))
        .withColumn(
            "held_since", F.when(condition_met, F.max("run_start").over(rule_window))
        )
        .withColumn("held_seconds", seconds_between("held_since", tick))
        .select(
            "rule_name",
            "severity",
            tick,
            F.col("count").alias("num_points"),
            "value",
            condition_met,
            "held_since",
            "held_seconds",
            F.coalesce(
                F.col("held_seconds") >= F.col("duration_seconds"), F.lit(False)
            ).alias("firing"),
        )
    )


def runs(states: DataFrame) -> DataFrame:
    """Return one row per run of consecutive ticks in :func:`evaluate_conditions` that meet the condition.

    ``triggered_at`` is null if the run was too short to fire.
    """
    firing = F.col("firing")
    return (
        states.where("condition_met")
        .groupBy("rule_name", "severity", "held_since")
        .agg(
            F.max("tick").alias("held_until"),
            F.min(F.when(firing, F.col("tick"))).alias("triggered_at"),
            F.min_by(
                F.when(firing, F.col("value")), F.when(firing, F.col("tick"))
            ).alias("trigger_value"),
        )
    )


def alerts(rule_runs: DataFrame, until: datetime) -> DataFrame:
    """Return one alert per triggered run as of ``until``. An alert is active until the tick after its run ends."""
    next_tick = F.col("held_until") + interval_literal(EVALUATION_INTERVAL)
    is_resolved = next_tick <= timestamp_literal(until)
    return rule_runs.where(F.col("triggered_at") <= timestamp_literal(until)).select(
        "rule_name",
        "triggered_at",
        "severity",
        "trigger_value",
        F.when(is_resolved, next_tick).alias("resolved_at"),
        F.when(is_resolved, "resolved").otherwise("active").alias("status"),
    )


def _invalid_rule_fields() -> Column:
    return concat_matching_names(
        [
            ("aggregation", ~F.col("aggregation").isin(*AGGREGATIONS)),
            ("comparison", ~F.col("comparison").isin(*COMPARISONS)),
        ]
    )


def _is_condition_met(delta: Column) -> Column:
    is_equal = F.abs(delta) < LIMIT_TOLERANCE
    predicates = {
        "gt": ~is_equal & (delta > 0),
        "lt": ~is_equal & (delta < 0),
        "eq": is_equal,
        "ne": ~is_equal,
    }
    return ~F.isnan(delta) & F.coalesce(
        *(F.when(F.col("comparison") == name, predicates[name]) for name in COMPARISONS)
    )
