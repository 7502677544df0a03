"""Suppress alerts that occur within the cooldown period of an earlier alert."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import interval_literal, timestamp_literal
from keelwatch.operators.ordering import CumulativeAggregator, running, range_partition
from keelwatch.operators.staging import null_safe_join, stage


def apply_cooldown(
    events: DataFrame, group_cols: Sequence[str], time_col: str, cooldown: timedelta
) -> DataFrame:
    """Keep each group's first event, then each event at least ``cooldown`` after the last retained one.

    Timestamps must be unique within a group. Each decision depends on the previous one, so the chain is resolved
    with iterative joins.
    """
    if cooldown <= timedelta(0):
        return events
    events = stage(events)
    return null_safe_join(
        events,
        _run_pointer_jumping(
            events.select(*group_cols, time_col),
            group_cols,
            time_col,
            interval_literal(cooldown),
        ),
        [*group_cols, time_col],
        "left_semi",
    )


def _run_pointer_jumping(
    event_times: DataFrame, group_cols: Sequence[str], time_col: str, cooldown: Column
) -> DataFrame:
    """Find the events to retain by pointer jumping. Each iteration doubles the resolved chain and the jump length."""
    first_events = event_times.groupBy(*group_cols).agg(
        F.min(time_col).alias(time_col), F.lit(True).alias("kept")
    )
    pointers = stage(
        null_safe_join(
            _find_successors(event_times, group_cols, time_col, cooldown),
            first_events,
            [*group_cols, time_col],
            "left",
        )
    )
    while True:
        jump_targets = pointers.where(F.col("kept") & F.col("jump").isNotNull()).select(
            *group_cols, F.col("jump").alias(time_col), F.lit(True).alias("landed")
        )
        if jump_targets.isEmpty():
            return pointers.where("kept").select(*group_cols, time_col)
        next_pointers = pointers.select(
            *group_cols, F.col("jump").alias("farther"), F.col(time_col).alias("jump")
        )
        joined = null_safe_join(
            null_safe_join(pointers, jump_targets, [*group_cols, time_col], "left"),
            next_pointers,
            [*group_cols, "jump"],
            "left",
        )
        pointers = stage(
            joined.select(
                *group_cols,
                time_col,
                F.col("farther").alias("jump"),
                F.coalesce("kept", "landed").alias("kept")
            )
        )


def _find_successors(
    event_times: DataFrame, group_cols: Sequence[str], time_col: str, cooldown: Column
) -> DataFrame:
    """For each event, return the timestamp (``jump``) of the first event at or after the end of its cooldown."""
    timeline = event_times.withColumns(
        {"at": F.col(time_col), "is_expiry": F.lit(False)}
    ).unionByName(
        event_times.withColumns(
            {"at": F.col(time_col) + cooldown, "is_expiry": F.lit(True)}
        )
    )
    origin = timestamp_literal(datetime.min)
    max_exprs = {"earliness": F.when(~F.col("is_expiry"), origin - F.col("at"))}
    backward_filled = running(
        range_partition(timeline, *group_cols, "at"),
        CumulativeAggregator(
            group_cols, [F.desc("at"), "is_expiry"], peaks=max_exprs, reverse=True
        ),
    )
    return backward_filled.where("is_expiry").select(
        *group_cols, time_col, (origin - F.col("earliness")).alias("jump")
    )
