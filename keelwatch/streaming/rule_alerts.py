"""Open and resolve alerts as metric points arrive and as time passes.

Rule timers are persisted as tick summaries and runs of consecutive breaching ticks, so they survive a restart.
Each micro-batch re-evaluates the rules only from its earliest point onward. Late points can therefore correct an
alert that was already emitted; the history records the correction instead of opening a duplicate alert.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelwatch.functions.clock import timestamp_literal
from keelwatch.operators import alert_rules
from keelwatch.operators.ordering import last_per_key
from keelwatch.operators.staging import stage, stage_all, stage_with_metric, union_all
from keelwatch.sources.store import Store, Table, day_partition
from keelwatch.streaming.runner import append_and_compact, start, with_heartbeat

_ALERT_KEYS = ["rule_name", "triggered_at"]
_STATE_COLUMNS = [*_ALERT_KEYS, "severity", "trigger_value", "resolved_at"]


def watch_rules(
    points: DataFrame,
    rules: DataFrame,
    store: Store,
    until: datetime | Callable[[], datetime] | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``rule_alerts`` and appends every change to ``rule_alert_history``.

    Rules are evaluated up to ``until``: a timestamp, a callable invoked at every trigger, or by default the latest
    point seen. Evaluation runs even without new points, so alerts resolve when a metric stops reporting. Rules that
    cannot be evaluated are written to ``unusable_rules`` and do not block the others.
    """
    summaries = store.table("tick_summaries", day_partition("last_tick"))
    runs = store.table("rule_runs")
    history = store.table("rule_alert_history")
    store.table("unusable_rules").replace(alert_rules.unusable_rules(rules))

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        new_summaries, row_count = stage_with_metric(
            alert_rules.tick_summaries(batch_df, rules), F.count("*")
        )
        if row_count or not runs.exists():
            append_and_compact(summaries, new_summaries, load_id)
            runs.replace(
                _recompute_runs(
                    summaries,
                    runs,
                    rules,
                    _collect_scalar(new_summaries, F.min("first_tick")) or datetime.max,
                )
            )
        as_of = until() if callable(until) else until
        as_of = (
            as_of
            or _collect_scalar(
                summaries.read(summaries.partitions()[-1:]), F.max("first_tick")
            )
            or datetime.max
        )
        current_alerts = alert_rules.alerts(runs.read(), as_of)
        _append_alert_changes(history, current_alerts)
        store.table("rule_alerts").replace(current_alerts)

    return start(with_heartbeat(points), store, "rule_alerts", process_batch, every)


def reconstruct_alerts(history: DataFrame) -> DataFrame:
    """Reconstruct the current alerts from their change history.

    Entries are ordered by ``revision``, with resolutions last within a revision. The action is ``opened``,
    ``resolved``, ``reopened``, ``withdrawn`` or ``revised``. A revised alert supersedes those listed in ``replaces``.
    """
    action = F.col("action")
    replaced = history.select(
        "rule_name", F.explode("replaces").alias("triggered_at"), "revision"
    )
    entries = union_all([history, replaced.withColumn("action", F.lit("withdrawn"))])
    latest = last_per_key(
        entries.withColumn("is_last", action == "resolved"),
        _ALERT_KEYS,
        ["revision", "is_last"],
    )
    status = F.when(F.isnull("resolved_at"), "active").otherwise("resolved")
    return latest.where(action != "withdrawn").select(
        *_STATE_COLUMNS, status.alias("status")
    )


def _recompute_runs(
    summaries: Table, runs: Table, rules: DataFrame, earliest_tick: datetime
) -> DataFrame:
    """Return all runs, recomputing those that adjoin, overlap or follow ``earliest_tick``."""

    def compute_runs_since(since: datetime) -> DataFrame:
        days = [
            day for day in summaries.partitions() if day >= since.date().isoformat()
        ]
        return alert_rules.runs(
            alert_rules.evaluate_conditions(summaries.read(days), rules, since)
        )

    if not runs.exists():
        return compute_runs_since(earliest_tick)
    is_affected = F.col("held_until") >= timestamp_literal(
        earliest_tick - alert_rules.EVALUATION_INTERVAL
    )
    since = min(
        earliest_tick,
        _collect_scalar(runs.read().where(is_affected), F.min("held_since"))
        or earliest_tick,
    )
    return (
        runs.read()
        .where(~is_affected)
        .unionByName(compute_runs_since(since).where(is_affected))
    )


def _append_alert_changes(history: Table, current_alerts: DataFrame) -> None:
    """Append the diff between the recorded and current alerts to the history. A replayed batch appends nothing."""
    previous_alerts = current_alerts.limit(0)
    revision = 0
    if history.exists():
        previous_alerts, current_alerts = stage_all(
            reconstruct_alerts(history.read()), current_alerts
        )
        revision = _collect_scalar(history.read(), F.max("revision")) or 0
    changes = _diff_alerts(previous_alerts, current_alerts).withColumn(
        "revision", F.lit(revision + 1).cast("bigint")
    )
    if not history.exists() or not (changes := stage(changes)).isEmpty():
        history.append(changes)


def _diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return history entries for the changes between two alert snapshots."""
    start = F.col("triggered_at")
    end = F.coalesce("resolved_at", timestamp_literal(datetime.max))
    previous_df = before.select(
        F.col("rule_name").alias("rule"),
        F.struct(start, end.alias("end"), "trigger_value").alias("was"),
    )
    overlaps = (
        (F.col("rule_name") == F.col("rule"))
        & (start < F.col("was.end"))
        & (F.col("was.triggered_at") < end)
    )
    joined_df = (
        after.join(previous_df, overlaps, "left")
        .groupBy(*_STATE_COLUMNS)
        .agg(F.collect_list("was").alias("was"))
    )

    is_new = F.size("was") == 0
    is_resolved = F.isnotnull("resolved_at")
    was_resolved = ~is_new & (F.array_max("was.end") < timestamp_literal(datetime.max))
    has_same_trigger = (F.col("was.triggered_at") == F.array(start)) & (
        F.col("was.trigger_value") == F.array("trigger_value")
    )
    actions = {
        "opened": is_new,
        "revised": ~is_new
        & (
            ~has_same_trigger
            | (was_resolved & is_resolved & (F.array_max("was.end") != end))
        ),
        "reopened": was_resolved & ~is_resolved,
        "resolved": is_resolved & ~was_resolved,
    }
    action = F.explode(
        F.array_compact(
            F.array(*(F.when(condition, name) for name, condition in actions.items()))
        )
    )
    replaces = F.array_remove("was.triggered_at", start)
    entries = joined_df.select(
        *_STATE_COLUMNS, replaces.alias("replaces"), action.alias("action")
    )
    withdrawn = previous_df.join(after, overlaps, "left_anti").select(
        F.col("rule").alias("rule_name"),
        "was.triggered_at",
        F.lit("withdrawn").alias("action"),
    )
    resolved_at = F.when(F.col("action") != "opened", F.col("resolved_at"))
    return union_all([entries.withColumn("resolved_at", resolved_at), withdrawn])


def _collect_scalar(df: DataFrame, aggregate: Column) -> object:
    return df.agg(aggregate).first()[0]
