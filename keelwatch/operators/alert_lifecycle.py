"""Derive alert state from raised, acknowledged and resolved events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import in_time_range
from keelwatch.functions.grading import OPEN_ALERTS_BAND, status_band
from keelwatch.operators.columns import filter_by_values
from keelwatch.operators.staging import anti_join, stage

ALERT_SEVERITIES = ("low", "medium", "high", "critical")


def alert_states(events: DataFrame) -> DataFrame:
    """Return one row per raised alert with its current state, regardless of event arrival order.

    An alert is closed by the first resolution after it was first raised. The latest acknowledgement in between
    is used, and all other events are ignored.
    """
    lifecycles = stage(_build_lifecycles(events))
    sort_key = _place()
    acknowledgements = (
        _filter_by_action(events, "acknowledged")
        .join(lifecycles.select("alert_id", "raised", "resolved"), "alert_id")
        .where(
            (sort_key > F.col("raised"))
            & (F.col("resolved").isNull() | (sort_key < F.col("resolved")))
        )
        .groupBy("alert_id")
        .agg(
            F.max("event_time").alias("acknowledged_at"),
            F.max_by("actor", sort_key).alias("acknowledged_by"),
        )
    )
    status = (
        F.when(F.col("resolved").isNotNull(), "resolved")
        .when(F.col("acknowledged_at").isNotNull(), "acknowledged")
        .otherwise("active")
    )
    return lifecycles.join(acknowledgements, "alert_id", "left").select(
        "alert_id",
        F.col("raised.event_time").alias("created_at"),
        "model_id",
        "alert_type",
        "severity",
        status.alias("status"),
        "acknowledged_at",
        "acknowledged_by",
        F.col("resolved.event_time").alias("resolved_at"),
    )


def find_alerts(
    states: DataFrame,
    since: datetime | None = None,
    until: datetime | None = None,
    is_resolved: bool | None = None,
    **filters: object,
) -> DataFrame:
    """Filter :func:`alert_states` by creation time, resolution status and column values such as severity or model."""
    alerts_in_range = states.where(
        in_time_range("created_at", since, until)
    ).withColumn("is_resolved", F.col("status") == "resolved")
    return filter_by_values(alerts_in_range, is_resolved=is_resolved, **filters).drop(
        "is_resolved"
    )


def find_orphan_events(events: DataFrame) -> DataFrame:
    """Return events for alerts that were never raised."""
    return anti_join(events, _filter_by_action(events, "raised"), ["alert_id"])


def alert_overview(events: DataFrame) -> DataFrame:
    """Count open and resolved alerts by day and severity. Subtotals and the grand total are labelled ``all``."""
    severity = F.col("severity")
    is_open = F.col("resolved").isNull()
    alerts = _build_lifecycles(events).select(
        F.col("raised.event_time").cast("date").cast("string").alias("day"),
        F.when(severity.isin(*ALERT_SEVERITIES), severity)
        .otherwise("unknown")
        .alias("severity"),
        is_open.alias("is_open"),
        (is_open & (severity == "critical")).alias("is_open_critical"),
    )
    return (
        alerts.cube("day", "severity")
        .agg(
            F.count("*").alias("alerts"),
            F.count_if("is_open").alias("open_alerts"),
            F.count_if(~F.col("is_open")).alias("resolved_alerts"),
            F.count_if("is_open_critical").alias("open_critical"),
        )
        .fillna("all", ["day", "severity"])
        .withColumn("band", status_band("open_alerts", OPEN_ALERTS_BAND))
    )


def _place() -> Column:
    """Return the sort key that orders an alert's events."""
    return F.struct("event_time", "event_id")


def _filter_by_action(events: DataFrame, action: str) -> DataFrame:
    return events.where(F.col("action") == action)


def _build_lifecycles(events: DataFrame) -> DataFrame:
    """Return each alert's attributes and the sort keys of its ``raised`` and ``resolved`` events."""
    attributes = F.struct("model_id", "alert_type", "severity")
    raised = stage(
        _filter_by_action(events, "raised")
        .groupBy("alert_id")
        .agg(
            F.min(_place()).alias("raised"),
            F.min_by(attributes, _place()).alias("first"),
        )
        .select("alert_id", "raised", "first.*")
    )
    resolutions = (
        _filter_by_action(events, "resolved")
        .join(raised.select("alert_id", "raised"), "alert_id")
        .where(_place() > F.col("raised"))
        .groupBy("alert_id")
        .agg(F.min(_place()).alias("resolved"))
    )
    return raised.join(resolutions, "alert_id", "left")
