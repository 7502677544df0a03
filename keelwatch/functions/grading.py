"""Severity levels and status thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.functions.numeric import as_column

SEVERITIES = ("none", "low", "medium", "high")

# Status bands as (alert threshold, error threshold). A value must exceed a threshold to trigger it.
DRIFT_PERCENT_BAND = (10, 20)
DRIFT_RATE_BAND = (0.1, 0.2)
ERROR_RATE_BAND = (0, 0.05)
RESOURCE_PERCENT_BAND = (60, 80)
OPEN_ALERTS_BAND = (5, 10)


def severity(*, high: Column, medium: Column, low: Column) -> Column:
    """Return the highest severity whose condition is true, or ``"none"``."""
    return (
        F.when(high, "high").when(medium, "medium").when(low, "low").otherwise("none")
    )


def severity_rank(name: Column | str) -> Column:
    """Return the ordinal rank of a severity, for use with ``max`` and ``greatest``."""
    return F.array_position(F.lit(list(SEVERITIES)), as_column(name)).cast("int")


def severity_name(rank: Column) -> Column:
    """Return the severity name for a rank. Inverse of :func:`severity_rank`."""
    return F.element_at(F.lit(list(SEVERITIES)), rank)


def status_band(value: Column | str, thresholds: tuple[float, float]) -> Column:
    """Classify a metric as success, alert or error, preserving nulls."""
    value = as_column(value)
    alert, error = thresholds
    return (
        F.when(value > error, "error")
        .when(value > alert, "alert")
        .when(value.isNotNull(), "success")
    )


def confidence_level(mean_confidence: Column | str) -> Column:
    """Classify the mean confidence of a prediction batch as high, medium or low, or unknown if null."""
    value = as_column(mean_confidence)
    return (
        F.when(value.isNull(), "unknown")
        .when(value >= 0.8, "high")
        .when(value >= 0.6, "medium")
        .otherwise("low")
    )
