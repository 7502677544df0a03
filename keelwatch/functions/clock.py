"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.functions.numeric import all_of, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to the second."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def time_bucket_index(timestamp: Column | str, step: timedelta) -> Column:
    """Return the number of whole ``step`` intervals between ``datetime.min`` and the timestamp."""
    return F.floor(
        seconds_between(timestamp_literal(datetime.min), timestamp)
        / step.total_seconds()
    )


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step``, which must be a whole number of seconds."""
    return timestamp_literal(datetime.min) + interval_literal(step) * time_bucket_index(
        timestamp, step
    )


def in_time_range(
    timestamp: Column | str, start: datetime | None = None, end: datetime | None = None
) -> Column:
    """Check whether a timestamp is between ``start`` and ``end``. Both bounds are optional and inclusive."""
    timestamp = as_column(timestamp)
    conditions = []
    if start is not None:
        conditions.append(timestamp >= timestamp_literal(start))
    if end is not None:
        conditions.append(timestamp <= timestamp_literal(end))
    return all_of(conditions)


def in_date_range(
    timestamp: Column | str, first_day: date | None = None, last_day: date | None = None
) -> Column:
    """Check whether a timestamp is in an optional date range, in a form that supports predicate pushdown."""
    start = datetime.combine(first_day, time.min) if first_day else None
    end = datetime.combine(last_day, time.max) if last_day else None
    return in_time_range(timestamp, start, end)
