"""Numeric helpers with explicit handling of nulls, NaN, infinities and division by zero."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Results within this tolerance of a threshold count as equal to it, so checks do not depend on summation order.
LIMIT_TOLERANCE = 1e-9
# Values within this tolerance of an interpolated quantile or outlier bound count as equal to it.
EDGE_TOLERANCE = 1e-8


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column as is. Dots in names are literal, not nested fields."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value


def double(value: float | None) -> Column:
    """Return a double literal, or a typed null for ``None``."""
    return F.lit(value).cast("double")


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, preserving nulls. Relies on Spark ordering NaN above infinity."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Return the value as a double, or null if it is NaN or infinite."""
    return F.when(is_finite(value), as_column(value).cast("double"))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    value = as_column(value)
    return F.when((value > 0) & (value < math.inf), value)


def non_zero_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and non-zero, otherwise null."""
    value = as_column(value)
    return F.when(is_finite(value) & (value != 0), value)


def is_whole(value: Column | str) -> Column:
    """Check whether a finite number has no fractional part."""
    return F.rint(as_column(value)) == as_column(value)


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float = 0.0
) -> Column:
    """Divide two columns, returning ``default`` if the denominator is zero or either operand is null."""
    return F.coalesce(
        F.try_divide(as_column(numerator), as_column(denominator)), F.lit(default)
    )


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp a value to ``[low, high]``, applying ``high`` last. Null bounds are ignored and null values stay null."""
    return F.when(value.isNotNull(), F.least(F.greatest(value, low), high))


def outside(value: Column, low: Column, high: Column) -> Column:
    """Check whether a value is out of bounds by more than ``EDGE_TOLERANCE``. Comparisons with null count as false."""
    return F.coalesce(
        (value < low - EDGE_TOLERANCE) | (value > high + EDGE_TOLERANCE), F.lit(False)
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def total(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if the input is empty or all null."""
    return F.coalesce(F.sum(value), F.lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def concat_matching_names(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in input order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions)
    )
