"""Individual preprocessing steps. Fitting aggregates a few statistics per column; transforming is a projection.

Null, NaN and infinite values are all treated as missing and are excluded when fitting. MLlib's imputer and
scalers are not used here because they rely on approximate quantiles and the sample standard deviation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keelwatch.functions.numeric import (
    all_of,
    any_of,
    as_column,
    clamp,
    double,
    finite_or_null,
    outside,
)
from keelwatch.operators.columns import COLUMN, unpivot_finite, nullify_non_finite
from keelwatch.operators.quantiles import IQR_MULTIPLIER, quantiles


def find_sparse_columns(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.5
) -> list[str]:
    """Return the columns whose fraction of missing values exceeds ``threshold``."""
    row_count, *missing = df.agg(
        F.count("*"),
        *(F.count_if(nullify_non_finite(df, name).isNull()) for name in columns),
    ).first()
    return [
        name for name, count in zip(columns, missing) if count > threshold * row_count
    ]


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    return df.where(
        all_of(nullify_non_finite(df, name).isNotNull() for name in columns)
    )


@dataclass(frozen=True)
class Imputer:
    """Replaces missing values with a fitted fill value for each column."""

    strategy: str
    values: dict[str, object]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        strategy: str = "median",
        default: float | None = None,
    ) -> "Imputer":
        """Compute each column's mean, median or mode, falling back to ``default`` if it has no values.

        The mode supports any data type, and ties resolve to the smallest value.
        """
        if strategy == "mean":
            fill_values = {
                name: moments.mean for name, moments in _moments(df, columns).items()
            }
        elif strategy == "median":
            fill_values = {
                name: quartiles[1]
                for name, quartiles in _quartiles(df, columns).items()
            }
        elif strategy == "mode":
            fill_values = _modes(df, columns)
        else:
            raise ValueError(f"Unknown imputation strategy {strategy!r}")
        return cls(strategy, {name: fill_values.get(name, default) for name in columns})

    def filled(self, df: DataFrame, name: str) -> Column:
        """Return the column with its missing values imputed."""
        cleaned = (
            nullify_non_finite(df, name)
            if self.strategy == "mode"
            else finite_or_null(name)
        )
        return F.coalesce(cleaned, F.lit(self.values[name]))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.filled(df, name) for name in self.values})


@dataclass(frozen=True)
class OutlierBounds:
    """Lower and upper outlier bounds for each column; ``None`` if there was too little data to fit them."""

    limits: dict[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        method: str = "iqr",
        num_stddevs: float = 3.0,
    ) -> "OutlierBounds":
        """Compute Tukey's fences (iqr), or the mean +/- ``num_stddevs`` sample standard deviations (zscore)."""
        if method == "iqr":
            bounds = {
                name: (q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1))
                for name, (q1, _, q3) in _quartiles(df, columns).items()
            }
        elif method == "zscore":
            bounds = {
                name: (
                    m.mean - num_stddevs * m.sample_std,
                    m.mean + num_stddevs * m.sample_std,
                )
                for name, m in _moments(df, columns).items()
                if m.size > 1
            }
        else:
            raise ValueError(f"Unknown outlier method {method!r}")
        return cls({name: bounds.get(name, (None, None)) for name in columns})

    def of(self, name: str) -> tuple[Column, Column]:
        """Return the column's lower and upper bounds."""
        lower, upper = self.limits[name]
        return double(lower), double(upper)

    def is_outlier(self, name: str) -> Column:
        """Return whether the value is out of bounds. Missing values are not outliers."""
        return outside(finite_or_null(name), *self.of(name))

    def clip(self, df: DataFrame) -> DataFrame:
        """Clip each column to its bounds. Missing values remain missing."""
        return df.withColumns(
            {name: clamp(finite_or_null(name), *self.of(name)) for name in self.limits}
        )

    def remove(self, df: DataFrame) -> DataFrame:
        """Drop rows that contain an outlier."""
        return df.where(~any_of(map(self.is_outlier, self.limits)))


@dataclass(frozen=True)
class Scaler:
    """The fitted center and scale of each column; ``None`` if the column had no values to fit on."""

    terms: dict[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], method: str = "standard"
    ) -> "Scaler":
        """Fit standard (population standard deviation), minmax or robust scaling. A zero scale is replaced by 1."""
        if method == "standard":
            stats = {name: (m.mean, m.std) for name, m in _moments(df, columns).items()}
        elif method == "minmax":
            stats = {
                name: (m.low, m.high - m.low)
                for name, m in _moments(df, columns).items()
            }
        elif method == "robust":
            stats = {
                name: (median, q3 - q1)
                for name, (q1, median, q3) in _quartiles(df, columns).items()
            }
        else:
            raise ValueError(f"Unknown scaling method {method!r}")
        params = {
            name: (center, scale or 1.0) for name, (center, scale) in stats.items()
        }
        return cls({name: params.get(name, (None, None)) for name in columns})

    def scaled(self, name: str) -> Column:
        """Return the scaled column. Missing values remain missing."""
        center, scale = map(double, self.terms[name])
        return (finite_or_null(name) - center) / scale

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.terms})


def _quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    if not columns:
        return {}
    return dict(quantiles(unpivot_finite(df, columns), [COLUMN], "value", 4).collect())


def _moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Compute statistics per non-empty column. Constant columns are detected by range to avoid rounding error."""
    if not columns:
        return {}
    is_non_constant = F.min("value") < F.max("value")
    moments = (
        unpivot_finite(df, columns)
        .groupBy(COLUMN)
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.when(is_non_constant, F.avg("value"))
            .otherwise(F.min("value"))
            .alias("mean"),
            F.when(is_non_constant, F.stddev_pop("value")).otherwise(0.0).alias("std"),
            F.when(is_non_constant, F.stddev_samp("value"))
            .otherwise(0.0)
            .alias("sample_std"),
        )
    )
    return {row[COLUMN]: row for row in moments.collect()}


def _modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Compute each column's mode. Grouping sets count all columns in one pass and preserve their data types."""
    if not columns:
        return {}
    aliases = [f"value_{index}" for index in range(len(columns))]
    counts = (
        df.select(
            *(
                nullify_non_finite(df, name).alias(alias)
                for name, alias in zip(columns, aliases)
            )
        )
        .groupingSets([[alias] for alias in aliases], *aliases)
        .agg((-F.count("*")).alias("rarity"))
    )
    modes = (
        F.min(F.when(as_column(alias).isNotNull(), F.struct("rarity", alias)))[alias]
        for alias in aliases
    )
    return dict(zip(columns, counts.agg(*modes).first()))
