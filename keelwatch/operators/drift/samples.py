"""Baseline and current samples for drift tests.

Input is a long-format DataFrame with either a ``number`` or a ``text`` value in each row. The *series* columns
identify what is measured, such as a model's feature. Optional *period* columns, such as the day, split the
current data into multiple samples that share one baseline.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.operators.ordering import range_partition
from keelwatch.operators.staging import (
    join_group_summary,
    null_safe_join,
    stage,
    stage_with_join_hint,
    union_all,
)

VALUE_COLUMNS = ("number", "text")

_DIGEST_LENGTH = 64


def with_unit_weights(values: DataFrame) -> DataFrame:
    """Add a weight ``n`` of 1 to each row and hash long text, since tests only compare text for equality."""
    return values.withColumns(
        {"text": F.coalesce(_hash_long_text(), "text"), "n": F.lit(1)}
    )


def count_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the weights for each key and distinct value."""
    return values.groupBy(*keys, *VALUE_COLUMNS).agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Baseline:
    """Baseline value ``counts`` and a ``profile`` with one row per series.

    A series is numeric if its baseline contains any number, and text otherwise (``is_text``). Values of the
    other type are excluded from both the baseline and current samples.
    """

    series: tuple[str, ...]
    counts: DataFrame
    profile: DataFrame
    profile_hint: str

    @classmethod
    def of(cls, values: DataFrame, series: Sequence[str]) -> "Baseline":
        """Count and profile raw baseline values."""
        counts = range_partition(
            count_values(with_unit_weights(values), series), *series, *VALUE_COLUMNS
        )
        numeric_count = F.count("number")
        profile, join_hint = stage_with_join_hint(
            counts.groupBy(*series).agg(
                (numeric_count == 0).alias("is_text"),
                F.coalesce(
                    F.sum(F.when(F.col("text").isNull(), F.col("n"))), F.sum("n")
                ).alias("reference_size"),
                F.when(numeric_count > 0, numeric_count)
                .otherwise(F.count("*"))
                .alias("distinct_values"),
                F.min("number").alias("low"),
                F.max("number").alias("high"),
            )
        )
        return cls(tuple(series), counts, profile, join_hint)

    def where(self, condition: Column) -> "Baseline":
        """Filter to the series whose profile matches the condition."""
        return replace(self, profile=self.profile.where(condition))

    def comparable(self, values: DataFrame, *profile_cols: str) -> DataFrame:
        """Filter to values that match a profiled series and its type, and add ``profile_cols``."""
        profile = self.profile.select(*self.series, "is_text", *profile_cols).hint(
            self.profile_hint
        )
        return null_safe_join(values, profile, self.series).where(
            F.col("is_text") == F.col("text").isNotNull()
        )


@dataclass(frozen=True)
class Samples:
    """A baseline, the weighted ``current`` values to compare against it, and the raw ``texts`` from both."""

    baseline: Baseline
    current: DataFrame
    texts: DataFrame
    period: tuple[str, ...] = ()
    is_staged: bool = False

    @classmethod
    def of(
        cls,
        baseline: DataFrame,
        current: DataFrame,
        series: Sequence[str],
        period: Sequence[str] = (),
    ) -> "Samples":
        """Build samples from two long-format DataFrames of raw values."""
        texts = baseline.select("text").union(current.select("text"))
        return cls(
            Baseline.of(baseline, series),
            with_unit_weights(current),
            texts,
            tuple(period),
        )

    @property
    def series(self) -> tuple[str, ...]:
        return self.baseline.series

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify one comparison."""
        return self.series + self.period

    def where(self, condition: Column) -> "Samples":
        """Filter to the series whose baseline profile matches the condition."""
        return replace(self, baseline=self.baseline.where(condition))

    def staged(self) -> "Samples":
        """Materialize the current value counts so the log is parsed only once across multiple passes."""
        if self.is_staged:
            return self
        return replace(self, current=stage(self.current_counts()), is_staged=True)

    def baseline_values(self, *profile_cols: str) -> DataFrame:
        """Return the baseline counts with ``profile_cols`` added."""
        return self.baseline.comparable(self.baseline.counts, *profile_cols)

    def current_values(self, *profile_cols: str) -> DataFrame:
        """Return the weighted current values that have a baseline, with ``profile_cols`` added."""
        return self.baseline.comparable(self.current, *profile_cols)

    def current_counts(self, *profile_cols: str) -> DataFrame:
        """Aggregate :meth:`current_values` to one row per comparison and distinct value."""
        values = self.current_values(*profile_cols)
        if self.is_staged:
            return values.select(*self.keys, *profile_cols, *VALUE_COLUMNS, "n")
        return count_values(values, [*self.keys, *profile_cols])

    def side_by_side(self, *profile_cols: str) -> DataFrame:
        """Union the baseline and current values, with ``reference_count`` and ``current_count`` columns.

        A value present in both samples has two rows. The baseline is repeated for each period.
        """
        samples = self.staged()
        periods = samples.current.select(*self.keys).distinct()
        baseline = join_group_summary(
            samples.baseline_values(*profile_cols), periods, self.series
        )
        return union_all(
            [
                baseline.withColumns(
                    {"reference_count": F.col("n"), "current_count": F.lit(0)}
                ),
                samples.current_values(*profile_cols).withColumns(
                    {"reference_count": F.lit(0), "current_count": F.col("n")}
                ),
            ]
        ).select(
            *self.keys,
            *profile_cols,
            *VALUE_COLUMNS,
            "reference_count",
            "current_count",
        )

    def spelled_out(self, df: DataFrame) -> DataFrame:
        """Replace hashed text values with the original text."""
        originals = (
            self.texts.select(
                F.col("text").alias("_whole"), _hash_long_text().alias("text")
            )
            .dropna()
            .distinct()
        )
        restored = df.join(originals, "text", "left").withColumn(
            "text", F.coalesce("_whole", "text")
        )
        return restored.select(df.columns)

    def with_moments(self, results: DataFrame) -> DataFrame:
        """Add each sample's mean and population standard deviation to results with one row per comparison."""
        sides = (
            ("reference", self.baseline.counts, self.series),
            ("current", self.staged().current, self.keys),
        )
        for side, counts, keys in sides:
            moments = _weighted_moments(counts, keys).toDF(
                *keys, f"{side}_mean", f"{side}_std"
            )
            results = null_safe_join(results, moments, keys, "left")
        return results


def _weighted_moments(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the weighted mean and population standard deviation per key in one numerically stable pass.

    Spark has no weighted variance, so values are grouped by frequency and the group variances are pooled.
    A sample of N values has fewer than sqrt(2N) distinct frequencies.
    """
    size = F.col("_size")
    mean = F.col("_mean")
    pooled_mean = F.col("_pooled")
    window = Window.partitionBy(*keys)
    return (
        counts.where(F.isnotnull("number"))
        .groupBy(*keys, "n")
        .agg(
            F.sum("n").alias("_size"),
            F.avg("number").alias("_mean"),
            F.var_pop("number").alias("_variance"),
        )
        .withColumn(
            "_pooled", F.sum(size * mean).over(window) / F.sum(size).over(window)
        )
        .groupBy(*keys, pooled_mean)
        .agg(
            F.sqrt(
                F.sum(size * (F.col("_variance") + (mean - pooled_mean) ** 2))
                / F.sum(size)
            )
        )
    )


def _hash_long_text() -> Column:
    """Hash text at least as long as a digest, so unhashed text cannot collide with one. Return null otherwise."""
    return F.when(F.octet_length("text") >= _DIGEST_LENGTH, F.sha2("text", 256))
