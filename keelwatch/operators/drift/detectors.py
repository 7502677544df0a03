"""Two-sample drift tests. Each returns one row per comparison with a test statistic and a drift flag."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.distributions import (
    chi_square_p_value,
    ks_tail,
    one_sided_ks_tail,
)
from keelwatch.functions.grading import severity
from keelwatch.functions.numeric import LIMIT_TOLERANCE, safe_divide, total
from keelwatch.operators.drift.bins import EMPTY_BIN_EPSILON, BaselineBins, psi_term
from keelwatch.operators.drift.distances import (
    union_baseline_and_current,
    ks_statistics,
)
from keelwatch.operators.drift.samples import VALUE_COLUMNS, Samples
from keelwatch.operators.ordering import CumulativeAggregator, running, range_partition
from keelwatch.operators.staging import (
    join_group_summary,
    null_safe_join,
    stage_lookup,
    stage,
    union_all,
)
from keelwatch.session import get_parallelism


@dataclass(frozen=True)
class Detector(ABC):
    """Base class for drift tests. Subclass this or :class:`DistributionDetector` to add a custom test."""

    threshold: float = 0.05

    name: ClassVar[str]
    numbers_only: ClassVar[bool] = False

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError(
                f"A drift threshold must lie strictly between 0 and 1, not {self.threshold}"
            )

    @abstractmethod
    def measure(self, samples: Samples) -> DataFrame:
        """Compute ``statistic``, ``reference_size`` and ``current_size`` for each comparison with both samples."""

    @abstractmethod
    def judge(self, metrics: DataFrame) -> DataFrame:
        """Add ``p_value``, ``is_drift`` and ``severity``."""

    def when_unobserved(self) -> Mapping[str, Column]:
        """Return default metrics for a series with no current values, as expressions over the baseline profile."""
        return {"current_size": F.lit(0), "statistic": F.lit(0.0)}

    def test(self, samples: Samples) -> DataFrame:
        """Run the test on every comparison that has both baseline and current data."""
        return self.judge(self.measure(self._applicable(samples)))

    def detect(self, samples: Samples) -> DataFrame:
        """Like :meth:`test`, but without period columns, series with no current values also get a default row."""
        if samples.period:
            return self.test(samples)
        samples = self._applicable(samples)
        profile = samples.baseline.profile
        metrics = self.measure(samples)
        all_series = null_safe_join(
            profile, metrics.drop("reference_size"), samples.series, "left"
        ).withColumns(
            {
                name: F.coalesce(name, default)
                for name, default in self.when_unobserved().items()
            }
        )
        return self.judge(all_series.select(*metrics.columns))

    def _applicable(self, samples: Samples) -> Samples:
        return samples.where(~F.col("is_text")) if self.numbers_only else samples


@dataclass(frozen=True)
class KolmogorovSmirnov(Detector):
    """Test the maximum distance between two empirical CDFs. Flags drift if the p-value is below the threshold.

    With millions of rows any difference is significant, so ``min_statistic`` can also require a minimum effect
    size. ``alternative`` is two-sided, greater (the baseline CDF is above the current CDF) or less.
    """

    min_statistic: float = 0.0
    alternative: str = "two-sided"

    name = "ks"
    numbers_only = True

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.alternative not in ("two-sided", "greater", "less"):
            raise ValueError(f"Unknown alternative {self.alternative!r}")

    def measure(self, samples: Samples) -> DataFrame:
        counts = union_baseline_and_current(
            samples.baseline_values(), samples.current_counts()
        )
        counts = range_partition(
            counts.select(*samples.keys, "is_current", "number", "n"),
            *samples.series,
            "number",
        )
        return ks_statistics(counts, samples.series, samples.period)

    def when_unobserved(self) -> Mapping[str, Column]:
        return {**super().when_unobserved(), "greater": F.lit(0.0), "less": F.lit(0.0)}

    def judge(self, metrics: DataFrame) -> DataFrame:
        statistic = F.col("statistic")
        p_value = F.col("p_value")
        p_value_fn = ks_tail
        if self.alternative != "two-sided":
            metrics = metrics.withColumn("statistic", F.col(self.alternative))
            p_value_fn = one_sided_ks_tail

        def breaches_limits(alpha: float, statistic_limit: float) -> Column:
            return (p_value < alpha - LIMIT_TOLERANCE) | (
                statistic > statistic_limit + LIMIT_TOLERANCE
            )

        # Exact p-values take milliseconds each, so repartitioning pays off even for a few thousand rows.
        return (
            metrics.repartition(
                get_parallelism(metrics.sparkSession), "reference_size", "current_size"
            )
            .withColumn(
                "p_value",
                p_value_fn(statistic, F.col("reference_size"), F.col("current_size")),
            )
            .withColumns(
                {
                    "is_drift": (p_value < self.threshold - LIMIT_TOLERANCE)
                    & (statistic >= self.min_statistic),
                    "severity": severity(
                        high=breaches_limits(0.001, 0.7),
                        medium=breaches_limits(0.01, 0.3),
                        low=breaches_limits(self.threshold, 0.1),
                    ),
                }
            )
        )


@dataclass(frozen=True)
class PopulationStabilityIndex(Detector):
    """PSI over baseline quantile bins or categories. Flags drift if the PSI exceeds the threshold."""

    threshold: float = 0.2
    bins: int = 10

    name = "psi"

    def measure(self, samples: Samples) -> DataFrame:
        bins = BaselineBins.fit(samples.baseline, self.bins)
        metrics = bins.stability(
            bins.count(samples.current, samples.period), samples.period
        )
        return metrics.withColumnRenamed("psi", "statistic")

    def judge(self, metrics: DataFrame) -> DataFrame:
        psi = F.col("statistic")
        return metrics.withColumns(
            {
                "p_value": F.greatest(1 - psi, F.lit(0.0)),
                "is_drift": psi > self.threshold,
                "severity": severity(
                    high=psi >= 0.25, medium=psi >= 0.2, low=psi >= 0.1
                ),
            }
        )


@dataclass(frozen=True)
class EqualWidthPSI(Detector):
    """PSI over equal-width bins spanning the baseline range, plus the entropy of each sample.

    Current values outside that range are counted in ``out_of_range`` and not binned. Text gets one bin per value.
    """

    threshold: float = 0.2
    bins: int = 10

    name = "psi_width"

    def measure(self, samples: Samples) -> DataFrame:
        number, keys = F.col("number"), samples.keys
        padding = F.when(F.col("low") == F.col("high"), 0.5).otherwise(0.0)
        low = F.col("low") - padding
        high = F.col("high") + padding
        counts = stage(
            samples.side_by_side("reference_size", "low", "high")
            .withColumn(
                "number",
                F.when(
                    number.between(low, high),
                    _equal_width_bin(number, low, high, self.bins),
                ),
            )
            .groupBy(*keys, "reference_size", *VALUE_COLUMNS)
            .agg(
                F.sum("reference_count").alias("reference_count"),
                F.sum("current_count").alias("n"),
            )
        )
        is_binned = number.isNotNull() | F.col("text").isNotNull()
        sizes = counts.groupBy(*keys).agg(
            total(F.when(is_binned, F.col("n"))).alias("current_size"),
            total(F.when(~is_binned, F.col("n"))).alias("out_of_range"),
        )
        epsilon = F.lit(EMPTY_BIN_EPSILON)
        reference_share = F.greatest(
            F.col("reference_count") / F.col("reference_size"), epsilon
        )
        current_share = F.greatest(safe_divide("n", "current_size"), epsilon)
        num_empty_bins = F.when(
            F.count(number) > 0, self.bins - F.count(number)
        ).otherwise(0)
        has_current = F.col("current_size") > 0

        def entropy(share: Column) -> Column:
            return F.when(
                has_current,
                -F.sum(share * F.log(share))
                - num_empty_bins * epsilon * F.log(epsilon),
            )

        return (
            join_group_summary(counts.where(is_binned), sizes, keys)
            .groupBy(*keys, "reference_size", "current_size", "out_of_range")
            .agg(
                F.when(has_current, F.sum(psi_term(reference_share, current_share)))
                .otherwise(0.0)
                .alias("statistic"),
                entropy(reference_share).alias("reference_entropy"),
                entropy(current_share).alias("current_entropy"),
            )
        )

    def when_unobserved(self) -> Mapping[str, Column]:
        return {**super().when_unobserved(), "out_of_range": F.lit(0)}

    def judge(self, metrics: DataFrame) -> DataFrame:
        psi = F.col("statistic")
        p_value = F.greatest(1 - psi / self.threshold, F.lit(0.0))
        return metrics.withColumns(
            {
                "p_value": p_value,
                "is_drift": psi > self.threshold,
                "severity": severity(
                    high=(p_value < 0.001) | (psi > 0.7),
                    medium=(p_value < 0.01) | (psi > 0.3),
                    low=(p_value < self.threshold) | (psi > 0.1),
                ),
            }
        )


@dataclass(frozen=True)
class ChiSquare(Detector):
    """Pearson's chi-square test on the 2-by-K contingency table, with Yates' correction when K is 2."""

    name = "chi_square"

    def measure(self, samples: Samples) -> DataFrame:
        baseline = samples.baseline_values().select(
            *samples.series, *VALUE_COLUMNS, F.col("n").alias("known")
        )
        current = samples.current_counts("reference_size", "distinct_values")
        observed = F.col("n").cast("double")
        reference_count = F.coalesce("known", F.lit(0))
        sums = (
            null_safe_join(current, baseline, [*samples.series, *VALUE_COLUMNS], "left")
            .groupBy(*samples.keys, "reference_size", "distinct_values")
            .agg(
                F.sum("n").alias("current_size"),
                (F.col("distinct_values") + F.count_if(reference_count == 0)).alias(
                    "categories"
                ),
                F.sum(observed * reference_count / (observed + reference_count)).alias(
                    "overlap"
                ),
                F.max(
                    F.struct(
                        observed.alias("observed"),
                        (observed + reference_count).alias("both"),
                    )
                ).alias("cell"),
            )
        )
        n = F.col("reference_size").cast("double")
        m = F.col("current_size").cast("double")
        # In this form of Pearson's statistic, categories missing from either sample contribute zero to the sum.
        pearson = (n + m) * (1 - F.col("overlap") * (n + m) / (n * m))
        # All four cells of a 2-by-2 table have the same absolute deviation, so one category is sufficient.
        category_total = F.col("cell.both")
        deviation = F.greatest(
            F.abs(F.col("cell.observed") - category_total * m / (n + m)) - 0.5,
            F.lit(0.0),
        )
        yates = (
            deviation**2
            * (n + m) ** 3
            / (n * m * category_total * (n + m - category_total))
        )
        num_categories = F.col("categories")
        statistic = (
            F.when(num_categories < 2, 0.0)
            .when(num_categories == 2, yates)
            .otherwise(pearson)
        )
        return sums.select(
            *samples.keys,
            "reference_size",
            "current_size",
            num_categories,
            F.greatest(statistic, F.lit(0.0)).alias("statistic"),
        )

    def table(self, samples: Samples) -> DataFrame:
        """Return the contingency table: observed counts per category and sample, and expected counts under no drift."""
        keys = samples.keys
        sides = ("reference", "current")
        sums = [F.sum(f"{side}_count").alias(f"{side}_count") for side in sides]
        counts = stage(samples.side_by_side().groupBy(*keys, *VALUE_COLUMNS).agg(*sums))
        category_total = F.col("reference_count") + F.col("current_count")
        shares = counts.groupBy(*keys).agg(
            *(
                (F.sum(f"{side}_count") / F.sum(category_total)).alias(side)
                for side in sides
            )
        )
        expected = (
            (category_total * F.col(side)).alias(f"{side}_expected") for side in sides
        )
        return samples.spelled_out(
            join_group_summary(counts, shares, keys).select(*counts.columns, *expected)
        )

    def when_unobserved(self) -> Mapping[str, Column]:
        return {**super().when_unobserved(), "categories": F.col("distinct_values")}

    def judge(self, metrics: DataFrame) -> DataFrame:
        p_value = F.col("p_value")
        is_drift = p_value < self.threshold
        return metrics.withColumn(
            "p_value", chi_square_p_value(F.col("statistic"), F.col("categories") - 1)
        ).withColumns(
            {
                "is_drift": is_drift,
                "severity": severity(
                    high=p_value < 0.001, medium=p_value < 0.01, low=is_drift
                ),
            }
        )


@dataclass(frozen=True)
class JensenShannon(Detector):
    """Jensen-Shannon distance between histograms spanning the combined range of both samples."""

    threshold: float = 0.1
    bins: int = 50
    smoothing: float = 1e-10

    name = "jensen_shannon"
    numbers_only = True

    def measure(self, samples: Samples) -> DataFrame:
        samples, keys = samples.staged(), samples.keys
        ranges = stage_lookup(
            samples.current_values("reference_size", "low", "high")
            .groupBy(*keys, "reference_size", F.col("low").alias("origin"))
            .agg(
                F.sum("n").alias("current_size"),
                F.min(F.least("low", "number")).alias("low"),
                F.max(F.greatest("high", "number")).alias("high"),
            )
        )
        bin_index = _equal_width_bin(
            F.col("number"), F.col("low"), F.col("high"), self.bins
        )
        current = null_safe_join(samples.current, ranges, keys).withColumn(
            "bin", bin_index
        )
        values = union_baseline_and_current(
            self._baseline_bins(samples, ranges), current
        )

        def smoothed_share(in_sample: Column, size_col: str) -> Column:
            raw_share = total(F.when(in_sample, F.col("n"))) / F.col(size_col)
            return (raw_share + self.smoothing) / (1 + self.bins * self.smoothing)

        p, q = F.col("p"), F.col("q")
        divergence = F.sum(p * F.log(2 * p / (p + q)) + q * F.log(2 * q / (p + q))) / 2
        group_cols = [*keys, "reference_size", "current_size"]
        return (
            values.groupBy(*group_cols, "bin")
            .agg(
                smoothed_share(~F.col("is_current"), "reference_size").alias("p"),
                smoothed_share(F.col("is_current"), "current_size").alias("q"),
            )
            .groupBy(*group_cols)
            .agg(F.sqrt(F.greatest(divergence, F.lit(0.0))).alias("statistic"))
        )

    def judge(self, metrics: DataFrame) -> DataFrame:
        distance = F.col("statistic")
        return metrics.withColumns(
            {
                "p_value": 1 - distance,
                "is_drift": distance > self.threshold,
                "severity": severity(
                    high=distance >= 0.2, medium=distance >= 0.1, low=distance >= 0.05
                ),
            }
        )

    def _baseline_bins(self, samples: Samples, ranges: DataFrame) -> DataFrame:
        """Return signed counts that sum to the baseline histogram over each comparison's bins.

        To avoid replicating the baseline per period, a single cumulative sum counts the baseline values below the bin
        edges of all periods. Each count is added to the bin before the edge and subtracted from the bin after it.
        """
        edge = F.col("edge")
        low = F.col("low") - F.col("origin")
        width = F.col("high") - F.col("low")
        offset = F.when(
            (edge < self.bins) & (width > 0),
            low + (edge - LIMIT_TOLERANCE) * width / self.bins,
        )
        edges = ranges.withColumn(
            "edge", F.explode(F.lit([*range(1, self.bins + 1)]))
        ).withColumn("offset", offset)
        values = samples.baseline_values("low").select(
            *samples.series, "n", F.expr("number - low AS offset")
        )
        if not samples.period:
            values = self._merged_within_bins(
                null_safe_join(values, ranges, samples.series),
                samples.series,
                low,
                width,
            )
        sort_cols = [F.asc_nulls_last("offset"), "n"]
        n_below = F.zeroifnull("below")
        cumulative = running(
            range_partition(union_all([values, edges]), *samples.series, *sort_cols),
            CumulativeAggregator(samples.series, sort_cols, sums={"below": F.col("n")}),
        )
        deltas = (
            F.struct(
                (edge - shift).alias("bin"), (n_below if shift else -n_below).alias("n")
            )
            for shift in (1, 0)
        )
        counts = cumulative.where(edge.isNotNull()).select(
            *ranges.columns, F.inline(F.array(*deltas))
        )
        return counts.where(F.col("bin") < self.bins)

    def _merged_within_bins(
        self, values: DataFrame, series: Sequence[str], low: Column, width: Column
    ) -> DataFrame:
        """Pre-aggregate counts by bin before sorting. Requires a single set of edges per series.

        Values that rounding error could place on either side of an edge are kept separate.
        """
        offset = F.col("offset")
        bin_position = F.try_divide(offset - low, width) * self.bins + LIMIT_TOLERANCE
        is_interior = F.abs(bin_position - F.rint(bin_position)).between(
            LIMIT_TOLERANCE / 2, 0.5
        )
        return (
            values.groupBy(
                *series,
                F.when(is_interior, F.floor(bin_position)),
                F.when(~is_interior, offset),
            )
            .agg(F.sum("n").alias("n"), F.min(offset).alias("offset"))
            .select(*series, "n", "offset")
        )


@dataclass(frozen=True)
class DistributionDetector(Detector):
    """Base class for custom statistics defined as aggregates over the two empirical CDFs.

    The aggregation input has one row per comparison and distinct ``number``, with its ``reference_count`` and
    ``current_count``, the proportions of strictly smaller values (``reference_below`` and ``current_below``), and
    the distance from the previous value (``width``). Flags drift if the statistic exceeds the threshold.
    """

    numbers_only = True

    @abstractmethod
    def aggregates(self) -> Mapping[str, Column]:
        """Return named aggregate expressions, including ``statistic``. All default to 0 without current values."""

    def measure(self, samples: Samples) -> DataFrame:
        keys = samples.keys
        sides = ("reference", "current")
        counts = (
            samples.side_by_side()
            .groupBy(*keys, "number")
            .agg(*(F.sum(f"{side}_count").alias(f"{side}_count") for side in sides))
        )
        aggregator = CumulativeAggregator(
            keys,
            ["number"],
            sums={f"{side}_below": F.col(f"{side}_count") for side in sides},
            totals={f"{side}_size": F.col(f"{side}_count") for side in sides},
            peaks={"previous": F.col("number")},
            exclusive=True,
        )
        cdf_steps = running(
            range_partition(counts, *keys, "number"), aggregator
        ).withColumns(
            {
                f"{side}_below": safe_divide(f"{side}_below", f"{side}_size")
                for side in sides
            }
            | {"width": F.col("number") - F.coalesce("previous", "number")}
        )
        return cdf_steps.groupBy(*keys, "reference_size", "current_size").agg(
            *(expr.alias(name) for name, expr in self.aggregates().items())
        )

    def when_unobserved(self) -> Mapping[str, Column]:
        return {
            **super().when_unobserved(),
            **dict.fromkeys(self.aggregates(), F.lit(0.0)),
        }

    def judge(self, metrics: DataFrame) -> DataFrame:
        statistic = F.col("statistic")
        is_drift = statistic > self.threshold + LIMIT_TOLERANCE
        return metrics.withColumns(
            {
                "p_value": F.lit(None).cast("double"),
                "is_drift": is_drift,
                "severity": severity(
                    high=statistic > 0.7, medium=statistic > 0.3, low=is_drift
                ),
            }
        )


def _equal_width_bin(number: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the zero-based equal-width bin index of an in-range value. The last bin includes the maximum."""
    return F.least(
        F.floor(safe_divide(bins * (number - low), high - low) + LIMIT_TOLERANCE),
        F.lit(bins - 1),
    )
