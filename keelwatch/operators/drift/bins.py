"""Baseline-fitted binning and the population stability index (PSI)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numeric import EDGE_TOLERANCE, total
from keelwatch.operators.drift.samples import VALUE_COLUMNS, Baseline, count_values
from keelwatch.operators.quantiles import cut_points, with_bin
from keelwatch.operators.staging import null_safe_join, stage_lookup

# Proportion substituted for an empty bin to avoid log(0).
EMPTY_BIN_EPSILON = 1e-6

# Round PSI to this many decimals to remove floating-point noise, so identical distributions give exactly zero.
_INDEX_DECIMALS = 12


def psi_term(reference_share: Column, current_share: Column) -> Column:
    """Return a single bin's contribution to the PSI."""
    return (current_share - reference_share) * F.log(current_share / reference_share)


@dataclass(frozen=True)
class BaselineBins:
    """Quantile bins with unbounded outer edges. Text and low-cardinality numeric series get one bin per value.

    Bin counts are additive, so hourly counts can be rolled up into days or sliding windows, and the log is
    pre-aggregated to a few rows per feature before the shuffle.
    """

    series: tuple[str, ...]
    bins: int
    rules: DataFrame
    shares: DataFrame

    @classmethod
    def fit(cls, baseline: Baseline, bins: int = 10) -> "BaselineBins":
        """Compute exact quantile edges for each series and the baseline proportion in each bin."""
        series = baseline.series
        continuous = baseline.where(
            ~F.col("is_text") & (F.col("distinct_values") > bins)
        )
        edges = cut_points(
            continuous.comparable(baseline.counts), series, "number", bins
        )
        rules = stage_lookup(
            null_safe_join(
                baseline.profile.select(*series, "is_text", "reference_size"),
                edges,
                series,
                "left",
            )
        )
        shares = count_values(
            _assign_bins(baseline.counts, rules, series, bins),
            [*series, "reference_size"],
        ).select(
            *series,
            *VALUE_COLUMNS,
            "reference_size",
            (F.col("n") / F.col("reference_size")).alias("share")
        )
        return cls(series, bins, rules, stage_lookup(shares))

    def count(self, values: DataFrame, period: Sequence[str] = ()) -> DataFrame:
        """Count weighted values per series, period and bin."""
        return count_values(
            _assign_bins(values, self.rules, self.series, self.bins),
            [*self.series, *period],
        )

    def stability(self, counts: DataFrame, period: Sequence[str] = ()) -> DataFrame:
        """Compute ``psi`` and both sample sizes per series and period from bin counts.

        To avoid replicating baseline bins per period, each series starts from the PSI it would have if all current
        bins were empty, and each period applies a correction for its non-empty bins. The current sample size is
        factored out of the sum over those bins, so the counts are scanned only once.
        """
        keys = [*self.series, *period]
        share = F.col("share")
        epsilon = F.lit(EMPTY_BIN_EPSILON)
        empty_term = psi_term(share, epsilon)
        reference = F.coalesce(share, epsilon)
        size = F.sum("n")
        log_ratio = F.log(F.col("n") / reference)
        current_term = F.sum(F.col("n") * log_ratio) / size - F.log(size)
        non_empty_psi = current_term - (
            F.sum(reference * log_ratio) - F.sum(reference) * F.log(size)
        )
        corrections = (
            null_safe_join(counts, self.shares, [*self.series, *VALUE_COLUMNS], "left")
            .groupBy(*keys)
            .agg(
                size.alias("current_size"),
                non_empty_psi.alias("filled"),
                total(empty_term).alias("not_vacant"),
            )
        )
        empty_totals = self.shares.groupBy(*self.series, "reference_size").agg(
            F.sum(empty_term).alias("vacant")
        )
        psi = F.col("filled") + F.greatest(
            F.col("vacant") - F.col("not_vacant"), F.lit(0.0)
        )
        return null_safe_join(corrections, empty_totals, self.series).select(
            *keys,
            "reference_size",
            "current_size",
            F.greatest(F.round(psi, _INDEX_DECIMALS), F.lit(0.0)).alias("psi")
        )


def _assign_bins(
    values: DataFrame, rules: DataFrame, series: Sequence[str], bins: int
) -> DataFrame:
    """Replace each numeric value with its bin index for series that have bin edges."""
    matched = null_safe_join(values, rules, series).where(
        F.col("is_text") == F.col("text").isNotNull()
    )
    binned = with_bin(
        matched, "_bin", F.col("number") + EDGE_TOLERANCE, "cuts", bins - 1
    )
    return binned.withColumn(
        "number",
        F.when(F.col("cuts").isNull(), F.col("number")).otherwise(F.col("_bin")),
    )
