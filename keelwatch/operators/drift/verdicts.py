"""Select drift tests for each feature and aggregate the results by feature and model."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.distributions import one_sided_ks_tail
from keelwatch.functions.grading import SEVERITIES, severity_name, severity_rank
from keelwatch.functions.numeric import safe_divide
from keelwatch.operators.columns import unpivot_typed
from keelwatch.operators.drift.detectors import (
    ChiSquare,
    Detector,
    JensenShannon,
    KolmogorovSmirnov,
    PopulationStabilityIndex,
)
from keelwatch.operators.drift.samples import Samples
from keelwatch.operators.staging import stage, union_all
from keelwatch.session import run_concurrently

# A numeric feature is categorical if its baseline's distinct count and distinct ratio are both below these limits.
CATEGORICAL_DISTINCT_LIMIT = 1_000
CATEGORICAL_DISTINCT_RATIO = 0.1

AUTOMATIC_TESTS = (
    KolmogorovSmirnov.name,
    PopulationStabilityIndex.name,
    ChiSquare.name,
    JensenShannon.name,
)
RESULT_COLUMNS = (
    "reference_size",
    "current_size",
    "statistic",
    "p_value",
    "is_drift",
    "severity",
)


def run_tests(
    tests: Iterable[tuple[Detector, Samples]], detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Run detectors concurrently on staged samples and return one row per comparison and ``test``.

    ``detail_cols`` lists additional result columns, which are null for tests that do not produce them.
    """

    def run_detector(detector: Detector, samples: Samples) -> DataFrame:
        metadata_cols = [
            F.lit(detector.name).alias("test"),
            F.lit(detector.threshold).alias("threshold"),
        ]
        results = detector.test(samples)
        available_detail_cols = (
            name for name in detail_cols if name in results.columns
        )
        return stage(
            results.select(
                *samples.keys, *metadata_cols, *RESULT_COLUMNS, *available_detail_cols
            )
        )

    tests = list(tests)
    spark = tests[0][1].current.sparkSession
    return union_all(
        run_concurrently(spark, (partial(run_detector, *test) for test in tests))
    )


def run_applicable_tests(
    samples: Samples,
    feature_types: Mapping[str, str] | None = None,
    thresholds: Mapping[str, float] | None = None,
    detail_cols: Sequence[str] = (),
) -> DataFrame:
    """Test every feature with the population stability index (PSI) and the tests that apply to its type.

    Categorical features use chi-square; continuous features use Kolmogorov-Smirnov and Jensen-Shannon.
    ``feature_types`` declares features categorical or continuous, but text is always categorical.
    ``thresholds`` overrides the default threshold for any of the :data:`AUTOMATIC_TESTS`.
    """
    thresholds = thresholds or {}
    if not thresholds.keys() <= set(AUTOMATIC_TESTS):
        raise ValueError(
            f"Thresholds can be set for {AUTOMATIC_TESTS}, not for {sorted(thresholds)}"
        )
    psi, chi_square, ks, jensen_shannon = (
        detector_cls(thresholds.get(detector_cls.name, detector_cls.threshold))
        for detector_cls in (
            PopulationStabilityIndex,
            ChiSquare,
            KolmogorovSmirnov,
            JensenShannon,
        )
    )
    is_discrete = is_categorical(feature_types)
    samples = samples.staged()
    discrete = samples.where(is_discrete)
    continuous = samples.where(~is_discrete)
    return run_tests(
        [
            (psi, samples),
            (chi_square, discrete),
            (ks, continuous),
            (jensen_shannon, continuous),
        ],
        detail_cols,
    )


def compare_tables(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    feature_types: Mapping[str, str] | None = None,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Apply :func:`run_applicable_tests` to every column shared by two wide-format tables, per ``by`` group.

    Kolmogorov-Smirnov rows also include one-sided p-values: ``p_greater`` is small if the current values are greater
    than the baseline's, and ``p_less`` is small if they are less.
    """
    common_cols = [
        name for name in baseline.columns if name in current.columns and name not in by
    ]
    if not common_cols:
        raise ValueError("The tables share no column to compare")
    unpivoted = (
        unpivot_typed(df, common_cols, by, "feature") for df in (baseline, current)
    )
    directions = ["greater", "less"]
    results = run_applicable_tests(
        Samples.of(*unpivoted, [*by, "feature"]), feature_types, thresholds, directions
    )
    sizes = F.col("reference_size"), F.col("current_size")
    return results.withColumns(
        {f"p_{name}": one_sided_ks_tail(F.col(name), *sizes) for name in directions}
    ).drop(*directions)


def summarise_results(
    results: DataFrame, by: Sequence[str], tests: Sequence[str] = AUTOMATIC_TESTS
) -> DataFrame:
    """Summarise drift per group. A feature drifts if any test flags it, and takes its highest test severity."""
    is_drift = F.col("is_drift")
    per_feature = results.groupBy(*by, "feature").agg(
        F.bool_or(is_drift).alias("is_drift"),
        severity_name(F.max(severity_rank("severity"))).alias("severity"),
        *(
            F.count_if(is_drift & (F.col("test") == test)).alias(f"{test}_drifts")
            for test in tests
        ),
    )
    drift_count = F.count_if(is_drift)
    return per_feature.groupBy(*by).agg(
        F.count("*").alias("features_tested"),
        drift_count.alias("drift_count"),
        safe_divide(100 * drift_count, F.count("*")).alias("drift_percent"),
        F.sort_array(F.collect_list(F.when(is_drift, F.col("feature")))).alias(
            "drifted_features"
        ),
        *(
            F.count_if(F.col("severity") == level).alias(f"severity_{level}")
            for level in SEVERITIES
        ),
        *(F.sum(f"{test}_drifts").alias(f"{test}_drifts") for test in tests),
        F.when(drift_count > 0, "drift_detected")
        .otherwise("no_drift")
        .alias("overall_status"),
    )


def is_categorical(feature_types: Mapping[str, str] | None = None) -> Column:
    """Return a predicate on the baseline profile that is true for features treated as categorical."""
    feature_types = feature_types or {}
    unknown_types = set(feature_types.values()) - {"categorical", "continuous"}
    if unknown_types:
        raise ValueError(
            f"A feature is categorical or continuous, not {sorted(unknown_types)}"
        )

    def is_declared_as(feature_type: str) -> Column:
        return F.col("feature").isin(
            [name for name, value in feature_types.items() if value == feature_type]
        )

    cardinality = F.col("distinct_values")
    is_low_cardinality = (cardinality < CATEGORICAL_DISTINCT_LIMIT) & (
        cardinality / F.col("reference_size") < CATEGORICAL_DISTINCT_RATIO
    )
    return (
        F.col("is_text")
        | is_declared_as("categorical")
        | (is_low_cardinality & ~is_declared_as("continuous"))
    )
