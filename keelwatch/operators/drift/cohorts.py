"""Drift detection between cohorts of a single dataset with regular typed columns."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.grading import severity_name, severity_rank
from keelwatch.functions.numeric import as_column, double, finite_or_null
from keelwatch.operators.columns import COLUMN, is_floating, stack
from keelwatch.operators.drift.detectors import EqualWidthPSI, KolmogorovSmirnov
from keelwatch.operators.drift.samples import Samples
from keelwatch.operators.staging import create_literal_df, stage
from keelwatch.session import run_concurrently

COHORT = "cohort"
_KEYS = [COHORT, COLUMN]


def cohort_samples(
    df: DataFrame,
    columns: Sequence[str],
    baseline: str,
    current: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> Samples:
    """Build baseline and current samples from each column's finite values.

    Columns in ``categorical_cols`` are treated as categorical, with null as its own category.
    """

    def build_value_fields(name: str) -> dict[str, Column]:
        if name not in categorical_cols:
            return {"number": finite_or_null(name), "text": F.lit(None).cast("string")}
        category = F.coalesce(
            F.concat(F.lit("="), as_column(name).cast("string")), F.lit("null")
        )
        return {"number": double(None), "text": category}

    values = df.select(COHORT, stack(columns, build_value_fields)).where(
        "number IS NOT NULL OR text IS NOT NULL"
    )
    cohort = F.col(COHORT)
    return Samples.of(
        values.where(cohort == baseline),
        values.where(cohort.isin(*current)),
        [COLUMN],
        [COHORT],
    )


def cohort_psi(
    df: DataFrame, columns: Sequence[str], baseline: str, current: Sequence[str]
) -> DataFrame:
    """Compute equal-width PSI for each column and cohort. Only floating-point columns are binned."""
    detector = EqualWidthPSI()
    categorical_cols = [name for name in columns if not is_floating(df, name)]
    metrics = detector.measure(
        cohort_samples(df, columns, baseline, current, categorical_cols)
    )
    all_pairs = _cohort_column_pairs(df, columns, current).join(metrics, _KEYS, "left")
    return detector.judge(all_pairs.fillna(0, ["statistic", "out_of_range"]))


def cohort_ks(
    df: DataFrame, columns: Sequence[str], baseline: str, current: Sequence[str]
) -> DataFrame:
    """Run the Kolmogorov-Smirnov test per numeric column and cohort, reporting no drift if either sample is empty."""
    detector = KolmogorovSmirnov()
    samples = cohort_samples(df, columns, baseline, current)
    all_pairs = (
        _cohort_column_pairs(df, columns, current)
        .join(samples.baseline.profile.select(COLUMN, "reference_size"), COLUMN, "left")
        .join(
            samples.current.groupBy(*_KEYS).agg(F.sum("n").alias("current_size")),
            _KEYS,
            "left",
        )
        .join(
            detector.measure(samples).drop("reference_size", "current_size"),
            _KEYS,
            "left",
        )
    )
    return detector.judge(all_pairs.fillna(0))


def cohort_drift_suite(
    df: DataFrame, columns: Sequence[str], baseline: str, current: Sequence[str]
) -> DataFrame:
    """Run KS and PSI, flag drift if either detects it, and report the higher severity and the shift direction."""
    ks, psi = run_concurrently(
        df.sparkSession,
        [
            lambda: stage(cohort_ks(df, columns, baseline, current)).alias("ks"),
            lambda: stage(cohort_psi(df, columns, baseline, current)).alias("psi"),
        ],
    )
    max_severity_rank = F.greatest(
        severity_rank(F.col("ks.severity")), severity_rank(F.col("psi.severity"))
    )
    return ks.join(psi, _KEYS).select(
        *_KEYS,
        "ks.reference_size",
        "ks.current_size",
        *(
            F.col(f"ks.{name}").alias(f"ks_{name}")
            for name in ("statistic", "greater", "less", "p_value")
        ),
        F.col("psi.statistic").alias("psi"),
        (F.col("ks.is_drift") | F.col("psi.is_drift")).alias("is_drift"),
        severity_name(max_severity_rank).alias("severity"),
    )


def _cohort_column_pairs(
    df: DataFrame, columns: Sequence[str], cohorts: Sequence[str]
) -> DataFrame:
    return create_literal_df(
        df.sparkSession, product(cohorts, columns), f"{COHORT} string, {COLUMN} string"
    )
