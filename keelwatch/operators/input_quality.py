"""Daily data quality checks on each model's logged inputs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import json_values as js
from keelwatch.functions.numeric import outside, safe_divide, total
from keelwatch.functions.randomness import fingerprint
from keelwatch.operators.ordering import range_partition
from keelwatch.operators.payloads import PAYLOAD, expected_inputs
from keelwatch.operators.quantiles import cut_points, iqr_bounds
from keelwatch.operators.registry import MIN_DAILY_ROWS, filter_active_models, with_day
from keelwatch.operators.staging import join_group_summary, stage

_DAY_KEYS = ["model_id", "day"]
_FEATURE_KEYS = [*_DAY_KEYS, "feature"]
_SCORES = ("completeness", "consistency", "accuracy", "validity")


class QualityCheck(NamedTuple):
    """Quality reports per model and day, with per-feature findings."""

    reports: DataFrame
    findings: DataFrame


def check_daily_quality(
    models: DataFrame, log: DataFrame, min_rows: int = MIN_DAILY_ROWS
) -> QualityCheck:
    """Compute daily quality scores from the numeric, string and boolean payload fields of each active model.

    Completeness is the fraction of non-null cells, consistency the fraction of distinct rows, accuracy the
    fraction of numbers within that day's IQR bounds, and validity the fraction of expected features that are
    present with only the expected type. The overall score is their mean.
    """
    return score_quality_from_counts(
        count_inputs(with_day(filter_active_models(log, models))), models, min_rows
    )


def score_quality_from_counts(
    counts: DataFrame, models: DataFrame, min_rows: int = MIN_DAILY_ROWS
) -> QualityCheck:
    """Compute daily quality scores from the output of :func:`count_inputs`."""
    counts = stage(counts.drop("content"))
    daily_counts = stage(
        counts.where(F.col("feature").isNull())
        .groupBy(*_DAY_KEYS)
        .agg(F.sum("n").alias("num_samples"), F.count("*").alias("distinct_rows"))
        .where(F.col("num_samples") >= min_rows)
    )
    column_stats = stage(_column_stats(counts.where(F.col("feature").isNotNull())))
    return QualityCheck(
        stage(_build_reports(daily_counts, column_stats, models)),
        _build_findings(daily_counts, column_stats, models),
    )


def count_inputs(log: DataFrame) -> DataFrame:
    """Count cells by type and numeric value, and whole rows (null ``feature``) by content hash, in one pass."""

    def to_cell(entry: Column) -> Column:
        value = entry["value"]
        is_number = entry["kind"] == "number"
        return F.struct(
            entry["key"].alias("feature"),
            entry["kind"].alias("kind"),
            F.when(is_number, value.try_cast("double")).alias("number"),
            F.when(~is_number, value.try_cast("string")).alias("word"),
        )

    entries = F.map_entries(js.members(PAYLOAD))
    typed_entries = F.transform(
        entries, lambda entry: entry.withField("kind", js.kind(entry["value"]))
    )
    scalars = F.filter(
        typed_entries, lambda entry: entry["kind"].isin("number", "string", "boolean")
    )
    cells = F.col("cells")
    return (
        log.select(
            *_DAY_KEYS,
            F.coalesce(F.transform(scalars, to_cell), F.array()).alias("cells"),
        )
        .withColumn("content", fingerprint(cells))
        .select(*_DAY_KEYS, "content", F.inline(F.concat(cells, F.array(F.lit(None)))))
        .groupBy(
            *_FEATURE_KEYS,
            "kind",
            "number",
            F.when(F.col("feature").isNull(), F.col("content")).alias("content"),
        )
        .agg(F.count("*").alias("n"))
    )


def _column_stats(cell_counts: DataFrame) -> DataFrame:
    number, n = F.col("number"), F.col("n")
    numeric_counts = cell_counts.where(number.isNotNull()).select(
        *_FEATURE_KEYS, number, n
    )
    quartiles = cut_points(
        range_partition(numeric_counts, *_FEATURE_KEYS, number),
        _FEATURE_KEYS,
        "number",
        4,
    )
    return (
        join_group_summary(cell_counts, quartiles, _FEATURE_KEYS, "left")
        .groupBy(*_FEATURE_KEYS, "kind")
        .agg(
            F.sum(n).alias("n"),
            total(F.when(outside(number, *iqr_bounds(F.col("cuts"))), n)).alias(
                "outliers"
            ),
        )
        .groupBy(*_FEATURE_KEYS)
        .agg(
            F.sum(n).alias("cells"),
            total(F.when(F.col("kind") == "number", n)).alias("numbers"),
            F.sum("outliers").alias("outlier_count"),
            F.when(F.count("*") == 1, F.max("kind")).alias("only_type"),
        )
    )


def _build_reports(
    daily_counts: DataFrame, column_stats: DataFrame, models: DataFrame
) -> DataFrame:
    schemas = models.select("model_id", "input_schema")
    schema_matches = F.filter(
        "input_schema",
        lambda entry: (entry["feature"] == F.col("feature"))
        & (entry["value_type"] == F.col("only_type")),
    )
    column_totals = (
        column_stats.join(schemas, "model_id")
        .groupBy(*_DAY_KEYS)
        .agg(
            F.count("*").alias("columns"),
            F.sum("cells").alias("cells"),
            F.sum("numbers").alias("numbers"),
            F.sum("outlier_count").alias("outliers"),
            F.sum(F.array_size(schema_matches)).alias("satisfied"),
        )
    )
    return (
        daily_counts.join(schemas, "model_id")
        .join(column_totals, _DAY_KEYS, "left")
        .select(
            *_DAY_KEYS,
            "num_samples",
            safe_divide("cells", F.col("columns") * F.col("num_samples")).alias(
                "completeness"
            ),
            safe_divide("distinct_rows", "num_samples").alias("consistency"),
            (1 - safe_divide("outliers", "numbers")).alias("accuracy"),
            safe_divide(
                F.coalesce("satisfied", F.lit(0)), F.array_size("input_schema"), 1.0
            ).alias("validity"),
        )
        .withColumn("overall_score", sum(map(F.col, _SCORES)) / len(_SCORES))
    )


def _build_findings(
    daily_counts: DataFrame, column_stats: DataFrame, models: DataFrame
) -> DataFrame:
    expected = (
        daily_counts.select(*_DAY_KEYS)
        .join(expected_inputs(models), "model_id")
        .withColumn("is_expected", F.lit(True))
    )
    violation = F.when(F.col("cells") == 0, "missing_column").when(
        F.col("is_expected")
        & ~F.coalesce(F.col("only_type") == F.col("expected_type"), F.lit(False)),
        "type_mismatch",
    )
    return (
        column_stats.join(expected, _FEATURE_KEYS, "full")
        .fillna(0, ["cells", "outlier_count"])
        .join(daily_counts, _DAY_KEYS)
        .select(
            *_FEATURE_KEYS,
            (F.col("num_samples") - F.col("cells")).alias("missing_count"),
            "outlier_count",
            violation.alias("schema_violation"),
        )
    )
