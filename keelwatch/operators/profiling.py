"""Dataset profiling, with one result row per column. The number of scans is independent of the column count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from keelwatch.functions.distributions import f_test_p_value
from keelwatch.functions.numeric import (
    all_of,
    as_column,
    double,
    finite_or_null,
    is_finite,
    is_whole,
    outside,
    safe_divide,
    total,
)
from keelwatch.functions.randomness import fingerprint
from keelwatch.operators.columns import (
    COLUMN,
    column_names_df,
    columns_of_type,
    unpivot_finite,
    is_floating,
    labelled_structs,
    stack,
    type_class,
    unpivot_typed,
    nullify_non_finite,
)
from keelwatch.operators.quantiles import iqr_bounds, quantiles
from keelwatch.operators.staging import (
    join_group_summary,
    null_safe_join,
    stage_lookup,
    stage,
)

_SKETCH_ACCURACY = 1_000
_SKETCH_BITS = 14


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise finite values: exact quartiles, sample stddev, and bias-corrected skewness and excess kurtosis."""
    long_df = unpivot_finite(df, columns)
    summary = _summary_stats(long_df, quantiles(long_df, [COLUMN], "value", 4))
    return (
        column_names_df(df, columns)
        .join(summary, COLUMN, "left")
        .fillna({"num_values": 0})
    )


def approximate_profile(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Profile in one pass with fixed-size sketches: quartiles within 0.1% of rank, distinct counts within about 1%."""
    quartiles = F.percentile_approx(value_col, [0.25, 0.5, 0.75], _SKETCH_ACCURACY)
    return df.groupBy(*group_cols).agg(
        F.count(value_col).alias("num_values"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        F.avg(value_col).alias("mean"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(value_col), _SKETCH_BITS)
        ).alias("distinct_values"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("q25", "median", "q75"))
        ),
    )


def quality_report(df: DataFrame) -> DataFrame:
    """Report each column's type, missing values, outliers and numeric summary, with table totals on every row.

    Null and NaN count as missing. IQR bounds are computed from finite values, so infinities count as outliers.
    """
    report = _count_missing_and_duplicates(df)
    numeric_cols = columns_of_type(df, "numeric")
    if not numeric_cols:
        return report.withColumn("outlier_count", F.lit(None).cast("long"))
    value = F.col("value")
    long_df = df.select(
        stack(
            numeric_cols, lambda name: {"value": _nan_to_null(df, name).cast("double")}
        )
    )
    quartiles = stage_lookup(
        quantiles(long_df.where(is_finite(value)), [COLUMN], "value", 4)
    )
    outlier_counts = (
        null_safe_join(long_df, quartiles, [COLUMN])
        .groupBy(COLUMN)
        .agg(
            F.count_if(outside(value, *iqr_bounds(F.col("cuts")))).alias(
                "outlier_count"
            )
        )
    )
    summary = _summary_stats(long_df.where(is_finite(value)), quartiles)
    return report.join(outlier_counts, COLUMN, "left").join(summary, COLUMN, "left")


def training_readiness(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Check that each column has no missing or infinite values and, if numeric, is not constant."""
    columns = [*features, target]
    numeric_cols = set(columns_of_type(df, "numeric"))

    def build_checks(name: str) -> dict[str, Column]:
        value = _nan_to_null(df, name)
        missing_count = F.count_if(value.isNull())
        infinite_count = (
            F.count_if(~is_finite(value))
            if name in numeric_cols
            else F.lit(0).cast("long")
        )
        is_constant = (
            F.min(value).eqNullSafe(F.max(value))
            if name in numeric_cols
            else F.lit(False)
        )
        return {
            "role": F.lit("target" if name == target else "feature"),
            "missing_count": missing_count,
            "infinite_count": infinite_count,
            "is_constant": is_constant,
            "column_ok": (missing_count == 0) & (infinite_count == 0) & ~is_constant,
        }

    return df.agg(labelled_structs(columns, build_checks).alias("found")).select(
        F.inline("found"),
        F.forall("found", lambda column: column["column_ok"]).alias("dataset_ok"),
    )


def infer_task_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer whether each column is a classification or regression target under each of four heuristics.

    Feature selection checks for low cardinality, training for a low ratio of distinct values, evaluation for
    low-cardinality integer values, and monitoring only for integer values.
    """
    stats = (
        unpivot_typed(df, columns)
        .groupBy(COLUMN, "number", "text")
        .count()
        .groupBy(COLUMN)
        .agg(
            F.sum("count").alias("num_values"),
            F.count("*").alias("distinct_values"),
            F.bool_and(is_whole("number")).alias("all_whole"),
        )
    )
    cardinality = F.col("distinct_values")
    n = F.col("num_values")
    all_whole = F.col("all_whole")
    rules = {
        "by_selection": ~F.col(COLUMN).isin(columns_of_type(df, "numeric"))
        | (cardinality < 10),
        "by_training": 10 * cardinality < n,
        "by_evaluation": all_whole & (cardinality <= 20),
        "by_monitoring": all_whole,
    }
    return (
        column_names_df(df, columns)
        .join(stats, COLUMN, "left")
        .fillna(0)
        .withColumns(
            {
                name: F.when(
                    n > 0, F.when(rule, "classification").otherwise("regression")
                )
                for name, rule in rules.items()
            }
        )
        .drop("all_whole")
    )


def class_f_scores(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute the one-way ANOVA F-score of each numeric column across the target's classes."""
    labelled_df = df.withColumn("_class", nullify_non_finite(df, target)).where(
        F.col("_class").isNotNull()
    )
    n, mean = F.col("n"), F.col("mean")
    class_stats = stage(
        unpivot_finite(labelled_df, columns, ["_class"])
        .groupBy(COLUMN, "_class")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.when(_is_non_constant("value"), F.var_pop("value"))
            .otherwise(0.0)
            .alias("variance"),
        )
    )
    grand_means = class_stats.groupBy(COLUMN).agg(
        (F.sum(n * mean) / F.sum(n)).alias("overall")
    )
    variance_stats = (
        join_group_summary(class_stats, grand_means, [COLUMN])
        .groupBy(COLUMN)
        .agg(
            F.sum(n).alias("num_rows"),
            F.sum(n * (mean - F.col("overall")) ** 2).alias("explained"),
            F.sum(n * F.col("variance")).alias("unexplained"),
            (F.count("*") - 1).alias("between"),
        )
    )
    return _f_test(
        column_names_df(df, columns).join(variance_stats, COLUMN, "left"), target
    )


def regression_f_scores(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute the univariate linear regression F-score of each numeric column against a continuous target."""
    labelled_df = df.withColumn("_target", finite_or_null(target)).where(
        F.col("_target").isNotNull()
    )
    r_squared = F.try_divide(
        F.covar_pop("value", "_target") ** 2, F.var_pop("value") * F.var_pop("_target")
    )
    explained = F.when(
        _is_non_constant("value") & _is_non_constant("_target"), r_squared
    )
    variance_stats = (
        unpivot_finite(labelled_df, columns, ["_target"])
        .groupBy(COLUMN)
        .agg(
            F.count("*").alias("num_rows"),
            explained.alias("explained"),
            # For a perfect linear fit, the residual is only floating-point noise.
            F.when(1 - explained > 1e-14, 1 - explained).alias("unexplained"),
            F.lit(1).alias("between"),
        )
    )
    return _f_test(
        column_names_df(df, columns).join(variance_stats, COLUMN, "left"), target
    )


def _f_test(variance_stats: DataFrame, target: str) -> DataFrame:
    dof_between = F.col("between")
    unexplained = F.col("unexplained")
    dof_within = F.col("num_rows") - dof_between - 1
    is_defined = all_of([dof_between >= 1, dof_within >= 1, unexplained > 0])
    score = F.when(
        is_defined, (F.col("explained") / dof_between) / (unexplained / dof_within)
    )
    return variance_stats.select(
        COLUMN,
        F.lit(target).alias("target"),
        F.coalesce("num_rows", F.lit(0)).alias("num_rows"),
        score.alias("f_score"),
        f_test_p_value(score, dof_between, dof_within).alias("p_value"),
    )


def _is_non_constant(name: str) -> Column:
    return F.min(name) < F.max(name)


def _nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null."""
    return (
        F.nanvl(as_column(name), double(None))
        if is_floating(df, name)
        else as_column(name)
    )


def _summary_stats(long_df: DataFrame, quartiles: DataFrame) -> DataFrame:
    n = F.count("*").cast("double")

    def zero_if_constant(min_count: int, statistic: Column) -> Column:
        return F.when(
            n >= min_count, F.when(_is_non_constant("value"), statistic).otherwise(0.0)
        )

    moments = long_df.groupBy(COLUMN).agg(
        F.count("*").alias("num_values"),
        F.avg("value").alias("mean"),
        zero_if_constant(2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        zero_if_constant(3, F.skewness("value") * F.sqrt(n * (n - 1)) / (n - 2)).alias(
            "skewness"
        ),
        zero_if_constant(
            4, ((n + 1) * F.kurtosis("value") + 6) * (n - 1) / ((n - 2) * (n - 3))
        ).alias("kurtosis"),
    )
    return moments.join(quartiles, COLUMN).select(
        COLUMN,
        "num_values",
        "mean",
        "std",
        "min_value",
        *(
            F.col("cuts")[index].alias(name)
            for index, name in enumerate(("q25", "median", "q75"))
        ),
        "max_value",
        "skewness",
        "kurtosis",
    )


def _count_missing_and_duplicates(df: DataFrame) -> DataFrame:
    """Count missing values and duplicate rows. Only a fingerprint of each row is shuffled."""
    types = {field.name: field.dataType for field in df.schema}
    null_flags = {name: f"gap_{index}" for index, name in enumerate(types)}
    hash_inputs = [
        (
            F.to_json(as_column(name))
            if isinstance(data_type, (ArrayType, MapType, StructType, VariantType))
            else _nan_to_null(df, name)
        )
        for name, data_type in types.items()
    ]
    fingerprint_counts = df.groupBy(
        fingerprint(*hash_inputs),
        *(
            _nan_to_null(df, name).isNull().alias(flag)
            for name, flag in null_flags.items()
        ),
    ).count()

    def build_column_stats(name: str) -> dict[str, Column]:
        missing_count = total(F.when(F.col(null_flags[name]), F.col("count")))
        return {
            "data_type": F.lit(types[name].simpleString()),
            "type_class": F.lit(type_class(types[name])),
            "missing_count": missing_count,
            "missing_percent": safe_divide(100 * missing_count, total("count")),
        }

    return fingerprint_counts.agg(
        labelled_structs(list(types), build_column_stats).alias("found"),
        total("count").alias("total_rows"),
        (total("count") - F.count("*")).alias("duplicate_rows"),
    ).select(
        F.inline("found"),
        "total_rows",
        F.lit(len(types)).alias("total_columns"),
        "duplicate_rows",
    )
