"""Profiling and data quality checks for datasets and logged model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.jobs.datasets import run_dataset_quality
from keelwatch.jobs.exports import export_datasets
from keelwatch.jobs.monitoring import run_quality_check
from keelwatch.operators import payloads, profiling
from keelwatch.plans.defaults import CATEGORY_COLUMNS, INPUT_COLUMNS, NUMERIC_COLUMNS
from keelwatch.session import new_scratch_path
from keelwatch.sources.catalog import read_table
from keelwatch.sources.store import Store


def data_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily input quality scores for each active model and store the reports."""
    return run_quality_check(data_dir, Store.scratch(spark))


def expand_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the logged JSON inputs into one typed row per record and key."""
    records = payloads.explode_records(
        _read_prediction_log(spark, data_dir), ["prediction_id", "model_id"]
    )
    return records.select(
        "prediction_id",
        "record_index",
        "feature",
        "model_id",
        "value_type",
        "number_value",
        "text_value",
    )


def validate_input_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing features and type mismatches in each model's logged inputs."""
    return payloads.validate_inputs(
        _read_prediction_log(spark, data_dir),
        read_table(spark, data_dir, "model_registry"),
    )


def input_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model's numeric inputs in a single pass, with approximate quartiles and distinct counts."""
    numeric_values = payloads.feature_values(
        _read_prediction_log(spark, data_dir), ["model_id"], strings=False
    )
    return profiling.approximate_profile(
        numeric_values, ["model_id", "feature"], "number"
    )


def dataset_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subscriber dataset's quality report and return its summary columns."""
    report = run_dataset_quality(
        f"{data_dir}/churn_examples.parquet", Store.scratch(spark), ignore=["row_id"]
    )
    return report.select(
        "column_name",
        "type_class",
        "missing_count",
        "missing_percent",
        "outlier_count",
        "total_rows",
        "total_columns",
        "duplicate_rows",
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics, including exact quartiles, for the subscriber dataset's numeric columns."""
    return profiling.numeric_summary(_read_examples(spark, data_dir), NUMERIC_COLUMNS)


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the subscriber dataset is ready for training and flag the columns that fail validation."""
    return profiling.training_readiness(
        _read_examples(spark, data_dir), INPUT_COLUMNS, "churn"
    )


def infer_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the task type (classification or regression) for each candidate target in the subscriber dataset."""
    columns = [*NUMERIC_COLUMNS, *CATEGORY_COLUMNS, "churn", "next_spend"]
    return profiling.infer_task_types(_read_examples(spark, data_dir), columns)


def feature_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run F-tests for each numeric column against ``churn`` (classification) and ``next_spend`` (regression)."""
    examples = _read_examples(spark, data_dir)
    return profiling.class_f_scores(examples, NUMERIC_COLUMNS, "churn").unionByName(
        profiling.regression_f_scores(examples, NUMERIC_COLUMNS, "next_spend")
    )


def dataset_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each cohort of the subscriber dataset as CSV and return the manifest."""
    dataset_name = F.concat(F.lit("churn_"), "cohort").alias("dataset")
    datasets = _read_examples(spark, data_dir).select(
        *INPUT_COLUMNS, "churn", dataset_name
    )
    manifest = export_datasets(
        datasets, new_scratch_path(spark, "export"), "churn", "classification"
    )
    return manifest.withColumn("note_chars", F.col("text_chars")["agent_note"]).drop(
        "text_chars"
    )


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_examples")


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log", spread=True)
