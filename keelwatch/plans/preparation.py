"""Subscriber dataset preparation. Estimators are fitted on the training cohort and applied to all rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.numeric import clamp, finite_or_null, outside
from keelwatch.jobs.datasets import clean_strictly, remove_outliers
from keelwatch.operators import derived_features, sampling
from keelwatch.operators.columns import stack
from keelwatch.operators.preprocessing.encoding import LabelEncoder
from keelwatch.operators.preprocessing.neighbour_imputer import NeighbourImputer
from keelwatch.operators.preprocessing.preprocessor import Preprocessor, Settings
from keelwatch.operators.preprocessing.steps import Imputer, OutlierBounds, Scaler
from keelwatch.operators.staging import create_literal_df
from keelwatch.plans.defaults import CATEGORY_COLUMNS, MEASURES, NUMERIC_COLUMNS
from keelwatch.session import run_concurrently, new_scratch_path
from keelwatch.sources.catalog import read_table
from keelwatch.sources.store import Store

_IMPUTATIONS = (
    ("age", "median"),
    ("income", "mean"),
    ("income", "median"),
    ("monthly_usage_gb", "mean"),
    ("network_quality_score", "median"),
    ("support_tickets", "mode"),
    ("region", "mode"),
    ("contract_type", "mode"),
)


def preprocess_fit_apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the default preprocessor, then return the transformed values of the retained columns."""
    examples, training = _read_examples_and_train(spark, data_dir)
    model_path = new_scratch_path(spark, "preprocessor")
    Preprocessor().fit(training, NUMERIC_COLUMNS).save(spark, model_path)
    reloaded = Preprocessor.load(spark, model_path)
    if not reloaded.kept:
        return create_literal_df(
            spark, [], "row_id bigint, column_name string, value double"
        )
    return reloaded.transform(examples).select(
        "row_id", stack(reloaded.kept, lambda name: {"value": F.col(name)})
    )


def preprocessing_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default preprocessor's fitted parameters: retained columns, outlier bounds and scaling."""
    _, training = _read_examples_and_train(spark, data_dir)
    return (
        Preprocessor(Settings(assess_quality=False))
        .fit(training, NUMERIC_COLUMNS)
        .describe(spark)
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in selected columns with the training mean, median or mode."""
    examples, training = _read_examples_and_train(spark, data_dir)
    fit_tasks = (
        partial(
            Imputer.fit,
            training,
            [
                name
                for name, column_strategy in _IMPUTATIONS
                if column_strategy == strategy
            ],
            strategy,
        )
        for strategy in ("mean", "median", "mode")
    )
    imputers = {
        imputer.strategy: imputer for imputer in run_concurrently(spark, fit_tasks)
    }
    imputed = (
        imputers[strategy].filled(examples, name).alias(f"{name}_{strategy}")
        for name, strategy in _IMPUTATIONS
    )
    return examples.select("row_id", *imputed)


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing measure from the five nearest neighbours in the training set."""
    examples, training = _read_examples_and_train(spark, data_dir)
    return NeighbourImputer.fit(training, "row_id", MEASURES).fill_gaps(examples)


def drop_unusable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rows that pass strict cleaning and return each row's outcome and failing columns."""
    examples, training = _read_examples_and_train(spark, data_dir)
    outcomes = clean_strictly(examples, training, NUMERIC_COLUMNS, Store.scratch(spark))
    return outcomes.select("row_id", "outcome", "at_fault")


def flag_and_clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and clip outliers in each numeric column using both IQR and three-sigma bounds."""
    examples, training = _read_examples_and_train(spark, data_dir)
    methods = ("iqr", "zscore")
    fitted_bounds = run_concurrently(
        spark,
        (
            partial(OutlierBounds.fit, training, NUMERIC_COLUMNS, method)
            for method in methods
        ),
    )

    def get_value_and_bounds(name: str) -> dict[str, Column]:
        return {"value": finite_or_null(name)} | {
            method: F.array(*bounds.of(name))
            for method, bounds in zip(methods, fitted_bounds)
        }

    outlier_columns = {
        f"{method}_{suffix}": apply_bounds(
            F.col("value"), F.col(method)[0], F.col(method)[1]
        )
        for method in methods
        for suffix, apply_bounds in (("outlier", outside), ("clipped", clamp))
    }
    return (
        examples.select("row_id", stack(NUMERIC_COLUMNS, get_value_and_bounds))
        .withColumns(outlier_columns)
        .drop(*methods)
    )


def isolation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rows with no isolation outliers and return the anomaly score for every measure."""
    examples = read_table(spark, data_dir, "churn_examples")
    return remove_outliers(examples, "row_id", MEASURES, Store.scratch(spark))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard, min-max and robust scaling to each numeric column."""
    examples, training = _read_examples_and_train(spark, data_dir)
    methods = ("standard", "minmax", "robust")
    scalers = run_concurrently(
        spark,
        (partial(Scaler.fit, training, NUMERIC_COLUMNS, method) for method in methods),
    )
    scaled = stack(
        NUMERIC_COLUMNS,
        lambda name: {
            method: scaler.scaled(name) for method, scaler in zip(methods, scalers)
        },
    )
    return examples.select("row_id", scaled)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categorical columns as integers and flag rows with categories unseen in training."""
    examples, training = _read_examples_and_train(spark, data_dir)
    encoded = LabelEncoder.fit(training, CATEGORY_COLUMNS).with_codes(examples)
    return encoded.select(
        "row_id", *(f"{name}_code" for name in CATEGORY_COLUMNS), "has_unseen"
    )


def temporal_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features from the observation time, and ratios of income and usage to tenure and tickets."""
    examples = read_table(spark, data_dir, "churn_examples")
    derived = derived_features.with_ratio_features(
        derived_features.with_calendar_features(examples, ["observed_at"]),
        numerators=["income", "monthly_usage_gb"],
        denominators=["tenure_months", "support_tickets"],
    )
    return _select_derived_columns(examples, derived)


def group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly usage statistics by region and by subscriber for each row."""
    examples = read_table(spark, data_dir, "churn_examples")
    derived = derived_features.with_group_features(
        examples, ["region", "entity_id"], ["monthly_usage_gb"]
    )
    return _select_derived_columns(examples, derived)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled rows to an exact 80/20 train/test split, both unstratified and stratified by churn."""
    unstratified = sampling.with_split(_read_labels(spark, data_dir), "row_id", "plain")
    return sampling.with_split(unstratified, "row_id", "stratified", strata=["churn"])


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled rows to five balanced folds, both unstratified and stratified by churn."""
    unstratified = sampling.with_fold(_read_labels(spark, data_dir), "row_id")
    return sampling.with_fold(
        unstratified, "row_id", "stratified_fold", strata=["churn"]
    )


def _read_examples_and_train(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    examples = read_table(spark, data_dir, "churn_examples")
    return examples, examples.where(F.col("cohort") == "train")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "churn_examples")
        .select("row_id", "churn")
        .where(F.col("churn").isNotNull())
    )


def _select_derived_columns(examples: DataFrame, derived: DataFrame) -> DataFrame:
    return derived.select(
        "row_id", *(name for name in derived.columns if name not in examples.columns)
    )
