"""Feature store queries: validation, transformation, ingestion and serving."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.feature_rules import Rule, result
from keelwatch.jobs.feature_store import FeatureStore, serve_features
from keelwatch.jobs.loads import split_by_time
from keelwatch.operators import features
from keelwatch.plans.defaults import AS_OF, LOAD_CUTOFFS
from keelwatch.sources.catalog import read_table
from keelwatch.sources.store import Store

# Example custom rules: a check that flags empty or untrimmed text, and a signed square root transformation.
UNTRIMMED_OR_EMPTY_CHECK = Rule(
    lambda value, _: (value["text"] == "")
    | value["text"].startswith(" ")
    | value["text"].endswith(" ")
)
SIGNED_SQRT_TRANSFORM = Rule(
    lambda value, _: result(
        number=F.signum(value["number"]) * F.sqrt(F.abs(value["number"]))
    )
)


def feature_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return writes that fail a null, range, type, pattern or freshness check in their feature definition."""
    return features.violations(*_read_writes_and_definitions(spark, data_dir))


def transform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each feature's configured transformation to its writes."""
    writes, definitions = _read_writes_and_definitions(spark, data_dir)
    values = writes.select("write_id", "feature_name", "value").distinct()
    return features.with_transformed_values(values, definitions).drop(
        "value", "transformation"
    )


def custom_feature_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom check and a custom transformation to every write."""
    writes = read_table(spark, data_dir, "feature_values").distinct()
    definitions = features.build_uniform_definitions(
        writes,
        quality_checks=json.dumps({"tidy_text": {}}),
        transformation=json.dumps({"type": "signed_root"}),
    )
    checked = features.with_failed_checks(
        writes, definitions, {"tidy_text": UNTRIMMED_OR_EMPTY_CHECK}
    )
    return features.with_transformed_values(
        checked, definitions, {"signed_root": SIGNED_SQRT_TRANSFORM}
    ).select(
        "write_id",
        "feature_name",
        (F.array_size("failed_checks") > 0).alias("violated"),
        F.col("number_value").alias("transformed"),
    )


def feature_ingest_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest all writes into a new feature store and return its status per feature and entity."""
    writes, definitions = _read_writes_and_definitions(spark, data_dir)
    store = FeatureStore(Store.scratch(spark), definitions)
    for batch_index, batch in enumerate(
        split_by_time(writes, "written_at", LOAD_CUTOFFS)
    ):
        store.ingest(batch, f"catch-up-{batch_index}", as_of)
    return store.status(as_of)


def feature_serving_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Serve the latest unexpired features for each example's subscriber, with transformations applied."""
    requests = read_table(spark, data_dir, "churn_examples").select(
        "row_id", "entity_id"
    )
    served = serve_features(
        requests,
        *_read_writes_and_definitions(spark, data_dir),
        Store.scratch(spark),
        as_of,
    )
    return served.select(
        "row_id",
        "feature_name",
        "entity_id",
        "write_id",
        "original_value",
        "number_value",
        "text_value",
    )


def features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time correct training set by joining features as of each example's observation time."""
    examples, writes = (
        read_table(spark, data_dir, name)
        for name in ("churn_examples", "feature_values")
    )
    return features.as_of_join(examples, writes, "row_id", "observed_at")


def _read_writes_and_definitions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feature_values"), read_table(
        spark, data_dir, "feature_definitions"
    )
