"""Flatten logged JSON inputs to long format, so that models with different features share one query plan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import json_values as js
from keelwatch.operators.staging import stage

PAYLOAD = "input_data"


def feature_values(
    df: DataFrame, keep_cols: Sequence[str], *, strings: bool = True
) -> DataFrame:
    """Explode each payload into one (``feature``, ``number``, ``text``) row per top-level JSON number or string."""
    value = F.col("_value")
    json_types = ("number", "string") if strings else ("number",)
    text = js.text(value) if strings else F.lit(None).cast("string")
    return (
        df.select(*keep_cols, F.explode(js.members(PAYLOAD)).alias("feature", "_value"))
        .where(js.is_json_type(value, *json_types))
        .select(
            *keep_cols, "feature", js.number(value).alias("number"), text.alias("text")
        )
    )


def explode_records(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one typed row per key of each record. A payload is a single JSON object or an array of objects."""
    payload, value = F.col(PAYLOAD), F.col("_value")
    records = F.when(
        payload.rlike(r"^\s*\["), js.parse(payload, "array<map<string,variant>>")
    ).otherwise(F.array(js.members(payload)))
    return (
        df.select(*keep_cols, F.posexplode(records).alias("record_index", "_record"))
        .select(
            *keep_cols, "record_index", F.explode("_record").alias("feature", "_value")
        )
        .withColumns(
            {
                "value_type": js.kind(value),
                "number_value": js.number(value),
                "text_value": F.when(
                    js.is_json_type(value, "string", "boolean"),
                    value.try_cast("string"),
                ),
            }
        )
        .drop("_value")
    )


def expected_inputs(models: DataFrame) -> DataFrame:
    """Return one row per model and named feature in its input schema. Duplicate features keep their first type."""
    return (
        models.select("model_id", F.posexplode("input_schema").alias("place", "entry"))
        .where(F.col("entry.feature").isNotNull())
        .groupBy("model_id", F.col("entry.feature").alias("feature"))
        .agg(F.min_by("entry.value_type", "place").alias("expected_type"))
    )


def validate_inputs(prediction_log: DataFrame, models: DataFrame) -> DataFrame:
    """For each expected feature, count the payloads where it is missing or has the wrong JSON type."""
    n, json_type = F.col("n"), F.col("kind")
    type_counts = stage(
        prediction_log.select(
            "model_id",
            F.posexplode_outer(js.members(PAYLOAD)).alias("place", "feature", "value"),
        )
        .groupBy("model_id", "feature", js.kind(F.col("value")).alias("kind"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("payloads"),
        )
    )
    payload_counts = type_counts.groupBy("model_id").agg(
        F.sum("payloads").alias("num_rows")
    )
    return (
        expected_inputs(models)
        .join(type_counts.where(json_type != "null"), ["model_id", "feature"], "left")
        .groupBy("model_id", "feature", "expected_type")
        .agg(
            F.sum(n).alias("present"),
            F.sum(F.when(~json_type.eqNullSafe(F.col("expected_type")), n)).alias(
                "mismatch_count"
            ),
        )
        .join(payload_counts, "model_id", "left")
        .fillna(0, ["present", "mismatch_count", "num_rows"])
        .select(
            "model_id",
            "feature",
            "expected_type",
            "num_rows",
            (F.col("num_rows") - F.col("present")).alias("missing_count"),
            "mismatch_count",
            F.when(F.col("num_rows") == 0, "no_data")
            .when(F.col("present") == 0, "missing_column")
            .when(F.col("mismatch_count") > 0, "type_mismatch")
            .otherwise("ok")
            .alias("verdict"),
        )
    )
