"""Filters for logged predictions based on model registry metadata.

These joins have no broadcast hint: Spark broadcasts the registry while its files are small, and shuffles otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numeric import is_finite

# Minimum number of rows required to evaluate a model over a day or window.
MIN_DAILY_ROWS = 10


def with_day(predictions: DataFrame, output_col: str = "day") -> DataFrame:
    """Add the calendar date of each prediction."""
    return predictions.withColumn(output_col, F.col("prediction_time").cast("date"))


def labelled(predictions: DataFrame) -> DataFrame:
    """Keep rows where both the actual value and the prediction are finite."""
    return predictions.where(is_finite("actual_value") & is_finite("prediction"))


def active(models: DataFrame) -> DataFrame:
    """Return the models whose status is active."""
    return models.where(F.col("status") == "active")


def filter_active_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Keep rows that belong to active models."""
    return df.join(active(models).select("model_id"), "model_id", "left_semi")


def filter_classifiers(df: DataFrame, models: DataFrame) -> DataFrame:
    """Keep rows of models with at least two target classes, and add the class count as ``classes``."""
    class_counts = models.select(
        "model_id", F.array_size("target_names").alias("classes")
    )
    return df.join(class_counts.where(F.col("classes") >= 2), "model_id")


def filter_regressors(df: DataFrame, models: DataFrame) -> DataFrame:
    """Keep rows of regression models, identified by a null ``target_names``."""
    return df.join(
        models.where(F.col("target_names").isNull()).select("model_id"),
        "model_id",
        "left_semi",
    )
