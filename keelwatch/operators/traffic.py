"""Reports on the prediction log: summary metrics, latency, paginated history and the model leaderboard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions import json_values as js
from keelwatch.functions.clock import DAY, MINUTE, in_date_range
from keelwatch.functions.grading import DRIFT_PERCENT_BAND, status_band
from keelwatch.functions.numeric import (
    finite_or_null,
    non_zero_or_null,
    positive_or_null,
    safe_divide,
)
from keelwatch.operators.ordering import latest_n_per_group
from keelwatch.operators.registry import with_day

# A request counts as drifted when its logged drift score exceeds this threshold.
DRIFT_SCORE_THRESHOLD = 0.05
LATENCY_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_LATENCY_ACCURACY = 2_000


def prediction_overview(models: DataFrame, log: DataFrame, today: date) -> DataFrame:
    """Compute volume, mean latency and drift percentage per registered model, with zeros if it has no traffic."""
    drift_score = finite_or_null("drift_score")
    model_metrics = log.groupBy("model_id").agg(
        F.count("*").alias("predictions"),
        F.count_if(in_date_range("prediction_time", today, today)).alias(
            "predictions_today"
        ),
        F.avg(non_zero_or_null("response_time_ms")).alias("avg_response_time_ms"),
        safe_divide(
            100 * F.count_if(drift_score > DRIFT_SCORE_THRESHOLD), F.count(drift_score)
        ).alias("drift_percent"),
    )
    return (
        models.select("model_id", "name", "status")
        .join(model_metrics, "model_id", "left")
        .fillna(0)
        .withColumn("band", status_band("drift_percent", DRIFT_PERCENT_BAND))
    )


def latency_percentiles(log: DataFrame) -> DataFrame:
    """Compute approximate median and tail latency (0.05% rank error) and throughput per model and day."""
    latency = positive_or_null("response_time_ms")
    percentiles = F.percentile_approx(
        latency, list(LATENCY_PERCENTILES.values()), _LATENCY_ACCURACY
    )
    return (
        with_day(log)
        .groupBy("model_id", "day")
        .agg(
            F.count(latency).alias("num_values"),
            (F.count("*") / (DAY / MINUTE)).alias("requests_per_minute"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(LATENCY_PERCENTILES)
            ),
            F.max(latency).alias("max_ms"),
        )
        .where(F.col("num_values") > 0)
    )


def paginate_history(
    log: DataFrame, pages: Sequence[int] = (1,), page_size: int = 100
) -> DataFrame:
    """Return the requested 1-based pages of each model's predictions, newest first, with the ``total`` count."""
    if page_size < 1 or min(pages) < 1:
        raise ValueError("Pages count from 1 and hold at least one row")
    page = F.ceil(F.col("position") / page_size).cast("int")
    latest = latest_n_per_group(
        log, ["model_id"], "prediction_time", "prediction_id", max(pages) * page_size
    )
    return latest.withColumn("page", page).where(F.col("page").isin(*pages))


def leaderboard(models: DataFrame, log: DataFrame) -> DataFrame:
    """Rank registered models by reported test score, overall and per model name, and by most recent use.

    The log is aggregated to one row per model first, so the rankings sort only the registry.
    """
    score = F.col("test_score")
    usage = log.groupBy("model_id").agg(F.max("prediction_time").alias("last_used"))
    usage_window = Window.orderBy(
        F.desc_nulls_last("last_used"), F.desc("created_at"), "model_id"
    )

    def rank_by_score(*partition_keys: str):
        return F.when(
            score.isNotNull(),
            F.rank().over(Window.partitionBy(*partition_keys).orderBy(score.desc())),
        )

    return (
        models.withColumn("test_score", js.number(js.members("metrics")["test_score"]))
        .join(usage, "model_id", "left")
        .select(
            "model_id",
            "name",
            "version",
            "status",
            score,
            "last_used",
            rank_by_score().alias("score_rank"),
            rank_by_score("name").alias("name_rank"),
            F.row_number().over(usage_window).alias("usage_rank"),
            F.count("*").over(Window.partitionBy("status")).alias("models_in_status"),
        )
    )
