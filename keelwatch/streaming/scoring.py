"""Streaming scoring of prediction requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelwatch.functions.clock import HOUR, floor_time
from keelwatch.functions.numeric import double
from keelwatch.jobs.batch_scoring import (
    REQUEST_COLUMNS,
    log_predictions,
    materialize_with_latency,
)
from keelwatch.operators import scoring
from keelwatch.session import run_concurrently
from keelwatch.sources.store import Store, day_partition
from keelwatch.streaming.runner import append_and_compact, start


def score_stream(
    requests: DataFrame, models: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Write scored requests to ``predictions`` exactly once, and the rest, with status, to ``refused_requests``."""
    refused_table = store.table("refused_requests", day_partition("prediction_time"))
    aggregates_table = store.table("confidence_tallies")
    hourly_keys = ["model_id", floor_time("prediction_time", HOUR).alias("hour_start")]

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        results = materialize_with_latency(batch_df)
        is_scored = F.col("status") == "scored"
        run_concurrently(
            store.spark,
            [
                lambda: log_predictions(
                    results.where(is_scored).withColumn("drift_score", double(None)),
                    store,
                ),
                lambda: refused_table.append(
                    results.where(~is_scored).select(*REQUEST_COLUMNS, "status"),
                    load_id,
                ),
                lambda: append_and_compact(
                    aggregates_table,
                    scoring.confidence_tallies(results, hourly_keys),
                    load_id,
                ),
            ],
        )

    return start(
        scoring.score_requests(requests.select(*REQUEST_COLUMNS), models),
        store,
        "scoring",
        process_batch,
        every,
    )


def get_hourly_confidence(store: Store) -> DataFrame:
    """Return scored and refused request counts, mean prediction and mean confidence per model and hour."""
    return scoring.confidence_summary(
        store.table("confidence_tallies").read(), ["model_id", "hour_start"]
    )
