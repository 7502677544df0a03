"""Score a batch of requests and log the predictions."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelwatch.operators import scoring
from keelwatch.operators.drift.models import build_input_samples
from keelwatch.operators.drift.verdicts import run_applicable_tests, summarise_results
from keelwatch.operators.payloads import PAYLOAD
from keelwatch.operators.staging import stage_lookup, stage_as_parquet
from keelwatch.session import run_concurrently
from keelwatch.sources.schemas import SCHEMAS
from keelwatch.sources.store import Store, day_partition

REQUEST_COLUMNS = (
    "prediction_id",
    "model_id",
    "prediction_time",
    PAYLOAD,
    "request_id",
    "actual_value",
)


def run_batch_scoring(
    requests: DataFrame,
    models: DataFrame,
    baselines: DataFrame,
    store: Store,
    batch_name: str,
) -> DataFrame:
    """Score requests with the saved models and return every request with its status and results.

    Scored requests are inserted into ``predictions`` without duplicates, along with their model's drift score for the
    batch. One row per model is upserted into ``scoring_batches`` under ``batch_name``, with request counts, mean
    confidence and input drift status.
    """
    results = materialize_with_latency(
        scoring.score_requests(requests.select(*REQUEST_COLUMNS), models)
    )
    keys = ["model_id"]
    scored = results.where(F.col("status") == "scored")
    drift_summary = summarise_results(
        run_applicable_tests(build_input_samples(baselines, scored)), keys
    ).select(
        *keys,
        F.col("overall_status").alias("drift_status"),
        (F.col("drift_count") / F.col("features_tested")).alias("drift_score"),
        "drifted_features",
    )
    batch_summary = stage_lookup(
        scoring.confidence_summary(scoring.confidence_tallies(results, keys), keys)
        .join(drift_summary, keys, "left")
        .fillna({"drift_status": "not_tested"})
        .withColumn("batch", F.lit(batch_name))
    )
    run_concurrently(
        store.spark,
        [
            lambda: log_predictions(
                scored.join(batch_summary.select(*keys, "drift_score"), keys), store
            ),
            lambda: store.table("scoring_batches").upsert(
                batch_summary, ["batch", "model_id"]
            ),
        ],
    )
    return results


def materialize_with_latency(results: DataFrame) -> DataFrame:
    """Materialize scoring results as Parquet and add the mean latency per request as ``response_time_ms``."""
    start_time = time.perf_counter()
    results = stage_as_parquet(results, "answers")
    elapsed = time.perf_counter() - start_time
    return results.withColumn(
        "response_time_ms", F.lit(1000 * elapsed / max(results.count(), 1))
    )


def log_predictions(scored: DataFrame, store: Store) -> None:
    """Insert scored requests not yet in ``predictions``, using the log schema that monitoring reports expect."""
    prob = F.col("probability")
    entries = scored.withColumn(
        "prediction_probability", F.when(prob.isNotNull(), F.array(1 - prob, prob))
    )
    entries = entries.select(
        *StructType.fromDDL(SCHEMAS["prediction_log"]).names, "confidence"
    )
    store.table("predictions", day_partition("prediction_time")).insert_new(
        entries, ["prediction_id"]
    )
