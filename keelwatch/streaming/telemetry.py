"""Streaming ingestion of telemetry records."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelwatch.operators.staging import stage, union_all
from keelwatch.operators.telemetry import (
    STRUCT_BY_METRIC_TYPE,
    merged_usage,
    flatten_records_of_type,
    usage_summary,
    usage_tallies,
    validate_records,
)
from keelwatch.session import run_concurrently
from keelwatch.sources.store import Store, day_partition
from keelwatch.streaming.runner import append_and_compact, start


def ingest_telemetry(
    records: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Append valid records to ``TYPE_telemetry`` and invalid ones, with rejection reasons, to ``rejected_telemetry``.

    Duplicates share a timestamp, so deduplication only checks that day's partition, however late they arrive.
    """

    def insert_records(table_prefix: str, df: DataFrame) -> None:
        store.table(
            f"{table_prefix}_telemetry", day_partition("recorded_at")
        ).insert_new(df, ["record_id"])

    def process_batch(batch_df: DataFrame, _: str) -> None:
        deduped_df = stage(batch_df.distinct())
        outputs = {
            metric_type: flatten_records_of_type(
                deduped_df.where("accepted"), metric_type, "host", "model_name"
            )
            for metric_type in STRUCT_BY_METRIC_TYPE
        }
        outputs["rejected"] = deduped_df.where("NOT accepted").drop("accepted")
        run_concurrently(
            store.spark,
            (partial(insert_records, *output) for output in outputs.items()),
        )

    return start(validate_records(records), store, "telemetry", process_batch, every)


def read_ingested_records(store: Store) -> DataFrame:
    """Return every ingested record with its ``accepted`` flag and any rejection reasons."""
    accepted_dfs = [
        store.table(f"{metric_type}_telemetry")
        .read()
        .withColumns({"metric_type": F.lit(metric_type), "reasons": F.lit("")})
        for metric_type in STRUCT_BY_METRIC_TYPE
    ]
    return union_all(
        df.select(
            "record_id",
            "metric_type",
            (F.col("reasons") == "").alias("accepted"),
            "reasons",
        )
        for df in [*accepted_dfs, store.table("rejected_telemetry").read()]
    )


def track_model_usage(
    records: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that maintains each model's lifetime totals in ``model_usage``, counting every record once.

    Processed IDs are partitioned by day, and each batch is deduplicated against only its own days. Arbitrarily late
    records are therefore counted, and executors keep no state.
    """
    processed_ids = store.table("counted_records", day_partition("recorded_at"))
    aggregates_table = store.table("usage_tallies")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        new_records = batch_df.distinct()
        if processed_ids.exists():
            new_records = new_records.join(
                processed_ids.read(processed_ids.partitions_of(batch_df)),
                "record_id",
                "left_anti",
            )
        new_records = stage(new_records)
        # Write aggregates first, so a replayed batch finds either its aggregates stored or its IDs still unprocessed.
        append_and_compact(
            aggregates_table, usage_tallies(new_records), load_id, merged_usage
        )
        append_and_compact(
            processed_ids, new_records.select("record_id", "recorded_at"), load_id
        )
        store.table("model_usage").replace(
            usage_summary(merged_usage(aggregates_table.read()))
        )

    return start(
        flatten_records_of_type(records, "prediction", "model_name"),
        store,
        "model_usage",
        process_batch,
        every,
    )
