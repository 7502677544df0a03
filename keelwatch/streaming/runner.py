"""Helpers for running ``foreachBatch`` streaming queries that write to a store."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keelwatch.sources.store import MOST_PIECES, Store, Table


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its load ID, at interval ``every`` or until caught up.

    The checkpoint is kept in the store. After a restart, the unfinished batch is replayed with the same
    load ID, so an idempotent ``process_batch`` gives exactly-once results.
    """
    trigger = (
        {"processingTime": f"{every.total_seconds():f} seconds"}
        if every
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
        )
        .option("checkpointLocation", store.path(f"stream_positions/{name}"))
        .trigger(**trigger)
        .start()
    )


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Add an all-null row at every trigger, so that a micro-batch runs even when there is no new data."""
    heartbeats = (
        stream_df.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return stream_df.unionByName(heartbeats.select(), allowMissingColumns=True)


def append_and_compact(
    table: Table,
    aggregates: DataFrame,
    load_id: str,
    merge: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Idempotently append a batch's partial aggregates, compacting periodically because later batches reread them."""
    table.append(aggregates, load_id)
    table.compact(MOST_PIECES, merge)
