"""Maintain the latest feature values and recent history for each entity."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import SECOND, floor_time, timestamp_literal
from keelwatch.functions.numeric import total
from keelwatch.jobs.loads import UpsertTable
from keelwatch.operators import features
from keelwatch.operators.features import (
    HISTORY_TTL,
    LATEST_TTL,
    FEATURE_ENTITY_KEYS,
    WRITE_ORDER,
    is_unexpired,
)
from keelwatch.operators.staging import stage
from keelwatch.session import run_concurrently
from keelwatch.sources.store import Store, hash_bucket_partition, day_partition


class FeatureStore:
    """The tables backing a feature store. Updates are idempotent, so an interrupted load can be safely rerun."""

    def __init__(self, store: Store, definitions: DataFrame):
        self.definitions = definitions
        self.latest = UpsertTable(
            store.table("feature_latest", hash_bucket_partition("feature_name")),
            FEATURE_ENTITY_KEYS,
            WRITE_ORDER,
        )
        self.history = UpsertTable(
            store.table("feature_history", day_partition("event_time")),
            [*FEATURE_ENTITY_KEYS, "second"],
            WRITE_ORDER,
        )
        self.receipts = store.table("feature_receipts", day_partition("written_at"))
        self.loads = UpsertTable(
            store.table("feature_loads"), ["load"], ["values_stored"]
        )

    def ingest(self, writes: DataFrame, load_id: str, as_of: datetime) -> None:
        """Ingest a batch of writes. Invalid writes are still stored, with their failed checks in ``receipts``."""
        checked_df = stage(
            features.with_failed_checks(writes.distinct(), self.definitions)
        )
        values_df = checked_df.drop("failed_checks")
        receipts = checked_df.select(
            *FEATURE_ENTITY_KEYS, *WRITE_ORDER, "failed_checks"
        )
        load_stats = checked_df.agg(
            F.lit(load_id).alias("load"),
            F.count("*").alias("values_stored"),
            total(F.array_size("failed_checks")).alias("violations"),
        )
        run_concurrently(
            writes.sparkSession,
            [
                lambda: self.latest.add(values_df),
                lambda: self._extend_history(values_df, as_of),
                lambda: self.receipts.insert_new(receipts, ["write_id"]),
                lambda: self.loads.add(load_stats),
            ],
        )

    def violations(self) -> DataFrame:
        """Return one row per stored write and failed check."""
        return self.receipts.read().select(
            "write_id",
            F.explode("failed_checks").alias("check_name"),
            *FEATURE_ENTITY_KEYS,
        )

    def status(self, as_of: datetime) -> DataFrame:
        """Return the write count, latest value and unexpired history count for each feature and entity."""
        write_counts = (
            self.receipts.read()
            .groupBy(*FEATURE_ENTITY_KEYS)
            .agg(F.count("*").alias("writes"))
        )
        history_counts = (
            self.history.read()
            .where(is_unexpired(as_of, HISTORY_TTL))
            .groupBy(*FEATURE_ENTITY_KEYS)
            .count()
        )
        return (
            self.latest.read()
            .join(write_counts, FEATURE_ENTITY_KEYS, "left")
            .join(history_counts, FEATURE_ENTITY_KEYS, "left")
            .select(
                *FEATURE_ENTITY_KEYS,
                "writes",
                *(
                    F.col(name).alias(f"latest_{name}")
                    for name in ("write_id", "value", "event_time")
                ),
                is_unexpired(as_of, LATEST_TTL).alias("is_live"),
                F.coalesce("count", F.lit(0)).alias("history_values"),
            )
        )

    def _extend_history(self, values_df: DataFrame, as_of: datetime) -> None:
        """Upsert the latest write for each second of event time and delete expired history."""
        is_within_ttl = is_unexpired(as_of, HISTORY_TTL)
        updates_df = values_df.where(is_within_ttl).withColumn(
            "second", floor_time("event_time", SECOND)
        )
        self.history.add(updates_df)
        table = self.history.table
        table.rewrite(
            table.partitions_of(table.read().where(~is_within_ttl)),
            lambda df: df.where(is_within_ttl),
        )


def serve_features(
    requests: DataFrame,
    writes: DataFrame,
    definitions: DataFrame,
    store: Store,
    as_of: datetime,
) -> DataFrame:
    """Serve features from a write log or a store's ``latest`` table, and log counts to ``feature_serving``."""
    served_df = stage(features.serve(requests, writes, definitions, as_of))
    store.table("feature_serving").append(
        served_df.agg(
            timestamp_literal(as_of).alias("served_at"),
            F.count("feature_name").alias("features_served"),
            F.count_if("failed").alias("transformation_errors"),
        )
    )
    return served_df
