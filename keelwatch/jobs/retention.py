"""Apply retention policies to stored tables.

Fully expired daily partitions are dropped, and only partially expired partitions are rewritten.
Superseded files are then deleted if this run wrote them. Files from earlier runs may still have readers, so
they are only listed by ``Table.superseded_folders`` for their owner to clean up.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import timestamp_literal
from keelwatch.operators.staging import create_literal_df, stage_lookup, stage
from keelwatch.session import run_concurrently
from keelwatch.sources import filesystem
from keelwatch.sources.store import Store, Table, day_partition

_REPORT_SCHEMA = """
    table_name string, cutoff timestamp_ntz, rows_before bigint, rows_deleted bigint, rows_kept bigint,
    oldest_kept timestamp_ntz
"""


@dataclass(frozen=True)
class Policy:
    """A table's retention policy. Rows with the same value in the ``unit`` column expire when the oldest one does."""

    time: str
    keep: timedelta
    unit: str | None = None

    def keeping(self, retention_period: timedelta) -> "Policy":
        """Return a copy of this policy with a different retention period."""
        return replace(self, keep=retention_period)

    def table(self, store: Store, name: str) -> Table:
        """Return the named table, partitioned by day on this policy's timestamp column."""
        return store.table(name, day_partition(self.time))


POLICIES = MappingProxyType(
    {
        "prediction_log": Policy("prediction_time", timedelta(days=30)),
        "alert_events": Policy("event_time", timedelta(days=30), unit="alert_id"),
        "telemetry_records": Policy("recorded_at", timedelta(hours=24)),
        "metric_points": Policy("recorded_at", timedelta(days=90)),
    }
)
EMBEDDING_POLICY = Policy("logged_at", timedelta(days=30))


def run_retention(
    store: Store,
    as_of: datetime,
    policies: Mapping[str, Policy] = POLICIES,
    dry_run: bool = False,
) -> DataFrame:
    """Delete expired rows and return row counts per table. A dry run returns the same counts without deleting."""
    tasks = (
        partial(_expire_table, store, name, policy, as_of, dry_run)
        for name, policy in policies.items()
    )
    return create_literal_df(
        store.spark, run_concurrently(store.spark, tasks), _REPORT_SCHEMA
    )


def expire_embeddings(
    store: Store, name: str, as_of: datetime, policy: Policy = EMBEDDING_POLICY
) -> DataFrame:
    """Delete expired embeddings and return per-model statistics on the deleted and retained rows."""
    table = policy.table(store, name)
    counts_before = stage(table.read().groupBy("model_name").count())
    _expire_table(store, name, policy, as_of, dry_run=False)
    stats_after = (
        table.read()
        .groupBy("model_name")
        .agg(
            F.count("*").alias("kept"),
            F.min(F.array_size("embedding")).alias("min_dimension"),
            F.max(F.array_size("embedding")).alias("max_dimension"),
            F.min(policy.time).alias("oldest_kept"),
        )
    )
    return (
        counts_before.join(stats_after, "model_name", "left")
        .fillna({"kept": 0})
        .select(
            "model_name",
            (F.col("count") - F.col("kept")).alias("removed"),
            *stats_after.columns[1:]
        )
    )


def _expire_table(
    store: Store, name: str, policy: Policy, as_of: datetime, dry_run: bool
) -> tuple:
    table = policy.table(store, name)
    cutoff = as_of - policy.keep
    existing_df = table.read()
    is_before_cutoff = F.col(policy.time) < timestamp_literal(cutoff)
    is_expired = F.col("_expired")

    if policy.unit is not None:
        expired_keys = stage_lookup(
            existing_df.where(is_before_cutoff)
            .select(policy.unit, F.lit(True).alias("_expired"))
            .distinct()
        )

    def flag_expired(df: DataFrame) -> DataFrame:
        if policy.unit is None:
            return df.withColumn("_expired", is_before_cutoff.eqNullSafe(True))
        return df.join(expired_keys, policy.unit, "left").fillna({"_expired": False})

    partition_stats = (
        flag_expired(existing_df)
        .groupBy(F.expr(day_partition(policy.time)).alias("day"))
        .agg(
            F.count_if(is_expired).alias("expired"),
            F.count_if(~is_expired).alias("kept"),
            F.min(F.when(~is_expired, F.col(policy.time))).alias("oldest"),
        )
        .collect()
    )
    num_deleted = sum(row.expired for row in partition_stats)
    num_retained = sum(row.kept for row in partition_stats)
    if not dry_run:
        # The time predicate is pushed down to the scan, which skips fully expired partitions.
        retention_filter = ~is_before_cutoff | F.col(policy.time).isNull()
        table.rewrite(
            [row.day for row in partition_stats if row.expired],
            lambda df: flag_expired(df.where(retention_filter))
            .where(~is_expired)
            .select(*df.columns),
        )
        for folder in store.written.intersection(table.superseded_folders()):
            filesystem.remove_scratch_dir(store.spark, folder)
    oldest_retained = min(
        (row.oldest for row in partition_stats if row.oldest), default=None
    )
    return (
        name,
        cutoff,
        num_deleted + num_retained,
        num_deleted,
        num_retained,
        oldest_retained,
    )
