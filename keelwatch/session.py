"""Spark session setup and helpers for the shared checkpoint directory."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkFiles
from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of failing to parse the payload.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap the Arrow batch size to limit Python worker memory usage on long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Sketches are grouped by model and feature. Above this many per task, Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for this library. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("keelwatch").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings required by the operators to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder that every executor can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then works inside the scratch space that Spark is
    configured with, which Spark frees when the session ends.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if context.getCheckpointDir() is None:
        is_local = context.master == "local" or context.master.startswith("local[")
        if not configured_dir and not is_local:
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or f"{SparkFiles.getRootDirectory()}/checkpoints"
        )
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages limited by CPU rather than data size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
