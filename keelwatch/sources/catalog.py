"""Batch and streaming readers for the monitoring tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.session import prepare
from keelwatch.sources import filesystem
from keelwatch.sources.schemas import SCHEMAS
from keelwatch.sources.store import Store

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 16 * 2**30


def read_table(
    spark: SparkSession, data_dir: str | Store, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table from a store, or from ``data_dir/name.parquet`` (file or directory) with its declared schema.

    Set ``spread`` before expensive per-row work, such as parsing payloads; see :func:`ensure_min_parallelism`.
    """
    reader = prepare(spark).read.schema(SCHEMAS[name])
    df = (
        data_dir.table(name).read()
        if isinstance(data_dir, Store)
        else reader.parquet(f"{data_dir}/{name}.parquet")
    )
    return ensure_min_parallelism(df) if spread else df


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a Parquet table across all cores if it has fewer row groups than cores.

    Larger tables are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if (
        len(files) < num_cores
        and sum(filesystem.count_row_groups(spark, file) for file in files) < num_cores
    ):
        return df.repartition(num_cores, df.columns[0])
    return df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the existing and new files of ``data_dir/name.parquet``. Each micro-batch has at least one file."""
    reader = (
        prepare(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
    )
    if filesystem.is_directory(spark, f"{data_dir}/{name}.parquet"):
        return reader.parquet(f"{data_dir}/{name}.parquet")
    # The file source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
