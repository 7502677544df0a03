"""Helpers for reading corpus tables and materializing corpus-sized intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.numeric import as_column
from keelwatch.operators.staging import stage_as_parquet
from keelwatch.session import prepare
from keelwatch.sources.catalog import ensure_min_parallelism

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``data_dir/name.parquet`` without enforcing a schema. ``spread`` repartitions a small table to use all cores."""
    table = prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")
    return ensure_min_parallelism(table) if spread else table


def materialize(df: DataFrame, stage_name: str) -> DataFrame:
    """Stage ``df`` as Parquet in the shared directory and have Spark clean up its shuffle files immediately.

    A pipeline's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stage_as_parquet(df, stage_name)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def passthrough_columns(df: DataFrame) -> list[Column]:
    """Alias all columns to temporary names to avoid collisions with an operator's working columns."""
    return [as_column(name).alias(f"_carried_{i}") for i, name in enumerate(df.columns)]


def restore_columns(
    df: DataFrame, original: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the :func:`passthrough_columns` under their original names, plus ``extra_columns``.

    An extra column replaces an original column with the same name.
    """
    columns = {
        name.lower(): F.col(f"_carried_{i}").alias(name)
        for i, name in enumerate(original.columns)
    }
    return df.select(
        *(columns | {name: F.col(name) for name in extra_columns}).values()
    )


def document_key() -> Column:
    """Return a composite key of doc_id and text hash, which identifies documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("content"),
    ).alias("key")
