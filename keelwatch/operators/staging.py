"""Helpers for checkpointing intermediate results and joining to summary tables of unknown size."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelwatch.functions.numeric import all_of, as_column, total
from keelwatch.session import run_concurrently, new_scratch_path, get_checkpoint_dir

BROADCAST_BYTES = 64 * 2**20


def stage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it is computed once and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_with_metric(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, int | None]:
    """:func:`stage` a DataFrame and compute an integer aggregate in the same pass."""
    # Avoid Observation: in Spark 4.1 it makes the session, and therefore fitted MLlib models, unserialisable.
    observed_df = rows.observe("staged", agg_expr)
    staged_df = stage(observed_df)
    return staged_df, observed_df._jdf.queryExecution().observedMetrics().apply(
        "staged"
    ).get(0)


def stage_as_parquet(rows: DataFrame, purpose: str = "staged") -> DataFrame:
    """Like :func:`stage`, but write Parquet so that readers of wide tables benefit from column pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`stage` independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, (partial(stage, df) for df in dfs))


def choose_join_hint(table: DataFrame) -> str:
    """Return a join hint for a staged or stored table: broadcast if its estimated size is within ``BROADCAST_BYTES``.

    Larger tables use a sort-merge join, where adaptive query execution handles skewed keys.
    """
    return _join_hint_for_size(table.agg(_estimate_size_bytes(table)).first()[0])


def stage_with_join_hint(table: DataFrame) -> tuple[DataFrame, str]:
    """:func:`stage` a table and choose its join hint in the same pass. See :func:`choose_join_hint`."""
    staged_df, size = stage_with_metric(table, _estimate_size_bytes(table))
    return staged_df, _join_hint_for_size(size)


def stage_lookup(table: DataFrame) -> DataFrame:
    """Stage a lookup table and apply a join hint, broadcasting it if it is small enough."""
    staged_df, join_hint = stage_with_join_hint(table)
    return staged_df.hint(join_hint)


def null_safe_join(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other, as they do in ``groupBy``."""
    if not join_keys:
        raise ValueError("A join needs at least one key")
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(join_keys)}
    condition = all_of(
        as_column(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary without shuffling a whole group to one task, as a window would."""
    return null_safe_join(rows, stage_lookup(summary), join_keys, how)


def semi_join(rows: DataFrame, other: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key has a null-safe match in ``other``."""
    return join_group_summary(
        rows, other.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def anti_join(rows: DataFrame, other: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key has no null-safe match in ``other``."""
    return join_group_summary(
        rows, other.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _estimate_size_bytes(table: DataFrame) -> Column:
    row_as_string = F.struct(*map(as_column, table.columns)).cast("string")
    return total(F.octet_length(row_as_string) + 8 * (len(table.columns) + 1))


def _join_hint_for_size(size: int) -> str:
    return "broadcast" if size <= BROADCAST_BYTES else "merge"
