"""Apply a NumPy kernel to pairs of rows from two tables that share a join key, in tiles of bounded size.

Each side of a group is split into blocks according to its row count, and the kernel is called once per pair of
blocks (a tile). Row pairs are only materialised within a tile, as a matrix; the kernel emits their summary.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelwatch.operators.staging import null_safe_join, stage_lookup, union_all
from keelwatch.session import get_parallelism

# Approximate number of matrix elements a kernel processes at a time, chosen to fit in the CPU cache.
_CHUNK_CELLS = 2**18

Kernel = Callable[[pa.Table, pa.Table], dict[str, object]]


class JoinSide(NamedTuple):
    """One side of a tiled join: a DataFrame, its row ID column and the target number of rows per block."""

    rows: DataFrame
    key: str
    block_rows: int


def map_tiles(
    left: JoinSide,
    right: JoinSide,
    by: Sequence[str],
    kernel: Kernel,
    schema: StructType | str,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``kernel`` to every tile of the groups present on both sides. It must return the columns of ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    sides = {"left": left, "right": right}
    tagged_keys = union_all(
        side.rows.select(*by, F.lit(name).alias("_side"))
        for name, side in sides.items()
    )
    block_counts = (
        F.ceil(F.count_if(F.col("_side") == name) / side.block_rows).alias(
            f"_{name}_blocks"
        )
        for name, side in sides.items()
    )
    blocks_per_group = stage_lookup(tagged_keys.groupBy(*by).agg(*block_counts))
    tile_keys = [*by, "_left_block", "_right_block"]

    def group_by_tile(name: str, other_name: str) -> GroupedData:
        tiled = (
            null_safe_join(sides[name].rows, blocks_per_group, by)
            .where("_left_blocks > 0 AND _right_blocks > 0")
            .withColumn(
                f"_{name}_block",
                F.pmod(F.xxhash64(sides[name].key), F.col(f"_{name}_blocks")),
            )
            .withColumn(
                f"_{other_name}_block",
                F.explode(
                    F.sequence(
                        F.lit(0).cast("long"), F.col(f"_{other_name}_blocks") - 1
                    )
                ),
            )
            .drop("_left_blocks", "_right_blocks")
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        return (
            tiled.toDF(*tiled.columns)
            .repartition(tasks or get_parallelism(tiled.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
        )

    def apply_kernel(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        if not left_block.num_rows or not right_block.num_rows:
            return arrow_schema.empty_table()
        return pa.table(kernel(left_block, right_block), schema=arrow_schema)

    return (
        group_by_tile("left", "right")
        .cogroup(group_by_tile("right", "left"))
        .applyInArrow(apply_kernel, schema)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a float64 matrix, with NaN for null elements."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def chunks(num_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Split rows into consecutive slices that are each small enough to process at once."""
    chunk_size = max(1, _CHUNK_CELLS // max(cells_per_row, 1))
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )
