"""Skew-resistant running totals, row numbers and rolling windows.

``Window.partitionBy(group)`` sorts a whole group in one task. These operators split the rows into range
partitions of similar size instead, so a skewed group spans many partitions. Each partition is windowed
independently, starting from an offset row that aggregates the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keelwatch.functions.clock import MINUTE, time_bucket_index
from keelwatch.operators.staging import join_group_summary, stage_with_metric, union_all

RANGE_PARTITION_ID = "_slice"
SortOrder = Sequence[Column | str]

_FRAME_BLOCK_ROWS = 65_536


def range_partition(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Stage the rows with a partition ID that increases with the sort order. Equal sort keys share a partition."""
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        RANGE_PARTITION_ID, F.spark_partition_id()
    )
    staged, max_partition_id = stage_with_metric(partitioned, F.max(RANGE_PARTITION_ID))
    return staged.withMetadata(
        RANGE_PARTITION_ID, {"slices": (max_partition_id or 0) + 1}
    )


@dataclass(frozen=True)
class CumulativeAggregator:
    """Cumulative aggregates over the ordered rows of each group.

    ``sums``, ``peaks`` and ``totals`` map output column names to the inputs of running sums, running maxima and
    group totals respectively. ``exclusive`` excludes the current row from the running sums and maxima. Set
    ``reverse`` when ``order`` is the opposite of the range partitioning order.
    """

    by: Sequence[str]
    order: SortOrder
    sums: Mapping[str, Column] = field(default_factory=dict)
    peaks: Mapping[str, Column] = field(default_factory=dict)
    totals: Mapping[str, Column] = field(default_factory=dict)
    exclusive: bool = False
    reverse: bool = False

    def openings(self, rows: DataFrame) -> DataFrame:
        """Return one offset row per group and partition, with aggregates of preceding partitions and group totals."""
        window = Window.partitionBy(*self.by).orderBy(
            F.desc(RANGE_PARTITION_ID) if self.reverse else F.asc(RANGE_PARTITION_ID)
        )
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_aggs = self._folds()
        total_aggs = {name: F.sum(name) for name in self.totals}
        return (
            rows.groupBy(*self.by, RANGE_PARTITION_ID)
            .agg(
                *(agg.alias(name) for name, agg in (running_aggs | total_aggs).items())
            )
            .withColumns(
                {name: agg.over(preceding_frame) for name, agg in running_aggs.items()}
            )
            .withColumns(
                {name: total.over(full_frame) for name, total in total_aggs.items()}
            )
        )

    def columns(self, has_openings: bool) -> dict[str, Column]:
        """Build the per-partition window expressions. A partition's offset row sorts before its data rows."""
        window = Window.partitionBy(*self.by, RANGE_PARTITION_ID).orderBy(
            "_is_data", *self.order
        )
        running_frame = window.rowsBetween(
            Window.unboundedPreceding, -1 if self.exclusive else 0
        )
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            name: agg.over(running_frame) for name, agg in self._folds().items()
        } | {
            name: (
                F.first(name, ignorenulls=True).over(running_frame)
                if has_openings
                else F.sum(name).over(full_frame)
            )
            for name in self.totals
        }

    def _folds(self) -> dict[str, Column]:
        return {name: F.sum(name) for name in self.sums} | {
            name: F.max(name) for name in self.peaks
        }


def running(rows: DataFrame, *walks: CumulativeAggregator) -> DataFrame:
    """Add the columns of each cumulative aggregator, using one task per partition.

    ``rows`` must already be partitioned by :func:`range_partition` on the aggregators' sort order.
    """
    for aggregator in walks:
        rows = rows.withColumns(
            {**aggregator.sums, **aggregator.peaks, **aggregator.totals}
        )
    num_partitions = rows.schema[RANGE_PARTITION_ID].metadata["slices"]
    df = rows.withColumn("_is_data", F.lit(True))
    if num_partitions > 1:
        df = union_all(
            [df, *(aggregator.openings(rows) for aggregator in walks)]
        ).repartitionById(num_partitions, RANGE_PARTITION_ID)
    columns = {
        name: column
        for aggregator in walks
        for name, column in aggregator.columns(has_openings=num_partitions > 1).items()
    }
    return df.withColumns(columns).where("_is_data").drop("_is_data")


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    position: str = "position",
    total: str = "total",
) -> DataFrame:
    """Add the 1-based row number within each group as ``position`` and the group's row count as ``total``."""
    row_counter = CumulativeAggregator(
        group_cols, order_by, sums={position: F.lit(1)}, totals={total: F.lit(1)}
    )
    return running(range_partition(rows, *group_cols, *order_by), row_counter).drop(
        RANGE_PARTITION_ID
    )


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: Column | int,
    bucket: Column,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position`` and the group's ``total`` row count.

    ``bucket`` is a coarse index that must increase with the sort order. Row counts per bucket identify the
    cutoff bucket, so only rows up to and including that bucket are shuffled.
    """
    rows = rows.withColumn("_band", bucket)
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_band")
    ) - F.col("count")
    cutoffs = (
        rows.groupBy(*group_cols, "_band")
        .count()
        .withColumn("_needed", preceding_count < limit)
        .groupBy(*group_cols)
        .agg(
            F.max(F.when(F.col("_needed"), F.col("_band"))).alias("_last"),
            F.sum("count").alias("_rows"),
        )
    )
    candidates = (
        join_group_summary(rows, cutoffs, group_cols)
        .where(F.col("_band") <= F.col("_last"))
        .drop("_band", "_last")
    )
    return (
        with_row_number(candidates, group_cols, order_by)
        .where(F.col("position") <= limit)
        .withColumn("total", F.col("_rows"))
        .drop("_rows")
    )


def latest_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    tiebreaker: Column | str,
    limit: int,
) -> DataFrame:
    """Return the latest ``limit`` rows of each group. See :func:`top_n_per_group`."""
    return top_n_per_group(
        rows,
        group_cols,
        [F.desc(time_col), tiebreaker],
        limit,
        -time_bucket_index(time_col, MINUTE),
    )


def oldest(
    rows: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    tiebreaker: Column | str,
    limit: int,
) -> DataFrame:
    """Return the earliest ``limit`` rows of each group. See :func:`top_n_per_group`."""
    return top_n_per_group(
        rows,
        group_cols,
        [time_col, tiebreaker],
        limit,
        time_bucket_index(time_col, MINUTE),
    )


def last_per_key(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Deduplicate to each key's last row in sort order and add ``extra_aggs``, using map-side aggregation."""
    value_cols = [
        name for name in rows.columns if name not in key_cols and name not in order_by
    ]
    last_rows = rows.groupBy(*key_cols).agg(
        F.max_by(F.struct(*order_by, *value_cols), F.struct(*order_by)).alias("_row"),
        *extra_aggs,
    )
    extra_cols = last_rows.columns[len(key_cols) + 1 :]
    return last_rows.select(*key_cols, "_row.*", *extra_cols).select(
        *rows.columns, *extra_cols
    )


def with_rolling_columns(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = _FRAME_BLOCK_ROWS,
) -> DataFrame:
    """Add ``position`` and window columns that look back at most ``lookback`` rows within a group.

    Each group is split into overlapping blocks that include the last ``lookback`` rows of the previous block.
    """
    if lookback > block_rows:
        raise ValueError("A frame cannot reach back farther than one block")
    current_block = F.floor((F.col("position") - 1) / block_rows)
    last_block = F.floor((F.col("position") - 1 + lookback) / block_rows)
    return (
        with_row_number(rows, group_cols, order_by)
        .withColumn("_block", F.explode(F.sequence(current_block, last_block)))
        .withColumns(
            dict(
                build_columns(
                    Window.partitionBy(*group_cols, "_block").orderBy("position")
                )
            )
        )
        .where(F.col("_block") == current_block)
        .drop("_block", "total")
    )
