"""k-nearest-neighbour (kNN) join: find the k closest candidates for each query.

Neither side is broadcast or collected, and a pair is emitted only if it could be in the top k. Candidates are
partitioned into cells of bounded size. In an exact search, each query first scans its own cell to get an upper bound
on its k-th distance, then scans only the cells within that bound. An approximate search takes the bound from several
cells and prunes cells that are only marginally within it. In both modes, the number of cells scanned depends on the
data, and a query's result is independent of the other queries.

Building cells takes several shuffles of the candidates, so small query sets use a brute-force scan of every candidate
block instead. Multiple metrics share the same tiles unless they need different cells.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelwatch.functions.numeric import any_of
from keelwatch.operators.similarity.cells import CellTree
from keelwatch.operators.similarity.metrics import Metric
from keelwatch.operators.similarity.tile_search import top_k_pairs
from keelwatch.operators.staging import stage, stage_with_metric, union_all
from keelwatch.operators.tiles import JoinSide, map_tiles, to_matrix
from keelwatch.session import run_concurrently, get_parallelism

_PAIR_SCHEMA = "_metric smallint, query_id bigint, neighbour_id bigint, distance double"
# During a tile search, each pair is stored as a query index, a candidate index and a distance.
_VALUES_PER_PAIR = 3
# Default limits on the number of rows and vector elements on each side of a tile.
_TILE_ROWS, _TILE_NUMBERS = 2**18, 2**23
_MIN_BLOCK_ROWS = 2_048
_SMALL_QUERY_COUNT = 2**15


@dataclass(frozen=True)
class Effort:
    """Partitioning and accuracy settings for a search, which is exact unless ``enough`` or ``reach`` is set.

    A query first scans its own cell or, if ``probes`` is set, ``max(probes, k)`` nearby cells. It stops early if they
    contain k candidates within distance ``enough``. Otherwise it scans every cell within ``reach`` times the current
    k-th distance, so no neighbour within that radius is missed. Cell and tile sizes are derived from the data
    unless set explicitly.
    """

    probes: int | None = None
    enough: float = -math.inf
    cell_rows: int | None = None
    tile_rows: int | None = None
    reach: float = 1.0


APPROXIMATE = Effort(probes=16, cell_rows=512, reach=0.25)


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric | Mapping[str, Metric],
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
    effort: Effort = Effort(),
) -> DataFrame:
    """Return each query's k nearest candidates as ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``distance``.

    ``queries`` needs a ``query_id`` and ``candidates`` a ``neighbour_id``, each with a ``vector``. Only rows with equal
    ``by`` columns are compared, and ties go to the lower id. ``carry`` lists candidate columns to pass through.
    If ``metric`` maps names to metrics, results are ranked per metric and labelled in a ``metric`` column.
    """
    return NeighbourJoin.of(queries, candidates, by, carry).nearest(k, metric, effort)


@dataclass(frozen=True)
class NeighbourJoin:
    """Inputs of :func:`nearest`, staged and counted once for reuse across searches."""

    queries: DataFrame
    candidates: DataFrame
    by: tuple[str, ...]
    carry: tuple[str, ...]
    query_count: int
    largest_group: int
    dimension: int

    @classmethod
    def of(
        cls,
        queries: DataFrame,
        candidates: DataFrame,
        by: Sequence[str] = (),
        carry: Sequence[str] = (),
    ) -> "NeighbourJoin":
        """Stage the columns needed for searching. If ``by`` is empty, all rows form one group."""
        if not by:
            queries, candidates = (
                df.withColumn("_group", F.lit(0)) for df in (queries, candidates)
            )
            by = ["_group"]
        (queries, query_count), (candidates, max_group_size) = run_concurrently(
            queries.sparkSession,
            [
                lambda: stage_with_metric(
                    queries.select(*by, "query_id", "vector"), F.count("*")
                ),
                lambda: stage_with_metric(
                    candidates.select(*by, "neighbour_id", "vector", *carry),
                    F.count("*"),
                ),
            ],
        )
        if by and max_group_size:
            max_group_size = (
                candidates.groupBy(*by).count().agg(F.max("count")).first()[0]
            )
        dimension = (
            candidates.select(F.size("vector")).first()[0] if max_group_size else 1
        )
        return cls(
            queries,
            candidates,
            tuple(by),
            tuple(carry),
            query_count,
            max_group_size,
            dimension or 1,
        )

    def nearest(
        self, k: int, metric: Metric | Mapping[str, Metric], effort: Effort = Effort()
    ) -> DataFrame:
        """See :func:`nearest`."""
        if k < 1:
            raise ValueError("A search needs k of at least 1")
        tile_rows = effort.tile_rows or min(
            _TILE_ROWS, math.ceil(_TILE_NUMBERS / self.dimension)
        )
        needs_cells = effort.probes or self.query_count > min(
            tile_rows, _SMALL_QUERY_COUNT
        )
        cell_rows = effort.cell_rows or (
            2 * tile_rows if needs_cells else self.largest_group
        )
        is_partitioned = self.largest_group > cell_rows
        candidates = (
            self._without_surplus_copies(k) if is_partitioned else self.candidates
        )
        metrics_by_name, label_cols = (
            (metric, ["metric"]) if isinstance(metric, Mapping) else ({"": metric}, [])
        )

        def search_metric_group(names: list[str]) -> DataFrame:
            metrics = tuple(metrics_by_name[name] for name in names)
            tree = CellTree.grow(
                candidates, metrics[0], self.by, cell_rows, self.largest_group
            )
            search = _NeighbourSearch(
                k,
                metrics,
                self.by,
                self.carry,
                *self._tile_shape(k, len(metrics), tile_rows, is_partitioned),
            )
            neighbours = search.through(tree, self.queries, effort)
            neighbours = (
                neighbours.withColumn("metric", search.per_metric(names))
                if label_cols
                else neighbours
            )
            return neighbours.select(
                "query_id", *label_cols, "rank", "neighbour_id", "distance", *self.carry
            )

        metric_groups = (
            _group_metrics_by_tree(metrics_by_name)
            if is_partitioned
            else [list(metrics_by_name)]
        )
        return union_all(
            run_concurrently(
                self.queries.sparkSession,
                (partial(search_metric_group, names) for names in metric_groups),
            )
        )

    def _block_rows(self) -> int:
        """Return a block size that gives every core a tile. Square tiles minimise row replication."""
        cores = self.queries.sparkSession.sparkContext.defaultParallelism
        row_counts = (self.query_count, self.largest_group)
        return max(
            math.isqrt(math.prod(row_counts) // cores),
            math.ceil(max(row_counts) / cores),
            _MIN_BLOCK_ROWS,
        )

    def _tile_shape(
        self, k: int, metric_count: int, tile_rows: int, is_partitioned: bool
    ) -> tuple[int, int]:
        """Return the maximum queries and candidates per tile, so that extra metrics do not grow a full tile's output.

        Each candidate block emits k pairs per query and metric. Unless cells determine the blocks, a multi-metric search
        therefore halves the queries per tile and uses the memory saved on their vectors and pairs for more candidates.
        """
        query_rows = candidate_rows = min(tile_rows, self._block_rows())
        if metric_count > 1 and not is_partitioned:
            query_rows = math.ceil(candidate_rows / 2)
            freed_rows = max(min(self.query_count, candidate_rows) - query_rows, 0)
            candidate_rows += freed_rows + freed_rows * k * _VALUES_PER_PAIR // (
                self.dimension + len(self.carry)
            )
        return min(query_rows, math.ceil(tile_rows / metric_count)), min(
            candidate_rows, tile_rows
        )

    def _without_surplus_copies(self, k: int) -> DataFrame:
        """Keep the k lowest ids per distinct vector. Other duplicates are never returned and cannot be split into cells.

        Spark also applies this limit before the shuffle, so a heavily duplicated vector does not cause skew.
        """
        duplicates_window = Window.partitionBy(
            F.xxhash64("vector"), *self.by, "vector"
        ).orderBy("neighbour_id")
        numbered_df = self.candidates.withColumn(
            "copy", F.row_number().over(duplicates_window)
        )
        return stage(numbered_df.where(F.col("copy") <= k).drop("copy"))


def _group_metrics_by_tree(metrics: Mapping[str, Metric]) -> list[list[str]]:
    """Group the names of metrics that can share a cell tree."""
    groups = defaultdict(list)
    for name, metric in metrics.items():
        groups[metric.geometry].append(name)
    return list(groups.values())


@dataclass(frozen=True)
class _NeighbourSearch:
    k: int
    metrics: tuple[Metric, ...]
    by: tuple[str, ...]
    carry: tuple[str, ...]
    query_rows: int
    candidate_rows: int

    @property
    def limits(self) -> list[str]:
        """Names of the columns holding each query's distance limit, one per metric."""
        return [f"_limit_{metric_idx}" for metric_idx in range(len(self.metrics))]

    @property
    def is_shared(self) -> bool:
        """Whether the search has multiple metrics. Only then do pairs include the ``_metric`` index column."""
        return len(self.metrics) > 1

    def tasks(self, spark: SparkSession) -> int:
        """Return the task count, scaled by the number of metrics so that the rows sorted per task do not increase."""
        return len(self.metrics) * get_parallelism(spark)

    def per_metric(self, values: list) -> Column:
        """Return a column that selects the entry of ``values`` for each pair's metric."""
        return F.lit(values)[F.col("_metric")] if self.is_shared else F.lit(values[0])

    def through(self, tree: CellTree, queries: DataFrame, effort: Effort) -> DataFrame:
        """Find each query's top k by scanning its initial cells, then any other cells within its search radius."""
        queries = queries.withColumns(dict.fromkeys(self.limits, F.lit(math.inf)))
        if effort.probes:
            initial_probes = tree.closest_cells(queries, max(effort.probes, self.k))
            query_state = initial_probes.groupBy(*queries.columns).agg(
                F.collect_set("cell").alias("homes")
            )
        else:
            initial_probes = tree.home_cells(queries)
            query_state = initial_probes.withColumn("homes", F.array("cell"))
        initial_top_k = self.best(self.compare(initial_probes, tree.members))
        if not tree.levels:
            return initial_top_k
        initial_top_k = stage(initial_top_k)
        kth_neighbours = initial_top_k.where(F.col("rank") == self.k)
        query_state = query_state.select(*queries.columns, "homes")
        for limit_col in self.limits:
            bounds = kth_neighbours.where(
                self.per_metric(self.limits) == limit_col
            ).select("query_id", "distance")
            query_state = query_state.join(bounds, "query_id", "left")
            query_state = query_state.withColumn(
                limit_col, F.coalesce("distance", limit_col)
            ).drop("distance")
        pending_queries = query_state.where(
            any_of(F.col(limit_col) > effort.enough for limit_col in self.limits)
        )
        cells_in_range = tree.cells_within_limit(
            pending_queries, dict(zip(self.limits, self.metrics)), effort.reach
        )
        remaining_probes = cells_in_range.where("NOT array_contains(homes, cell)")
        return self.best(
            initial_top_k.drop("rank").unionByName(
                self.compare(remaining_probes, tree.members)
            )
        )

    def compare(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return each query's top k pairs within its distance limit, for each metric and each tile of its cell."""
        schema = StructType(
            [
                *StructType.fromDDL(_PAIR_SCHEMA),
                *(candidates.schema[name] for name in self.carry),
            ]
        )
        join_keys = [*self.by, "cell"]
        pairs = map_tiles(
            JoinSide(
                queries.select(*join_keys, "query_id", "vector", *self.limits),
                "query_id",
                self.query_rows,
            ),
            JoinSide(
                candidates.select(*join_keys, "neighbour_id", "vector", *self.carry),
                "neighbour_id",
                self.candidate_rows,
            ),
            join_keys,
            self._best_in_tile,
            schema,
            self.tasks(queries.sparkSession),
        )
        return pairs if self.is_shared else pairs.drop("_metric")

    def best(self, pairs: DataFrame) -> DataFrame:
        partition_cols = ["query_id"]
        if self.is_shared:
            partition_cols.append("_metric")
            # Partition by query_id alone so that any later grouping that includes it avoids another shuffle.
            pairs = pairs.repartition(self.tasks(pairs.sparkSession), "query_id")
        # Match the NumPy rounding used within tiles. Spark's round would resolve some ties differently.
        scale = self.per_metric([10.0**metric.decimals for metric in self.metrics])
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.rint(F.col("distance") * scale) / scale, "neighbour_id"
        )
        return pairs.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= self.k
        )

    def _best_in_tile(self, left: pa.Table, right: pa.Table) -> dict[str, object]:
        ids = right["neighbour_id"].to_numpy()
        queries = to_matrix(left["vector"])
        candidates = to_matrix(right["vector"])

        def search_with_metric(metric_idx: int) -> pa.Table:
            limits = left[self.limits[metric_idx]].to_numpy()
            query_idx, candidate_idx, distances = top_k_pairs(
                queries, limits, candidates, ids, self.k, self.metrics[metric_idx]
            )
            return pa.table(
                {
                    "_metric": np.full(len(query_idx), metric_idx, np.int16),
                    "query_id": left["query_id"].take(query_idx),
                    "neighbour_id": ids[candidate_idx],
                    "distance": distances,
                    **{name: right[name].take(candidate_idx) for name in self.carry},
                }
            )

        pairs = pa.concat_tables(map(search_with_metric, range(len(self.metrics))))
        return dict(zip(pairs.column_names, pairs.columns))
