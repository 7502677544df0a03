"""A hierarchical k-means index that partitions search candidates into cells and routes queries to them.

Oversized cells are split by k-means into a bounded number of children, level by level. The number of cells therefore
scales with the data, and the depth is logarithmic. Centroids are stored in ordinary DataFrames: they are fitted on
executors and matched to their cell's vectors with a shuffle join, so nothing is collected or broadcast.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from keelwatch.functions.randomness import DEFAULT_SEED, uniform
from keelwatch.operators.similarity.metrics import CellBounds, Metric, squared_distances
from keelwatch.operators.staging import (
    join_group_summary,
    null_safe_join,
    stage,
    stage_with_metric,
    union_all,
)
from keelwatch.operators.tiles import JoinSide, chunks, map_tiles, to_matrix

MAX_CHILDREN = 64

# Target child size as a fraction of the maximum cell size, so that few children need to be split again.
_FILL_FACTOR = 0.25
_SAMPLE_ROWS = 32 * MAX_CHILDREN
_LLOYD_ITERATIONS = 6
_ROUTING_BLOCK_ROWS = 16_384
_ASSIGNMENT_SCHEMA = (
    StructType().add("cell", "string").add("is_leaf", "boolean").add("offset", "double")
)

# Maps a block of rows and their cell's children to (row indices, child indices, distances), sorted by row index.
_CellSelector = Callable[
    [pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class CellTree:
    """A k-means tree: ``members`` maps candidates to their leaf ``cell``, and ``levels`` holds each level's children.

    Each ``by`` group has its own tree, which depends only on the candidates and never on the queries.
    """

    metric: Metric
    by: tuple[str, ...]
    levels: list[DataFrame]
    members: DataFrame

    @classmethod
    def grow(
        cls,
        candidates: DataFrame,
        metric: Metric,
        by: Sequence[str],
        cell_rows: int,
        largest_size: int,
    ) -> "CellTree":
        """Split cells until each fits ``cell_rows`` or is indivisible. ``largest_size`` is the largest group's size."""
        key = [*by, "cell"]
        levels = []
        leaf_dfs = []
        pending_df = _assign_to_root(candidates)
        while largest_size > cell_rows:
            centroids = stage(_fit_centres(pending_df, metric, key, cell_rows))
            assigned_df = stage(
                _explode_assignments(
                    _route_to_children(
                        pending_df, centroids, key, _nearest_cell_selector(metric)
                    )
                )
            )
            children = null_safe_join(
                centroids.drop("is_leaf"),
                _compute_cell_bounds(assigned_df, metric, by),
                [*by, "child"],
            )
            size = F.col("size")
            is_leaf = (size <= cell_rows) | (
                F.count("*").over(Window.partitionBy(*key)) == 1
            )
            max_non_leaf_size = F.max(F.when(F.col("is_leaf"), 0).otherwise(size))
            children, largest_size = stage_with_metric(
                children.withColumn("is_leaf", is_leaf), max_non_leaf_size
            )
            levels.append(children)
            pending_df = assigned_df
            if largest_size:
                leaf_flags = children.select(
                    *by, F.col("child").alias("cell"), "is_leaf"
                )
                assigned_df = join_group_summary(
                    assigned_df.drop("is_leaf"), leaf_flags, key
                )
                leaf_dfs.append(assigned_df.where("is_leaf"))
                pending_df = assigned_df.where("NOT is_leaf")
        return cls(metric, tuple(by), levels, union_all([*leaf_dfs, pending_df]))

    def home_cells(self, queries: DataFrame) -> DataFrame:
        """Assign each query to the leaf ``cell`` it would belong to as a candidate."""
        return self._route(queries, _nearest_cell_selector(self.metric))

    def cells_within_limit(
        self, queries: DataFrame, limits: Mapping[str, Metric], reach: float = 1.0
    ) -> DataFrame:
        """Return a row per query and ``cell`` that may hold a candidate within ``reach`` times any distance limit.

        ``limits`` maps each limit column to its metric, which must have the same geometry as the tree's metric.
        Negative limits, which inner products can produce, are not lengths and so are not scaled down by ``reach``.
        """
        metric = self.metric

        def select_within_limit(
            block: pa.Table, children: pa.Table
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            vectors = metric.prepare(to_matrix(block["vector"]))
            centroids, low, high = (
                to_matrix(children[name]) for name in ("centre", "low", "high")
            )
            bounds = CellBounds(centroids, children["radius"].to_numpy(), low, high)
            distances = np.full((block.num_rows, children.num_rows), np.inf)
            for name, limit_metric in limits.items():
                limit = block[name].to_numpy()
                row_idx, child_idx, min_distances = find_candidate_cells(
                    limit_metric, vectors, np.minimum(limit, reach * limit), bounds
                )
                distances[row_idx, child_idx] = min_distances
            row_idx, child_idx = np.nonzero(distances < np.inf)
            return row_idx, child_idx, distances[row_idx, child_idx]

        return self._route(queries, select_within_limit)

    def closest_cells(self, queries: DataFrame, count: int) -> DataFrame:
        """Return a row per query and cell, using a beam search that keeps the ``count`` closest centroids per level."""
        metric = self.metric

        def select_closest(
            block: pa.Table, children: pa.Table
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            vectors = metric.prepare(to_matrix(block["vector"]))
            centroids = to_matrix(children["centre"])
            distances = np.column_stack(
                [metric.paired(vectors, centroid[None]) for centroid in centroids]
            )
            child_idx = np.argsort(distances, axis=1, kind="stable")[:, :count]
            row_idx = np.repeat(np.arange(len(vectors)), child_idx.shape[1])
            return row_idx, child_idx.ravel(), distances[row_idx, child_idx.ravel()]

        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("offset", "cell")
        )
        return self._route(
            queries,
            select_closest,
            lambda df: df.withColumn("is_close", rank <= count).where("is_close"),
        )

    def _route(
        self, queries: DataFrame, selector: _CellSelector, prune: Callable | None = None
    ) -> DataFrame:
        df = _assign_to_root(queries)
        for children in self.levels:
            routed_df = _route_to_children(
                df.where("NOT is_leaf"), children, [*self.by, "cell"], selector
            )
            if prune:
                df = stage(
                    prune(
                        df.where("is_leaf").unionByName(_explode_assignments(routed_df))
                    ).select(df.columns)
                )
            else:
                df = df.where("is_leaf").unionByName(
                    _explode_assignments(stage(routed_df))
                )
        return df


def _assign_to_root(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"cell": F.lit(""), "is_leaf": F.lit(False), "offset": F.lit(0.0)}
    )


def _route_to_children(
    df: DataFrame, children: DataFrame, key: Sequence[str], selector: _CellSelector
) -> DataFrame:
    """Add each row's selected child cells as a ``places`` array, which avoids duplicating its vector."""

    def route_block(block: pa.Table, siblings: pa.Table) -> dict[str, object]:
        siblings = siblings.sort_by("child")
        row_idx, child_idx, distances = selector(block, siblings)
        selected = (
            siblings[name].combine_chunks().take(child_idx)
            for name in ("child", "is_leaf")
        )
        assignments = pa.StructArray.from_arrays(
            [*selected, distances], _ASSIGNMENT_SCHEMA.names
        )
        offsets = np.searchsorted(row_idx, np.arange(block.num_rows + 1)).astype(
            np.int32
        )
        return {name: block[name] for name in base_schema.names} | {
            "places": pa.ListArray.from_arrays(offsets, assignments)
        }

    base_schema = df.drop(*_ASSIGNMENT_SCHEMA.names).schema
    id_col = "query_id" if "query_id" in df.columns else "neighbour_id"
    schema = StructType(
        [*base_schema, StructField("places", ArrayType(_ASSIGNMENT_SCHEMA))]
    )
    return map_tiles(
        JoinSide(df, id_col, _ROUTING_BLOCK_ROWS),
        JoinSide(children, "child", MAX_CHILDREN),
        key,
        route_block,
        schema,
    )


def _explode_assignments(df: DataFrame) -> DataFrame:
    return df.select("*", F.inline("places")).drop("places")


def _nearest_cell_selector(metric: Metric) -> _CellSelector:
    def select_nearest(
        block: pa.Table, children: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = metric.prepare(to_matrix(block["vector"]))
        centroids = to_matrix(children["centre"])
        vectors = np.where(
            np.isnan(vectors), to_matrix(children["far_away"])[0], vectors
        )
        labels = nearest_centre(vectors, centroids)
        return (
            np.arange(len(vectors)),
            labels,
            np.linalg.norm(vectors - centroids[labels], axis=1),
        )

    return select_nearest


def _fit_centres(
    members: DataFrame, metric: Metric, key: Sequence[str], cell_rows: int
) -> DataFrame:
    """Fit each cell's child centroids on a bounded sample. The centroids only affect how the work is partitioned."""
    centroid_schema = StructType.fromDDL(
        "number int, centre array<double>, far_away array<double>"
    )

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        vectors = metric.prepare(to_matrix(sample["vector"]))
        sentinel = missing_value_sentinel(vectors)
        num_clusters = min(
            math.ceil(sample["count"][0].as_py() / (_FILL_FACTOR * cell_rows)),
            MAX_CHILDREN,
        )
        centroids = k_means(
            np.where(np.isnan(vectors), sentinel, vectors), num_clusters
        )
        columns = [
            pa.array(range(len(centroids)), pa.int32()),
            list(centroids),
            [sentinel] * len(centroids),
        ]
        return pa.table(
            [*sample.select(key).take([0] * len(centroids)).columns, *columns],
            [*key, *centroid_schema.names],
        )

    random_value = uniform(DEFAULT_SEED, "cell", "neighbour_id")
    counted_df = join_group_summary(
        members.select(*key, "vector", random_value.alias("draw")),
        members.groupBy(*key).count(),
        key,
    )
    sample = counted_df.where(F.col("draw") * F.col("count") < _SAMPLE_ROWS)
    centroids = sample.groupBy(*key).applyInArrow(
        fit, StructType([*members.select(*key).schema, *centroid_schema])
    )
    return centroids.withColumns(
        {"child": F.concat_ws("/", "cell", "number"), "is_leaf": F.lit(False)}
    )


def _compute_cell_bounds(
    assigned_df: DataFrame, metric: Metric, by: Sequence[str]
) -> DataFrame:
    """Compute each child cell's size, radius and (if the metric uses one) bounding box from all its members."""
    vector = F.col("vector")
    box_dims = range(
        assigned_df.select(F.size(vector)).first()[0] if metric.uses_boxes else 0
    )
    low = F.array(
        *(F.min(F.coalesce(vector[index], F.lit(-np.inf))) for index in box_dims)
    )
    high = F.array(
        *(F.max(F.coalesce(vector[index], F.lit(np.inf))) for index in box_dims)
    )
    return assigned_df.groupBy(*by, F.col("cell").alias("child")).agg(
        F.count("*").alias("size"),
        F.max("offset").alias("radius"),
        low.cast("array<double>").alias("low"),
        high.cast("array<double>").alias("high"),
    )


def find_candidate_cells(
    metric: Metric, vectors: np.ndarray, limits: np.ndarray, bounds: CellBounds
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (vector, cell) index pairs that may have a candidate within the limit, and their minimum distances."""
    min_distances = np.concatenate(
        [
            metric.least(vectors[batch], bounds)
            for batch in chunks(len(vectors), bounds.centres.size)
        ]
    )
    row_idx, cell_idx = np.nonzero(
        min_distances < (limits + 1e-5 * (1 + abs(limits)))[:, None]
    )
    return row_idx, cell_idx, min_distances[row_idx, cell_idx]


def missing_value_sentinel(vectors: np.ndarray) -> np.ndarray:
    """Return an outlying fill value per dimension, so vectors with the same missing coordinates cluster together."""
    masked = np.ma.masked_invalid(vectors)
    return (masked.mean(axis=0) - 6 * masked.std(axis=0)).filled(0.0)


def k_means(vectors: np.ndarray, count: int) -> np.ndarray:
    """Fit up to ``count`` centroids with Lloyd's algorithm, initialised from the first distinct vectors."""
    centroids = vectors[
        np.sort(np.unique(vectors, axis=0, return_index=True)[1])[:count]
    ]
    for _ in range(_LLOYD_ITERATIONS):
        labels = nearest_centre(vectors, centroids)
        cluster_sizes = np.bincount(labels)
        sums = np.stack(
            [np.bincount(labels, weights=coordinate) for coordinate in vectors.T],
            axis=1,
        )
        centroids = sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
    return centroids


def nearest_centre(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = chunks(len(vectors), len(centroids))
    return np.concatenate(
        [
            squared_distances(vectors[batch], centroids).argmin(axis=1)
            for batch in batches
        ]
    )
