import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelwatch.functions.randomness import normal
from keelwatch.operators.similarity import (
    cells,
    embeddings,
    metrics,
    neighbours,
    tile_search,
)
from keelwatch.operators.similarity.neighbours import Effort, nearest
from keelwatch.operators.staging import create_literal_df
from keelwatch.plans import embeddings as queries
from keelwatch.plans import embeddings_sql
from tests.brute_force import group_rows, is_number
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    get_data_dir,
    index_by_key,
    records,
    run_sql,
    read_table_records,
)

# Force the search to use many small cells and tiles to simulate a large collection.
SMALL_CELL_OPTIONS = {"cell_rows": 20, "tile_rows": 16}


def gappy(q, c):
    shared_dims = (~np.isnan(q - c)).sum(axis=1)
    return np.where(
        shared_dims > 0,
        np.sqrt(len(q) / np.maximum(shared_dims, 1) * np.nansum((q - c) ** 2, axis=1)),
        np.inf,
    )


DISTANCES = {
    metrics.SquaredEuclidean: lambda q, c: ((q - c) ** 2).sum(axis=1),
    metrics.Euclidean: lambda q, c: np.linalg.norm(q - c, axis=1),
    metrics.Manhattan: lambda q, c: np.abs(q - c).sum(axis=1),
    metrics.Cosine: lambda q, c: 2
    - 2 * c @ q / np.linalg.norm(c, axis=1) / np.linalg.norm(q),
    metrics.DotProduct: lambda q, c: -c @ q,
    metrics.GappyEuclidean: gappy,
}


def make_clustered_vectors(count, dimension, seed):
    centres = np.random.default_rng(0).normal(0, 4, (12, dimension))
    rng = np.random.default_rng(seed)
    return centres[rng.integers(0, 12, count)] + rng.normal(size=(count, dimension))


def make_vector_df(spark, id_column, vectors, tenants=None):
    rows = [
        (
            index,
            [None if np.isnan(x) else x for x in vector],
            tenants[index] if tenants else 0,
        )
        for index, vector in enumerate(vectors)
    ]
    return create_literal_df(
        spark, rows, f"{id_column} long, vector array<double>, tenant int"
    ).repartition(3)


def nearest_by_brute_force(query_vectors, candidates, k, metric):
    return [
        {
            "query_id": query_id,
            "rank": rank,
            "neighbour_id": int(index),
            "distance": float(distances[index]),
        }
        for query_id, distances in enumerate(
            DISTANCES[metric](vector, candidates) for vector in query_vectors
        )
        for rank, index in enumerate(
            np.argsort(distances.round(metric.decimals), kind="stable")[:k], 1
        )
        if distances[index] < np.inf
    ]


def read_valid_vectors(data_dir, operation):
    rows = [
        row
        for row in read_table_records(data_dir, "embedding_log")
        if row["operation"] == operation and row["embedding"]
    ]
    rows = [
        row
        for row in rows
        if len(row["embedding"]) == 32
        and all(map(is_number, row["embedding"]))
        and any(row["embedding"])
    ]
    return [
        {**row, "unit": np.array(row["embedding"]) / np.linalg.norm(row["embedding"])}
        for row in rows
    ]


@pytest.mark.parametrize("metric", DISTANCES, ids=lambda metric: metric.__name__)
def test_cell_search_is_exact_with_ties_duplicates_and_small_groups(spark, metric):
    candidates = make_clustered_vectors(900, 4, 1).round() + 0.5
    query_vectors = make_clustered_vectors(120, 4, 2).round() + 0.5
    candidates[::3] = query_vectors[0]
    query_vectors[1] = 500
    if metric is metrics.GappyEuclidean:
        for vectors in (candidates, query_vectors):
            vectors[np.random.default_rng(4).random(vectors.shape) < 0.25] = np.nan
        query_vectors[2] = np.nan
    tenants = [[0] * 894 + [1] * 6, [0] * 110 + [1] * 5 + [2] * 5]

    expected = []
    for query_id, vector in enumerate(query_vectors):
        distances = np.where(
            np.equal(tenants[0], tenants[1][query_id]),
            DISTANCES[metric](vector, candidates),
            np.inf,
        )
        top_k = [
            i
            for i in np.argsort(distances.round(metric.decimals), kind="stable")[:7]
            if distances[i] < np.inf
        ]
        expected += [
            {
                "query_id": query_id,
                "rank": rank,
                "neighbour_id": int(index),
                "distance": float(distances[index]),
            }
            for rank, index in enumerate(top_k, 1)
        ]
    input_dfs = make_vector_df(
        spark, "query_id", query_vectors, tenants[1]
    ), make_vector_df(spark, "neighbour_id", candidates, tenants[0])
    assert_same_rows(
        nearest(
            *input_dfs, 7, metric(), by=["tenant"], effort=Effort(**SMALL_CELL_OPTIONS)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "effort", [Effort(tile_rows=150), Effort(cell_rows=150)], ids=["blocks", "cells"]
)
def test_multi_metric_search_matches_brute_force_for_each_metric(
    spark, effort, monkeypatch
):
    query_vectors = make_clustered_vectors(120, 4, 2).round() + 0.5
    candidates = make_clustered_vectors(900, 4, 1).round() + 0.5
    candidates[::5], query_vectors[1] = query_vectors[0], 500
    grow_calls = []
    original_grow = cells.CellTree.grow
    monkeypatch.setattr(
        cells.CellTree,
        "grow",
        lambda rows, *args: grow_calls.append(args) or original_grow(rows, *args),
    )
    input_dfs = make_vector_df(spark, "query_id", query_vectors), make_vector_df(
        spark, "neighbour_id", candidates
    )
    result_df = nearest(
        *input_dfs,
        7,
        {metric.__name__: metric() for metric in DISTANCES},
        effort=effort,
    )
    expected = [
        {**row, "metric": metric.__name__}
        for metric in DISTANCES
        for row in nearest_by_brute_force(query_vectors, candidates, 7, metric)
    ]
    assert_same_rows(result_df, expected)
    assert len(grow_calls) == (3 if effort.cell_rows else 1)


@pytest.mark.parametrize(
    "effort", [Effort(), Effort(cell_rows=2)], ids=["blocks", "cells"]
)
def test_duplicate_or_null_query_ids_share_one_ranking_per_metric(spark, effort):
    query_df = create_literal_df(
        spark,
        [(1, [1.0]), (1, [4.0]), (None, [2.0])],
        "query_id long, vector array<double>",
    )
    candidate_df = create_literal_df(
        spark,
        [(7, [1.0]), (7, [1.0]), (8, [5.0])],
        "neighbour_id long, vector array<double>",
    )
    metrics_by_name = {
        "squares": metrics.SquaredEuclidean(),
        "dot": metrics.DotProduct(),
    }
    result_df = nearest(query_df, candidate_df, 2, metrics_by_name, effort=effort)
    assert {
        key: (row["neighbour_id"], row["distance"])
        for key, row in index_by_key(result_df, *result_df.columns[:3]).items()
    } == {
        (1, "squares", 1): (7, 0.0),
        (1, "squares", 2): (7, 0.0),
        (1, "dot", 1): (8, -20.0),
        (1, "dot", 2): (8, -5.0),
        (None, "squares", 1): (7, 1.0),
        (None, "squares", 2): (7, 1.0),
        (None, "dot", 1): (8, -10.0),
        (None, "dot", 2): (7, -2.0),
    }


@pytest.mark.parametrize("is_divided", [False, True])
def test_multiple_metrics_do_not_increase_output_pairs_per_tile(spark, is_divided):
    neighbour_join = neighbours.NeighbourJoin(
        spark.range(0), spark.range(0), (), (), 10**9, 10**10, 32
    )
    shapes = [
        neighbour_join._tile_shape(10, metric_count, 6_000, is_divided)
        for metric_count in (1, 3)
    ]
    assert shapes == [(6_000, 6_000), (2_000, 6_000)]


def test_approximate_search_meets_recall_target(spark):
    data_dir = get_data_dir("sf0.1")
    queries_by_id, candidates_by_id = (
        index_by_key(read_valid_vectors(data_dir, operation), "vector_id")
        for operation in ("search", "put")
    )
    unit_vectors = np.array([row["unit"] for row in candidates_by_id.values()])
    kth_distances = {
        query_id: np.sort(2 - 2 * unit_vectors @ row["unit"])[9]
        for query_id, row in queries_by_id.items()
    }
    results = index_by_key(
        queries.knn_approx(spark, data_dir), "query_id", "neighbour_id"
    )
    assert len(results) == 10 * len(queries_by_id)
    distances = [
        2 - 2 * queries_by_id[query_id]["unit"] @ candidates_by_id[neighbour_id]["unit"]
        for query_id, neighbour_id in results
    ]
    assert [row["distance"] for row in results.values()] == pytest.approx(
        distances, abs=1e-9
    )
    assert (
        np.mean(
            [
                row["distance"] <= kth_distances[row["query_id"]] + 1e-9
                for row in results.values()
            ]
        )
        >= 0.95
    )


def test_approximate_search_maintains_recall_on_unclustered_vectors(spark):
    rng = np.random.default_rng(0)
    query_vectors = rng.normal(size=(50, 32))
    candidates = rng.normal(size=(12_000, 32))
    input_dfs = make_vector_df(spark, "query_id", query_vectors), make_vector_df(
        spark, "neighbour_id", candidates
    )
    results = index_by_key(
        nearest(*input_dfs, 10, metrics.Cosine(), effort=neighbours.APPROXIMATE),
        "query_id",
        "neighbour_id",
    )
    true_neighbours = (
        np.argsort(DISTANCES[metrics.Cosine](vector, candidates))[:10]
        for vector in query_vectors
    )
    assert len(results) == 500
    assert (
        np.mean(
            [
                (query_id, index) in results
                for query_id, top_k in enumerate(true_neighbours)
                for index in top_k
            ]
        )
        >= 0.99
    )


def test_approximate_results_are_unaffected_by_additional_queries(spark):
    rng = np.random.default_rng(0)
    config = Effort(probes=3, cell_rows=200)
    query_df = make_vector_df(spark, "query_id", rng.normal(size=(1500, 16)))
    candidate_df = make_vector_df(spark, "neighbour_id", rng.normal(size=(2000, 16)))
    subset_result_df, full_result_df = (
        nearest(df, candidate_df, 3, metrics.Cosine(), effort=config)
        for df in (query_df.limit(40), query_df)
    )
    assert_same_rows(
        subset_result_df, full_result_df.join(subset_result_df, "query_id", "left_semi")
    )


def test_exact_search_comparisons_scale_sublinearly_with_collection_size(
    spark, monkeypatch
):
    pair_counts = []
    original_map_tiles = neighbours.map_tiles

    def spy_map_tiles(left, right, *args):
        query_counts, candidate_counts = (
            Counter(row["cell"] for row in records(side.rows.select("cell")))
            for side in (left, right)
        )
        pair_counts.append(
            sum(count * candidate_counts[cell] for cell, count in query_counts.items())
        )
        return original_map_tiles(left, right, *args)

    monkeypatch.setattr(neighbours, "map_tiles", spy_map_tiles)
    compared_fractions = []
    query_df = make_vector_df(spark, "query_id", make_clustered_vectors(100, 4, 2))
    for size in (1000, 16_000):
        pair_counts.clear()
        candidate_df = make_vector_df(
            spark, "neighbour_id", make_clustered_vectors(size, 4, 1)
        )
        nearest(
            query_df,
            candidate_df,
            5,
            metrics.SquaredEuclidean(),
            effort=Effort(cell_rows=150),
        )
        compared_fractions.append(sum(pair_counts) / (100 * size))
    assert compared_fractions[1] < compared_fractions[0] / 3 < 0.1


def test_small_query_batch_searches_large_collection_without_building_cells(
    spark, monkeypatch
):
    query_vectors = make_clustered_vectors(4, 6, 2)
    candidates = make_clustered_vectors(20_000, 6, 1)
    candidates[::7] = query_vectors[0]
    monkeypatch.delattr(cells, "_fit_centres")
    result_df = nearest(
        make_vector_df(spark, "query_id", query_vectors),
        make_vector_df(spark, "neighbour_id", candidates),
        5,
        metrics.Cosine(),
    )
    assert_same_rows(
        result_df, nearest_by_brute_force(query_vectors, candidates, 5, metrics.Cosine)
    )


def test_query_shuffle_is_bounded_when_no_cells_can_be_pruned(spark, monkeypatch):
    shuffled_counts = []
    original_map_tiles = neighbours.map_tiles

    def spy_map_tiles(left, right, *args):
        query_counts, candidate_counts = (
            Counter(row["cell"] for row in records(side.rows.select("cell")))
            for side in (left, right)
        )
        shuffled_counts.extend(
            count * math.ceil(candidate_counts[cell] / right.block_rows)
            for cell, count in query_counts.items()
        )
        return original_map_tiles(left, right, *args)

    def make_random_vector_df(id_column, count):
        vector = F.array(*(normal(count + dim, "id") for dim in range(32)))
        return spark.range(count).select(
            F.col("id").alias(id_column), vector.alias("vector")
        )

    monkeypatch.setattr(neighbours, "map_tiles", spy_map_tiles)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    nearest(
        make_random_vector_df("query_id", 17_000),
        make_random_vector_df("neighbour_id", 60_000),
        3,
        metrics.DotProduct(),
    )
    assert 17_000 <= sum(shuffled_counts) <= 4 * 17_000


@pytest.mark.parametrize("metric", DISTANCES, ids=lambda metric: metric.__name__)
def test_cell_pruning_within_tile_matches_brute_force(metric):
    query_vectors = make_clustered_vectors(600, 4, 2).round(1) + 0.05
    candidates = make_clustered_vectors(30_000, 4, 1).round(1) + 0.05
    if metric is metrics.GappyEuclidean:
        for vectors in (candidates, query_vectors):
            vectors[np.random.default_rng(4).random(vectors.shape) < 0.1] = np.nan
        query_vectors[2] = np.nan
    candidates[::5], query_vectors[1] = query_vectors[0], 500
    query_indices, candidate_indices, _ = tile_search.top_k_pairs(
        query_vectors, np.full(600, INF), candidates, np.arange(30_000), 7, metric()
    )
    expected = nearest_by_brute_force(query_vectors, candidates, 7, metric)
    assert list(zip(query_indices, candidate_indices)) == [
        (row["query_id"], row["neighbour_id"]) for row in expected
    ]


def test_nan_euclidean_comparisons_scale_sublinearly_with_tile_size(monkeypatch):
    pair_counts = []
    original_compare = tile_search._Ranking.compare

    def spy_compare(accumulator, query_batch, candidate_batch):
        pair_counts.append(len(query_batch) * len(candidate_batch))
        original_compare(accumulator, query_batch, candidate_batch)

    monkeypatch.setattr(tile_search._Ranking, "compare", spy_compare)
    rng = np.random.default_rng(0)
    pairs_per_query = []
    for size in (20_000, 200_000):
        pair_counts.clear()
        query_vectors, candidates = (
            rng.normal(0, [30_000, 15, 15, 10, 1], (count, 5))
            for count in (10_000, size)
        )
        candidates[::20, 0] = np.nan
        tile_search.top_k_pairs(
            query_vectors,
            np.full(10_000, INF),
            candidates,
            np.arange(size),
            5,
            metrics.GappyEuclidean(),
        )
        pairs_per_query.append(sum(pair_counts) / 10_000)
    assert pairs_per_query[1] < 4 * pairs_per_query[0] < 10_000


def test_word_counts_use_case_insensitive_ascii_alphanumeric_tokens():
    expected = np.bincount(
        [hashlib.md5(word).digest()[0] for word in b"ab ab c9 d e".split()],
        minlength=256,
    )
    assert queries.hashed_word_counts(["Ab aB_c9éd\u212ae", "é ?"]).tolist() == [
        expected.tolist(),
        [0] * 256,
    ]


def test_search_returns_no_rows_when_either_input_is_empty(spark):
    non_empty = make_clustered_vectors(5, 3, 1)
    empty = []
    for query_vectors, candidates in ((non_empty, empty), (empty, non_empty)):
        assert nearest(
            make_vector_df(spark, "query_id", query_vectors),
            make_vector_df(spark, "neighbour_id", candidates),
            3,
            metrics.Cosine(),
        ).isEmpty()
        assert nearest(
            make_vector_df(spark, "query_id", query_vectors),
            make_vector_df(spark, "neighbour_id", candidates),
            3,
            embeddings.METRICS,
        ).isEmpty()


def test_is_valid_vector(spark):
    vectors = [
        [1.0, 0.0],
        [1e-30, 0.0],
        [3e38, 3e38],
        [0.0, 0.0],
        [1.0],
        [1.0, NAN],
        [INF, 1.0],
        [1.0, None],
        [],
        None,
    ]
    df = create_literal_df(
        spark, [(vector,) for vector in vectors], "vector array<float>"
    )
    assert [
        row[0] for row in df.select(embeddings.is_valid_vector("vector", 2)).collect()
    ] == [True] * 3 + [False] * 7


def test_mmd_approximates_exact_pairwise_value(spark, dirty):
    stored, current = (
        group_rows(read_valid_vectors(dirty, operation), "model_name")
        for operation in ("put", "search")
    )
    results = records(queries.embedding_mmd(spark, dirty))
    assert {row["model_name"] for row in results} == stored.keys() & current.keys()
    for row in results:
        p, q = (
            np.array([record["unit"] for record in dataset[row["model_name"]]])
            for dataset in (stored, current)
        )
        expected = (
            np.exp(2 * p @ p.T - 2).mean()
            + np.exp(2 * q @ q.T - 2).mean()
            - 2 * np.exp(2 * p @ q.T - 2).mean()
        )
        assert (row["stored_size"], row["current_size"]) == (len(p), len(q))
        assert row["mmd_squared"] == pytest.approx(expected, rel=0.08)


def test_contrastive_loss_aggregates_across_tiles_of_large_batch(
    spark, dirty, monkeypatch
):
    monkeypatch.setattr(embeddings, "_LOSS_BLOCK_ROWS", 16)
    assert_same_rows(
        queries.contrastive_loss(spark, dirty),
        run_sql(dirty, embeddings_sql.CONTRASTIVE_LOSS),
    )
