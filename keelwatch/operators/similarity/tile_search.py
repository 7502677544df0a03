"""Top-k search within a single tile of the nearest-neighbour join.

Tiles are large so that each query is shuffled to only a few of them. Each task partitions its candidates further into
small cells and prunes those that lie beyond a query's current k-th distance.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np

from keelwatch.functions.randomness import DEFAULT_SEED
from keelwatch.operators.similarity.cells import (
    missing_value_sentinel,
    k_means,
    nearest_centre,
    find_candidate_cells,
)
from keelwatch.operators.similarity.metrics import CellBounds, Metric
from keelwatch.operators.tiles import chunks

_CELL_ROWS, _CHILDREN = 1_024, 16
_SAMPLE_ROWS = 32 * _CHILDREN
# Up to this many pairs, brute-force comparison is cheaper than pruning.
_SMALL_PAIR_COUNT = 2**16
_SMALL_QUERY_COUNT = 256
# float32 error tolerance relative to the median distance limit, and a cap on that tolerance to prevent overflow.
_SLACK, _LARGEST_SLACK = 0.01, 1e20


def top_k_pairs(
    queries: np.ndarray,
    limits: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    k: int,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and distances of each query's top k within its distance limit."""
    eligible_idx = _limit_duplicates(candidates, ids, k)
    accumulator = _Ranking(
        metric.prepare(queries), limits, metric.prepare(candidates), ids, k, metric
    )
    all_query_idx = np.arange(len(queries))
    if len(queries) <= _SMALL_QUERY_COUNT:
        accumulator.compare(all_query_idx, eligible_idx)
        return accumulator.settle()
    roots = [
        _Cell(accumulator.candidates, row_idx)
        for row_idx in _split_by_missingness(accumulator.candidates, eligible_idx)
    ]
    for query_idx, candidate_idx in chain.from_iterable(
        root.homes(accumulator.queries, all_query_idx) for root in roots
    ):
        accumulator.compare(query_idx, candidate_idx)
    accumulator.settle()
    for query_idx, candidate_idx in chain.from_iterable(
        root.within_limits(accumulator, all_query_idx) for root in roots
    ):
        accumulator.compare(query_idx, candidate_idx)
    return accumulator.settle()


class _Ranking:
    """Running top-k pairs per query. :meth:`settle` tightens each query's limit to its current k-th distance."""

    def __init__(
        self,
        queries: np.ndarray,
        limits: np.ndarray,
        candidates: np.ndarray,
        ids: np.ndarray,
        k: int,
        metric: Metric,
    ):
        self.queries = queries
        self.limits = limits.copy()
        self.candidates = candidates
        self.ids = ids
        self.k, self.metric = k, metric
        self.found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self.unsettled = 0

    def compare(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        """Prefilter all pairs of the given queries and candidates, then buffer the rest with their exact distances."""
        queries, candidates, error_bound = self._rough_sides(query_idx, candidate_idx)
        approx_distance_fn = self.metric.rough_to(candidates)
        for query_chunk in chunks(len(queries), len(candidates)):
            pair_query_idx, pair_candidate_idx = self._shortlist(
                approx_distance_fn(queries[query_chunk]),
                self.limits[query_idx[query_chunk]],
                error_bound,
            )
            pair_query_idx = query_idx[query_chunk][pair_query_idx]
            pair_candidate_idx = candidate_idx[pair_candidate_idx]
            for pair_chunk in chunks(len(pair_query_idx), queries.shape[1]):
                distances = self.metric.paired(
                    self.queries[pair_query_idx[pair_chunk]],
                    self.candidates[pair_candidate_idx[pair_chunk]],
                )
                self.found.append(
                    (
                        pair_query_idx[pair_chunk],
                        pair_candidate_idx[pair_chunk],
                        distances,
                    )
                )
            self.unsettled += len(pair_query_idx)
            if self.unsettled > self.k * len(self.queries) + _SMALL_PAIR_COUNT:
                self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Reduce the buffered pairs to each query's top k and return them."""
        query_idx, candidate_idx, distances = map(np.concatenate, zip(*self.found))
        order = np.lexsort(
            (self.ids[candidate_idx], distances.round(self.metric.decimals), query_idx)
        )
        rank = np.arange(len(query_idx)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[rank < self.k]
        kth = order[rank == self.k - 1]
        self.limits[query_idx[kth]] = np.minimum(
            self.limits[query_idx[kth]], distances[kth]
        )
        self.found, self.unsettled = [
            (query_idx[top_k], candidate_idx[top_k], distances[top_k])
        ], 0
        return self.found[0]

    def _rough_sides(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the selected vectors and their distance error bound, using float32 if its error is within tolerance."""
        matrices = self.queries[query_idx], self.candidates[candidate_idx]
        with np.errstate(over="ignore"):
            float32_matrices = [matrix.astype(np.float32) for matrix in matrices]
            error_bound = self.metric.rough_error(*float32_matrices)
        if (
            error_bound
            < _SLACK * np.median(np.abs(self.limits[query_idx])) ** self.metric.power
            < _LARGEST_SLACK
        ):
            return *float32_matrices, error_bound
        return *matrices, self.metric.rough_error(*matrices)

    def _shortlist(
        self, approx_distances: np.ndarray, limits: np.ndarray, error_bound: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the approximate distances that could be in a query's top k."""
        power = self.metric.power
        candidate_count = approx_distances.shape[1]

        def is_within(cutoff: np.ndarray) -> np.ndarray:
            padded_cutoff = (
                cutoff ** (1 / power) + 2 * 10.0**-self.metric.decimals
            ) ** power + error_bound
            return (
                approx_distances < padded_cutoff.astype(approx_distances.dtype)[:, None]
            )

        in_range = is_within(limits**power)
        if np.count_nonzero(in_range) > 2 * self.k * len(approx_distances):
            # The k-th smallest bucket minimum is an upper bound on the k-th distance and is much cheaper to compute.
            bucket_count = min(candidate_count, 16 * self.k)
            bucket_mins = (
                approx_distances[:, : candidate_count - candidate_count % bucket_count]
                .reshape(len(approx_distances), -1, bucket_count)
                .min(axis=1)
            )
            in_range &= is_within(
                np.partition(bucket_mins, self.k - 1, axis=1)[:, self.k - 1].astype(
                    float
                )
                + error_bound
            )
        return np.divmod(np.flatnonzero(in_range), candidate_count)


class _Cell:
    """Tree node holding the candidates indexed by ``rows``. It is split lazily, once enough queries reach it."""

    def __init__(self, candidates: np.ndarray, row_idx: np.ndarray):
        self.candidates, self.rows = candidates, row_idx
        self.residents = np.empty(0, int)
        self.has_homes_below = False

    def homes(
        self, queries: np.ndarray, query_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Assign each query to one leaf's ``residents`` and yield the query and candidate indices of those leaves."""
        if not self._is_worth_dividing(query_idx):
            self.residents = query_idx
            yield query_idx, self.rows
            return
        (children, bounds, sentinel), self.has_homes_below = self._division, True
        assignments = nearest_centre(
            _fill_missing(queries[query_idx], sentinel), bounds.centres
        )
        for child_idx in np.unique(assignments):
            yield from children[child_idx].homes(
                queries, query_idx[assignments == child_idx]
            )

    def within_limits(
        self, accumulator: _Ranking, query_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and candidate indices for each unscanned cell that may hold a candidate within a query's limit."""
        query_idx = (
            np.setdiff1d(query_idx, self.residents, assume_unique=True)
            if len(self.residents)
            else query_idx
        )
        if not len(query_idx):
            return
        if self.has_homes_below or self._is_worth_dividing(query_idx):
            children, bounds, _ = self._division
            matched_rows, matched_children, _ = find_candidate_cells(
                accumulator.metric,
                accumulator.queries[query_idx],
                accumulator.limits[query_idx],
                bounds,
            )
            for child_idx, child in enumerate(children):
                yield from child.within_limits(
                    accumulator, query_idx[matched_rows[matched_children == child_idx]]
                )
        else:
            yield query_idx, self.rows

    def _is_worth_dividing(self, query_idx: np.ndarray) -> bool:
        return (
            len(self.rows) > _CELL_ROWS
            and len(query_idx) * len(self.rows) > _SMALL_PAIR_COUNT
            and len(self._division[0]) > 1
        )

    @cached_property
    def _division(self) -> tuple[list["_Cell"], CellBounds, np.ndarray]:
        """Split the cell with k-means and return its children, their bounds and the missing-value sentinel."""
        vectors = self.candidates[self.rows]
        sample_idx = _sample_indices(len(self.rows))
        sentinel = missing_value_sentinel(vectors[sample_idx])
        filled = _fill_missing(vectors, sentinel)
        centres = k_means(
            filled[sample_idx], min(math.ceil(2 * len(vectors) / _CELL_ROWS), _CHILDREN)
        )
        assignments = nearest_centre(filled, centres)
        children = []
        bounds = []
        for cluster_idx in np.unique(assignments):
            member_idx = np.flatnonzero(assignments == cluster_idx)
            centre = centres[cluster_idx]
            radius = np.linalg.norm(filled[member_idx] - centre, axis=1).max()
            member_vectors = vectors[member_idx]
            children.append(_Cell(self.candidates, self.rows[member_idx]))
            bounds.append(
                (
                    centre,
                    radius,
                    _fill_missing(member_vectors.min(axis=0), -np.inf),
                    _fill_missing(member_vectors.max(axis=0), np.inf),
                )
            )
        return children, CellBounds(*map(np.array, zip(*bounds))), sentinel


def _split_by_missingness(vectors: np.ndarray, row_idx: np.ndarray) -> list[np.ndarray]:
    """Split row indices by whether the highest-variance coordinate is missing.

    Rows missing it tend to be the nearest to any query, so each query needs an initial cell among them for a tight limit.
    """
    sample = np.ma.masked_invalid(vectors[row_idx[_sample_indices(len(row_idx))]])
    is_missing = np.isnan(vectors[row_idx, sample.std(axis=0).filled(0.0).argmax()])
    return [
        subset for subset in (row_idx[is_missing], row_idx[~is_missing]) if len(subset)
    ]


def _sample_indices(row_count: int) -> np.ndarray:
    """Sample row indices without replacement. The sample affects only partitioning, not the results."""
    return np.random.default_rng(DEFAULT_SEED).choice(
        row_count, min(row_count, _SAMPLE_ROWS), replace=False
    )


def _fill_missing(vectors: np.ndarray, fill_value: np.ndarray | float) -> np.ndarray:
    is_missing = np.isnan(vectors)
    return np.where(is_missing, fill_value, vectors) if is_missing.any() else vectors


def _limit_duplicates(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of the k lowest ids for each distinct vector."""
    row_bytes = (
        np.ascontiguousarray(vectors)
        .view((np.void, vectors.itemsize * vectors.shape[1]))
        .ravel()
    )
    order = np.lexsort((ids, row_bytes))
    row_bytes = row_bytes[order]
    keep_mask = np.ones(len(order), bool)
    keep_mask[k:] = row_bytes[k:] != row_bytes[:-k]
    return np.sort(order[keep_mask])
