"""Distance metrics for the nearest-neighbour join. Smaller values always mean closer vectors.

Each metric also provides a lower bound on the distance from a query to any candidate in a cell.
Exact search uses this bound to prune most cells.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable
from typing import NamedTuple

import numpy as np

# Maps a batch of queries to their distance matrix against a fixed set of candidates.
DistanceFunction = Callable[[np.ndarray], np.ndarray]


class CellBounds(NamedTuple):
    """Bounding ball (``centres``, ``radius``) and bounding box (``low``, ``high``) of each Voronoi cell's candidates."""

    centres: np.ndarray
    radius: np.ndarray
    low: np.ndarray
    high: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    """Normalise each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product, at the cost of a small rounding error."""
    sq_distances = _squared_distances_to(right)(left)
    return np.abs(sq_distances, out=sq_distances)


class Metric(ABC):
    """Base class for distance metrics. Distances that are equal when rounded to ``decimals`` places are ties."""

    decimals = 9
    power = 1
    uses_boxes = False

    def prepare(self, vectors: np.ndarray) -> np.ndarray:
        """Preprocess vectors into the form the other methods expect."""
        return vectors

    @property
    def geometry(self) -> Hashable:
        """Key shared by metrics that can search the same cells. A metric that overrides :meth:`prepare` gets its own."""
        uses_raw_vectors = type(self).prepare is Metric.prepare
        return ("boxes" if self.uses_boxes else "balls") if uses_raw_vectors else self

    @abstractmethod
    def paired(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Compute the exact distance from each query to the candidate in the same row."""

    @abstractmethod
    def rough_to(self, candidates: np.ndarray) -> DistanceFunction:
        """Return a function that approximates pairwise distances raised to ``power``, within :meth:`rough_error`."""

    def rough_error(self, queries: np.ndarray, candidates: np.ndarray) -> float:
        """Return an upper bound on the rounding error of :meth:`rough_to` for the input dtype."""
        magnitude = float(
            _squared_norms(queries).max() + _squared_norms(candidates).max()
        )
        float_info = np.finfo(queries.dtype)
        return (
            45
            * queries.shape[1]
            * (float(float_info.eps) * magnitude + float(float_info.tiny))
        )

    @abstractmethod
    def least(self, queries: np.ndarray, cells: CellBounds) -> np.ndarray:
        """Return a lower bound on the distance from each query to any candidate in each cell."""


class SquaredEuclidean(Metric):
    """Squared L2 distance: the sum of squared differences."""

    def paired(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return np.square(queries - candidates).sum(axis=1)

    def rough_to(self, candidates: np.ndarray) -> DistanceFunction:
        return _squared_distances_to(candidates)

    def least(self, queries: np.ndarray, cells: CellBounds) -> np.ndarray:
        return _cell_lower_bounds(queries, cells) ** 2


class Cosine(SquaredEuclidean):
    """Squared L2 distance between normalised vectors, equal to ``2 - 2 * cosine similarity``."""

    def prepare(self, vectors: np.ndarray) -> np.ndarray:
        return unit(vectors)


class Euclidean(Metric):
    """Euclidean (L2) distance."""

    power = 2
    uses_boxes = True

    def paired(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(queries - candidates).sum(axis=1))

    def rough_to(self, candidates: np.ndarray) -> DistanceFunction:
        return _squared_distances_to(candidates)

    def least(self, queries: np.ndarray, cells: CellBounds) -> np.ndarray:
        return np.maximum(
            _cell_lower_bounds(queries, cells),
            np.linalg.norm(_axis_distances_to_boxes(queries, cells), axis=2),
        )


class Manhattan(Metric):
    """Manhattan (L1) distance: the sum of absolute differences."""

    uses_boxes = True

    def paired(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return np.abs(queries - candidates).sum(axis=1)

    def rough_to(self, candidates: np.ndarray) -> DistanceFunction:
        coordinates = np.ascontiguousarray(candidates.T, np.float32)

        def approximate_distances(queries: np.ndarray) -> np.ndarray:
            distances = np.zeros((len(queries), len(candidates)), np.float32)
            buffer = np.empty_like(distances)
            for query_coords, candidate_coords in zip(
                queries.T.astype(np.float32), coordinates
            ):
                distances += np.abs(
                    np.subtract(query_coords[:, None], candidate_coords, out=buffer),
                    out=buffer,
                )
            return distances

        return approximate_distances

    def rough_error(self, queries: np.ndarray, candidates: np.ndarray) -> float:
        magnitude = (
            np.abs(queries).sum(axis=1).max() + np.abs(candidates).sum(axis=1).max()
        )
        return (queries.shape[1] + 2) * float(np.finfo(np.float32).eps) * magnitude

    def least(self, queries: np.ndarray, cells: CellBounds) -> np.ndarray:
        # The shortest L1 path to a hyperplane follows the axis where its normal has the largest absolute component.
        sq_distances = squared_distances(queries, cells.centres)
        nearest_cells, inverse_idx = np.unique(
            sq_distances.argmin(axis=1), return_inverse=True
        )
        max_axis_diffs = np.abs(cells.centres[nearest_cells, None] - cells.centres).max(
            axis=2
        )[inverse_idx]
        return np.maximum(
            _hyperplane_lower_bounds(sq_distances, max_axis_diffs),
            _axis_distances_to_boxes(queries, cells).sum(axis=2),
        )


class DotProduct(Metric):
    """Negated inner product."""

    def paired(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return -(queries * candidates).sum(axis=1)

    def rough_to(self, candidates: np.ndarray) -> DistanceFunction:
        negated = -candidates.T
        return lambda queries: queries @ negated

    def least(self, queries: np.ndarray, cells: CellBounds) -> np.ndarray:
        return -queries @ cells.centres.T - np.outer(
            np.linalg.norm(queries, axis=1), cells.radius
        )


class GappyEuclidean(Euclidean):
    """Euclidean distance over the coordinates that are non-NaN in both vectors, rescaled to the full dimension.

    Vectors with no such coordinates are never neighbours.
    """

    decimals = 6

    def paired(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        sq_diffs = np.square(queries - candidates)
        return np.sqrt(
            self._scaled(
                np.nansum(sq_diffs, axis=1),
                (~np.isnan(sq_diffs)).sum(axis=1),
                queries.shape[1],
            )
        )

    def rough_to(self, candidates: np.ndarray) -> DistanceFunction:
        filled_candidates = _nan_to_zero(candidates)
        candidate_present = 1.0 - np.isnan(candidates)
        terms = np.hstack(
            [candidate_present, -2 * filled_candidates, filled_candidates**2]
        ).T

        def approximate_distances(queries: np.ndarray) -> np.ndarray:
            filled_queries = _nan_to_zero(queries)
            query_present = 1.0 - np.isnan(queries)
            sq_distances = (
                np.hstack([filled_queries**2, filled_queries, query_present]) @ terms
            )
            shared_fraction = query_present / queries.shape[1] @ candidate_present.T
            with np.errstate(invalid="ignore"):
                return np.fmin(
                    np.divide(sq_distances, shared_fraction, out=sq_distances),
                    np.inf,
                    out=sq_distances,
                )

        return approximate_distances

    def rough_error(self, queries: np.ndarray, candidates: np.ndarray) -> float:
        return super().rough_error(_nan_to_zero(queries), _nan_to_zero(candidates))

    def least(self, queries: np.ndarray, cells: CellBounds) -> np.ndarray:
        sq_distances = np.nansum(
            np.square(_axis_distances_to_boxes(queries, cells)), axis=2
        )
        return np.sqrt(
            self._scaled(
                sq_distances,
                (~np.isnan(queries)).sum(axis=1, keepdims=True),
                queries.shape[1],
            )
        )

    @staticmethod
    def _scaled(
        sq_distances: np.ndarray, shared_count: np.ndarray, dimension: int
    ) -> np.ndarray:
        return np.divide(
            dimension * sq_distances,
            shared_count,
            out=np.full(sq_distances.shape, np.inf),
            where=shared_count > 0,
        )


def _nan_to_zero(vectors: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(vectors), 0.0, vectors)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_distances_to(right: np.ndarray) -> DistanceFunction:
    """Return a function that computes squared distances to ``right``. Rounding can make them slightly negative."""
    terms = np.column_stack(
        [-2 * right, np.ones(len(right), right.dtype), _squared_norms(right)]
    ).T
    return (
        lambda left: np.column_stack(
            [left, _squared_norms(left), np.ones(len(left), left.dtype)]
        )
        @ terms
    )


def _cell_lower_bounds(queries: np.ndarray, cells: CellBounds) -> np.ndarray:
    """Bound the distance to each cell by its ball and the bisecting hyperplane between it and the query's cell."""
    sq_distances = squared_distances(queries, cells.centres)
    centre_spacing = np.sqrt(
        squared_distances(cells.centres[sq_distances.argmin(axis=1)], cells.centres)
    )
    return np.maximum(
        _hyperplane_lower_bounds(sq_distances, centre_spacing),
        np.sqrt(sq_distances) - cells.radius,
    )


def _hyperplane_lower_bounds(
    sq_distances_to_centres: np.ndarray, centre_spacing: np.ndarray
) -> np.ndarray:
    margin = sq_distances_to_centres - sq_distances_to_centres.min(
        axis=1, keepdims=True
    )
    return margin / np.maximum(2 * centre_spacing, 1e-6)


def _axis_distances_to_boxes(queries: np.ndarray, cells: CellBounds) -> np.ndarray:
    """Return the per-axis distance from each query to each cell's bounding box."""
    points = queries[:, None, :]
    return np.maximum(np.maximum(cells.low - points, points - cells.high), 0)
