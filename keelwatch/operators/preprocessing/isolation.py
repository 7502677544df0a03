"""Univariate isolation forests (Liu, Ting and Zhou 2008).

In one dimension a forest is a step function of the value. Each column's trees are therefore merged into one
lookup table of intervals, and scoring a value is a single binary search.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numeric import any_of, finite_or_null
from keelwatch.functions.randomness import DEFAULT_SEED
from keelwatch.operators.columns import COLUMN, unpivot_finite, stack
from keelwatch.operators.quantiles import quantiles
from keelwatch.operators.sampling import sample_per_group

NUM_TREES = 100
TREE_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class IsolationForests:
    """One fitted forest per column, stored as interval edges, a score per interval and an outlier cutoff."""

    edges: dict[str, list[float]]
    scores: dict[str, list[float]]
    cutoffs: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_col: str,
        columns: Sequence[str],
        num_quantiles: int = 10,
        seed: int = DEFAULT_SEED,
    ) -> "IsolationForests":
        """Fit one forest per column, with a cutoff that flags at most ``1 / num_quantiles`` of the values."""

        def fit_column(sample_pdf: pd.DataFrame) -> pd.DataFrame:
            edges, scores = _fit_forest(
                np.sort(sample_pdf["value"].to_numpy()), np.random.default_rng(seed)
            )
            return pd.DataFrame(
                {
                    COLUMN: [sample_pdf[COLUMN].iloc[0]],
                    "edges": [edges],
                    "scores": [scores],
                }
            )

        # Sample only as many values per column as all the trees combined can use.
        samples = sample_per_group(
            unpivot_finite(df, columns, [key_col]),
            [COLUMN],
            key_col,
            NUM_TREES * TREE_SAMPLE_SIZE,
            seed,
        )
        forest_rows = (
            samples.select(COLUMN, "value")
            .repartition(len(columns), COLUMN)
            .groupBy(COLUMN)
            .applyInPandas(
                fit_column,
                f"{COLUMN} string, edges array<double>, scores array<double>",
            )
            .collect()
        )
        forests = cls(
            edges=dict.fromkeys(columns, [])
            | {row[COLUMN]: row.edges for row in forest_rows},
            scores=dict.fromkeys(columns, [0.5])
            | {row[COLUMN]: row.scores for row in forest_rows},
            cutoffs=dict.fromkeys(columns, 1.0),
        )
        score_quantiles = quantiles(
            forests.score_cells(df), [COLUMN], "score", num_quantiles
        ).collect()
        return replace(
            forests,
            cutoffs=forests.cutoffs
            | {name: points[-1] for name, points in score_quantiles},
        )

    def score(self, name: str) -> Column:
        """Return a column's anomaly score, between 0 and 1. Values that are easier to isolate score higher."""
        edges = np.array(self.edges[name])
        scores = np.array(self.scores[name])

        @F.pandas_udf("double")
        def lookup_scores(values: pd.Series) -> pd.Series:
            return pd.Series(
                scores[np.searchsorted(edges, values)], index=values.index
            ).where(values.notna())

        return lookup_scores(finite_or_null(name))

    def score_cells(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return one row per finite value, with its ``score`` and an ``is_outlier`` flag."""

        def build_score_columns(name: str) -> dict[str, Column]:
            score = F.col("_scores")[name]
            return {
                "value": finite_or_null(name),
                "score": score,
                "is_outlier": score > self.cutoffs[name],
            }

        scored = df.withColumn(
            "_scores", F.struct(*(self.score(name).alias(name) for name in self.edges))
        )
        return scored.select(
            *keep_cols, stack(list(self.edges), build_score_columns)
        ).where(F.col("value").isNotNull())

    def remove(self, df: DataFrame) -> DataFrame:
        """Drop rows that have an outlier in any fitted column."""
        has_outlier = any_of(
            self.score(name) > cutoff for name, cutoff in self.cutoffs.items()
        )
        return df.where(~F.coalesce(has_outlier, F.lit(False)))


def _fit_forest(
    values: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    sample_size = min(TREE_SAMPLE_SIZE, len(values))
    max_depth = int(np.ceil(np.log2(max(sample_size, 2))))
    trees = [
        np.array(
            list(
                _generate_leaves(
                    np.sort(rng.choice(values, sample_size, replace=False)),
                    np.inf,
                    0,
                    max_depth,
                    rng,
                )
            )
        )
        for _ in range(NUM_TREES)
    ]
    upper_bounds = np.unique(np.concatenate([tree[:, 0] for tree in trees]))
    mean_depth = (
        sum(tree[np.searchsorted(tree[:, 0], upper_bounds), 1] for tree in trees)
        / NUM_TREES
    )
    if sample_size == 1:
        return upper_bounds[:-1], np.array([0.5])
    return upper_bounds[:-1], 2.0 ** (-mean_depth / _average_path_length(sample_size))


def _generate_leaves(
    values: np.ndarray,
    upper_bound: float,
    depth: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[tuple[float, float]]:
    """Yield (upper bound, path length) for each leaf of a random tree over sorted values, from left to right."""
    if depth == max_depth or len(values) < 2 or values[0] == values[-1]:
        yield upper_bound, depth + _average_path_length(len(values))
        return
    split_value = rng.uniform(values[0], values[-1])
    split_index = np.searchsorted(values, split_value, side="right")
    yield from _generate_leaves(
        values[:split_index], split_value, depth + 1, max_depth, rng
    )
    yield from _generate_leaves(
        values[split_index:], upper_bound, depth + 1, max_depth, rng
    )


def _average_path_length(size: int) -> float:
    """Return the average path length of a fully grown random tree over ``size`` values."""
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
