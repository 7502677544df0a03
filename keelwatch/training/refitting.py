"""Batch refitting of saved linear models with time-series cross-validation.

Each model's rows are split into chronological blocks, and each validation block is scored by a fit on the preceding
blocks. Newton steps are batched across all models, blocks and penalties, so each iteration scans the data once. Only
a few small aggregate matrices per model leave the executors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import json_values as js
from keelwatch.functions.numeric import is_finite, sigmoid
from keelwatch.operators.columns import computed_once
from keelwatch.operators.ordering import with_row_number
from keelwatch.operators.payloads import PAYLOAD
from keelwatch.operators.scoring import saved_models, standardised
from keelwatch.operators.tiles import to_matrix

NUM_VALIDATION_BLOCKS = 5

_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-7


@dataclass(frozen=True)
class RefitResult:
    """Cross-validation MSE and coefficients fitted on all rows, for one regularisation strength."""

    alpha: float
    cv_mse: float
    intercept: float
    weights: list[float]


def assign_time_blocks(log_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Assign a chronological ``block`` to each labelled request that a saved model can score.

    The last five sixths of a model's rows form blocks 1 to 5, and earlier rows form block 0. ``design`` holds a 1 for
    the intercept followed by the standardised terms. ``saved_error`` is the squared error of the saved coefficients.
    """
    actual = F.col("actual_value")
    is_classifier = F.col("is_classifier")
    valid_models_df = (
        saved_models(models_df)
        .where("refusal IS NULL")
        .join(models_df.select("model_id", "artifact.terms"), "model_id")
    )
    design = F.array_prepend(
        F.transform("terms", lambda term: standardised(F.col("fields"), term)), 1.0
    )
    products = F.zip_with(
        "design",
        F.array_prepend("terms.weight", F.col("intercept")),
        lambda x, weight: x * weight,
    )
    margin = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    squared_error = (
        F.when(is_classifier, sigmoid(margin)).otherwise(margin) - actual
    ) ** 2
    order_cols = ["prediction_time", "prediction_id"]
    labelled_df = (
        log_df.join(valid_models_df, "model_id")
        .where(F.when(is_classifier, actual.isin(0, 1)).otherwise(is_finite(actual)))
        .withColumn("fields", computed_once(js.members(PAYLOAD)))
        .where(F.isnotnull("fields"))
        .withColumn("design", design)
        .select(
            "model_id",
            *order_cols,
            is_classifier,
            actual,
            "design",
            squared_error.alias("saved_error"),
        )
    )
    blocks_after = F.floor(
        F.try_divide(
            F.col("total") - F.col("position"),
            F.floor(F.col("total") / (NUM_VALIDATION_BLOCKS + 1)),
        )
    )
    return with_row_number(labelled_df, ["model_id"], order_cols).withColumn(
        "block", F.greatest(NUM_VALIDATION_BLOCKS - blocks_after, F.lit(0))
    )


def refit(
    blocks_df: DataFrame, design_widths: dict[int, int], alphas: Sequence[float]
) -> dict[int, list[RefitResult]]:
    """Fit each model in ``design_widths`` for every L2 regularisation strength in ``alphas``, which must be positive.

    With Q the sum of squared weights, a regression minimises the summed squared error plus alpha * Q, and a classifier
    minimises the summed log loss plus alpha * Q / 2.
    """
    solvers = {
        model_id: _NewtonSolver(width, np.array(alphas, float))
        for model_id, width in design_widths.items()
    }
    for _ in range(_MAX_ITERATIONS):
        trial_coefs = {
            model_id: solver.trial
            for model_id, solver in solvers.items()
            if not solver.is_done
        }
        if not trial_coefs:
            return {model_id: solver.results() for model_id, solver in solvers.items()}
        for model_id, sums in _aggregate_derivatives(blocks_df, trial_coefs).items():
            solvers[model_id].advance(sums)
    raise RuntimeError(f"The fits of the models {sorted(trial_coefs)} did not converge")


class _NewtonSolver:
    """Newton solver for all fits of one model. Arrays are indexed by last training block, then by alpha."""

    def __init__(self, width: int, alphas: np.ndarray):
        self._alphas = alphas
        self._penalty = alphas[:, None] * (np.arange(width) > 0)
        self.trial = self._best = np.zeros(
            (NUM_VALIDATION_BLOCKS + 1, len(alphas), width)
        )
        self._lowest = np.full(self.trial.shape[:2], np.inf)
        self._cv_mse = np.zeros(len(alphas))
        self.is_done = False

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step for each fit whose objective improved, and backtrack by halving the step for the rest."""
        width = self.trial.shape[-1]
        (loss, squared_error, row_counts), gradient = (
            np.moveaxis(sums[..., :3], -1, 0),
            sums[..., 3 : 3 + width],
        )
        objective = loss + (self._penalty * self.trial**2).sum(axis=-1) / 2
        has_improved = objective <= self._lowest * (1 + 1e-12)
        hessian = sums[..., 3 + width :].reshape(
            *self.trial.shape, width
        ) + self._penalty[..., None] * np.eye(width)
        step = (
            np.linalg.pinv(hessian, hermitian=True)
            @ (gradient + self._penalty * self.trial)[..., None]
        )[..., 0]

        self._best = np.where(has_improved[..., None], self.trial, self._best)
        self._lowest = np.where(has_improved, objective, self._lowest)
        self._cv_mse = squared_error.sum(axis=0) / row_counts.sum(axis=0)
        next_trial = np.where(
            has_improved[..., None], self.trial - step, (self.trial + self._best) / 2
        )
        self.is_done = np.abs(next_trial - self.trial).max() <= _STEP_TOLERANCE * max(
            np.abs(next_trial).max(), 1
        )
        self.trial = next_trial

    def results(self) -> list[RefitResult]:
        fits = zip(
            self._alphas.tolist(),
            self._cv_mse.tolist(),
            self.trial[NUM_VALIDATION_BLOCKS].tolist(),
        )
        return [
            RefitResult(alpha, cv_mse, intercept, weights)
            for alpha, cv_mse, (intercept, *weights) in fits
        ]


def _aggregate_derivatives(
    blocks_df: DataFrame, trial_coefs: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Sum the output of :func:`_compute_derivatives` over all rows of each model."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            model_ids = batch["model_id"].to_numpy()
            for model_id in np.unique(model_ids).tolist():
                sums[model_id] = sums.get(model_id, 0) + _compute_derivatives(
                    batch.filter(model_ids == model_id), trial_coefs[model_id]
                )
        for model_id, model_sums in sums.items():
            yield pa.record_batch(
                {
                    "model_id": [model_id] * model_sums.size,
                    "cell": np.arange(model_sums.size),
                    "sum": model_sums.ravel(),
                }
            )

    required_cols = ["model_id", "is_classifier", "actual_value", "design", "block"]
    active_df = blocks_df.where(F.col("model_id").isin(*trial_coefs)).select(
        required_cols
    )
    grouped_cells = active_df.mapInArrow(
        sum_partition, "model_id bigint, cell bigint, sum double"
    ).groupBy("model_id", "cell")
    totals = grouped_cells.agg(F.sum("sum").alias("sum")).toArrow().sort_by("cell")
    model_ids = totals["model_id"].to_numpy()
    sums = totals["sum"].to_numpy()
    return {
        model_id: sums[model_ids == model_id].reshape(*coefs.shape[:2], -1)
        for model_id, coefs in trial_coefs.items()
    }


def _compute_derivatives(batch: pa.RecordBatch, coefs: np.ndarray) -> np.ndarray:
    """Compute each fit's training loss, validation squared error, validation row count, gradient and Hessian."""
    design = to_matrix(batch["design"])
    actual = batch["actual_value"].to_numpy()
    block = batch["block"].to_numpy()
    margin = predicted = coefs @ design.T
    loss, hessian_weights = (margin - actual) ** 2 / 2, np.ones_like(margin)
    if batch["is_classifier"][0].as_py():
        predicted = np.exp(-np.logaddexp(0, -margin))
        loss, hessian_weights = np.logaddexp(0, margin) - actual * margin, predicted * (
            1 - predicted
        )
    last_train_block = np.arange(NUM_VALIDATION_BLOCKS + 1)[:, None, None]
    train_mask = block <= last_train_block
    val_mask = np.broadcast_to(block == last_train_block + 1, margin.shape)
    totals = np.stack(
        [train_mask * loss, val_mask * (predicted - actual) ** 2, val_mask], axis=2
    ).sum(axis=-1)
    hessians = [
        [(design.T * weights @ design).ravel() for weights in fold_weights]
        for fold_weights in train_mask * hessian_weights
    ]
    return np.concatenate(
        [totals, train_mask * (predicted - actual) @ design, hessians], axis=-1
    )
