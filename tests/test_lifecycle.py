"""Tests for model serving, validation, explainability and retraining."""

import itertools
import json
import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from keelwatch.jobs import retraining
from keelwatch.operators.drift.verdicts import compare_tables, summarise_results
from keelwatch.operators.staging import create_literal_df
from tests.brute_force import is_number
from tests.support import add_file, index_by_key, records, table

INPUTS = ["a", "b", "noise"]
DAY = date(2025, 4, 4)


class ProductRegressor:
    """Stub regressor that predicts the product of its first two features."""

    def predict(self, features):
        return features[:, 0] * features[:, 1]


class ThreeClassClassifier:
    """Stub three-class classifier that does not output probabilities."""

    def predict(self, features):
        return np.digitize(features[:, 0], [-0.5, 0.5])


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic data labelled 1 only where ``a`` and ``b`` are both positive. ``noise`` drifts in the last 300 rows."""
    values = np.random.default_rng(0).normal(size=(1500, 3))
    values[1200:, 2] += 2
    rows = [
        (i, *x, int(min(x[:2]) > 0), x[0] * x[1], "xy"[i % 2])
        for i, x in enumerate(values.tolist())
    ]
    return create_literal_df(
        spark,
        rows,
        "id long, a double, b double, noise double, both long, amount double, kind string",
    )


def exact_shapley(predict_fn, instance, background):
    num_features = len(instance)
    coalition_values = {
        mask: predict_fn(np.where(mask, instance, background)).mean()
        for mask in itertools.product((0, 1), repeat=num_features)
    }
    return [
        sum(
            (coalition_values[(*mask[:i], 1, *mask[i + 1 :])] - coalition_values[mask])
            / (num_features * math.comb(num_features - 1, sum(mask)))
            for mask in coalition_values
            if not mask[i]
        )
        for i in range(num_features)
    ]


def fit_penalised_model(design_matrix, labels, alpha, is_classifier):
    penalty = alpha * np.diag(np.arange(design_matrix.shape[1]) > 0)
    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(200):
        predictions = (
            1 / (1 + np.exp(-design_matrix @ coefs))
            if is_classifier
            else design_matrix @ coefs
        )
        hessian = (
            design_matrix.T
            * (predictions * (1 - predictions) if is_classifier else 1)
            @ design_matrix
            + penalty
        )
        coefs -= 0.5 * np.linalg.solve(
            hessian, design_matrix.T @ (predictions - labels) + penalty @ coefs
        )
    return coefs


def test_drifted_models_are_retrained_with_time_series_cv_and_registered_once(
    store, tmp_path
):
    rng = np.random.default_rng(0)
    values = rng.normal(3, 2, (100, 2))
    design_matrix = np.column_stack([np.ones(100), (values.clip(-1, 6) - 3) / 2])
    margin = design_matrix @ [0.3, 4, -2] + rng.normal(size=100)
    labels_by_model = {
        1: margin,
        2: (margin > 0) * 1.0,
        3: np.arange(100) // 50 * 1.0,
        4: [1.0] * 9 + [None] * 91,
        5: margin,
    }
    terms = [
        {
            "feature": x,
            "fill": 0,
            "low": -1,
            "high": 6,
            "center": 3,
            "spread": 2,
            "weight": 1,
        }
        for x in "ab"
    ]
    registry_fields = {
        "version": "1",
        "status": "active",
        "artifact": {"intercept": 0, "terms": terms},
    }
    payloads = [json.dumps(dict(zip("ab", features))) for features in values.tolist()]
    for model_id, labels in labels_by_model.items():
        classes = None if model_id in (1, 5) else ["no", "yes"]
        model_fields = {
            "model_id": model_id,
            "name": str(model_id),
            "target_names": classes,
            "is_active": True,
        }
        add_file(tmp_path, "model_registry", [model_fields | registry_fields])
        baseline = payloads if model_id == 5 else ['{"a": -9}']
        add_file(
            tmp_path,
            "reference_rows",
            [model_fields | {"input_data": text} for text in baseline],
        )
        times = (datetime(2025, 4, 4) + timedelta(minutes=i) for i in range(100))
        log_rows = zip(
            range(100 * model_id, 0, -1), [model_id] * 100, times, payloads, labels
        )
        columns = (
            "prediction_id",
            "model_id",
            "prediction_time",
            "input_data",
            "actual_value",
        )
        add_file(
            tmp_path, "prediction_log", [dict(zip(columns, row)) for row in log_rows]
        )

    retraining.run_retraining(str(tmp_path), store, DAY, model_id=2)
    candidates = index_by_key(
        retraining.run_retraining(str(tmp_path), store, DAY), "model_id", "alpha"
    )
    assert candidates.keys() == set(itertools.product((1, 2), retraining.ALPHAS))
    for (model_id, alpha), row in candidates.items():
        labels, inverse_link = labels_by_model[model_id], (
            (lambda x: 1 / (1 + np.exp(-x))) if model_id == 2 else (lambda x: x)
        )
        coefs_by_split = {
            split: fit_penalised_model(
                design_matrix[:split], labels[:split], alpha, model_id == 2
            )
            for split in range(20, 101, 16)
        }
        cv_preds = np.concatenate(
            [
                inverse_link(design_matrix[split : split + 16] @ coefs)
                for split, coefs in coefs_by_split.items()
            ]
        )
        expected_mse = [
            np.mean((preds - labels[20:]) ** 2)
            for preds in (cv_preds, inverse_link(design_matrix[20:, 1:].sum(axis=1)))
        ]
        assert [row["cv_mse"], row["current_mse"]] == pytest.approx(
            expected_mse, rel=1e-5
        )
        assert [row["intercept"], *row["weights"]] == pytest.approx(
            coefs_by_split[100], abs=1e-6
        )

    skips = {
        row["model_id"]: row["reason"]
        for row in records(store.table("retraining_skips").read())
    }
    assert skips == {3: "missing_class", 4: "too_few_rows"}
    retraining.approve(store, 6)
    versions = records(
        store.table("model_registry").read().where("model_id > 5").orderBy("model_id")
    )
    assert [(row["name"], row["status"]) for row in versions] == [
        ("2", "active"),
        ("1", "training"),
    ]
    hyperparameters = json.loads(versions[0]["hyperparameters"])
    best = candidates[hyperparameters["base_model_id"], hyperparameters["alpha"]]
    assert best["is_best"]
    assert [
        term["weight"] for term in versions[0]["artifact"]["terms"]
    ] == pytest.approx(best["weights"], rel=1e-9)
