import itertools
import json
import math
from datetime import datetime

import numpy as np
import pytest

from keelwatch.operators import evaluation
from keelwatch.operators.staging import create_literal_df
from tests.brute_force import contributions, group_rows, parse_payload, sigmoid
from tests.support import assert_same_rows, table, read_table_records


def term(feature, weight, **changes):
    return {
        "feature": feature,
        "fill": 0.0,
        "low": -9.0,
        "high": 9.0,
        "center": 0.0,
        "spread": 1.0,
        "weight": weight,
        **changes,
    }


def model(model_id, terms, **changes):
    artifact = {"intercept": 0.25, "terms": terms}
    return {
        "model_id": model_id,
        "status": "active",
        "target_names": ["no", "yes"],
        "artifact": artifact,
        **changes,
    }


def exact_shapley(instance, background, intercept):
    """Compute exact Shapley values by enumerating all feature subsets."""
    num_features = len(instance)
    subset_values = {
        subset: sigmoid(
            intercept + np.where(subset, instance, background).sum(axis=1)
        ).mean()
        for subset in itertools.product([0, 1], repeat=num_features)
    }
    return [
        sum(
            (subset_values[(*subset[:i], 1, *subset[i + 1 :])] - value)
            / (num_features * math.comb(num_features - 1, sum(subset)))
            for subset, value in subset_values.items()
            if not subset[i]
        )
        for i in range(num_features)
    ]


@pytest.fixture(scope="module")
def classifiers(dirty):
    """Return the artifact and scorable requests of each active, saved classifier, keyed by model ID."""
    logs_by_model = group_rows(read_table_records(dirty, "prediction_log"), "model_id")
    return {
        row["model_id"]: (
            row["artifact"],
            [
                r
                for r in logs_by_model[row["model_id"]]
                if parse_payload(r["input_data"]) is not None
            ],
        )
        for row in read_table_records(dirty, "model_registry")
        if row["status"] == "active"
        and row["artifact"]
        and row["target_names"] is not None
    }


@pytest.fixture(scope="module")
def labelled(classifiers):
    """Return the artifact, contribution matrix, logits and labels of each classifier with labelled requests."""
    labelled_by_model = {}
    for model_id, (artifact, requests) in classifiers.items():
        rows = [row for row in requests if row["actual_value"] in (0, 1)]
        if rows:
            contribution_matrix = np.array(
                [contributions(artifact, row["input_data"]) for row in rows]
            )
            labels = np.array([row["actual_value"] for row in rows])
            labelled_by_model[model_id] = (
                artifact,
                contribution_matrix,
                artifact["intercept"] + contribution_matrix.sum(axis=1),
                labels,
            )
    return labelled_by_model


def make_classifier_tables(spark, weights, num_rows=40):
    """Return the registry, baseline and labelled log tables for one classifier, plus the generated inputs."""
    inputs = np.random.default_rng(5).normal(size=(2, num_rows, len(weights))).round(3)
    feature_names = [f"f{index:02d}" for index in range(len(weights))]
    rows = [
        [
            {
                "prediction_id": i,
                "reference_row_id": i,
                "model_id": 1,
                "input_data": json.dumps(dict(zip(feature_names, values))),
            }
            | {
                "is_active": True,
                "added_at": datetime(2025, 1, 1),
                "actual_value": float(values @ weights > -0.25),
            }
            for i, values in enumerate(dataset)
        ]
        for dataset in inputs
    ]
    models_df = table(
        spark, "model_registry", [model(1, list(map(term, feature_names, weights)))]
    )
    return (
        models_df,
        table(spark, "reference_rows", rows[0]),
        table(spark, "prediction_log", rows[1]),
        inputs,
    )


def test_logit_scores_are_numerically_stable_for_large_logits(spark):
    rows = [
        (shift, 1.0, [shift + 1.0, shift + 1.0, shift - 2.0]) for shift in (0.0, 1e6)
    ]
    scores_df = evaluation.logit_scores(
        create_literal_df(
            spark, rows, "shift double, actual_value double, z array<double>"
        ),
        ["shift"],
        "z",
    )
    expected = {
        "num_rows": 1,
        "cross_entropy": math.log(2 + math.exp(-3)),
        "accuracy": 0.0,
    }
    assert_same_rows(scores_df, [{"shift": shift, **expected} for shift in (0.0, 1e6)])
