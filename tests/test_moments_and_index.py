"""Numerical stability tests for single-pass moments and the population stability index (PSI)."""

import math

import numpy as np
import pytest

from keelwatch.operators.drift.bins import EMPTY_BIN_EPSILON
from keelwatch.operators.drift.detectors import PopulationStabilityIndex
from keelwatch.operators.drift.samples import Baseline, Samples
from keelwatch.operators.staging import create_literal_df
from tests.support import index_by_key

VALUES_SCHEMA = "feature string, number double, text string"


def make_long_df(spark, values_by_feature):
    return create_literal_df(
        spark,
        [
            (name, float(x), None)
            for name, values in values_by_feature.items()
            for x in values
        ],
        VALUES_SCHEMA,
    )


def test_moments_are_numerically_stable_with_large_offsets_and_mean_shifts(spark):
    steps = [step for step in range(12) for _ in range(step % 4 + 1)]
    reference = {
        "far": [1e9 + step for step in steps],
        "constant": [7] * 5,
        "unobserved": [1, 3],
    }
    current = {"far": [-1e9 + step / 4 for step in steps], "constant": [1e12] * 3}
    samples = Samples.of(
        make_long_df(spark, reference), make_long_df(spark, current), ["feature"]
    )
    actual = index_by_key(
        samples.with_moments(samples.baseline.profile.select("feature")), "feature"
    )
    for side, values_by_feature in (("reference", reference), ("current", current)):
        for name, values in values_by_feature.items():
            assert actual[name][f"{side}_mean"] == pytest.approx(
                np.mean(values), rel=1e-15
            )
            assert actual[name][f"{side}_std"] == pytest.approx(
                np.std(values), rel=1e-7
            )
    assert (
        actual["unobserved"]["current_mean"] is None
        and actual["unobserved"]["current_std"] is None
    )


def test_psi_is_accurate_with_counts_in_the_trillions(spark):
    reference_df = make_long_df(
        spark, {"same": [1, 2, 2, 3, 3, 3, 3], "moved": [1, 2, 2, 3]}
    )
    counts = {"same": {1.0: 1, 2.0: 2, 3.0: 4}, "moved": {1.0: 3, 2.0: 1, 9.0: 1}}
    rows = [
        (name, value, None, n * 10**12)
        for name, histogram in counts.items()
        for value, n in histogram.items()
    ]
    samples = Samples(
        Baseline.of(reference_df, ["feature"]),
        create_literal_df(spark, rows, f"{VALUES_SCHEMA}, n bigint"),
        reference_df,
    )
    actual = index_by_key(PopulationStabilityIndex().detect(samples), "feature")
    proportions = [
        (0.25, 0.6),
        (0.5, 0.2),
        (0.25, EMPTY_BIN_EPSILON),
        (EMPTY_BIN_EPSILON, 0.2),
    ]
    assert actual["same"]["statistic"] == 0
    assert actual["moved"]["statistic"] == pytest.approx(
        sum((c - r) * math.log(c / r) for r, c in proportions), abs=1e-11
    )
