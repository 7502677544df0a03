"""Tests for dataset drift detection and feature selection on arbitrary tables."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from keelwatch.functions.distributions import exact_ks_probability
from keelwatch.jobs.datasets import run_dataset_drift, run_feature_selection
from keelwatch.operators.selection import FeatureSelection
from keelwatch.operators.staging import create_literal_df
from keelwatch.plans import drift
from keelwatch.sources.releases import VersionedOutput
from tests.brute_force import is_number
from tests.support import NAN, index_by_key


def test_one_sided_ks_probability_matches_all_orderings():
    n, m = 4, 7
    cdf_gaps = [
        max(
            sum(rank <= i for rank in ranks) * (n + m) - (i + 1) * n
            for i in range(n + m)
        )
        for ranks in itertools.combinations(range(n + m), n)
    ]
    for cdf_gap in set(cdf_gaps):
        expected = np.mean(np.array(cdf_gaps) >= cdf_gap)
        assert exact_ks_probability(
            cdf_gap / (n * m), m, n, one_sided=True
        ) == pytest.approx(expected, abs=1e-12)
    for steps in (1, 150, 400):
        # For equal sample sizes, the reflection principle gives a closed form.
        expected = math.comb(20_000, 10_000 - steps) / math.comb(20_000, 10_000)
        actual = exact_ks_probability(steps / 10_000, 10_000, 10_000, one_sided=True)
        assert actual == pytest.approx(expected, abs=1e-10)


def test_dataset_drift_supports_one_sided_p_values_and_custom_thresholds(spark, store):
    schema = "up double, same double, flag boolean"
    baseline_df = create_literal_df(
        spark, [(x, x, True, 0) for x in (1.0, 2.0, 3.0)], f"{schema}, extra int"
    )
    current_df = create_literal_df(
        spark, [(x + 3, x, False) for x in (1.0, 2.0, 3.0)], schema
    )
    actual = index_by_key(
        run_dataset_drift(
            baseline_df, current_df, store, {"same": "categorical"}, {"ks": 0.2}
        ),
        "feature",
        "test",
    )
    ks_result = actual["up", "ks"]
    # Of the 20 orderings of two samples of size three, only one has all baseline values first.
    assert [
        ks_result[name] for name in ("p_value", "p_greater", "p_less")
    ] == pytest.approx([0.1, 0.05, 1])
    assert (
        ks_result["is_drift"]
        and len(actual) == 7
        and actual["same", "chi_square"]["p_less"] is None
    )
    assert store.table("dataset_drift_summary").read().first().drifted_features == [
        "flag",
        "up",
    ]
    for thresholds in ({"ks": 1.0}, {"unknown": 0.5}):
        with pytest.raises(ValueError, match="[Tt]hreshold"):
            run_dataset_drift(baseline_df, current_df, store, thresholds=thresholds)


def test_empty_tables_have_no_drift(spark, store):
    empty_df = create_literal_df(spark, [], "x double")
    assert run_dataset_drift(empty_df, empty_df, store).isEmpty()
    assert (
        store.table("dataset_drift_summary").read().first().overall_status == "no_drift"
    )


def test_dataset_drift_covers_every_subscriber_column(spark, dirty):
    actual = index_by_key(drift.dataset_drift_job(spark, dirty), "feature", "test_name")
    assert Counter(test for _, test in actual)["population_stability_index"] == 17
    assert all(
        (row["p_less"] is None) == (test != "kolmogorov_smirnov")
        for (_, test), row in actual.items()
    )


@pytest.mark.parametrize(
    ("method", "kept"), [("f_test", "telling"), ("variance", "wide")]
)
def test_feature_selection_is_saved_and_drops_only_ranked_features(
    spark, store, method, kept
):
    rows = [
        (y + i / 100, 100.0 * i, NAN, "text", y) for i, y in enumerate([0, 1, 1, 0])
    ]
    df = create_literal_df(
        spark, rows, "telling double, wide double, empty double, note string, y int"
    )
    run_feature_selection(
        df, ["telling", "wide", "empty", "note"], "y", 1, store, method
    )
    output_dir = VersionedOutput(
        spark, store.path("feature_selection")
    ).current_folder()
    selection = FeatureSelection.load(spark, f"{output_dir}/selection.json")
    assert (
        spark.read.parquet(f"{output_dir}/rows").columns
        == selection.transform(df).columns
        == [kept, "note", "y"]
    )


def test_all_features_tie_on_empty_input(spark):
    empty_df = create_literal_df(spark, [], "b double, a string, y int")
    assert FeatureSelection.fit(empty_df, ["b", "a"], "y", 1).ranking == [
        ["a", 0, 0, 0],
        ["b", 0, 0, 0],
    ]
