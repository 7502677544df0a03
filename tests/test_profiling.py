from datetime import datetime

import numpy as np
import pytest

from keelwatch.functions.distributions import f_probability
from keelwatch.operators import columns, payloads, profiling
from keelwatch.operators.input_quality import check_daily_quality
from keelwatch.operators.staging import create_literal_df
from keelwatch.plans import quality
from keelwatch.plans.defaults import NUMERIC_COLUMNS
from tests.brute_force import extract_feature_samples, group_rows, is_number
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    index_by_key,
    records,
    table,
    read_table_records,
)


def test_numeric_summary_matches_known_values_and_handles_degenerate_columns(spark):
    data = [
        (x, 0.1, 5.0 if x == 1 else NAN, None)
        for x in (1.0, 2.0, 3.0, 4.0, 5.0, 100.0, INF, None)
    ]
    df = create_literal_df(
        spark, data, "`a.b` double, flat double, single double, empty double"
    )
    summary = index_by_key(profiling.numeric_summary(df, df.columns), "column_name")
    stat_names = ("q25", "median", "q75", "std", "skewness", "kurtosis")
    assert [summary["a.b"][name] for name in stat_names] == pytest.approx(
        [2.25, 3.5, 4.75, 39.625329, 2.442473, 5.973275]
    )
    assert [summary["flat"][name] for name in stat_names] == [0.1, 0.1, 0.1, 0, 0, 0]
    assert [summary["single"][name] for name in stat_names] == [
        5,
        5,
        5,
        None,
        None,
        None,
    ]
    assert set(summary["empty"].values()) == {"empty", 0, None}


def test_duplicate_count_treats_missing_values_as_equal_only_in_same_position(spark):
    data = [
        (NAN, 1.0, ["a"]),
        (None, 1.0, ["a"]),
        (1.0, None, ["a"]),
        (0.0, 0.0, []),
        (-0.0, 0.0, []),
        (0.0, 0.0, [None]),
    ]
    report = index_by_key(
        profiling.quality_report(
            create_literal_df(spark, data, "a double, b double, c array<string>")
        ),
        "column_name",
    )
    assert report["a"]["duplicate_rows"] == 2
    assert (
        report["c"]["data_type"],
        report["c"]["type_class"],
        report["c"]["mean"],
    ) == ("array<string>", "other", None)


def test_schema_violations(spark):
    df = create_literal_df(spark, [], "id bigint, name string, extra double")
    violations_df = columns.find_schema_violations(
        df, {"id": "int", "name": "double", "age": "int"}
    )
    assert [tuple(row)[:2] for row in violations_df.collect()] == [
        ("name", "type_mismatch"),
        ("age", "missing_column"),
    ]


def test_f_scores(spark, dirty):
    examples = read_table_records(dirty, "churn_examples")
    expected = []
    for name in NUMERIC_COLUMNS:
        for target in ("churn", "next_spend"):
            x, y = np.array(
                [
                    (row[name], row[target])
                    for row in examples
                    if is_number(row[name]) and is_number(row[target])
                ]
            ).T
            stats = {"f_score": None, "p_value": None}
            if np.ptp(x):
                groups = (
                    [x[y == label] for label in np.unique(y)]
                    if target == "churn"
                    else []
                )
                r_squared = 1 - sum(len(g) * g.var() for g in groups) / (
                    len(x) * x.var()
                )
                dof_between, r_squared = (
                    (len(groups) - 1, r_squared)
                    if groups
                    else (1, np.corrcoef(x, y)[0, 1] ** 2)
                )
                dof_within = len(x) - dof_between - 1
                score = float(r_squared / dof_between / ((1 - r_squared) / dof_within))
                stats = {
                    "f_score": score,
                    "p_value": f_probability(score, dof_between, dof_within),
                }
            expected.append(
                {"column_name": name, "target": target, "num_rows": len(x), **stats}
            )
    assert_same_rows(quality.feature_f_scores(spark, dirty), expected)


def test_f_scores_with_three_classes_and_zero_residual_variance(spark):
    data = [
        (x, 0.1 * (i // 2), "abc"[i // 2], 3 * x + 1)
        for i, x in enumerate([1.0, 3.0, 4.0, 6.0, 10.0, 12.0])
    ]
    df = create_literal_df(
        spark, data, "x double, steps double, kind string, line double"
    )
    class_scores = dict(
        profiling.class_f_scores(df, ["x", "steps"], "kind")
        .select("column_name", "f_score")
        .collect()
    )
    assert class_scores == {"x": pytest.approx(21), "steps": None}
    assert profiling.regression_f_scores(df, ["x"], "line").first().f_score is None


def test_approximate_profile_is_within_error_bounds(spark, dirty):
    profiles = index_by_key(
        quality.input_profile_approx(spark, dirty), "model_id", "feature"
    )
    for model_id, rows in group_rows(
        read_table_records(dirty, "prediction_log"), "model_id"
    ).items():
        for name, values in extract_feature_samples(rows)[0].items():
            row, n = profiles.pop((model_id, name)), len(values)
            exact_stats = [
                row[stat] for stat in ("num_values", "min_value", "max_value", "mean")
            ]
            assert exact_stats == pytest.approx(
                [n, min(values), max(values), np.mean(values)]
            )
            assert row["distinct_values"] == pytest.approx(
                len(set(values)), rel=0.03, abs=1
            )
            for stat, quantile in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
                assert np.less(values, row[stat]).sum() <= (quantile + 0.001) * n + 1
                assert (
                    np.less_equal(values, row[stat]).sum() >= (quantile - 0.001) * n - 1
                )
    assert not profiles


def test_edge_case_payloads_explode_to_typed_rows(spark):
    # The malformed payloads are synthetic test data.
    raw_payloads = [
        ' [7, {"k": "\\u00e9 "}, null, {"K": 1e2}]',
        '{"a.b": {"c": 1}, "n": null, "t": true}',
        '{"k": 1} x',
        '{"k": ',
        "3",
    ]
    df = create_literal_df(spark, enumerate(raw_payloads), "id int, input_data string")
    assert sorted(map(tuple, payloads.explode_records(df, ["id"]).collect())) == [
        (0, 1, "k", "string", None, "é "),
        (0, 3, "K", "number", 100.0, None),
        (1, 0, "a.b", "object", None, None),
        (1, 0, "n", "null", None, None),
        (1, 0, "t", "boolean", None, "true"),
    ]


def test_daily_quality_compares_parsed_payloads_and_reports_findings_per_feature(spark):
    raw_payloads = [
        '{"x": 100, "s": "a"}',
        '{"s": "\\u0061", "x": 1e2, "nested": {}}',
        '{"x": 100.0, "s": "a", "gone": null}',
        '{"x": "100", "s": "a"}',
        '{"x": 100, "s": true}',
        '{"x": 900, "s": "true"}',
        "{}",
        "[1]",
    ]
    log = [
        {"model_id": 1, "prediction_time": datetime(2025, 3, 1), "input_data": payload}
        for payload in raw_payloads
    ]
    schema = [{"feature": name, "value_type": "number"} for name in ("x", "gone")]
    models_df = table(
        spark,
        "model_registry",
        [{"model_id": 1, "status": "active", "input_schema": schema}],
    )
    reports_df, findings_df = check_daily_quality(
        models_df, table(spark, "prediction_log", log), min_rows=8
    )
    (report,) = records(reports_df)
    assert [
        report[name] for name in ("completeness", "consistency", "accuracy", "validity")
    ] == [0.75, 5 / 8, 0.8, 0]
    assert sorted(tuple(row)[2:] for row in findings_df.collect()) == [
        ("gone", 8, 0, "missing_column"),
        ("s", 2, 0, None),
        ("x", 2, 1, "type_mismatch"),
    ]
