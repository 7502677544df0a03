import json
import math
from datetime import datetime, timedelta

import pytest

from keelwatch.functions.feature_rules import Rule, numeric_transform
from keelwatch.operators import features
from keelwatch.operators.staging import create_literal_df
from tests.support import index_by_key, table

NOON = datetime(2025, 4, 4, 12)

# Synthetic cases, some intentionally invalid: (settings, JSON value, result, failed).
TRANSFORMATION_CASES = [
    ({"type": "normalize", "min": None, "max": 4}, "1", 0.25, False),
    ({"type": "normalize", "min": 2, "max": 2}, "1", 0, False),
    ({"type": "normalize", "min": "low"}, "1", 1, True),
    ({"type": "standardize", "mean": 3, "std": 0}, '"7"', "7", False),
    ({"type": "standardize", "mean": 3}, "true", None, False),
    ({"type": "log_transform"}, "10", math.log(10), False),
    ({"type": "log_transform", "base": 2}, "-8", -8, False),
    ({"type": "log_transform", "base": 1}, "8", 8, True),
    ({"type": "clip", "min": 5, "max": 2}, "0", 2, False),
    ({"type": "clip", "min": 5}, "null", None, False),
    ({"type": "binning", "bins": [0, 1, 2]}, "1", 0, False),
    ({"type": "binning", "bins": [0, 1, 2], "labels": ["a", 9]}, "99", 9, False),
    ({"type": "binning", "bins": [0, 1, 2], "labels": ["a"]}, "0.5", 0.5, True),
    ({"type": "binning", "bins": []}, "3", 3, True),
    ({"type": "binning"}, "3", 3, True),
    (
        {"type": "one_hot_encode", "categories": [1, "1", True, None]},
        "1.0",
        "1,0,0,0",
        False,
    ),
    (
        {"type": "one_hot_encode", "categories": [1, "true", True, False]},
        " true",
        "0,0,1,0",
        False,
    ),
    ({"type": "one_hot_encode", "categories": ["a", None]}, None, "0,1", False),
    ({"type": "one_hot_encode", "categories": "a"}, '"a"', "a", True),
    ({"type": "fill_na", "fill_value": "unknown"}, "12 apples", "unknown", False),
    ({"type": "fill_na", "strategy": "mean", "fill_value": 5}, "null", 0, False),
    ({"type": "double"}, "4", 8, False),
    ({}, "4", 4, True),
]

# Synthetic cases, some intentionally invalid: (checks, declared type, JSON value, failed checks).
VALIDATION_CASES = [
    ({"type_check": {}}, "integer", " -12 ", []),
    ({"type_check": {}}, "integer", "3.0", ["type_check"]),
    ({"type_check": {}}, "integer", "1e2", ["type_check"]),
    ({"type_check": {}}, "float", "true", ["type_check"]),
    (
        {"type_check": None, "null_check": None},
        "json",
        "{cut",
        ["null_check", "type_check"],
    ),
    ({"null_check": {"allow_null": "true"}}, "float", None, ["null_check"]),
    ({"range_check": {"min": 0, "max": None}}, "float", "-0.1", ["range_check"]),
    ({"range_check": {"min": 0}}, "float", '"-5"', []),
    ({"pattern_check": {"pattern": "a|b"}}, "string", '"ba"', []),
    ({"pattern_check": {"pattern": "a|b"}}, "string", '"cb"', ["pattern_check"]),
    ({"pattern_check": {"pattern": "x*"}}, "string", '""', []),
    ({"pattern_check": {"pattern": "(unclosed"}}, "string", '"a"', []),
    ({"pattern_check": {}}, "string", '"a"', []),
]


def make_feature_tables(spark, values, definitions):
    writes = [
        {
            "write_id": i,
            "feature_name": str(i),
            "value": value,
            "event_time": NOON,
            "written_at": NOON,
        }
        for i, value in enumerate(values)
    ]
    definition_rows = [
        {"feature_name": str(i), **definition}
        for i, definition in enumerate(definitions)
    ]
    return table(spark, "feature_values", writes), table(
        spark, "feature_definitions", definition_rows
    )


def test_transformation_edge_cases(spark):
    definitions = [
        {"transformation": json.dumps(case[0])} for case in TRANSFORMATION_CASES
    ]
    tables = make_feature_tables(
        spark, [case[1] for case in TRANSFORMATION_CASES], definitions
    )
    actual = index_by_key(
        features.with_transformed_values(
            *tables, {"double": Rule(numeric_transform(lambda x, _: 2 * x))}
        ),
        "write_id",
    )
    for index, (settings, value, result, failed) in enumerate(TRANSFORMATION_CASES):
        row = actual[index]
        expected = (None, result) if isinstance(result, str) else (result, None)
        assert (row["number_value"], row["text_value"], row["failed"]) == (
            *expected,
            failed,
        ), settings
        assert (row["value"], json.loads(row["transformation"])) == (value, settings)


def test_quality_check_edge_cases(spark):
    definitions = [
        {"quality_checks": json.dumps(checks), "value_type": value_type}
        for checks, value_type, *_ in VALIDATION_CASES
    ]
    actual = index_by_key(
        features.with_failed_checks(
            *make_feature_tables(
                spark, [case[2] for case in VALIDATION_CASES], definitions
            )
        ),
        "write_id",
    )
    assert [
        actual[index]["failed_checks"] for index in range(len(VALIDATION_CASES))
    ] == [case[3] for case in VALIDATION_CASES]


def test_freshness_check_fails_one_microsecond_past_max_age(spark):
    delays = [timedelta(seconds=60), timedelta(seconds=60, microseconds=1)]
    writes = [
        {"write_id": i, "feature_name": "f", "event_time": NOON, "written_at": NOON + d}
        for i, d in enumerate(delays)
    ]
    definition = {
        "feature_name": "f",
        "max_age_seconds": 60,
        "quality_checks": '{"freshness_check": {}}',
    }
    violations_df = features.violations(
        table(spark, "feature_values", writes),
        table(spark, "feature_definitions", [definition]),
    )
    assert [row.write_id for row in violations_df.collect()] == [1]


def test_built_in_rules_cannot_be_overridden(spark):
    with pytest.raises(ValueError, match="clip"):
        features.with_transformed_values(
            *make_feature_tables(spark, [], []), {"clip": Rule(lambda value, _: value)}
        )


def test_serving_returns_latest_unexpired_write_as_of_request_time(spark):
    ages = [
        (7, timedelta(hours=1)),
        (7, timedelta(0)),
        (7, timedelta(microseconds=-1)),
        (8, timedelta(days=1)),
    ]
    writes = [
        {
            "write_id": index,
            "feature_name": "f",
            "entity_id": entity_id,
            "written_at": NOON - age,
            "value": "1",
        }
        for index, (entity_id, age) in enumerate(ages)
    ]
    requests_df = create_literal_df(
        spark, [(0, 7), (1, 8), (2, None)], "id long, entity_id long"
    )
    tables = table(spark, "feature_values", writes * 2), table(
        spark, "feature_definitions", []
    )
    served_df = features.serve(requests_df, *tables, NOON)
    assert sorted(served_df.select("id", "write_id").collect()) == [
        (0, 1),
        (1, None),
        (2, None),
    ]


def test_as_of_join_does_not_leak_future_values(spark):
    microsecond = timedelta(microseconds=1)
    history = [
        (1, NOON - timedelta(days=9), "1"),
        (2, NOON, "2"),
        (3, NOON, None),
        (4, NOON + microsecond, "4"),
    ]
    writes_df = table(
        spark,
        "feature_values",
        [
            {
                "write_id": i,
                "feature_name": "f",
                "entity_id": 7,
                "event_time": ts,
                "written_at": NOON,
                "value": v,
            }
            for i, ts, v in history * 2
        ],
    )
    example_rows = [
        (0, 7, NOON - timedelta(days=10)),
        (1, 7, NOON - microsecond),
        (2, 7, NOON),
        (3, 7, None),
        (4, None, NOON),
        (5, 8, NOON),
    ]
    examples_df = create_literal_df(
        spark, example_rows, "id long, entity_id long, at timestamp_ntz"
    )

    def collect_matches(**options):
        return sorted(
            features.as_of_join(examples_df, writes_df, "id", "at", **options)
            .select("id", "write_id", "value")
            .collect()
        )

    assert collect_matches() == [(1, 1, "1"), (2, 3, None)]
    assert collect_matches(max_age=timedelta(days=1)) == [(2, 3, None)]
