"""Test report queries on small synthetic tables against hand-calculated expected values."""

import json
import math
from datetime import datetime, timedelta

import pytest

from keelwatch.plans import available_queries
from keelwatch.plans.defaults import AS_OF
from tests.support import INF, NAN, add_file, records

NOON = datetime(2025, 4, 4, 12)
MINUTE = timedelta(minutes=1)
CLASSIFIER = {
    "model_id": 1,
    "name": "m",
    "status": "active",
    "target_names": ["no", "yes"],
    "created_at": NOON,
}


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables and return the selected columns as sorted tuples."""

    def run_query(query, columns, **tables):
        for name, rows in tables.items():
            add_file(tmp_path, name, rows)
        actual = records(
            available_queries()[query](spark, str(tmp_path))
            .select(columns.split())
            .sort(columns.split())
        )
        return [
            tuple(
                pytest.approx(x, rel=1e-9) if isinstance(x, float) else x
                for x in row.values()
            )
            for row in actual
        ]

    return run_query


def rows(columns, *values, **defaults):
    """Build rows for any table. ID columns default to the row index."""
    id_columns = (
        "prediction_id",
        "record_id",
        "point_id",
        "event_id",
        "row_id",
        "vector_id",
    )
    return [
        dict.fromkeys(id_columns, i) | defaults | dict(zip(columns.split(), row))
        for i, row in enumerate(values)
    ]


def log(columns, *values, model=CLASSIFIER):
    return {
        "model_registry": [model],
        "prediction_log": rows(columns, *values, model_id=1, prediction_time=NOON),
    }


def telemetry(metric_type, struct_column, *values):
    timestamped = ((NOON + i * MINUTE, value) for i, value in enumerate(values))
    return rows(
        f"recorded_at {struct_column}",
        *timestamped,
        metric_type=metric_type,
        host="h",
        model_name="m",
    )


def test_classification_metrics_handle_never_predicted_class(report):
    tables = log("actual_value prediction", (0, 0), (0, 0), (0, 0), (1, 0), (NAN, 1))
    actual = report(
        "classification_report",
        "class_label precision recall f1_score macro_f1 weighted_f1",
        **tables,
    )
    assert actual == [(0, 3 / 4, 1, 6 / 7, 3 / 7, 9 / 14), (1, 0, 0, 0, 3 / 7, 9 / 14)]
    assert report("confusion_matrix", "actual predicted num_rows") == [
        (0, 0, 3),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 0),
    ]


def test_auc_gives_half_credit_to_tied_scores(report):
    scored = [
        (label, [1 - prob, prob])
        for label, prob in [(1, 0.75), (1, 0.5), (0, 0.5), (0, 0.5), (0, 0.25)]
    ]
    tables = log("actual_value prediction_probability", *scored)
    actual = report("auc_metrics", "class_index roc_auc average_precision", **tables)
    assert actual == [
        (0, 5 / 6, 1 / 3 + 2 / 3 * 3 / 4),
        (1, 5 / 6, 1 / 2 + 1 / 2 * 2 / 4),
    ]


def test_constant_offset_lowers_r_squared_but_not_explained_variance(report):
    tables = log(
        "actual_value prediction",
        (1, 3),
        (3, 5),
        model=CLASSIFIER | {"target_names": None},
    )
    assert report(
        "regression_metrics", "mse mape r2_score explained_variance", **tables
    ) == [(4, 400 / 3, -3, 1)]


def test_only_top_level_strings_form_protected_groups(report):
    inputs = [
        '{"region": "N"}',
        '{"region": "N"}',
        '{"region": ""}',
        '{"region": 5}',
        '{"x": {"region": "N"}}',
    ]
    tables = log(
        "input_data actual_value prediction",
        *((payload, 1, i % 2) for i, payload in enumerate(inputs)),
    )
    assert report("fairness_by_group", "group_value num_rows accuracy", **tables) == [
        ("", 1, 0),
        ("N", 2, 0.5),
    ]


def test_version_comparison_uses_only_overlapping_days(report):
    predictions = (1, NOON, 1), (1, NOON, 0), (2, NOON, 1), (1, datetime(2025, 4, 1), 0)
    actual = report(
        "model_version_comparison",
        "primary_id candidate_id primary_rows difference",
        model_registry=[
            CLASSIFIER | {"version": "9"},
            CLASSIFIER | {"model_id": 2, "version": "10"},
        ],
        prediction_log=rows(
            "model_id prediction_time prediction", *predictions, actual_value=1
        ),
    )
    assert actual == [(1, 2, 2, 0.5)]


def test_overview_ignores_zero_latency_and_does_not_flag_drift_at_threshold(report):
    tables = log(
        "response_time_ms drift_score",
        (0, 0.05),
        (10, 0.06),
        (20, 0),
        (INF, 0),
        (None, 0),
        (None, NAN),
    )
    actual = report(
        "prediction_overview",
        "predictions_today avg_response_time_ms drift_percent band",
        **tables,
    )
    assert actual == [(6, 15, 20, "alert")]


def test_pagination_respects_page_limits_and_time_cutoff(report):
    cutoff = datetime(2025, 4, 4)
    tables = log(
        "prediction_time", *[(cutoff,)] * 201, (cutoff + timedelta(microseconds=1),)
    )
    actual = report(
        "prediction_history_page", "prediction_id position page total", **tables
    )
    assert actual == [(i, i + 1, 1 + i // 100, 201) for i in range(200)]


def test_equal_scores_share_a_rank(report):
    scores = (
        {"model_id": i, "metrics": json.dumps({"test_score": x})}
        for i, x in enumerate([0.9, 0.9, 0.5, "1"])
    )
    tables = log("model_id", (2,)) | {
        "model_registry": [CLASSIFIER | overrides for overrides in scores]
    }
    actual = report("model_leaderboard", "model_id score_rank usage_rank", **tables)
    assert actual == [(0, 1, 2), (1, 1, 3), (2, 3, 1), (3, None, 4)]


def test_summary_deduplicates_records_and_stays_in_alert_band_at_threshold(report):
    metrics = {
        "request_count": 60,
        "error_count": 3,
        "processing_time_ms": 8,
        "drift_detected": True,
    }
    samples = telemetry("prediction", "serving", metrics, {"processing_time_ms": 0})
    columns = (
        "requests_per_minute avg_processing_time_ms error_rate error_band drift_rate"
    )
    assert report(
        "prediction_summary", columns, telemetry_records=samples + samples[:1]
    ) == [(1, 8, 0.05, "alert", 0.5)]


def test_counter_decrease_is_treated_as_reset(report):
    readings = (
        {"network_bytes_sent": megabytes and megabytes * 2**20}
        for megabytes in (100, 103, None, 2, 7)
    )
    samples = telemetry("system", "resources", *readings)
    assert report(
        "system_summary", "sent_mb received_mb cpu_band", telemetry_records=samples
    ) == [(10, 0, None)]


def test_utilization_signal_requires_full_window(report):
    readings = (
        {"cpu_usage_percent": cpu, "memory_usage_percent": 10}
        for cpu in (90, 90, 90, 90, 40, 95)
    )
    samples = telemetry("system", "resources", *readings)
    actual = report(
        "utilization_signal", "record_id cpu_5 is_high", telemetry_records=samples
    )
    assert actual[3:] == [(3, None, False), (4, 80, False), (5, 81, True)]


def test_trend_does_not_forward_fill_missing_scores(report):
    scores = telemetry(
        "performance",
        "scores",
        {"mae": 1},
        {"accuracy": 0.5},
        {"accuracy": 0.75, "mae": 3},
    )
    actual = dict(report("performance_trend", "metric trend", telemetry_records=scores))
    assert (actual["accuracy"], actual["mae"]) == (0.25, None)


def test_time_windows_are_inclusive_and_count_is_null_when_empty(report):
    points = (
        ("a", AS_OF - 5 * MINUTE, 1),
        ("a", AS_OF, 2),
        ("a", AS_OF + MINUTE, 4),
        ("b", NOON, 8),
    )
    tables = {"metric_points": rows("metric_name recorded_at value", *points)}
    actual = report(
        "metric_aggregate", "span metric_name count_value sum_value", **tables
    )
    assert actual[2:6] == [
        ("24h", "a", 2, 3),
        ("24h", "b", 1, 8),
        ("5m", "a", 2, 3),
        ("5m", "b", None, None),
    ]


def test_latest_points_are_limited_to_ten_thousand(report):
    points = rows(
        "recorded_at",
        *((NOON + i // 7 * MINUTE,) for i in range(10_500)),
        metric_name="a",
        value=1,
    )
    actual = report("latest_points", "recency point_id", metric_points=points)
    assert actual == [(recency, 10_500 - recency) for recency in range(1, 10_001)]


def test_latency_histogram_is_cumulative(report):
    defaults = {
        "metric_name": "http_request_duration_seconds",
        "labels": '{"status": 200}',
    }
    points = rows("value", (0.01,), (0.3,), (11,), **defaults)
    actual = report(
        "request_stats", "upper_bound at_most requests status", metric_points=points
    )
    assert [row[1:] for row in actual] == [
        (count, 3, "unknown") for count in [0] + [1] * 6 + [2] * 7
    ]


def test_alert_stays_open_when_resolution_precedes_it(report):
    transitions = (
        (1, "resolved"),
        (1, "raised"),
        (2, "raised"),
        (2, "resolved"),
        (3, "acknowledged"),
    )
    events = rows(
        "alert_id action",
        *transitions,
        event_time=datetime(2025, 4, 1),
        severity="critical",
    )
    assert (
        report(
            "alert_overview",
            "alerts open_critical resolved_alerts",
            alert_events=events,
        )
        == [(2, 1, 1)] * 4
    )
    assert report("overdue_critical_alerts", "alert_id") == [(1,)]


def test_derived_features_readiness_and_task_inference(report):
    values = (
        (datetime(2025, 3, 30, 2), "N", 1, 0),
        (None, "N", 3, 2),
        (None, "n", INF, None),
        (None, None, NAN, 2),
    )
    examples = rows(
        "observed_at region monthly_usage_gb tenure_months", *values, age=30
    )
    temporal_columns = "observed_at_dayofweek observed_at_hour observed_at_is_weekend"
    columns = f"row_id {temporal_columns} monthly_usage_gb_ratio_tenure_months"
    actual = report("temporal_ratio_features", columns, churn_examples=examples)
    assert actual[:3] == [
        (0, 6, 2, 1, 1e8),
        (1, None, None, 0, 3 / 2.00000001),
        (2, None, None, 0, None),
    ]
    stddevs = report("group_features", "row_id monthly_usage_gb_std_by_region")
    assert stddevs == [(0, math.sqrt(2)), (1, math.sqrt(2)), (2, None), (3, None)]
    readiness = report(
        "training_readiness", "column_name missing_count infinite_count is_constant"
    )
    assert {
        ("age", 0, 0, True),
        ("monthly_usage_gb", 1, 1, False),
        ("region", 1, 0, False),
    } < set(readiness)
    tasks = report(
        "infer_task", "column_name distinct_values by_training by_evaluation"
    )
    assert {
        ("tenure_months", 2, "regression", "classification"),
        ("churn", 0, None, None),
    } < set(tasks)


def test_schema_validation_flags_quoted_number_as_mismatch_and_null_as_missing(report):
    model = CLASSIFIER | {
        "input_schema": [{"feature": name, "value_type": "number"} for name in "ab"]
    }
    tables = log(
        "input_data",
        ('{"a": 1}',),
        ('{"a": "1", "b": null}',),
        ('{"a": 1',),
        model=model,
    )
    actual = report(
        "validate_input_schema",
        "feature missing_count mismatch_count verdict",
        **tables,
    )
    assert actual == [("a", 1, 1, "type_mismatch"), ("b", 3, 0, "missing_column")]


def test_psi_detects_shifted_predictions(report):
    baseline = [(datetime(2025, 3, 1), x) for x in (0, 1)]
    current = [(NOON, x) for x in [0] * 2 + [1] * 8]
    actual = report(
        "output_drift",
        "signal psi is_drift",
        **log("prediction_time prediction", *baseline, *current),
    )
    assert actual == [("prediction", 0.3 * math.log(4), True)]


def test_embedding_drift_and_contrastive_loss_on_axis_aligned_vectors(report):
    calls = [("put", "a", [2, 0]), ("put", "a", [5, 0]), ("put", "b", [0, 1])]
    calls += [("search", "", [1, 1]), ("search", "", [0, -3])]
    entries = (
        (op, json.dumps({"category": name, "item": name}), vector + [0] * 30)
        for op, name, vector in calls
    )
    vectors = rows("operation features embedding", *entries, model_name="m", batch_id=1)
    assert report(
        "embedding_drift", "vector_id nearest_id drift_score", embedding_log=vectors
    ) == [(4, 0, 2)]
    neg_weight = math.exp(-1 / 0.07)
    assert report("contrastive_loss", "info_nce paired_loss") == [
        (math.log(2 + neg_weight), math.log1p(neg_weight))
    ]


def test_text_search_ignores_case_and_word_order_and_filters_by_language(report):
    documents = rows(
        "doc_id text lang",
        (1, "red", "en"),
        (2, "Fox, RED!", "en"),
        (3, "red fox", "de"),
        (4, "?", "en"),
    )
    queries = [{"item_id": 1, "text": "red fox"}]
    actual = report(
        "semantic_search",
        "rank doc_id distance",
        documents=documents,
        benchmark=queries,
    )
    assert actual == [(1, 2, 0), (2, 1, 2 - math.sqrt(2))]
