from datetime import datetime, timedelta

import numpy as np

from keelwatch.operators import alert_rules, metrics
from keelwatch.operators.telemetry import validate_records
from keelwatch.plans import performance, telemetry
from tests.brute_force import group_rows, is_number
from tests.support import (
    NAN,
    assert_same_rows,
    index_by_key,
    records,
    table,
    read_table_records,
)

START = datetime(2025, 3, 30, 1)


def anomalies_by_brute_force(points):
    for name, series in group_rows(
        (point for point in points if is_number(point["value"])), "metric_name"
    ).items():
        times = np.array([point["recorded_at"] for point in series], "datetime64[us]")
        values = np.array([point["value"] for point in series])
        for point, time in zip(series, times):
            history = values[(times >= time - np.timedelta64(1, "h")) & (times <= time)]
            medium_threshold, high_threshold = (
                float(history.mean() + num_std * history.std()) for num_std in (3, 4)
            )
            severity = (
                "high"
                if point["value"] > high_threshold + 1e-6
                else "medium" if point["value"] > medium_threshold + 1e-6 else "none"
            )
            result = (
                {"threshold": medium_threshold, "severity": severity}
                if len(history) > 10
                else {"threshold": None, "severity": "none"}
            )
            yield {
                "point_id": point["point_id"],
                "metric_name": name,
                "history_size": len(history),
                **result,
            }


def make_metric_points(name, seconds_and_values, first_id=0):
    return [
        {
            "point_id": first_id + i,
            "metric_name": name,
            "recorded_at": START + timedelta(seconds=seconds),
            "value": float(value),
        }
        for i, (seconds, value) in enumerate(seconds_and_values)
    ]


def test_anomalies_match_brute_force(spark, dirty):
    assert_same_rows(
        telemetry.metric_anomalies(spark, dirty),
        anomalies_by_brute_force(read_table_records(dirty, "metric_points")),
    )


def test_anomaly_detection_is_numerically_stable_with_large_offsets_and_spikes(spark):
    noise = np.random.default_rng(1).normal(size=400)
    noise[[150, 390]] = 9
    seconds = [60 * (index // 2) for index in range(400)]
    points = [
        *make_metric_points("offset", zip(seconds, 1e9 + noise)),
        *make_metric_points("spiked", zip(seconds, [1e15, *noise[1:]]), 1000),
        *make_metric_points("constant", zip(seconds, [NAN, *[0.1] * 399]), 2000),
    ]
    expected = list(anomalies_by_brute_force(points))
    assert sum(row["severity"] == "high" for row in expected) == 4
    assert_same_rows(
        metrics.detect_anomalies(table(spark, "metric_points", points)), expected
    )


def test_latency_percentiles_are_within_rank_error_bound(spark, dirty):
    actual = index_by_key(
        performance.latency_percentiles(spark, dirty), "model_id", "day"
    )
    log_rows = read_table_records(dirty, "prediction_log")
    for key, rows in group_rows(
        log_rows, lambda row: (row["model_id"], row["prediction_time"].date())
    ).items():
        latencies = np.array([row["response_time_ms"] for row in rows], float)
        latencies = latencies[np.isfinite(latencies) & (latencies > 0)]
        if len(latencies):
            row = actual.pop(key)
            assert (row["num_values"], row["max_ms"]) == (
                len(latencies),
                latencies.max(),
            )
            assert row["requests_per_minute"] == len(rows) / 1440
            for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
                assert (
                    (latencies < row[name]).sum() - 1
                    <= quantile * len(latencies)
                    <= (latencies <= row[name]).sum() + 1
                )
    assert not actual


def test_prediction_count_above_request_count_is_invalid_only_in_strict_mode(spark):
    serving = {
        "request_count": 1,
        "prediction_count": 2,
        "processing_time_ms": 1.0,
        "average_confidence": 1.0,
    }
    df = table(
        spark,
        "telemetry_records",
        [{"metric_type": "prediction", "model_name": "demand", "serving": serving}],
    )
    assert [
        validate_records(df, strict).first().reasons for strict in (False, True)
    ] == ["", "prediction_count"]


def test_alert_rule_fires_after_exact_duration_and_resets_on_data_gap(spark):
    points_df = table(
        spark,
        "metric_points",
        make_metric_points("load", [(0, 5), (360.5, 5), (2000, 1 + 1e-10)]),
    )
    rule = {
        "rule_name": "busy",
        "metric_name": "load",
        "aggregation": "avg",
        "comparison": "gt",
        "threshold": 1.0,
    }
    rules_df = table(spark, "alert_rules", [{**rule, "duration_seconds": 300}])
    runs_df = alert_rules.runs(
        alert_rules.evaluate_conditions(
            alert_rules.tick_summaries(points_df, rules_df), rules_df
        )
    )
    assert runs_df.count() == 2

    def get_alerts_at(seconds):
        alerts = records(
            alert_rules.alerts(runs_df, START + timedelta(seconds=seconds))
        )
        return [
            ((row["triggered_at"] - START).seconds, row["status"]) for row in alerts
        ]

    assert [get_alerts_at(seconds) for seconds in (299, 300, 3000)] == [
        [],
        [(300, "active")],
        [(300, "resolved")],
    ]
