"""Check that each stream matches its batch SQL after out-of-order input, a mid-batch failure and a restart."""

import itertools
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from keelwatch.jobs.batch_scoring import run_batch_scoring
from keelwatch.plans import streams_sql
from keelwatch.plans.defaults import AS_OF
from keelwatch.sources.catalog import read_table, stream_table
from keelwatch.sources.releases import VersionedOutput
from keelwatch.streaming import model_health, rule_alerts, scoring, telemetry
from tests.support import (
    add_file,
    assert_same_rows,
    index_by_key,
    records,
    run_sql,
    table,
    read_table_records,
)

START = datetime(2025, 4, 4, 12)


@pytest.fixture
def run_with_trouble(spark, dirty, tmp_path):
    """Stream a table as two files, the second with late rows. Fail once after N commits of that file, then restart."""

    def run(table_name, time_column, start_query, fail_after_commits):
        rows = sorted(
            read_table_records(dirty, table_name), key=lambda row: row[time_column]
        )
        late_indices = set(range(len(rows) // 2, len(rows), 3)) | set(
            range(len(rows) * 3 // 4, len(rows))
        )
        add_file(
            tmp_path,
            table_name,
            [row for index, row in enumerate(rows) if index not in late_indices],
        )
        stream_df = stream_table(spark, str(tmp_path), table_name, bytes_per_batch=1)
        start_query(stream_df).awaitTermination()

        add_file(tmp_path, table_name, [rows[index] for index in late_indices])
        original_publish = VersionedOutput.publish
        commit_counter = itertools.count()

        def publish_with_injected_failure(*args):
            original_publish(*args)
            if next(commit_counter) >= fail_after_commits - 1:
                raise InterruptedError

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(VersionedOutput, "publish", publish_with_injected_failure)
            start_query(stream_df).awaitTermination()
        start_query(stream_df).awaitTermination()

    return run


def test_drift(spark, dirty, store, run_with_trouble):
    models_df, baselines_df = (
        read_table(spark, dirty, name) for name in ("model_registry", "reference_rows")
    )
    run_with_trouble(
        "prediction_log",
        "prediction_time",
        lambda df: model_health.watch_drift(df, models_df, baselines_df, store),
        1,
    )
    assert_same_rows(
        store.table("trailing_drift").read(), run_sql(dirty, streams_sql.STREAM_DRIFT)
    )


def test_performance(spark, dirty, store, run_with_trouble):
    models_df = read_table(spark, dirty, "model_registry")
    run_with_trouble(
        "prediction_log",
        "prediction_time",
        lambda df: model_health.watch_performance(df, models_df, store),
        3,
    )
    assert_same_rows(
        store.table("trailing_performance").read(),
        run_sql(dirty, streams_sql.STREAM_PERFORMANCE),
    )


def test_quality(spark, dirty, store, run_with_trouble):
    models_df = read_table(spark, dirty, "model_registry")
    run_with_trouble(
        "prediction_log",
        "prediction_time",
        lambda df: model_health.watch_quality(df, models_df, store),
        1,
    )
    assert_same_rows(
        store.table("daily_quality").read(),
        run_sql(dirty, streams_sql.STREAM_DATA_QUALITY),
    )


def test_scoring(spark, dirty, store, run_with_trouble):
    models_df = read_table(spark, dirty, "model_registry")
    run_with_trouble(
        "prediction_log",
        "prediction_time",
        lambda df: scoring.score_stream(df, models_df, store),
        2,
    )
    assert_same_rows(
        scoring.get_hourly_confidence(store), run_sql(dirty, streams_sql.STREAM_SCORING)
    )
    logged_rows = records(store.table("predictions").read()) + records(
        store.table("refused_requests").read()
    )
    assert len(index_by_key(logged_rows, "prediction_id")) == len(
        read_table_records(dirty, "prediction_log")
    )


def test_telemetry_ingest(dirty, store, run_with_trouble):
    run_with_trouble(
        "telemetry_records",
        "recorded_at",
        lambda df: telemetry.ingest_telemetry(df, store),
        2,
    )
    assert_same_rows(
        telemetry.read_ingested_records(store),
        run_sql(dirty, streams_sql.TELEMETRY_INGEST_STREAM),
    )


@pytest.mark.parametrize("commits", [1, 2])
def test_model_usage_needs_no_state_store(dirty, store, run_with_trouble, commits):
    run_with_trouble(
        "telemetry_records",
        "recorded_at",
        lambda df: telemetry.track_model_usage(df, store),
        commits,
    )
    assert not Path(store.path("stream_positions/model_usage/state")).exists()
    assert_same_rows(
        store.table("model_usage").read(),
        run_sql(dirty, streams_sql.STREAM_MODEL_USAGE),
    )


def test_rule_alerts(spark, dirty, store, run_with_trouble):
    rules_df = read_table(spark, dirty, "alert_rules")
    run_with_trouble(
        "metric_points",
        "recorded_at",
        lambda df: rule_alerts.watch_rules(df, rules_df, store, AS_OF),
        4,
    )
    expected = run_sql(dirty, streams_sql.ALERT_MONITORING_STREAM)
    assert_same_rows(store.table("rule_alerts").read(), expected)
    assert_same_rows(
        rule_alerts.reconstruct_alerts(store.table("rule_alert_history").read()),
        expected,
    )
    assert sorted(
        row["at_fault"] for row in records(store.table("unusable_rules").read())
    ) == ["aggregation", "comparison"]


def test_timer_survives_restarts_and_late_point_updates_alert_without_duplicates(
    spark, store, tmp_path
):
    rule = {
        "rule_name": "busy",
        "metric_name": "load",
        "aggregation": "min",
        "comparison": "gt",
        "threshold": 1.0,
    }
    rules_df = table(spark, "alert_rules", [{**rule, "duration_seconds": 120}])

    def ingest_point(minute, value):
        """Ingest one metric point and return the trigger minute and status of each alert."""
        add_file(
            tmp_path,
            "metric_points",
            [
                {
                    "metric_name": "load",
                    "recorded_at": START + timedelta(minutes=minute),
                    "value": value,
                }
            ],
        )
        rule_alerts.watch_rules(
            stream_table(spark, str(tmp_path), "metric_points"), rules_df, store
        ).awaitTermination()
        return [
            (row["triggered_at"].minute, row["status"])
            for row in records(store.table("rule_alerts").read())
        ]

    assert ingest_point(10, 5.0) == []
    assert ingest_point(13, 5.0) == [(12, "active")]
    assert ingest_point(9, 5.0) == [(11, "active")]
    assert ingest_point(14, 0.0) == [(11, "resolved")]
    assert sorted(
        row["action"] for row in records(store.table("rule_alert_history").read())
    ) == ["opened", "resolved", "revised"]


def test_alert_reopens_on_late_point_and_resolves_when_no_data_arrives(
    spark, store, tmp_path
):
    rule = {
        "rule_name": "busy",
        "metric_name": "load",
        "aggregation": "max",
        "comparison": "gt",
        "threshold": 1.0,
    }
    rules_df = table(spark, "alert_rules", [{**rule, "duration_seconds": 0}])

    def run_until(end_minute, *point_minutes):
        for minute in point_minutes:
            point = {
                "metric_name": "load",
                "recorded_at": START + timedelta(minutes=minute),
                "value": 5.0,
            }
            add_file(tmp_path, "metric_points", [point])
        points_df = stream_table(spark, str(tmp_path), "metric_points")
        end_time = START + timedelta(minutes=end_minute)
        rule_alerts.watch_rules(
            points_df, rules_df, store, lambda: end_time
        ).awaitTermination()
        (alert,) = records(store.table("rule_alerts").read())
        assert_same_rows(
            rule_alerts.reconstruct_alerts(store.table("rule_alert_history").read()),
            [alert],
        )
        return alert["resolved_at"] and (alert["resolved_at"] - START) / timedelta(
            minutes=1
        )

    assert [run_until(7, 0), run_until(7, 4), run_until(300), run_until(400)] == [
        5.5,
        None,
        9.5,
        9.5,
    ]
    history = records(
        store.table("rule_alert_history").read().orderBy("revision", "action")
    )
    assert [row["action"] for row in history] == [
        "opened",
        "resolved",
        "reopened",
        "resolved",
    ]
    assert history[0]["resolved_at"] is None


def test_predictions_are_deduplicated_across_backfill_and_stream(
    spark, store, tmp_path
):
    model = {
        "model_id": 1,
        "status": "active",
        "artifact": {"intercept": 0.0, "terms": []},
    }
    models_df = table(spark, "model_registry", [model])
    request = {"model_id": 1, "prediction_time": START, "input_data": "{}"}
    add_file(
        tmp_path,
        "prediction_log",
        [{"prediction_id": prediction_id, **request} for prediction_id in range(3)],
    )
    backfill_df = read_table(spark, str(tmp_path), "prediction_log").where(
        "prediction_id < 2"
    )
    run_batch_scoring(
        backfill_df, models_df, table(spark, "reference_rows", []), store, "backfill"
    )
    scoring.score_stream(
        stream_table(spark, str(tmp_path), "prediction_log"), models_df, store
    ).awaitTermination()
    assert sorted(
        row["prediction_id"] for row in records(store.table("predictions").read())
    ) == [0, 1, 2]


def test_drift_monitoring_picks_up_new_baseline_after_restart(spark, store, tmp_path):
    models_df = table(
        spark,
        "model_registry",
        [{"model_id": model_id, "status": "active"} for model_id in (1, 2)],
    )
    common_fields = {
        "is_active": True,
        "prediction_time": START,
        "input_data": '{"x": 1}',
    }
    for baseline_model_ids in ({1}, {1, 2}):
        add_file(
            tmp_path,
            "prediction_log",
            [{"model_id": model_id, **common_fields} for model_id in (1, 2) * 10],
        )
        baselines_df = table(
            spark,
            "reference_rows",
            [
                {"model_id": model_id, **common_fields}
                for model_id in baseline_model_ids
            ],
        )
        log_df = stream_table(spark, str(tmp_path), "prediction_log")
        model_health.watch_drift(
            log_df, models_df, baselines_df, store
        ).awaitTermination()
        results = records(store.table("trailing_drift").read())
        assert {(row["model_id"], row["psi"]) for row in results} == {
            (model_id, 0) for model_id in baseline_model_ids
        }
