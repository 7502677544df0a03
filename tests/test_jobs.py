"""Tests for job outputs, idempotency, out-of-order input and recovery from partial failures."""

import itertools
import json
import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keelwatch.jobs import baselines, exports, loads, monitoring, retention
from keelwatch.jobs.alert_book import AlertStore
from keelwatch.jobs.batch_scoring import run_batch_scoring
from keelwatch.jobs.feature_store import FeatureStore, serve_features
from keelwatch.jobs.feedback import LabelledLog
from keelwatch.jobs.loads import split_by_time
from keelwatch.jobs.scope import Scope
from keelwatch.jobs.vector_store import VectorStore
from keelwatch.operators.performance import ValidationCriteria, validate_classifiers
from keelwatch.plans import (
    drift,
    embeddings,
    features_sql,
    telemetry_sql,
    upkeep,
    upkeep_sql,
)
from keelwatch.plans.defaults import AS_OF
from keelwatch.sources.catalog import read_table
from keelwatch.sources.releases import VersionedOutput
from keelwatch.sources.store import Store
from tests.brute_force import group_rows, is_number, parse_payload
from tests.support import (
    NAN,
    add_file,
    assert_same_rows,
    index_by_key,
    records,
    run_sql,
    table,
    read_table_records,
)

LAST_DAY = date(2025, 4, 4)
CUTOFFS = [AS_OF - timedelta(days=3)]


@contextmanager
def stopped_after(commits):
    """Interrupt the enclosed job after ``commits`` successful commits and assert that it fails."""
    publish = VersionedOutput.publish
    commit_counter = itertools.count()

    def failing_publish(*args):
        if next(commit_counter) >= commits:
            raise InterruptedError
        publish(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedOutput, "publish", failing_publish)
        yield


def read_stored_records(store, name):
    return records(store.table(name).read())


def count_rows_on_disk(store):
    """Count the rows in each table's Parquet files, including files the table does not reference."""
    counts = Counter()
    for file in Path(store.root).rglob("*.parquet"):
        counts[file.relative_to(store.root).parts[0]] += pq.read_metadata(file).num_rows
    return counts


def test_drift_check_retry_does_not_duplicate_reports_or_alerts(sample, store):
    with stopped_after(2):
        monitoring.run_drift_check(sample, store, Scope.day(LAST_DAY))
    reports = records(
        monitoring.run_drift_check(
            sample, store, Scope(first_day=LAST_DAY - timedelta(days=1))
        )
    )
    assert len({report["day"] for report in reports}) == 2

    completed = index_by_key(
        (report for report in reports if report["status"] == "completed"),
        "model_id",
        "day",
    )
    assert_same_rows(read_stored_records(store, "drift_reports"), completed.values())
    assert sum(
        day["reports"] for day in records(drift.drift_trend(store.spark, sample, store))
    ) == len(completed)
    results = index_by_key(
        read_stored_records(store, "drift_results"),
        "model_id",
        "day",
        "feature",
        "test",
    )
    assert Counter(key[:2] for key in results if key[3] == "psi") == {
        k: r["features_tested"] for k, r in completed.items()
    }
    alerts = index_by_key(read_stored_records(store, "alerts"), "model_id", "day")
    assert alerts.keys() == {
        key for key, report in completed.items() if report["drift_detected"]
    }
    assert all(
        alert["message"].endswith(
            ": " + ", ".join(completed[key]["drifted_features"][:5])
        )
        for key, alert in alerts.items()
    )


def test_drift_check_prefers_stored_baseline(spark, store, tmp_path):
    def make_rows(value):
        common = {
            "model_id": 1,
            "is_active": True,
            "prediction_time": AS_OF,
            "input_data": json.dumps({"x": value}),
        }
        return [{"prediction_id": index, **common} for index in range(30)]

    add_file(
        tmp_path,
        "model_registry",
        [{"model_id": 1, "name": "demand", "status": "active"}],
    )
    add_file(tmp_path, "reference_rows", make_rows("before"))
    add_file(tmp_path, "prediction_log", make_rows("after"))
    assert monitoring.run_drift_check(str(tmp_path), store).first().drift_detected
    baselines.set_baselines(read_table(spark, str(tmp_path), "prediction_log"), store)
    assert (
        monitoring.run_drift_check(str(tmp_path), store).first().drift_detected is False
    )


def test_quality_check_rerun_does_not_duplicate_reports(sample, store):
    model_id = Counter(
        row["model_id"] for row in read_table_records(sample, "prediction_log")
    ).most_common(1)[0][0]
    assert (
        monitoring.run_quality_check(
            sample, store, Scope.day(LAST_DAY, model_id)
        ).count()
        == 1
    )
    assert_same_rows(
        monitoring.run_quality_check(sample, store, Scope.day(LAST_DAY)),
        read_stored_records(store, "quality_reports"),
    )
    assert index_by_key(
        read_stored_records(store, "quality_findings"), "model_id", "day", "feature"
    )


def test_recomputing_a_day_updates_only_that_day(store, tmp_path):
    def make_predictions(model_id, day, num_correct, num_incorrect):
        labels = [1.0] * num_correct + [0.0] * num_incorrect
        return [
            {
                "model_id": model_id,
                "prediction_time": datetime(2025, 4, day),
                "prediction": 1.0,
                "actual_value": y,
            }
            for y in labels
        ]

    add_file(
        tmp_path,
        "model_registry",
        [{"model_id": model_id, "status": "active"} for model_id in (1, 2, 3)],
    )
    add_file(
        tmp_path,
        "prediction_log",
        make_predictions(1, 3, 10, 0)
        + make_predictions(1, 4, 10, 0)
        + make_predictions(2, 4, 9, 0),
    )
    add_file(tmp_path, "prediction_log", make_predictions(2, 3, 1, 0))
    monitoring.run_performance_metrics(str(tmp_path), store)
    add_file(
        tmp_path,
        "prediction_log",
        make_predictions(1, 3, 0, 10) + make_predictions(1, 4, 0, 10),
    )
    monitoring.run_performance_metrics(str(tmp_path), store, Scope.day(LAST_DAY))
    assert sorted(
        (row["metric_date"].day, row["accuracy"])
        for row in read_stored_records(store, "model_performance")
    ) == [(3, 1), (4, 0.5)]
    skips = index_by_key(
        read_stored_records(store, "performance_skips"), "model_id", "metric_date"
    )
    assert {key: row["reason"] for key, row in skips.items()} == {
        (2, date(2025, 4, 3)): "insufficient_labels",
        (2, LAST_DAY): "insufficient_labels",
        (3, None): "no_predictions",
    }


def test_performance_and_host_alerts_share_table_without_duplicates(sample, store):
    for _ in range(2):
        degraded_count = monitoring.run_performance_alerts(sample, store).count()
        unhealthy_count = (
            monitoring.run_host_check(sample, store, AS_OF)
            .where("status <> 'healthy'")
            .count()
        )
    assert degraded_count and unhealthy_count
    counts_by_type = Counter(
        alert["alert_type"] for alert in read_stored_records(store, "alerts")
    )
    assert counts_by_type == {
        "performance_degradation": degraded_count,
        "system_health": unhealthy_count,
    }


@pytest.mark.parametrize("limit", [None, "0.8", -0.1, NAN, True])
def test_validation_criteria_reject_invalid_thresholds(limit):
    with pytest.raises(ValueError, match="accuracy"):
        ValidationCriteria(accuracy=limit)


def test_validation_enforces_min_importance(spark, sample):
    tables = [
        read_table(spark, sample, name) for name in ("model_registry", "prediction_log")
    ]
    ids_with_artifact = {
        row["model_id"]
        for row in read_table_records(sample, "model_registry")
        if row["artifact"]
    }
    for row in records(
        validate_classifiers(*tables, ValidationCriteria(min_importance=99))
    ):
        assert row["failures"].endswith("importance") == (
            row["model_id"] in ids_with_artifact
        )


def test_feature_ingest_handles_out_of_order_batches_and_retries(spark, dirty, store):
    definitions_df = read_table(spark, dirty, "feature_definitions")
    early_df, late_df = split_by_time(
        read_table(spark, dirty, "feature_values"), "written_at", CUTOFFS
    )
    feature_store = FeatureStore(store, definitions_df)
    feature_store.ingest(late_df, "late", AS_OF)
    with stopped_after(2):
        feature_store.ingest(early_df, "early", AS_OF)
    feature_store.ingest(early_df, "early", AS_OF)

    assert_same_rows(
        feature_store.status(AS_OF), run_sql(dirty, features_sql.FEATURE_INGEST_JOB)
    )
    violations = run_sql(dirty, features_sql.FEATURE_VIOLATIONS)
    assert_same_rows(feature_store.violations(), violations)
    write_count = len(
        {row["write_id"] for row in read_table_records(dirty, "feature_values")}
    )
    assert feature_store.loads.read().groupBy().sum().first() == (
        write_count,
        len(violations),
    )

    requests_df = read_table(spark, dirty, "churn_examples").select(
        "row_id", "entity_id"
    )
    served = records(
        serve_features(
            requests_df, feature_store.latest.read(), definitions_df, store, AS_OF
        )
    )
    (counts,) = read_stored_records(store, "feature_serving")
    assert counts["features_served"] == sum(
        row["feature_name"] is not None for row in served
    )
    assert (
        counts["transformation_errors"]
        == sum(row["failed"] is True for row in served)
        > 0
    )


def test_incremental_load_writes_only_new_rows_until_compaction(
    spark, store, monkeypatch
):
    def ingest_batch(first_id, count):
        common = {"event_time": AS_OF, "written_at": AS_OF}
        rows = [
            common
            | {"write_id": first_id + n, "feature_name": f"f{n % 19}", "entity_id": n}
            for n in range(count)
        ]
        feature_store.ingest(table(spark, "feature_values", rows), str(first_id), AS_OF)
        return count_rows_on_disk(store)

    monkeypatch.setattr(loads, "MOST_PIECES", 2)
    feature_store = FeatureStore(store, table(spark, "feature_definitions", []))
    initial_counts = ingest_batch(0, 1000)
    tables = ["feature_latest", "feature_history", "feature_receipts"]
    assert ingest_batch(1000, 19) - initial_counts == {
        **dict.fromkeys(tables, 19),
        "feature_loads": 1,
    }
    ingest_batch(2000, 19)
    compacted = index_by_key(feature_store.latest.table.read(), "entity_id")
    assert [compacted[n]["write_id"] for n in range(1000)] == [
        *range(2000, 2019),
        *range(19, 1000),
    ]


def test_feature_history_expires_but_latest_value_is_retained(spark, store):
    def make_write_df(write_id, time):
        row = {
            "write_id": write_id,
            "feature_name": "f",
            "entity_id": write_id,
            "event_time": time,
            "written_at": time,
        }
        return table(spark, "feature_values", [row])

    feature_store = FeatureStore(store, table(spark, "feature_definitions", []))
    later = AS_OF + timedelta(days=30)
    feature_store.ingest(make_write_df(1, AS_OF), "april", AS_OF)
    feature_store.ingest(make_write_df(2, later), "may", later)
    assert [row.write_id for row in feature_store.history.read().collect()] == [2]
    assert {
        row.latest_write_id: row.is_live
        for row in feature_store.status(later).collect()
    } == {1: False, 2: True}


def test_vector_store_matches_sequential_log_replay(spark, dirty, store):
    entries, rejected_ids = {}, set()
    for event in sorted(
        read_table_records(dirty, "embedding_log"),
        key=lambda row: (row["logged_at"], row["vector_id"]),
    ):
        content = parse_payload(event["features"])
        vector = event["embedding"] or []
        is_valid_vector = (
            len(vector) == 32 and all(map(is_number, vector)) and any(vector)
        )
        key = event["model_name"], json.dumps(content, sort_keys=True)
        if event["operation"] not in ("put", "delete"):
            continue
        if content is None or (event["operation"] == "put" and not is_valid_vector):
            rejected_ids.add(event["vector_id"])
        elif event["operation"] == "delete":
            entries.pop(key, None)
        else:
            unit_vector = (vector / np.linalg.norm(vector)).astype(np.float32).tolist()
            entries[key] = {
                "vector_id": event["vector_id"],
                "model_name": key[0],
                "stored_at": event["logged_at"],
                "embedding": unit_vector,
            }

    replayed_df = embeddings.embedding_store_job(spark, dirty)
    assert_same_rows(replayed_df.drop("content_id"), entries.values())
    assert all(
        re.fullmatch(re.escape(row["model_name"]) + "_[0-9a-f]{16}", key)
        for key, row in index_by_key(replayed_df, "content_id").items()
    )

    vector_store = VectorStore(store, 32)
    early_df, late_df = split_by_time(
        read_table(spark, dirty, "embedding_log"), "logged_at", CUTOFFS
    )
    vector_store.apply(late_df)
    with stopped_after(1):
        vector_store.apply(early_df)
    vector_store.apply(early_df)
    assert_same_rows(vector_store.entries().drop("features"), replayed_df)
    assert (
        index_by_key(vector_store.rejected.read(), "vector_id").keys() == rejected_ids
    )

    vector_store.delete(replayed_df.orderBy("vector_id").limit(5), AS_OF)
    vector_store.apply(early_df)
    assert vector_store.entries().count() == len(entries) - 5


def test_vector_search_matches_brute_force(spark, dirty):
    entries = group_rows(
        records(embeddings.embedding_store_job(spark, dirty)), "model_name"
    )
    matches_by_query = group_rows(
        records(embeddings.vector_store_search_job(spark, dirty).orderBy("rank")),
        "query_id",
    )
    for event in read_table_records(dirty, "embedding_log"):
        vector, matches = event["embedding"] or [], matches_by_query[event["vector_id"]]
        if (
            event["operation"] != "search"
            or len(vector) != 32
            or not all(map(is_number, vector))
            or not any(vector)
        ):
            assert not matches
            continue
        unit_vector = vector / np.linalg.norm(vector)
        distances = sorted(
            2 - 2 * unit_vector @ entry["embedding"]
            for entry in entries[event["model_name"]]
        )[:10]
        assert [match["distance"] for match in matches] == pytest.approx(
            distances, abs=1e-6
        )
        assert all(match["is_drift"] == (distances[0] > 0.8) for match in matches)


def test_vector_search_reflects_updates_and_applies_filters(spark, store):
    def make_event(vector_id, operation, model_name, category, vector=None):
        columns = (
            "vector_id",
            "operation",
            "model_name",
            "features",
            "embedding",
            "logged_at",
        )
        return dict(
            zip(
                columns,
                (
                    vector_id,
                    operation,
                    model_name,
                    json.dumps({"category": category}),
                    vector,
                    AS_OF,
                ),
            )
        )

    def find_nearest(**filters):
        return (
            vector_store.search(query_df, 1, **filters)
            .select("neighbour_id", "features")
            .first()
        )

    vector_store = VectorStore(store, 2)
    query_df = spark.sql("SELECT 0L AS vector_id, array(1D, 0D) AS vector")
    puts = [
        make_event(1, "put", "m", "a", [1, 0]),
        make_event(2, "put", "m", "b", [1, 2]),
        make_event(3, "put", "n", "b", [1, 1]),
    ]
    vector_store.apply(table(spark, "embedding_log", puts))
    assert find_nearest(metadata={"category": "b"}) == (3, '{"category": "b"}')
    vector_store.apply(
        table(spark, "embedding_log", [make_event(4, "delete", "m", "a")])
    )
    assert find_nearest(model_name="m").neighbour_id == 2


def test_feedback_merge_updates_only_labels_despite_reordering_and_retries(
    spark, dirty, store
):
    log_df = read_table(spark, dirty, "prediction_log")
    labelled_log = LabelledLog(store)
    labelled_log.log.append(log_df)
    early_df, late_df = split_by_time(
        read_table(spark, dirty, "prediction_feedback"), "received_at", CUTOFFS
    )
    labelled_log.merge(late_df)
    with stopped_after(2):
        labelled_log.merge(early_df)
    labelled_log.merge(early_df)
    assert_same_rows(
        labelled_log.labels(), run_sql(dirty, upkeep_sql.FEEDBACK_MERGE_JOB)
    )
    assert_same_rows(
        labelled_log.log.read().drop("actual_value"), log_df.drop("actual_value")
    )
    unmatched_sql = """
        SELECT DISTINCT * FROM prediction_feedback ANTI JOIN prediction_log USING (prediction_id)
        WHERE isfinite(actual_value)
    """
    assert_same_rows(labelled_log.unmatched.read(), run_sql(dirty, unmatched_sql))


def test_alert_store_handles_out_of_order_events(spark, dirty, store):
    events_df = read_table(spark, dirty, "alert_events")
    alert_store = AlertStore(store)
    alert_store.apply(events_df.where("action <> 'raised'"))
    assert alert_store.states().isEmpty()
    with stopped_after(1):
        alert_store.apply(events_df.where("action = 'raised'"))
    alert_store.apply(events_df.where("action = 'raised'"))
    assert_same_rows(alert_store.states(), run_sql(dirty, telemetry_sql.ALERT_STATUS))
    orphaned_events = run_sql(
        dirty,
        "SELECT DISTINCT * FROM alert_events QUALIFY NOT bool_or(action = 'raised') OVER (PARTITION BY alert_id)",
    )
    assert orphaned_events
    assert_same_rows(alert_store.strays(), orphaned_events)


def test_retention_supports_dry_run_and_idempotent_retries(spark, dirty, store):
    policies = {
        name: retention.POLICIES[name] for name in ("alert_events", "telemetry_records")
    }
    for name, policy in policies.items():
        policy.table(store, name).append(read_table(spark, dirty, name))
    as_of = AS_OF - timedelta(hours=5)
    files = set(Path(store.root).rglob("*"))

    dry_run_report = records(
        retention.run_retention(store, as_of, policies, dry_run=True)
    )
    assert set(Path(store.root).rglob("*")) == files and all(
        row["rows_deleted"] for row in dry_run_report
    )
    with stopped_after(0):
        retention.run_retention(store, as_of, policies)
    assert_same_rows(retention.run_retention(store, as_of, policies), dry_run_report)
    retained_sql = f"SELECT * FROM telemetry_records WHERE recorded_at >= '{as_of - timedelta(days=1)}'"
    assert_same_rows(
        read_stored_records(store, "telemetry_records"), run_sql(dirty, retained_sql)
    )
    assert count_rows_on_disk(store) == {
        row["table_name"]: row["rows_kept"] for row in dry_run_report
    }
    noop_report = [
        {**row, "rows_before": row["rows_kept"], "rows_deleted": 0}
        for row in dry_run_report
    ]
    assert_same_rows(retention.run_retention(store, as_of, policies), noop_report)


def test_retention_does_not_delete_files_owned_by_other_runs(spark, store):
    policies = {"prediction_log": retention.POLICIES["prediction_log"]}
    expired_df = table(
        spark, "prediction_log", [{"prediction_time": datetime(2020, 1, 1)}]
    )
    policies["prediction_log"].table(store, "prediction_log").append(expired_df)
    assert (
        retention.run_retention(Store(spark, store.root), AS_OF, policies)
        .first()
        .rows_deleted
        == 1
    )
    assert (
        count_rows_on_disk(store) == {"prediction_log": 1}
        and len(store.table("prediction_log").superseded_folders()) == 1
    )


def test_baseline_samples_are_capped_seeded_and_overwrite_previous_samples(
    spark, sample, store
):
    log_df = read_table(spark, sample, "prediction_log")
    log_by_model = group_rows(read_table_records(sample, "prediction_log"), "model_id")
    assert upkeep.baseline_sample_job(spark, sample).count() == log_df.count()

    sampled = records(baselines.set_baselines(log_df, store, size=150))
    catalog = index_by_key(read_stored_records(store, "baseline_catalog"), "model_id")
    for model_id, rows in group_rows(sampled, "model_id").items():
        assert sorted(row["position"] for row in rows) == list(
            range(1, min(150, len(log_by_model[model_id])) + 1)
        )
        assert (rows[0]["source_rows"], catalog[model_id]["num_samples"]) == (
            len(log_by_model[model_id]),
            len(rows),
        )
    busiest_model_id = max(
        log_by_model, key=lambda model_id: len(log_by_model[model_id])
    )
    median_id = np.median(
        [row["prediction_id"] for row in log_by_model[busiest_model_id]]
    )
    assert (
        55
        < sum(
            row["prediction_id"] < median_id
            for row in sampled
            if row["model_id"] == busiest_model_id
        )
        < 95
    )
    assert_same_rows(
        baselines.set_baselines(log_df.repartition(3, "request_id"), store, size=150),
        sampled,
    )

    baselines.set_baselines(
        log_df.where(F.col("model_id") == busiest_model_id), store, size=150, seed=7
    )
    assert len(read_stored_records(store, "baselines")) == len(sampled)
    assert [
        row["model_id"]
        for row in read_stored_records(store, "baseline_catalog")
        if row != catalog[row["model_id"]]
    ] == [busiest_model_id]


def test_baseline_refresh_replaces_oldest_rows(spark, dirty):
    reference_by_model = group_rows(
        (
            row
            for row in read_table_records(dirty, "reference_rows")
            if row["is_active"]
        ),
        "model_id",
    )
    log_by_model = group_rows(read_table_records(dirty, "prediction_log"), "model_id")
    actual = group_rows(
        records(upkeep.baseline_refresh_job(spark, dirty).orderBy("position")),
        "model_id",
    )
    assert actual.keys() == reference_by_model.keys() | log_by_model.keys()
    for model_id, rows in actual.items():
        sorted_ids = [
            row["reference_row_id"]
            for row in sorted(
                reference_by_model[model_id],
                key=lambda row: (row["added_at"], row["reference_row_id"]),
            )
        ]
        num_replaced = (
            len(sorted_ids) // 10
            if len(log_by_model[model_id]) >= len(sorted_ids) // 10
            else 0
        )
        num_retained = len(sorted_ids) - num_replaced
        assert [row["position"] for row in rows] == list(
            range(1, (len(sorted_ids) or len(log_by_model[model_id])) + 1)
        )
        assert [
            (row["origin"], row["reference_row_id"]) for row in rows[:num_retained]
        ] == [("kept", i) for i in sorted_ids[num_replaced:]]
        assert index_by_key(rows[num_retained:], "prediction_id").keys() <= {
            row["prediction_id"] for row in log_by_model[model_id]
        }


def test_baseline_is_unchanged_on_insufficient_rows_or_job_failure(spark, store):
    reference_df = table(
        spark,
        "reference_rows",
        [{"reference_row_id": i, "model_id": 1, "is_active": True} for i in range(30)],
    )
    log_df = table(
        spark, "prediction_log", [{"prediction_id": i, "model_id": 1} for i in range(3)]
    )
    baselines.refresh_baselines(reference_df, log_df.where("prediction_id < 2"), store)
    with stopped_after(0):
        baselines.refresh_baselines(reference_df, log_df, store)
    assert Counter(
        row["origin"] for row in read_stored_records(store, "baselines")
    ) == {"kept": 30}


def test_batch_scoring_logs_each_request_once(spark, sample, store):
    log_df, models_df, reference_df = (
        read_table(spark, sample, name)
        for name in ("prediction_log", "model_registry", "reference_rows")
    )
    with stopped_after(1):
        run_batch_scoring(
            log_df.where("prediction_time > '2025-04-03'"),
            models_df,
            reference_df,
            store,
            "nightly",
        )
    scored = records(
        run_batch_scoring(log_df, models_df, reference_df, store, "nightly")
        .where("status = 'scored'")
        .drop("status")
    )
    logged = index_by_key(read_stored_records(store, "predictions"), "prediction_id")
    batches = index_by_key(read_stored_records(store, "scoring_batches"), "model_id")
    assert len(logged) == len(scored)
    for row in scored:
        entry, compared_cols = logged[row["prediction_id"]], row.keys() - {
            "probability",
            "response_time_ms",
        }
        assert list(entry) == [*log_df.columns, "confidence"] and all(
            entry[name] == row[name] for name in compared_cols
        )
        assert (entry["prediction_probability"] or [None])[-1] == row[
            "probability"
        ] and entry["response_time_ms"] > 0
        if row["prediction_time"] < datetime(2025, 4, 3):
            assert entry["drift_score"] == batches[row["model_id"]]["drift_score"]
    for model_id, results in group_rows(scored, "model_id").items():
        assert batches[model_id]["scored"] == len(results)
        assert batches[model_id]["mean_confidence"] == pytest.approx(
            np.mean([row["confidence"] for row in results])
        )
    assert {"drift_detected", "not_tested"} <= {
        row["drift_status"] for row in batches.values()
    }


def test_telemetry_export_excludes_raw_records_by_default(spark, sample, tmp_path):
    exports.export_telemetry(
        read_table(spark, sample, "telemetry_records"),
        str(tmp_path),
        AS_OF,
        timedelta(hours=30),
    )
    output_dir = Path(VersionedOutput(spark, str(tmp_path)).current_folder())
    summary = json.loads((output_dir / "summary.json").read_text())
    assert (summary["exported_at"], summary["window_hours"]) == (
        "2025-04-05T00:00:00",
        30,
    )
    assert (
        summary["prediction_metrics"]["error_rate"] > 0
        and summary["system_metrics"]["sent_mb"] > 0
    )
    assert {"avg_processing_time_ms", "drift_count", "last_seen"} < set(
        spark.read.json(str(output_dir / "model_stats")).columns
    )
    assert not (output_dir / "raw_data").exists()
