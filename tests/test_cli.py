import pytest

from keelwatch.cli import main
from keelwatch.jobs.retention import POLICIES
from keelwatch.plans import available_queries
from keelwatch.sources.catalog import read_table


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(available_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_all_result_rows(spark, sample, tmp_path):
    main(
        [
            "query",
            "prediction_overview",
            "--data",
            sample,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == read_table(spark, sample, "model_registry").count()
    )


def test_daily_job_processes_requested_date_range(sample, store):
    main(
        [
            "performance",
            "--data",
            sample,
            "--store",
            store.root,
            "--first-day",
            "2025-04-04",
        ]
    )
    assert {
        str(row.metric_date)
        for row in store.table("model_performance").read().collect()
    } == {"2025-04-04"}


def test_stream_stops_after_processing_available_data(sample, store):
    main(["stream", "usage", "--data", sample, "--store", store.root])
    assert not store.table("model_usage").read().isEmpty()


def test_retention_supports_days_override_and_dry_run(spark, sample, store):
    POLICIES["metric_points"].table(store, "metric_points").append(
        read_table(spark, sample, "metric_points")
    )
    command = [
        "retention",
        "metric_points",
        "--store",
        store.root,
        "--as-of",
        "2025-04-05",
        "--days",
        "1",
    ]
    main([*command, "--dry-run"])
    assert store.table("metric_points").partitions()[0] == "2025-04-03"
    main(command)
    assert store.table("metric_points").partitions()[0] == "2025-04-04"


def test_rejects_unknown_query(sample):
    with pytest.raises(SystemExit):
        main(["query", "absent", "--data", sample])
