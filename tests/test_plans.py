"""Tests for the physical plan properties that determine query scalability."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from keelwatch.jobs.scope import Scope
from keelwatch.plans import available_queries
from keelwatch.session import get_checkpoint_dir


@pytest.fixture
def plans_of(spark, sample, monkeypatch):
    """Return a function that explains each DataFrame a query checkpoints, followed by its final result."""

    def explain_query(name):
        dfs, df_class = [], type(spark.range(0))
        checkpoint = df_class.checkpoint
        monkeypatch.setattr(
            df_class, "checkpoint", lambda rows: dfs.append(rows) or checkpoint(rows)
        )
        dfs.append(available_queries()[name](spark, sample))
        return "\n".join(map(plan, dfs))

    return explain_query


def plan(rows):
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize(
    "name",
    [
        "drift_psi",
        "data_quality_job",
        "features_as_of",
        "auc_metrics",
        "metric_anomalies",
        "transform_features",
    ],
)
def test_core_queries_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    plans_of, name
):
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition", plans_of(name)
    )


@pytest.mark.parametrize("name", ["knn_exact", "contrastive_loss", "drift_ks"])
def test_kernels_use_arrow_batches_and_avoid_cross_joins(plans_of, name):
    assert not re.search(
        "BatchEvalPython|Cartesian|NestedLoop|SinglePartition", plans_of(name)
    )


@pytest.mark.parametrize("name", ["knn_exact"])
def test_knn_metrics_share_a_single_cogroup(plans_of, name):
    assert len(re.findall(r"\(\d+\) FlatMapCoGroupsInArrow", plans_of(name))) == 1


@pytest.mark.parametrize(
    "name",
    ["drift_auto_summary", "drift_trend", "data_quality_job", "validate_input_schema"],
)
def test_logged_payloads_are_scanned_once(plans_of, name):
    scans = re.findall(
        r"Location: .*prediction_log.*\n(?:.+\n)*?ReadSchema: (.*)", plans_of(name)
    )
    assert sum("input_data" in columns for columns in scans) == 1


def test_scope_read_supports_predicate_pushdown_and_column_pruning(spark, sample):
    df = Scope.day(date(2025, 4, 4), model_id=7).read(
        spark, sample, "prediction_log", spread=True
    )
    physical_plan = plan(df.select("prediction"))
    (pushed_filters,) = re.findall("PushedFilters: (.*)", physical_plan)
    assert (
        "EqualTo(model_id,7)" in pushed_filters
        and "GreaterThanOrEqual(prediction_time" in pushed_filters
    )
    assert "input_data" not in physical_plan


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
