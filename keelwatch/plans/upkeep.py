"""Table maintenance: late-arriving labels, drift baselines and retention. Input tables are never modified."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keelwatch.jobs import baselines, retention
from keelwatch.jobs.feedback import LabelledLog
from keelwatch.jobs.loads import split_by_time
from keelwatch.operators.payloads import PAYLOAD
from keelwatch.plans.defaults import AS_OF, LOAD_CUTOFFS
from keelwatch.session import run_concurrently
from keelwatch.sources.catalog import read_table
from keelwatch.sources.store import Store


def feedback_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prediction log into a store, merge all feedback and return each prediction's ground-truth label."""
    labelled_log = LabelledLog(Store.scratch(spark))
    labelled_log.log.append(read_table(spark, data_dir, "prediction_log"))
    for batch in split_by_time(
        read_table(spark, data_dir, "prediction_feedback"), "received_at", LOAD_CUTOFFS
    ):
        labelled_log.merge(batch)
    return labelled_log.labels()


def baseline_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each model's drift baseline to a seeded sample of at most 10,000 of its logged inputs."""
    return baselines.set_baselines(
        read_table(spark, data_dir, "prediction_log"), Store.scratch(spark)
    )


def baseline_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the oldest 10% of each model's baseline with newly logged inputs."""
    current_baselines, predictions = (
        read_table(spark, data_dir, name)
        for name in ("reference_rows", "prediction_log")
    )
    return baselines.refresh_baselines(
        current_baselines, predictions, Store.scratch(spark)
    ).drop(PAYLOAD)


def retention_cleanup_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load predictions, alerts, telemetry and metrics into a store, delete expired rows and return row counts."""
    store = Store.scratch(spark)
    load_actions = (
        partial(policy.table(store, name).append, read_table(spark, data_dir, name))
        for name, policy in retention.POLICIES.items()
    )
    run_concurrently(spark, load_actions)
    return retention.run_retention(store, as_of)
