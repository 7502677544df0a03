import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from keelwatch.operators import ordering, staging
from keelwatch.operators.cooldown import apply_cooldown
from keelwatch.operators.ordering import CumulativeAggregator
from keelwatch.operators.quantiles import quantiles
from tests.support import assert_same_rows, records

START = datetime(2025, 3, 30)


def ordered_window():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed DataFrame with a hot key, a null key and many duplicate timestamps."""
    rng = random.Random(1)
    rows = [
        (
            index,
            rng.choice(["hot"] * 7 + ["a", "b", None]),
            START + timedelta(seconds=20 * rng.randrange(600)),
            rng.randrange(-9, 9),
        )
        for index in range(600)
    ]
    return spark.createDataFrame(
        rows, "id long, key string, time timestamp_ntz, x long"
    )


def test_hot_key_is_split_across_partitions(skewed):
    sizes_df = (
        ordering.range_partition(skewed, "key", "time", "id")
        .where("key = 'hot'")
        .groupBy(ordering.RANGE_PARTITION_ID)
        .count()
    )
    assert max(row["count"] for row in records(sizes_df)) < 600 / 3


def test_running_aggregates_match_native_window(skewed):
    x = F.col("x")
    partitioned_df = ordering.range_partition(skewed, "key", "time", "id")
    actual_df = ordering.running(
        partitioned_df,
        CumulativeAggregator(
            ["key"], ["time", "id"], sums={"s": x}, peaks={"p": x}, totals={"t": x}
        ),
    )
    expected_cols = {
        "s": F.sum(x).over(ordered_window()),
        "p": F.max(x).over(ordered_window()),
        "t": F.sum(x).over(Window.partitionBy("key")),
    }
    assert_same_rows(
        actual_df.drop(ordering.RANGE_PARTITION_ID), skewed.withColumns(expected_cols)
    )


def test_reverse_exclusive_running_sum_matches_native_window(skewed):
    partitioned_df = ordering.range_partition(skewed, "key", "time", "id")
    descending_order = [F.desc("time"), F.desc("id")]
    actual_df = ordering.running(
        partitioned_df,
        CumulativeAggregator(
            ["key"],
            descending_order,
            sums={"s": F.col("x")},
            exclusive=True,
            reverse=True,
        ),
    )
    following_sum = F.sum("x").over(
        ordered_window().rowsBetween(1, Window.unboundedFollowing)
    )
    assert_same_rows(
        actual_df.drop(ordering.RANGE_PARTITION_ID),
        skewed.withColumn("s", following_sum),
    )


@pytest.mark.parametrize("limit", [1, 70, 1000])
def test_oldest_returns_first_n_rows_with_group_count(skewed, limit):
    ranked_df = skewed.withColumns(
        {
            "position": F.row_number().over(ordered_window()),
            "total": F.count("*").over(Window.partitionBy("key")),
        }
    )
    assert_same_rows(
        ordering.oldest(skewed, ["key"], "time", "id", limit),
        ranked_df.where(F.col("position") <= limit),
    )


def test_rolling_windows_span_block_boundaries(skewed):
    def build_rolling_cols(window):
        return {"recent": F.sum("x").over(window.rowsBetween(-4, 0))}

    actual_df = ordering.with_rolling_columns(
        skewed, ["key"], ["time", "id"], 4, build_rolling_cols, block_rows=7
    )
    assert_same_rows(
        actual_df.drop("position"),
        skewed.withColumns(build_rolling_cols(ordered_window())),
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-5, 5) | st.floats(-1e6, 1e6), min_size=1, max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_quantile_interpolation_matches_numpy(spark, groups):
    df = staging.create_literal_df(
        spark,
        [(key, float(x)) for key, xs in enumerate(groups) for x in xs],
        "key int, x double",
    )
    for key, actual in quantiles(df, ["key"], "x", 10).collect():
        assert actual == pytest.approx(
            np.quantile(groups[key], np.arange(1, 10) / 10), abs=1e-7
        )


@pytest.mark.parametrize("parts", [2, 4, 10])
def test_quantiles_are_exact_with_sketch_based_pruning(spark, parts):
    rng = np.random.default_rng(2)
    groups = [
        rng.lognormal(size=20_000),
        np.where(rng.random(9_001) < 0.5, 0, rng.normal(size=9_001)),
        np.repeat([-1e9, 1e9], 3_000),
        np.arange(200.0),
        np.arange(3.0),
    ]
    df = staging.create_literal_df(
        spark,
        [(key, x) for key, xs in enumerate(groups) for x in xs],
        "key int, x double",
    )
    for key, actual in quantiles(
        df.repartition(7), ["key"], "x", parts, accuracy=200
    ).collect():
        assert actual == pytest.approx(
            np.quantile(groups[key], np.arange(1, parts) / parts), rel=1e-12
        )


def test_running_aggregates_on_single_partition_need_no_offsets(spark, skewed):
    coalescing_session = spark.newSession()
    coalescing_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    partitioned_df = ordering.range_partition(
        coalescing_session.createDataFrame(skewed.toArrow(), skewed.schema),
        "key",
        "time",
        "id",
    )
    assert partitioned_df.schema[ordering.RANGE_PARTITION_ID].metadata == {"slices": 1}
    actual_df = ordering.running(
        partitioned_df,
        CumulativeAggregator(
            ["key"], ["time", "id"], sums={"s": F.col("x")}, totals={"t": F.col("x")}
        ),
    )
    expected_cols = {
        "s": F.sum("x").over(ordered_window()),
        "t": F.sum("x").over(Window.partitionBy("key")),
    }
    assert_same_rows(
        actual_df.drop(ordering.RANGE_PARTITION_ID), skewed.withColumns(expected_cols)
    )


def test_cooldown_matches_sequential_scan(skewed):
    events_df = skewed.select("key", "time").distinct()
    cooldown = timedelta(minutes=20)
    expected, last_emitted_at = [], {}
    for row in sorted(records(events_df), key=lambda row: row["time"]):
        if row["time"] >= last_emitted_at.get(row["key"], datetime.min) + cooldown:
            last_emitted_at[row["key"]] = row["time"]
            expected.append(row)
    assert_same_rows(apply_cooldown(events_df, ["key"], "time", cooldown), expected)


def test_group_summary_is_broadcast_only_below_size_threshold(skewed, monkeypatch):
    def run_join():
        joined_df = staging.join_group_summary(
            skewed, skewed.groupBy("key").count(), ["key"]
        )
        return (
            records(joined_df),
            "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString(),
        )

    broadcast_rows, was_broadcast = run_join()
    assert was_broadcast and len(broadcast_rows) == 600
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 10)
    shuffle_rows, was_broadcast = run_join()
    assert not was_broadcast
    assert_same_rows(shuffle_rows, broadcast_rows)
