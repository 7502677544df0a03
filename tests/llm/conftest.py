import re

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def assert_native(spark, monkeypatch):
    """Assert that a result and all DataFrames staged in the test avoid Python UDFs, Cartesian and nested loop joins."""
    staged_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: staged_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: staged_dfs.append(writer._df)
        or original_parquet(writer, path),
    )

    def check_plans(result_df):
        plans = "\n".join(
            df._jdf.queryExecution().executedPlan().toString()
            for df in [*staged_dfs, result_df]
        )
        assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plans)

    return check_plans
