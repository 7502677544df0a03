from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from keelwatch.session import build_session
from keelwatch.sources.store import Store
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session configured to expose partitioning and time zone bugs.

    Partition coalescing is disabled, so even tiny groups span multiple partitions and tasks as large ones would.
    The session time zone has a daylight saving transition in the middle of the sample data.
    """
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the standard sample tables."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def dirty(sample: str) -> str:
    """Return the path to the sample tables with extra nulls and duplicates, falling back to ``sample`` if absent."""
    dirty_dir = get_data_dir("odd")
    return dirty_dir if Path(dirty_dir).is_dir() else sample


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
