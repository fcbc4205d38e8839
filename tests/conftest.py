import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from swipesift.session import BROADCAST_SETTING, local_session, session_settings
from tests.made_up import write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = local_session(cores=8, memory="6g")
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a data directory with skewed keys, many nulls and duplicates, and malformed values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def many_ranges(spark) -> Iterator[None]:
    """Disable AQE partition coalescing, so that even small groups span several range partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


@pytest.fixture
def as_if_huge(spark, many_ranges) -> Iterator[None]:
    """Disable broadcasts to exercise the code paths for large tables."""
    thresholds = {BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    with session_settings(spark, thresholds):
        yield
