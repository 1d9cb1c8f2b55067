import os
from pathlib import Path

import pytest

from creditloom.session import build_session, get_checkpoint_dir
from creditloom.sources.workspace import Workspace
from tests.support import session_settings

LOCAL_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    # Test jobs are too short to benefit from the JVM's optimising (C2) JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("creditloom-tests", LOCAL_SPARK_CONF)
    session.sparkContext.setLogLevel("FATAL")
    get_checkpoint_dir(session)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def dirty_data(data_root, small_data) -> str:
    """Return the path to the small dataset with extra nulls and duplicates, falling back to `small_data`."""
    return str(data_root / "odd") if (data_root / "odd").exists() else small_data


@pytest.fixture
def many_partitions(spark):
    """Stop AQE from coalescing small test data into one partition, which would hide cross-partition bugs."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        yield


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path / "workspace")
