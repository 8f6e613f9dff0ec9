import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tableferry.session import build_session
from tests.support.awkward_inventory import write_edge_case_inventory
from tests.support.tables import NO_COALESCING_CONF, settings

# The test tables are too small to benefit from the JVM's optimizing compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving time, which must not affect results.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = build_session(
        master="local[*,2]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample inventory."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small inventory with nulls, ties, duplicates, near matches and overlapping specs."""
    inventory_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_inventory(inventory_dir, seed=int(os.environ.get("TEST_SEED", "1")))
    return str(inventory_dir)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case inventories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable coalescing so small tables use all shuffle partitions, as large ones would."""
    with settings(spark, NO_COALESCING_CONF):
        yield
