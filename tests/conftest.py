from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tenderlake.session import configured
from tenderlake.sources.table import Table
from tests import awkward
from tests.support import LARGE_SCALE_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with task retries and a non-UTC time zone, which must not affect results."""
    session = (
        SparkSession.builder.master("local[8,2]")
        .config("spark.driver.memory", "10g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def crowded(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the sample or edge-case data directory, applying ``LARGE_SCALE_CONF`` for the latter."""
    if request.param == "awkward":
        request.getfixturevalue("crowded")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def table(spark: SparkSession, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))
