import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ranktide.settings import MAX_GROUP_ROWS, MAX_WHOLE_FILE_BYTES, overridden
from ranktide.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse")).set_up()


@pytest.fixture
def tiny_limits(spark) -> Iterator[None]:
    """Lower the size limits so ordinary groups and files are treated as too large for one task."""
    limits = {
        MAX_GROUP_ROWS: "4",
        MAX_WHOLE_FILE_BYTES: "130",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, limits):
        yield


@pytest.fixture
def as_cluster(spark) -> Iterator[None]:
    """Make the session report a cluster master URL. The host is fake and is never contacted."""
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.master": "spark://master.invalid:7077"}):
            yield


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def either_dir(request) -> str:
    return request.getfixturevalue(request.param)
