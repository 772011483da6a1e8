"""Shared fixtures for the Spark session and input directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollcall.session import build_session
from rollcall.sources.store import TableStore
from tests.data import generate_edge_case_tables, write_input_folder
from tests.example import CORRUPTED_EXAMPLE, EXAMPLE


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "rollcall tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # DST skips midnight in this zone, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession):
    """Override Spark config values for one test and restore them on teardown."""
    with ExitStack() as stack:

        def set_conf(key: str, value: object) -> None:
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable automatic broadcast joins to simulate production data volumes."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_folder(tmp_path_factory.mktemp("example"), **EXAMPLE)


@pytest.fixture(scope="session")
def damaged_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_folder(tmp_path_factory.mktemp("damaged"), **CORRUPTED_EXAMPLE)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
