"""Shared pytest fixtures."""

import os

import pytest

from reelwise.session import build_session
from reelwise.sources import workspace
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch dates that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("reelwise-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the generated datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a small data directory with nulls, duplicates, hot keys, extreme IDs and malformed lines."""
    return awkward.write_tables(
        str(tmp_path_factory.mktemp("awkward")), awkward.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory with empty tables."""
    return awkward.write_tables(str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark setting for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def working_tables(monkeypatch) -> list:
    """Capture the DataFrames materialized to the shared folder during the test."""
    captured, write = [], workspace._write_and_read
    monkeypatch.setattr(
        workspace,
        "_write_and_read",
        lambda df, *args: captured.append(df) or write(df, *args),
    )
    return captured
