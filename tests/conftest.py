"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from sylvamix.session import build_session
from tests.support.odd_rows import write_with_edge_case_rows
from tests.support.tables import Database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a DST time zone. Results must not depend on the time zone."""
    session = build_session(
        "sylvamix-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added."""
    return write_with_edge_case_rows(
        data_root / "sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def database(data) -> Database:
    return Database(data)


@pytest.fixture(scope="session")
def training_data(data_root) -> str:
    """Return the path to a dataset large enough for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
