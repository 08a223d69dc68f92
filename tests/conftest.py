"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyline.session import build_session
from tests.awkward_tables import EDGE_CASE_TABLES, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tallyline-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> Path:
    """Parametrize a test over the sample tables, hand-written edge cases and empty tables."""
    return request.getfixturevalue(request.param)
