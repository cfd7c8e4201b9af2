"""Shared fixtures for the Spark session and test data directories."""

import os
from dataclasses import replace

import pytest
from laytime.models.forest import Forest
from laytime.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Return the data directory with 1,000 shipments."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    """Return the data directory with 10,000 shipments, enough to evaluate model quality."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def deployment_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("deployment")
