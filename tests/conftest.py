"""Shared fixtures: one local Spark session and the input table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlake import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="marketlake-tests-")
    session = build_session("local[8]", app_name="marketlake-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoint, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return scale_dir("sf0.001")
