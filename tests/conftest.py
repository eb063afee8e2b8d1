"""Shared fixtures: one local Spark session per test run, and the stored test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tiffin.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[4]", app_name="tiffin-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(value)


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")
