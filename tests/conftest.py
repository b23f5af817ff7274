"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from washlane.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="washlane-tests-", dir="/tmp")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/ckpt", "spark.driver.memory": "6g",
                                   "spark.local.dir": f"{scratch}/local"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with NULLs, repeated rows and repeated keys, when present."""
    folder = data_dir("odd")
    if not Path(folder).exists():
        pytest.skip("no folder of odd tables")
    return folder


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="washlane-scratch-", dir="/tmp")
