"""Shared fixtures: one local Spark session and the sample-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from cartflow.session import build_session, ensure_checkpoint_dir


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="cartflow-tests", conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{_data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{_data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    folder = f"{_data_root()}/odd"
    if not Path(folder).exists():
        pytest.skip("no odd-rows sample next to the scale samples")
    return folder


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
