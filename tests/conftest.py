"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` must name the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and optionally ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from logweave.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        "local[4]",
        app_name="logweave-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None) or os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")
