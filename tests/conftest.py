"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from erpmeld.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.ui.showConsoleProgress": "false"}
    session = build_session(master="local[4]", shuffle_partitions=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="erpmeld-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_path("sf0.01")


@pytest.fixture(scope="session")
def smallest() -> str:
    return data_path("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_path("odd")


@pytest.fixture()
def scratch() -> str:
    """A new folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="erpmeld-test-")
