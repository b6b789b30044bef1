"""Shared fixtures: one local Spark session and the data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from gameform.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("gameform-tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gameform-test-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="gameform-test-")
