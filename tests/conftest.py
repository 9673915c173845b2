"""Shared fixtures: one local Spark session and the folder of stored test tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from cellvote.session import local_session

    session = local_session(cores=4, shuffle_partitions=8, app="cellvote-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="session")
def data_dir_01() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
