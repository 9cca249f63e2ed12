"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from wardgrid.session import build_session, ensure_checkpoint_dir

    session = build_session("local[8]", "wardgrid-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="wardgrid-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    root = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_root(), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-rows folder next to the test data")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wardgrid-test-")
