"""Shared fixtures: one local Spark session, the test-data folder, DuckDB comparisons."""

from __future__ import annotations

import os
import tempfile

import pytest

from rivulet.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="rivulet-test-")
    session = build_session("local[4]", app="rivulet-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": folder})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scale_dirs():
    root = data_root()
    dirs = [os.path.join(root, n) for n in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, n))]
    return dirs


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")
