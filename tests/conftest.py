"""Shared fixtures: one local Spark session, and the test-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from mercato.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="mercato-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    })
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def mid_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")
