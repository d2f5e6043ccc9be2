"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from rollcall.session import build_session

    session = build_session("local[4]", app_name="rollcall-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-test-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(test_data_dir):
    path = os.path.join(test_data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rollcall-test-")
