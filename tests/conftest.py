"""Shared fixtures: one local Spark session and the test tables.

Test tables are read from the folder named by the TEST_DATA_DIR environment variable,
which holds sf0.001, sf0.01, sf0.1 and odd (a small copy with nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tillwise.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tillwise-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
