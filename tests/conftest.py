"""Shared fixtures: one local session, a scratch warehouse and checkpoint
folder per test run, and the test-table folder from ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
import tempfile

import pytest

from dinestar.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="dinestar-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        master="local[8]", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "8g"})
    yield session
    session.stop()
