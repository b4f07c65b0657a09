"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.  The
session gets its own scratch checkpoint folder, as a cluster would provide a
shared one.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from rxquality.session import build_session

    scratch = tempfile.mkdtemp(prefix="rxq-tests-", dir="/tmp")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()
