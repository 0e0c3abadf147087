"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from releaselab.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]", app_name="releaselab-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
               "releaselab.storage.dir": f"{scratch}/store",
               "spark.ui.showConsoleProgress": "false",
               "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
