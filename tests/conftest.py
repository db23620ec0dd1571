from __future__ import annotations

import tempfile

import pytest

from ledgerlens.session import build_session

@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "ledgerlens-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture(scope="session")
def golden(spark):
    from golden import write_golden

    return write_golden(spark, tempfile.mkdtemp(prefix="run-golden-"))


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")
