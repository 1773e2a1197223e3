"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from dockflow.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        spark_sql_shuffle_partitions="8",
        spark_default_parallelism="8",
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dockflow-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def root_mid() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def root_odd() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture(scope="session")
def root_large() -> str:
    return f"{data_dir()}/sf0.1"
