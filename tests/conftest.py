"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from cardrisk.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="cardrisk-tests-")
    session = build_session(
        "local[4]",
        app_name="cardrisk-tests",
        shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": ckpt},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]
