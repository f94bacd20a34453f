"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import base64
import os
import tempfile

import pytest

from reviewkit.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="reviewkit-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reviewkit-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")
