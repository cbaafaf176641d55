"""Shared fixtures: one local Spark session and the dataset folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from hearth.session import build_session


def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 datasets")
    return value.rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*]",
        shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "spark.driver.memory": "8g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def medium_root() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd_root() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    root = f"{data_dir()}/odd"
    if not os.path.isdir(root):
        pytest.skip("no odd-rows dataset next to the scale-factor datasets")
    return root
