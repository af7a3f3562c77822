"""Shared fixtures: one local Spark session writing to a fresh scratch folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from roadpulse.plans.common import forget_stages
from roadpulse.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default: the variable must be set)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roadpulse-tests-", dir="/tmp")
    session = build_session(
        "roadpulse-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.roadpulse.output.dir": f"{scratch}/out", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    forget_stages()
    session.stop()


@pytest.fixture()
def fresh_output(spark):
    """A new output folder for a test that must not see earlier jobs' tables."""
    scratch = tempfile.mkdtemp(prefix="roadpulse-out-", dir="/tmp")
    old = spark.conf.get("spark.roadpulse.output.dir")
    spark.conf.set("spark.roadpulse.output.dir", scratch)
    forget_stages()
    yield scratch
    spark.conf.set("spark.roadpulse.output.dir", old)
    forget_stages()
