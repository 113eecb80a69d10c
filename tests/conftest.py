"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from compare import tables_root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tonetide-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tonetide-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    """Tables at scale 0.01."""
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    """Tables at scale 0.001."""
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys, beside the scale folders."""
    return os.path.join(tables_root(), "odd")
