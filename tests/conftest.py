"""Shared fixtures for Spark sessions and test inputs."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from bookwatch.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, build_session
from bookwatch.warehouse import Warehouse
from tests.market import generate_edge_case_market, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a fractional UTC offset (+05:30) to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with broadcast joins and AQE disabled and a low group-splitting threshold."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES, "0")
    session.conf.set(MAX_GROUP_ROWS, "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def market() -> dict[str, list[tuple]]:
    return generate_edge_case_market()


@pytest.fixture(scope="session")
def awkward(spark, market, tmp_path_factory) -> str:
    """Write the edge-case `market` data to an input directory and return its path."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), market)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
