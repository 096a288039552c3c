"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from marquee.operators import joins
from marquee.session import build_session
from tests.sites import EDGE_CASE_SITE, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test time is dominated by query planning, not execution, so the C1 JIT compiler is enough.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
        ),
    }
    session = build_session("marquee tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_site() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_site() -> str:
    """Return the path to a sample dataset large enough to evaluate model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_site(spark, tmp_path_factory) -> str:
    """Write a small edge-case dataset and return its path."""
    return write_tables(tmp_path_factory.mktemp("odd_site"), **EDGE_CASE_SITE)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(settings, monkeypatch):
    """Disable broadcast joins so small tables use the same join strategies as large ones."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def scratch_tables(settings, tmp_path):
    """Return a function that lists the current test's scratch tables that are still on disk."""
    scratch_dir = tmp_path / "scratch"
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": scratch_dir.as_uri()})
    return lambda: list(scratch_dir.rglob("step-*"))
