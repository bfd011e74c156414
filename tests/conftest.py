"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from floorwright.operators.skew import HOT_KEY_ROWS_CONF
from floorwright.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session in a different time zone that triggers skew handling and shuffle joins on small tables."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def situations(spark, strained, sample_dir, awkward_dir, empty_dir):
    """Map each test scenario name to its job arguments: a session and a data directory."""
    return {
        "sample": (spark, sample_dir),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(params=["sample", "awkward"])
def situation(request, situations):
    return situations[request.param]
