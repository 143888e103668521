"""Shared fixtures for the Spark session, sample data path and config overrides."""

import os

import pytest

from driftwork.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    """Create a session in an unusual time zone to catch results that depend on the time zone."""
    session = build_session(
        "driftwork-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.codegen.fallback": "false",
            "spark.buffer.pageSize": "2m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path to the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for one test, then restore the original values."""
    original_values = {}

    def override_config(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_config
    for key, value in original_values.items():
        spark.conf.set(key, value)
