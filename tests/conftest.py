"""Fixtures shared by all tests."""

import os

import pytest

from tests.support import settings
from visitcast.operators.lookup import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from visitcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Local SparkSession in a time zone far from UTC, since results must not depend on the session time zone."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "4g",
            # Inputs are tiny, so the optimising JIT compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Path to test tables with a few thousand sessions each."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    """Path to test tables with tens of thousands of sessions each."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def as_if_huge(spark):
    """Treat every lookup table as too large to broadcast and every repeated join key as a hot key."""
    with settings(spark, {BROADCAST_BYTES_SETTING: 0, HOT_KEY_ROWS_SETTING: 2}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test once per lookup join strategy: broadcast and shuffle."""
    if request.param == "shuffle":
        request.getfixturevalue("as_if_huge")
