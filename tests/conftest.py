"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyword.operators.lookup import BROADCAST_LIMIT_SETTING
from tallyword.session import SESSION_SETTINGS
from tests import made_up

# Tests run thousands of tiny jobs, which are too short to benefit from the optimising JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session in a daylight saving time zone, to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Sample tables with 600 archive rows."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Sample tables with 6,000 archive rows, enough to train a model."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Sample tables with 60,000 archive rows."""
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Synthetic tables with nulls, duplicates, skewed keys and edge-case strings."""
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty tables with the expected schemas."""
    return made_up.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE coalescing so that small test tables keep multiple shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def tight_budget(spark) -> Iterator[int]:
    """Lower the broadcast limit so that test tables exercise the large-table code paths."""
    broadcast_limit = 1_000
    spark.conf.set(BROADCAST_LIMIT_SETTING, broadcast_limit)
    yield broadcast_limit
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
