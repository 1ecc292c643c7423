"""Shared fixtures for Spark sessions and input directories."""

import os

import pytest

from nearshelf import settings
from nearshelf.session import build_local_session
from tests import odd_tables, skewed_tables


@pytest.fixture(scope="session")
def spark():
    """A local session in a time zone far from UTC, since results must not depend on the time zone."""
    overrides = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    return build_local_session(os.cpu_count(), overrides=overrides)


@pytest.fixture(scope="session")
def cramped(spark):
    """A session with thresholds low enough that small inputs exercise the code paths for large, skewed data."""
    session = spark.newSession()
    limits = {
        settings.BROADCAST_BYTES.key: -1,
        settings.TASK_ROWS.key: 300,
        settings.BLOCK_ROWS.key: 8,
        settings.PROFILE_ROWS.key: 10,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.optimizer.windowGroupLimitThreshold": 30,
    }
    for key, value in limits.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sharded(spark):
    """A session in which a few thousand ratings exceed the broadcast threshold and span several shards."""
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES.key, 10_000)
    session.conf.set(settings.SHARD_ROWS.key, 2000)
    return session


@pytest.fixture(scope="session")
def skewed_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("skewed"), skewed_tables.make_skewed_rows()
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium", "odd"])
def setup(request, spark, cramped, medium_dir, odd_dir):
    """A session and input directory: regular data with default thresholds, or edge cases with low thresholds."""
    return (spark, medium_dir) if request.param == "medium" else (cramped, odd_dir)
