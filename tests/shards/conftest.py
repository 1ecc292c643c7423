"""Table and session fixtures for the cross-shard shuffle tests."""

import pytest

from nearshelf import settings
from tests import odd_tables
from tests.shards import circles


@pytest.fixture(scope="session")
def circles_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("circles"), circles.make_community_rows()
    )


@pytest.fixture(scope="session")
def roomy(spark):
    """Return a session whose broadcast limit fits the community items, but not their ratings or neighbor lists."""
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES.key, 100_000)
    return session


@pytest.fixture(scope="session")
def blockbusters_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("blockbusters"), circles.make_hot_item_rows()
    )


@pytest.fixture(scope="session")
def crowded(spark):
    """Return a session whose shard row limit is too low for the hot items."""
    session = spark.newSession()
    session.conf.set(settings.SHARD_ROWS.key, 4000)
    return session
