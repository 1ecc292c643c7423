"""Tests for sharded training and sequential comparison of model variants."""

from unittest import mock

import pytest

from nearshelf import settings
from nearshelf.operators import similarity
from nearshelf.queries import training
from nearshelf.sources.dataset import Dataset
from tests.comparison import assert_matches_sql
from tests.skewed_tables import NUM_ITEMS


@pytest.mark.parametrize("broadcast_bytes", [10_000, -1])
def test_shuffles_only_top_pairs_per_shard(spark, skewed_dir, broadcast_bytes):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES.key, broadcast_bytes)
    session.conf.set(settings.TASK_ROWS.key, 125)
    with mock.patch.object(
        similarity, "top_neighbors", wraps=similarity.top_neighbors
    ) as top_neighbors_spy:
        edges = similarity.train(Dataset(session, skewed_dir).ratings(), 3)
    assert_matches_sql(edges, f"{training.MODEL_SQL} WHERE rank <= 3", skewed_dir)
    assert top_neighbors_spy.call_args.args[0].count() < NUM_ITEMS**2 / 10


def test_hot_items_are_excluded_from_shards(sharded, skewed_dir):
    shards = similarity.plan_item_shards(
        similarity.build_centered_members(Dataset(sharded, skewed_dir).ratings())
    )
    assert -40 * 2**40 in shards.hot and 2 <= len(shards.hot) < NUM_ITEMS / 4
