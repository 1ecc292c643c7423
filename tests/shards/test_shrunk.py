"""Tests for sharded training with similarity shrinkage."""

from nearshelf.queries.training import SHRUNK_MODEL_SQL, train_shrunk_model
from tests.comparison import assert_matches_sql
from tests.shards.circles import ranked_by_shuffle


def test_shrunk_model_shuffles_only_hot_item_lists(crowded, blockbusters_dir):
    with ranked_by_shuffle() as shuffled_items:
        edges = train_shrunk_model(crowded, blockbusters_dir)
    assert shuffled_items == {0, 1, 2}
    assert_matches_sql(edges, SHRUNK_MODEL_SQL, blockbusters_dir)
