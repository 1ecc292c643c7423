"""Tests for sharded training of the base model."""

from nearshelf.queries import approximate, training
from tests.comparison import assert_matches_sql
from tests.shards.circles import NUM_RATINGS, ranked_by_shuffle


def test_training_shuffles_only_hot_item_lists(crowded, blockbusters_dir):
    with ranked_by_shuffle() as shuffled_items:
        edges = approximate.approx_train_model(crowded, blockbusters_dir)
    assert shuffled_items == {0, 1, 2}
    assert_matches_sql(edges, training.MODEL_SQL, blockbusters_dir)
