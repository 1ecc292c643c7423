"""Tests for two-hop neighbors when the model is too large to broadcast."""

from unittest import mock

from nearshelf.operators import model
from nearshelf.queries.training import TWO_HOP_NEIGHBORS_SQL
from nearshelf.sources.dataset import Dataset
from tests.comparison import assert_matches_sql


def test_shuffles_only_candidates_needed_to_fill_neighbor_lists(sharded, skewed_dir):
    with mock.patch.object(
        model, "top_per_group", wraps=model.top_per_group
    ) as top_per_group_spy:
        added_edges = model.find_two_hop_neighbors(
            Dataset(sharded, skewed_dir).lists(), 12
        )
    assert_matches_sql(
        added_edges, f"FROM ({TWO_HOP_NEIGHBORS_SQL}) WHERE rank <= 12", skewed_dir
    )
    assert top_per_group_spy.call_args.args[0].count() == added_edges.count()
