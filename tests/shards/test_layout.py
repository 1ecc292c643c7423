"""Tests for shard layout: co-locating items that share raters and routing user profiles to those shards."""

from nearshelf.operators import model
from tests.rows import make_neighbor_lists_df, collect_sorted


def test_finds_changed_edges_without_shuffle(spark):
    old_lists = make_neighbor_lists_df(
        spark, {1: [(2, 0.5), (3, 0.25), (4, 0.125)], 2: [(1, 0.5)]}
    )
    new_lists = make_neighbor_lists_df(spark, {1: [(5, 1.0), (3, 0.5), (4, 0.125)]})
    changes = model.find_changed_edges(
        model.find_changed_lists(old_lists, new_lists).localCheckpoint()
    )
    assert "Exchange" not in changes._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted(changes) == [
        (1, 2, "removed", 0.5, None),
        (1, 3, "changed", 0.25, 0.5),
        (1, 5, "added", None, 1.0),
        (2, 1, "removed", 0.5, None),
    ]
