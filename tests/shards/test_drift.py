"""Tests for per-item drift between two models."""

from nearshelf.operators import model, monitoring
from tests.rows import make_df, collect_sorted

EDGES_SCHEMA = "item_id bigint, neighbor_id bigint, similarity double"


def test_edge_comparison_shuffles_once_and_keeps_duplicates(spark):
    stored_edges = make_df(
        spark, [(1, 2, 0.5), (1, 2, 0.25), (1, 4, 0.5), (None, 2, 0.5)], EDGES_SCHEMA
    )
    new_edges = make_df(spark, [(1, 2, 1.0), (1, 3, 0.75), (2, 1, 1.0)], EDGES_SCHEMA)
    assert collect_sorted(model.compare_edges(stored_edges, new_edges)) == [
        (1, 2, 0.25, 1.0),
        (1, 2, 0.5, 1.0),
        (1, 3, None, 0.75),
        (1, 4, 0.5, None),
        (2, 1, None, 1.0),
        (None, 2, 0.5, None),
    ]
    assert (
        monitoring.compute_drift(stored_edges, new_edges)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
