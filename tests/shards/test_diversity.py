"""Tests for diversified recommendations, sharded by cart."""

from nearshelf.operators.diversity import recommend_diversified
from nearshelf.queries import carts
from tests.comparison import assert_matches_sql
from tests.rows import make_df, make_neighbor_lists_df, collect_sorted
from tests.shards.circles import deliveries


def test_candidate_pools_are_shuffled_once_across_iterations(roomy, circles_dir):
    with deliveries() as shuffled_dfs:
        recommendations = carts.diversified_cart_recommendations(roomy, circles_dir)
    assert sum(not df.filter("label = 'pool'").isEmpty() for df in shuffled_dfs) == 1
    assert_matches_sql(
        recommendations, carts.DIVERSIFIED_RECOMMENDATIONS_SQL, circles_dir
    )


def test_null_cart_id_gets_recommendations_until_candidates_are_exhausted(cramped):
    neighbor_lists = make_neighbor_lists_df(
        cramped, {1: [(2, 0.5), (3, 0.25)], 2: [(3, 1.0)]}
    )
    recommendations = recommend_diversified(
        make_df(cramped, [(None, 1), (7, 2)], "cart_id bigint, item_id bigint"),
        neighbor_lists,
        3,
    )
    assert collect_sorted(recommendations) == [
        (7, 3, 1, 1.0, 1.0),
        (None, 2, 1, 0.5, 0.5),
        (None, 3, 2, 0.25, -0.25),
    ]
