"""End-to-end query tests on small tables with hand-computed results, each covering a tie or boundary condition."""

import math

import pytest

from nearshelf.queries import carts, graph, learning, ratings
from tests.odd_tables import write_tables
from tests.rows import at, collect_sorted

FIRST_OF_SEPTEMBER, FIRST_OF_NOVEMBER = 243, 304


@pytest.fixture
def run(spark, tmp_path):
    """A query's rows, given lists by item, items by cart, and ratings as (user, item, rating, day[, day received])."""

    def run_query(query, neighbor_lists=None, baskets=(), rating_rows=(), **tables):
        tables["stored_model"] = [
            (item, neighbors, at(days=0))
            for item, neighbors in (neighbor_lists or {}).items()
        ]
        tables["cart_lines"] = [
            (cart, None, item, at(days=0))
            for cart, items in enumerate(baskets)
            for item in items
        ]
        tables["rating_log"] = [
            (n, *row[:3], at(days=row[3]), at(days=row[-1]))
            for n, row in enumerate(rating_rows)
        ]
        return collect_sorted(query(spark, write_tables(tmp_path, tables)))

    return run_query


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row, abs=2e-9) for row in rows]


def test_clusters_require_minimum_similarity_in_both_directions(run):
    neighbor_lists = {
        1: [(2, 0.4)],
        2: [(1, 0.9), (3, 0.5)],
        3: [(2, 0.4), (4, 0.9)],
        4: [(3, 0.399), (5, 1.0)],
        5: None,
    }
    assert run(graph.item_clusters, neighbor_lists) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_label_propagation_picks_highest_weight_and_breaks_ties_by_smaller_label(run):
    """Labels 8 and 9 tie for item 1. Item 2 takes 9, then 8 with weight 0.3 + 0.3. Items 4 and 5 swap labels ten times."""
    neighbor_lists = {
        1: [(9, 0.5), (8, 0.5)],
        2: [(9, 0.5), (1, 0.3), (8, 0.3)],
        4: [(5, 0.1)],
        5: [(4, 0.1)],
    }
    assert run(graph.item_communities, neighbor_lists) == [
        (1, 8, 3),
        (2, 8, 3),
        (4, 4, 1),
        (5, 5, 1),
        (8, 8, 3),
        (9, 9, 1),
    ]


def test_pagerank_redistributes_dangling_node_mass(run):
    """Item 1 receives only the uniform base rank, x' = (1 - 0.85 x) / 3, which converges to 1 / 3.85."""
    base_rank = 1 / 3.85
    expected = approx_rows(
        (1, base_rank),
        (2, base_rank * (1 + 0.85 * 0.75)),
        (3, base_rank * (1 + 0.85 * 0.25)),
    )
    assert run(graph.item_pagerank, {1: [(2, 0.6), (3, 0.2)]}) == expected


def test_random_walk_restarts_include_unknown_cart_items(run):
    """Each cart item has mass x' = (1 - 0.85 x) / 3. Item 5 has an edge to a cart item but is unreachable."""
    restart_mass = 1 / 3.85
    expected = approx_rows(
        (1, restart_mass, 0),
        (2, 0.85 * restart_mass, 1),
        (7, restart_mass, 0),
        (77, restart_mass, 0),
    )
    assert run(graph.cart_random_walk, {1: [(2, 0.3)], 5: [(1, 0.9)]}) == expected


def test_bundles_require_minimum_support_of_five_carts(run):
    """Of ten non-empty carts, items 1 and 2 co-occur in five, while items 1 and 3 co-occur in only four."""
    baskets = [[1, 2, 3]] * 4 + [[1, 2, 2], [1], [1], [1], [3], [4], [None]]
    assert run(carts.frequent_cart_bundles, baskets=baskets) == approx_rows(
        ("1", 2, 5, 5 / 8, 1.25), ("2", 1, 5, 1, 1.25)
    )


def test_diversification_penalizes_similarity_to_selected_items(run):
    """Selecting item 2 lowers item 3's score to tie with item 4 and makes item 5's score negative.

    The edge from 4 to 2 has no effect because penalties only follow edges from selected items to candidates.
    """
    neighbor_lists = {
        1: [(2, 0.9), (3, 0.8), (4, 0.5), (5, 0.4), (6, 0.1)],
        2: [(3, 0.6), (5, 1.0)],
        4: [(2, 1.0), (5, 0.2)],
    }
    expected = [
        (2, 1, 0.9, 0.9),
        (3, 2, 0.8, 0.5),
        (4, 3, 0.5, 0.5),
        (5, 5, 0.4, -0.1),
        (6, 4, 0.1, 0.1),
    ]
    assert run(carts.diversified_cart_recommendations, neighbor_lists, [[1]]) == [
        (0, *row) for row in expected
    ]


def test_consecutive_equal_ratings_merge_into_one_period(run):
    rating_rows = [
        (1, 1, rating, day)
        for rating, day in [(3, 1), (3, 2), (1, 3), (4, 3), (math.nan, 4), (3, 5)]
    ]
    periods = [
        (at(days=1), at(days=3), 3),
        (at(days=3), at(days=5), 4),
        (at(days=5), None, 3),
    ]
    assert run(ratings.rating_history, rating_rows=rating_rows) == [
        (1, 1, *period) for period in periods
    ]


def test_biases_split_residual_according_to_damping(run):
    """With residuals of 2 and -2, i = (2 - u) / 26 and u = (2 - i) / 11 converge to 20 / 285 and 50 / 285."""
    item_bias, user_bias = 20 / 285, 50 / 285
    expected = approx_rows(
        ("item", 10, 1, item_bias),
        ("item", 11, 1, -item_bias),
        ("user", 1, 1, user_bias),
        ("user", 2, 1, -user_bias),
    )
    assert (
        run(learning.fit_rating_biases, rating_rows=[(1, 10, 4, 1), (2, 11, 0, 1)])
        == expected
    )


def test_blend_is_fitted_on_ratings_between_cutoff_dates(run):
    """The historical mean is 3. One training example with user offset +2 and rating offset +1 gives weight 2 / 5."""
    rating_rows = [
        (1, 10, 5, 1),
        (2, 11, 1, FIRST_OF_SEPTEMBER - 1),
        (1, 12, 4, FIRST_OF_SEPTEMBER),
    ]
    rating_rows += [(2, 10, 2, FIRST_OF_NOVEMBER), (3, 13, 0, FIRST_OF_NOVEMBER)]
    assert run(learning.blended_predictions, rating_rows=rating_rows) == approx_rows(
        (2, 10, 2, 3 - 2 * 0.4), (3, 13, 0, 3)
    )
