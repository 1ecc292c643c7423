"""Small test cases with hand-computed results, each verifying one rule."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from nearshelf.functions.numbers import round_half_up, format_score
from nearshelf.operators import carts, model, ratings, scoring, similarity, titles
from nearshelf.operators.keyed import upsert
from nearshelf.sources import schemas
from tests.rows import (
    at,
    make_df,
    make_neighbor_lists_df,
    make_ratings_df,
    collect_sorted,
)

PAIRS_SCHEMA = "user_id bigint, item_id bigint"

TWO_USER_RATINGS = {100: {10: 5, 11: 5, 20: 0}, 101: {10: 5, 11: 5, 21: 0}}

FIVE_USER_RATINGS = {
    1: {1: 5, 2: 4, 3: 4, 4: 1, 5: 1},
    2: {1: 4, 2: 5, 4: 2, 5: 1},
    3: {1: 5, 3: 4, 4: 3},
    4: {2: 2, 3: 1, 5: 3},
    5: {1: 3, 6: 3},
}


@pytest.fixture(scope="module")
def five_users(spark):
    return make_ratings_df(spark, FIVE_USER_RATINGS)


@pytest.fixture(scope="module")
def two_neighbors(spark, five_users):
    return spark.createDataFrame(
        model.collect_neighbor_lists(similarity.train(five_users, 2)).toArrow()
    )


def test_zero_is_a_valid_rating_and_norms_include_all_raters(spark):
    matrix = similarity.compute_similarity_matrix(
        make_ratings_df(spark, TWO_USER_RATINGS)
    )
    negative_cosine = pytest.approx(-0.707107, abs=1e-6)
    expected = [
        (10, 11, 1.0),
        (10, 20, negative_cosine),
        (10, 21, negative_cosine),
        (11, 20, negative_cosine),
        (11, 21, negative_cosine),
    ]
    assert collect_sorted(matrix, "item_id", "neighbor_id", "similarity") == expected


def test_model_contains_positive_similarities_in_both_directions(spark):
    assert collect_sorted(
        similarity.train(make_ratings_df(spark, TWO_USER_RATINGS), 10)
    ) == [(10, 11, 1.0, 1), (11, 10, 1.0, 1)]


def test_item_similarities_for_five_user_dataset(five_users):
    rows = collect_sorted(
        similarity.compute_similarity_matrix(five_users),
        "item_id",
        "neighbor_id",
        "dot",
        "similarity",
    )
    assert [(a, b, dot, round(cosine, 6)) for a, b, dot, cosine in rows] == [
        (1, 2, 4, 0.730297),
        (1, 3, 2, 0.577350),
        (1, 4, -6, -1.0),
        (1, 5, -6, -0.816497),
        (2, 3, 1, 0.316228),
        (2, 4, -4, -0.730297),
        (2, 5, -6, -0.894427),
        (3, 4, -2, -0.577350),
        (3, 5, -3, -0.707107),
        (4, 5, 6, 0.816497),
    ]


def test_neighbor_lists_are_sorted_by_descending_similarity(two_neighbors):
    expected = [(1, [2, 3]), (2, [1, 3]), (3, [1, 2]), (4, [5]), (5, [4])]
    assert collect_sorted(two_neighbors, "item_id", "neighbors.neighbor_id") == expected


def test_top_k_model_is_not_symmetric(five_users):
    assert collect_sorted(
        similarity.train(five_users, 1), "item_id", "neighbor_id"
    ) == [(1, 2), (2, 1), (3, 1), (4, 5), (5, 4)]


def test_floating_point_error_does_not_produce_similarities(spark):
    assert similarity.train(
        make_ratings_df(spark, {1: {1: 0.1, 2: 0.1, 3: 0.1}})
    ).isEmpty()


@pytest.mark.parametrize(
    ("k", "expected"),
    [
        (1, ["4.0000", "4.0000", "5.0000", "2.0000"]),
        (2, ["4.3539", "4.0000", "4.6978", "1.5585"]),
    ],
)
def test_scores_use_the_nearest_rated_neighbors(
    spark, five_users, two_neighbors, k, expected
):
    scorable_pairs = [(2, 3), (3, 1), (3, 2), (4, 1)]
    scores = scoring.predict(
        make_df(spark, [*scorable_pairs, (5, 4)], PAIRS_SCHEMA),
        two_neighbors,
        five_users,
        k,
    )
    assert collect_sorted(scores, "user_id", "item_id", format_score("score")) == [
        (*p, s) for p, s in zip(scorable_pairs, expected)
    ]


def test_ties_break_by_smaller_id_in_training_and_larger_id_in_scoring(spark):
    neighbor_lists = make_neighbor_lists_df(spark, {1: [(2, 0.5), (3, 0.5)]})
    assert collect_sorted(
        model.top_neighbors(model.explode_edges(neighbor_lists), 1), "neighbor_id"
    ) == [(2,)]
    scores = scoring.predict(
        make_df(spark, [(7, 1)], PAIRS_SCHEMA),
        neighbor_lists,
        make_ratings_df(spark, {7: {2: 1, 3: 5}}),
        1,
    )
    assert collect_sorted(scores, "score") == [(5.0,)]


@pytest.mark.parametrize("cart", [[1, 2], [1, 1, 2, 99]])
def test_cart_scores_sum_similarities_and_include_cart_items(two_neighbors, cart):
    scores = carts.score_single_cart(cart, two_neighbors)
    assert collect_sorted(scores, "item_id", format_score("score")) == [
        (1, "0.7303"),
        (2, "0.7303"),
        (3, "0.8936"),
    ]


def test_item_without_neighbors_yields_no_recommendations(two_neighbors):
    assert carts.score_single_cart([6], two_neighbors).isEmpty()


@pytest.mark.parametrize(("titled", "best"), [([1, 2, 3], 3), ([1, 2], 1)])
def test_untitled_candidates_are_dropped_before_top_k_selection(
    spark, two_neighbors, titled, best
):
    cart_df = make_df(spark, [(9, 1), (9, 2)], "cart_id bigint, item_id bigint")
    titles_df = make_df(
        spark, [(item, f"Movie {item}") for item in titled], schemas.TITLES
    )
    assert collect_sorted(
        carts.recommend_titled_items(cart_df, two_neighbors, titles_df, 1),
        "item_id",
        "title",
    ) == [(best, f"Movie {best}")]


def test_latest_rating_breaks_timestamp_ties_by_highest_rating(spark):
    versions = [
        (1, 10, 5.0, at(days=1)),
        (1, 10, 2.0, at(days=2)),
        (1, 10, 3.0, at(days=2)),
        (1, 10, None, at(days=3)),
    ]
    assert collect_sorted(
        ratings.get_latest_ratings(make_df(spark, versions, schemas.DATED_RATINGS))
    ) == [(1, 10, 3.0, at(days=2))]


def test_upsert_updates_and_inserts_but_never_deletes(spark):
    target_df = make_ratings_df(spark, {1: {10: 4, 11: 2}})
    updates_df = make_ratings_df(spark, {1: {10: 1}, 2: {10: 5}})
    merged_df = upsert(target_df, updates_df, ratings.USER_ITEM_KEYS)
    assert (
        collect_sorted(merged_df)
        == collect_sorted(upsert(merged_df, updates_df, ratings.USER_ITEM_KEYS))
        == [(1, 10, 1.0), (1, 11, 2.0), (2, 10, 5.0)]
    )


def test_upsert_replaces_entire_neighbor_list(spark):
    target_df = make_neighbor_lists_df(spark, {1: [(2, 0.9), (3, 0.8)], 4: [(5, 0.7)]})
    updates_df = make_neighbor_lists_df(spark, {1: [(3, 0.6)]})
    assert collect_sorted(
        model.explode_ranked_edges(upsert(target_df, updates_df, ["item_id"]))
    ) == [(1, 3, 0.6, 1), (4, 5, 0.7, 1)]


def test_conflicting_titles_raise_on_evaluation(spark):
    assert collect_sorted(
        titles.require_unique_titles(
            make_df(spark, [(1, "A"), (1, "A"), (2, None)], schemas.TITLES)
        )
    ) == [(1, "A")]
    with pytest.raises(PySparkException, match="item 1 has more than one title"):
        titles.require_unique_titles(
            make_df(spark, [(1, "A"), (1, "B")], schemas.TITLES)
        ).collect()


def test_scores_are_formatted_with_four_decimals(spark):
    cases = [
        (-2.00005, "-2.0001"),
        (-0.00001, "0.0000"),
        (0.03125, "0.0313"),
        (2.00005, "2.0001"),
        (1234.5, "1234.5000"),
        (1e20, "100000000000000000000.0000"),
        (None, None),
    ]
    assert (
        collect_sorted(
            make_df(spark, cases, "score double, text string"),
            "score",
            format_score("score"),
        )
        == cases
    )


def test_round_half_up_rounds_ties_away_from_zero(spark):
    cases = [
        (-1 / 1024, -0.000976563),
        (-1e-12, 0.0),
        (1 / 1024, 0.000976563),
        (1e300, 1e300),
        (None, None),
    ]
    actual = collect_sorted(
        make_df(spark, cases, "value double, expected double"),
        "value",
        round_half_up("value"),
    )
    assert repr(actual) == repr(cases)
