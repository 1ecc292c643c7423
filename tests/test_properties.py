"""Property-based tests, checked against plain Python reference implementations."""

import random
from collections import Counter
from itertools import permutations

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearshelf.operators import model, scoring, search, similarity
from nearshelf.operators.lone_pairs import (
    TopKSingleGroupPairs,
    get_strategy_for_support,
)
from nearshelf.operators.pairs import one, pair_totals, product
from nearshelf.operators.ratings import center_ratings
from nearshelf.sources.scratch import materialize
from tests import brute_force
from tests.rows import make_df, make_ratings_df, collect_sorted

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)

half_stars = st.integers(0, 10).map(lambda n: n / 2)
profiles = st.dictionaries(
    st.integers(0, 30),
    st.dictionaries(st.integers(-4, 8), half_stars, min_size=3),
    min_size=4,
)


def expected_model(
    ratings_by_user: dict[int, dict[int, float]], model_size: int
) -> list[tuple]:
    rows = [
        (user, item, rating)
        for user, profile in ratings_by_user.items()
        for item, rating in profile.items()
    ]
    matrix = brute_force.build_centered_matrix(
        pd.DataFrame(rows, columns=["user_id", "item_id", "rating"])
    )
    edges = []
    for item, row in brute_force.cosines(matrix).iterrows():
        top_neighbors = sorted(
            (-cosine, neighbor) for neighbor, cosine in row.items() if cosine > 0
        )[:model_size]
        edges += [
            (item, neighbor, pytest.approx(-neg_cosine, abs=2e-9), rank)
            for rank, (neg_cosine, neighbor) in enumerate(top_neighbors, 1)
        ]
    return sorted(edges, key=lambda edge: edge[:2])


def make_profiles_with_dominant_user(seed: int) -> dict[int, dict[int, float]]:
    rng = random.Random(seed)
    ratings_by_user = {
        user: {item: rng.randint(1, 5) for item in rng.sample(range(90), 3)}
        for user in range(1, 60)
    }
    return ratings_by_user | {
        0: {item: rng.randint(1, 5) for item in range(10, 90 + 20 * (seed % 3))}
    }


@few_examples
@given(profiles, st.integers(1, 4), st.integers(1, 5), st.integers(-3, 3))
def test_training_is_invariant_to_partitioning_and_user_rating_offset(
    spark, ratings_by_user, model_size, num_partitions, offset
):
    user = min(ratings_by_user)
    shifted_ratings = ratings_by_user | {
        user: {item: rating + offset for item, rating in ratings_by_user[user].items()}
    }
    edges = similarity.train(
        make_ratings_df(spark, shifted_ratings).repartition(num_partitions), model_size
    )
    assert collect_sorted(edges) == expected_model(ratings_by_user, model_size)


@few_examples
@given(profiles)
def test_scores_are_within_user_rating_range(spark, ratings_by_user):
    ratings = make_ratings_df(spark, ratings_by_user)
    pairs = make_df(
        spark,
        [(user, item) for user in ratings_by_user for item in range(-4, 9)],
        "user_id bigint, item_id bigint",
    )
    for user, score in collect_sorted(
        scoring.predict(
            pairs, model.collect_neighbor_lists(similarity.train(ratings)), ratings
        ),
        "user_id",
        "score",
    ):
        assert (
            min(ratings_by_user[user].values())
            <= score
            <= max(ratings_by_user[user].values())
        )


def test_edges_round_trip_through_neighbor_lists(spark):
    edges = materialize(
        similarity.train(make_ratings_df(spark, make_profiles_with_dominant_user(0)), 5)
    )
    assert collect_sorted(
        model.explode_ranked_edges(model.collect_neighbor_lists(edges))
    ) == collect_sorted(edges)


@pytest.mark.parametrize("seed", range(3))
def test_training_is_exact_without_expanding_all_dominant_user_pairs(cramped, seed):
    ratings_by_user = make_profiles_with_dominant_user(seed)
    ratings = make_ratings_df(cramped, ratings_by_user)
    assert collect_sorted(similarity.train(ratings, 3)) == expected_model(
        ratings_by_user, 3
    )

    vectors = materialize(
        similarity.l2_normalize(similarity.build_centered_members(ratings))
    )
    num_candidate_pairs = pair_totals(
        vectors, {"dot": product}, lone_pairs=TopKSingleGroupPairs(3)
    ).count()
    assert num_candidate_pairs < len(ratings_by_user[0]) ** 2 / 3


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_threshold_search_finds_all_pairs_with_dominant_user(cramped, threshold):
    ratings = make_ratings_df(cramped, make_profiles_with_dominant_user(2))
    expected = (
        similarity.compute_similarity_matrix(ratings)
        .where(f"similarity >= {threshold}")
        .drop("common_raters", "dot")
    )
    assert collect_sorted(
        search.find_similar_pairs(ratings, threshold)
    ) == collect_sorted(expected)


def test_keeps_single_group_pairs_that_tie_after_rounding(cramped):
    values = {item: 0.5 + item * 1e-12 for item in range(40)}
    members = make_df(
        cramped,
        [(1, item, value, len(values)) for item, value in values.items()],
        "group_id bigint, item_id bigint, value double, group_size bigint",
    )
    pairs = collect_sorted(
        pair_totals(members, {"dot": product}, lone_pairs=TopKSingleGroupPairs(2)),
        "item_id",
        "neighbor_id",
    )
    assert {(item, neighbor) for item in range(2, 40) for neighbor in (0, 1)} <= set(
        pairs
    )


@pytest.mark.parametrize("least", [1, 2])
def test_pair_counts_are_invariant_to_blocking(cramped, least):
    ratings_by_user = make_profiles_with_dominant_user(1)
    members = materialize(
        similarity.build_centered_members(make_ratings_df(cramped, ratings_by_user))
    )
    pair_counts = pair_totals(
        members, {"n": one}, lone_pairs=get_strategy_for_support(least)
    ).where(f"n >= {least}")
    expected = Counter(
        pair
        for profile in ratings_by_user.values()
        for pair in permutations(profile, 2)
    )
    assert collect_sorted(pair_counts) == sorted(
        (*pair, n) for pair, n in expected.items() if n >= least
    )


@pytest.mark.parametrize(
    ("seed", "has_dominant_user"), [(0, False), (1, False), (2, True)]
)
def test_incremental_retraining_matches_full_retraining(
    spark, cramped, seed, has_dominant_user
):
    session = cramped if has_dominant_user else spark
    initial_profiles = {
        user: profile
        for user, profile in make_profiles_with_dominant_user(seed).items()
        if user or has_dominant_user
    }
    changed_profiles = {
        5: dict.fromkeys(initial_profiles[5], 2),
        6: initial_profiles[6] | {3: 5, 500: 1},
        99: {1: 5, 2: 5, 4: 1},
    }
    neighbor_lists = materialize(
        model.collect_neighbor_lists(
            similarity.train(make_ratings_df(spark, initial_profiles), 2)
        )
    )
    updated_edges = similarity.retrain_incrementally(
        session.createDataFrame(neighbor_lists.toArrow()),
        center_ratings(make_ratings_df(session, initial_profiles | changed_profiles)),
        make_ratings_df(session, changed_profiles),
        2,
    )
    assert collect_sorted(updated_edges) == expected_model(
        initial_profiles | changed_profiles, 2
    )
