"""Compare the approximate queries with brute-force results."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest

from nearshelf import settings
from nearshelf.operators import copies, model, nearest, similarity
from nearshelf.operators.ratings import center_ratings
from nearshelf.operators.similar_users import find_similar_users
from nearshelf.queries import approximate, ratings, shared_sql, training
from nearshelf.sources.dataset import Dataset
from tests import brute_force
from tests.comparison import assert_matches_sql, run_sql


def assert_ranked(neighbors, id_col: str, other: str, max_rank: int) -> None:
    sorted_neighbors = neighbors.sort_values(
        [id_col, "similarity", other], ascending=[True, False, True]
    )
    assert (
        sorted_neighbors.groupby(id_col).cumcount() + 1 == sorted_neighbors["rank"]
    ).all()
    assert (
        neighbors["rank"].max() <= max_rank
        and not neighbors.duplicated([id_col, other]).any()
    )


@pytest.mark.parametrize("model_size", [5, 50])
def test_approximate_training_finds_near_optimal_neighbors(setup, model_size):
    spark, data_dir = setup
    exact = brute_force.cosines(
        brute_force.build_centered_matrix(brute_force.load_current_ratings(data_dir))
    )
    neighbors = similarity.train(
        Dataset(spark, data_dir).ratings(), model_size, share=0.92
    ).toPandas()
    assert_ranked(neighbors, "item_id", "neighbor_id", model_size)
    assert np.allclose(
        neighbors.similarity,
        brute_force.cells(exact, neighbors.item_id, neighbors.neighbor_id),
        rtol=0,
        atol=2e-9,
    )
    assert neighbors.similarity.sum() >= 0.97 * brute_force.sum_top_similarities(
        exact, model_size
    )


def test_approximate_similar_users_are_near_optimal(setup):
    exact = brute_force.cosines(
        brute_force.build_centered_matrix(brute_force.load_current_ratings(setup[1])).T
    )
    neighbors = approximate.approx_similar_users(*setup).toPandas()
    assert_ranked(neighbors, "user_id", "similar_user_id", 10)
    assert np.allclose(
        neighbors.similarity,
        brute_force.cells(exact, neighbors.user_id, neighbors.similar_user_id),
        rtol=0,
        atol=2e-9,
    )
    assert neighbors.similarity.sum() >= 0.97 * brute_force.sum_top_similarities(
        exact, 10
    )


def random_ratings(items: int, *rating_counts: int) -> pd.DataFrame:
    """Generate one user per count, who rates that many random items in increments of 0.5."""
    rng = np.random.default_rng(len(rating_counts))
    pairs = [
        (user, item)
        for user, count in enumerate(rating_counts)
        for item in rng.choice(items, count, replace=False)
    ]
    return pd.DataFrame(pairs, columns=["user_id", "item_id"]).assign(
        rating=rng.integers(0, 11, len(pairs)) / 2
    )


def test_searches_meet_accuracy_bounds_when_all_users_rate_many_items(spark):
    ratings_pdf = random_ratings(2000, *[400] * 300)
    matrix = brute_force.build_centered_matrix(ratings_pdf)
    ratings_df = spark.createDataFrame(ratings_pdf)
    item_neighbors = similarity.train(ratings_df, share=0.92).toPandas()
    user_neighbors = find_similar_users(ratings_df).toPandas()
    assert item_neighbors.similarity.sum() >= 0.92 * brute_force.sum_top_similarities(
        brute_force.cosines(matrix), 50
    )
    assert user_neighbors.similarity.sum() >= 0.98 * brute_force.sum_top_similarities(
        brute_force.cosines(matrix.T), 10
    )


@pytest.mark.parametrize(("dominant", "share"), [(2, 1.0), (5, 1.0), (3, 0.92)])
def test_full_catalog_raters_do_not_trigger_all_pairs_comparison(
    spark, dominant, share
):
    session, num_items = spark.newSession(), 1000
    session.conf.set(settings.BLOCK_ROWS.key, 32)
    ratings_pdf = random_ratings(num_items, *[num_items] * dominant, *[6] * 500)
    with mock.patch.object(
        nearest, "_similarities", wraps=nearest._similarities
    ) as similarities_spy:
        actual = (
            similarity.train(session.createDataFrame(ratings_pdf), 10, share)
            .toPandas()
            .sort_values(["item_id", "rank"])
        )
    assert (
        sum(call.args[0].count() for call in similarities_spy.call_args_list)
        < 0.05 * num_items**2
    )

    exact = brute_force.cosines(
        brute_force.build_centered_matrix(ratings_pdf)
    ).to_numpy()
    top_neighbor_ids = np.argsort(-exact, kind="stable")[:, :10]
    assert np.allclose(
        actual.similarity, exact[actual.item_id, actual.neighbor_id], rtol=0, atol=2e-9
    )
    assert (
        actual.similarity
        >= share * np.take_along_axis(exact, top_neighbor_ids, 1).ravel() - 2e-9
    ).all()
    assert share < 1 or actual.neighbor_id.tolist() == top_neighbor_ids.ravel().tolist()


def run_and_check_neighbor_search(
    spark, train_fn, ratings_pdf: pd.DataFrame, exact: pd.DataFrame
) -> pd.DataFrame:
    """Return each item's top 10 edges, asserting they match the exact results and under 5% of pairs are generated."""
    session = spark.newSession()
    session.conf.set(settings.BLOCK_ROWS.key, 32)
    with mock.patch.object(
        nearest, "_similarities", wraps=nearest._similarities
    ) as similarities_spy:
        actual = (
            train_fn(session.createDataFrame(ratings_pdf), 10)
            .toPandas()
            .sort_values(["item_id", "rank"])
        )
    assert (
        0
        < sum(call.args[0].count() for call in similarities_spy.call_args_list)
        < 0.05 * len(exact) ** 2
    )

    edges = (
        exact.rename_axis(columns="neighbor_id")
        .stack()
        .rename("similarity")
        .reset_index()
    )
    ranked = edges[edges.similarity > 0].sort_values(
        ["item_id", "similarity"], ascending=[True, False], kind="stable"
    )
    expected = ranked.groupby("item_id").head(10)
    assert np.allclose(actual[expected.columns], expected, rtol=0, atol=2e-9)
    return actual


def count_common_raters(ratings_pdf: pd.DataFrame) -> pd.DataFrame:
    has_rated = pd.crosstab(ratings_pdf.user_id, ratings_pdf.item_id).astype(float)
    return has_rated.T @ has_rated


def test_shrinkage_training_with_several_dominant_raters(spark):
    ratings_pdf = random_ratings(1000, 1000, 800, 700, 600, *[6] * 500)
    matrix = brute_force.build_centered_matrix(ratings_pdf).fillna(0.0)
    common_raters = count_common_raters(ratings_pdf)
    normalized = matrix / np.sqrt((matrix**2).sum())
    exact = (
        normalized.T
        @ normalized
        * common_raters
        / (common_raters + 10)
        * (1 - np.eye(len(common_raters)))
    ).round(9)
    actual = run_and_check_neighbor_search(
        spark, similarity.train_shrunk, ratings_pdf, exact
    )
    assert (
        actual.common_raters
        == brute_force.cells(common_raters, actual.item_id, actual.neighbor_id)
    ).all()


def test_cart_training_with_several_large_carts(spark):
    ratings_pdf = random_ratings(1000, 900, 800, 700, *[6] * 500)
    cooccurrences = count_common_raters(ratings_pdf)
    cart_counts = np.diag(cooccurrences)
    exact = (
        cooccurrences
        * (cooccurrences >= 2)
        / np.sqrt(np.outer(cart_counts, cart_counts))
        * (1 - np.eye(len(cooccurrences)))
    ).round(9)
    actual = run_and_check_neighbor_search(
        spark,
        similarity.train_on_carts,
        ratings_pdf.rename(columns={"user_id": "cart_id"}),
        exact,
    )
    assert (
        actual.together
        == brute_force.cells(cooccurrences, actual.item_id, actual.neighbor_id)
    ).all()


def test_retraining_with_several_dominant_raters(spark):
    ratings_pdf = random_ratings(1000, 1000, 1000, *[6] * 500)

    def retrain_with_user_9(ratings_df, model_size: int):
        previous_edges = similarity.compute_similarity_matrix(
            ratings_df.where("user_id != 9")
        ).select(*model.EDGE_KEYS, "similarity")
        previous_edges = previous_edges.union(
            previous_edges.select("neighbor_id", "item_id", "similarity")
        )
        neighbor_lists = model.collect_neighbor_lists(
            model.top_neighbors(previous_edges, model_size)
        )
        return similarity.retrain_incrementally(
            neighbor_lists,
            center_ratings(ratings_df),
            ratings_df.where("user_id = 9"),
            model_size,
        )

    run_and_check_neighbor_search(
        spark,
        retrain_with_user_9,
        ratings_pdf,
        brute_force.cosines(brute_force.build_centered_matrix(ratings_pdf)),
    )


def test_approximate_rater_counts_are_within_tolerance(setup):
    exact_sql = f"""WITH {shared_sql.VALID_RATINGS_CTE}
    SELECT item_id, coalesce(month, 'all') AS period, count(DISTINCT user_id) AS exact
    FROM (SELECT *, strftime({shared_sql.utc_date("rated_at")}, '%Y-%m') AS month FROM usable)
    GROUP BY item_id, ROLLUP (month)"""
    joined = (
        approximate.approx_item_raters(*setup)
        .toPandas()
        .merge(run_sql(exact_sql, setup[1]).to_pandas(), "outer")
    )
    assert ((joined.raters - joined.exact).abs() <= 0.03 * joined.exact).all()


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(setup):
    matrix = run_sql(training.SIMILARITY_MATRIX_SQL, setup[1]).to_pandas()
    bands = np.array(["1", "2-4", "5-19", "20+"])[
        np.digitize(matrix.common_raters, [2, 5, 20])
    ]
    quantiles = approximate.approx_similarity_quantiles(*setup).collect()
    assert len(quantiles) == 7 * len(set(bands))
    for band, percent, pair_count, similarity in quantiles:
        values = matrix.similarity[bands == band]
        min_rank = (values < similarity - 2e-9).sum() + 1
        max_rank = (values <= similarity + 2e-9).sum()
        tolerance = 0.001 * pair_count + 1
        assert pair_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= pair_count * percent / 100 <= max_rank + tolerance
        )


def test_fingerprint_collisions_do_not_produce_false_duplicates(spark, odd_dir):
    duplicates_df = copies.find_duplicate_profiles(
        Dataset(spark, odd_dir).ratings(), fingerprint_bits=2
    )
    assert_matches_sql(duplicates_df, ratings.COPIED_PROFILES_SQL, odd_dir)
