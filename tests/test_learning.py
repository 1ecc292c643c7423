"""Tests for the fitted models, validated against brute-force results and held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearshelf.learning import embedding, vector_search
from nearshelf.learning.neighbor_weights import learn_weights
from nearshelf.operators.cart_trials import hold_out_last_item
from nearshelf.queries import learning, shared_sql
from nearshelf.sources.dataset import Dataset
from nearshelf.sources.tables import load
from tests import brute_force
from tests.comparison import run_sql
from tests.rows import make_df, make_neighbor_lists_df, make_ratings_df, collect_sorted


def rmse(errors) -> float:
    return np.sqrt(np.mean(np.square(errors)))


def test_factor_model_beats_mean_baseline_on_held_out_ratings(spark, small_dir):
    ratings = brute_force.load_current_ratings(small_dir)
    training = ratings[ratings.is_training]
    predictions = learning.factor_rating_predictions(spark, small_dir).toPandas()
    is_warm = predictions.user_id.isin(training.user_id) & predictions.item_id.isin(
        training.item_id
    )
    assert (
        len(predictions) == len(ratings) - len(training)
        and (predictions.is_cold == ~is_warm).all()
    )
    assert np.allclose(predictions.predicted[~is_warm], training.rating.mean())
    warm_rows = predictions[is_warm]
    assert rmse(warm_rows.predicted - warm_rows.rating) < 0.8 * rmse(
        training.rating.mean() - warm_rows.rating
    )


def test_weight_fitting_tolerates_extreme_ratings(spark):
    ratings = make_ratings_df(
        spark, {1: {1: 1e20, 2: 1e20, 3: 1e20, 4: 0}, 2: {7: 5, 8: 5, 9: 2}}
    )
    neighbor_lists = make_neighbor_lists_df(
        spark, {1: [(2, 0.5), (3, 0.5)], 7: [(8, 0.5)]}
    )
    weights = [
        weight
        for *_, weight in collect_sorted(
            learn_weights(ratings, neighbor_lists), "item_id", "neighbor_id", "weight"
        )
    ]
    assert weights == pytest.approx([0.5, 0.5, 1 / 11])


def test_embedding_beats_popularity_coverage_without_lowering_hit_rate(
    spark, medium_dir
):
    ratings = brute_force.load_current_ratings(medium_dir)
    seen_by_user, held_out_by_user = (
        ratings[ratings.is_training == is_training].groupby("user_id").item_id.agg(set)
        for is_training in (True, False)
    )
    items_by_popularity = (
        ratings[ratings.is_training].item_id.value_counts().index.tolist()
    )
    popularity_recs = {
        user: set(
            [
                item
                for item in items_by_popularity[: len(seen_items) + 10]
                if item not in seen_items
            ][:10]
        )
        for user, seen_items in seen_by_user.items()
    }
    actual = (
        learning.factor_user_recommendations(spark, medium_dir)
        .toPandas()
        .sort_values(["user_id", "rank"])
    )
    embedding_recs = actual.groupby("user_id").item_id.agg(set).to_dict()

    def count_hits(recs_by_user: dict) -> int:
        return sum(
            bool(recs_by_user.get(user, set()) & items)
            for user, items in held_out_by_user.items()
        )

    assert all(
        len(embedding_recs[user] - seen_items) == 10
        for user, seen_items in seen_by_user.items()
    )
    assert not (actual.groupby("user_id").score.diff() > 0).any()
    assert count_hits(embedding_recs) >= count_hits(popularity_recs)
    assert actual.item_id.nunique() > 3 * len(set().union(*popularity_recs.values()))


def test_recommends_all_unseen_items_when_few_remain(cramped, odd_dir):
    seen_by_user = (
        brute_force.load_current_ratings(odd_dir).groupby("user_id").item_id.agg(set)
    )
    catalogue = set().union(*seen_by_user)
    ratings = Dataset(cramped, odd_dir).ratings()
    actual = embedding.recommend_unseen(
        embedding.embed(ratings, sweeps=1), ratings
    ).toPandas()
    for user, seen_items in seen_by_user.items():
        recommended_items = actual.item_id[actual.user_id == user]
        assert (
            len(recommended_items)
            == len(set(recommended_items) - seen_items)
            == min(10, len(catalogue - seen_items))
        )


def test_item_vector_neighbors_have_high_recall_and_share_raters(setup):
    interactions = (
        brute_force.build_centered_matrix(brute_force.load_current_ratings(setup[1]))
        .notna()
        .astype(float)
    )
    interactions = interactions.loc[:, interactions.sum() >= 5]
    actual = learning.item_vector_neighbors(*setup).toPandas().sort_values("item_id")
    assert dict(zip(actual.item_id, actual.raters)) == interactions.sum().to_dict()
    vectors = np.stack(actual.vector)
    assert vectors.shape[1] == 16 and np.allclose(np.linalg.norm(vectors, axis=1), 1)

    neighbor_indices = np.stack(
        [interactions.columns.get_indexer(ids) for ids in actual.neighbor_ids]
    )
    cosines = vectors @ vectors.T - 9 * np.eye(len(vectors))
    neighbor_cosines = np.take_along_axis(cosines, neighbor_indices, 1)
    assert neighbor_indices.shape[1] == 10 and (np.diff(neighbor_cosines) < 1e-12).all()
    assert (neighbor_cosines >= np.sort(cosines)[:, [-10]]).mean() >= 0.95

    corater_counts = (interactions.T @ interactions).to_numpy()
    rater_counts = actual.raters.to_numpy()
    jaccard = corater_counts / (rater_counts + rater_counts[:, None] - corater_counts)
    assert (
        np.take_along_axis(jaccard, neighbor_indices, 1).mean()
        >= 1.2 * jaccard[~np.eye(len(rater_counts), dtype=bool)].mean()
    )


def test_oversized_cell_is_searched_in_blocks(cramped):
    points = [(point_id, [1.0, 0.0]) for point_id in range(150)] + [
        (150, [0.0, 1.0]),
        (151, [0.6, 0.8]),
    ]
    points_df = make_df(cramped, points, "id bigint, vector array<double>")
    matches = vector_search.top_k_matches(
        points_df.withColumns({"depth": F.lit(2), "floor": F.lit(0.0)}), points_df, 2
    )
    max_dot_products = dict(
        collect_sorted(
            matches.where("id != match_id").groupBy("id").agg(F.max("product"))
        )
    )
    assert max_dot_products == dict.fromkeys(range(150), 1.0) | {150: 0.8, 151: 0.8}


@pytest.mark.parametrize(("count", "width"), [(300, 16), (6000, 16), (6000, 3)])
def test_vector_search_finds_exact_top_k_across_input_sizes(cramped, count, width):
    rng = np.random.default_rng(count)
    points = rng.standard_normal((count, width)) * rng.lognormal(size=(count, 1))
    points[0] = 0
    points_df = make_df(
        cramped, enumerate(points.tolist()), "id bigint, vector array<double>"
    )
    queries = points_df.where("id < 20").withColumns(
        {"depth": F.col("id") + 1, "floor": F.lit(-np.inf)}
    )
    actual = set(
        collect_sorted(
            vector_search.top_k_matches(queries, points_df, width), "id", "match_id"
        )
    )
    ranking = np.argsort(-points[:20] @ points.T, kind="stable")
    assert {
        (query, match) for query in range(20) for match in ranking[query, : query + 1]
    } <= actual


def test_neighbor_weights_match_per_item_ridge_regression(setup):
    matrix = brute_force.build_centered_matrix(
        brute_force.load_current_ratings(setup[1])
    )
    edges = run_sql(
        f"WITH {shared_sql.EDGES_CTE} SELECT item_id, neighbor_id FROM edges", setup[1]
    ).to_pandas()
    actual = learning.learn_neighbor_weights(*setup).toPandas()
    assert len(actual) == len(edges) == len(actual.merge(edges))
    for item, item_edges in actual.groupby("item_id"):
        raters = matrix.reindex(columns=[item, *item_edges.neighbor_id]).dropna(
            subset=[item]
        )
        features = raters.iloc[:, 1:].fillna(0).to_numpy()
        expected = np.linalg.solve(
            features.T @ features + 10 * np.eye(len(item_edges)),
            features.T @ raters[item].to_numpy(),
        )
        assert np.allclose(item_edges.weight, expected, rtol=0, atol=1e-9)
        assert item_edges.common_raters.tolist() == raters.iloc[:, 1:].count().tolist()


def test_segments_are_compact_and_assign_users_to_nearest_centroid(setup):
    matrix = brute_force.build_centered_matrix(
        brute_force.load_current_ratings(setup[1])
    )
    landmarks = matrix.count().sort_values(ascending=False, kind="stable").index[:20]
    landmark_ratings = matrix[landmarks].dropna(how="all")
    actual = learning.taste_segments(*setup).toPandas().sort_values("user_id")
    assert (
        dict(zip(actual.user_id, actual.landmarks_rated))
        == landmark_ratings.count(axis=1).to_dict()
    )
    assert set(actual.segment) == set(range(8))

    points = landmark_ratings.fillna(0).to_numpy()
    centroids = np.array(
        [points[actual.segment == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.allclose(
        actual.distance, distances[np.arange(len(points)), actual.segment]
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert actual.distance.sum() <= 0.8 * np.square(points - points.mean(axis=0)).sum()
