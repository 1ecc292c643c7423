"""Queries that train models on ratings and carts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nearshelf.functions.times import utc
from nearshelf.learning import biases, embedding, neighbor_weights
from nearshelf.plans import experiments
from nearshelf.queries import shared_sql as sql
from nearshelf.queries.evaluation import TEST_FROM
from nearshelf.sources.dataset import Dataset
from nearshelf.sources.scratch import create_scratch_folder

FIT_FROM = utc("2025-09-01")


def fit_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and item biases relative to the global mean rating."""
    return biases.fit_biases(Dataset(spark, data_dir).ratings())


_BIAS_UPDATE_STEP = """items{following} AS MATERIALIZED (
    SELECT item_id, count(*) AS n, sum(residual - bias) / (count(*) + 25) AS bias
    FROM residuals JOIN users{done} USING (user_id) GROUP BY 1),
users{following} AS MATERIALIZED (
    SELECT user_id, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias
    FROM residuals JOIN items{following} USING (item_id) GROUP BY 1)"""

RATING_BIASES_SQL = f"""WITH {sql.RATINGS_CTE},
residuals AS (SELECT user_id, item_id, rating - avg(rating) OVER () AS residual FROM ratings),
users0 AS (SELECT DISTINCT user_id, 0 AS bias FROM ratings),
{", ".join(_BIAS_UPDATE_STEP.format(done=step, following=step + 1) for step in range(10))}
SELECT 'item' AS kind, item_id AS entity_id, n AS ratings, round(bias, 9) AS bias FROM items10
UNION ALL SELECT 'user', user_id, n, round(bias, 9) FROM users10"""


def factor_rating_predictions(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Predict the test ratings with latent factors, which do not require the user to have rated a neighbour."""
    return experiments.predict_with_factors(
        Dataset(spark, data_dir).dated_ratings(),
        test_from,
        create_scratch_folder(spark, "factors"),
    )


def factor_user_recommendations(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Recommend ten unseen items per user from embeddings trained on interactions before ``test_from``."""
    ratings = Dataset(spark, data_dir).dated_ratings()
    return experiments.recommend_with_embedding(
        ratings, test_from, create_scratch_folder(spark, "embedding")
    )


def item_vector_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an embedding for each item from its raters and find its ten nearest neighbours."""
    return embedding.nearest_items(embedding.embed(Dataset(spark, data_dir).ratings()))


def learn_neighbor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of each item's stored neighbours to best predict the item's ratings."""
    dataset = Dataset(spark, data_dir)
    return neighbor_weights.learn_weights(dataset.ratings(), dataset.lists())


def blended_predictions(
    spark: SparkSession,
    data_dir: str,
    fit_from: datetime = FIT_FROM,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Predict the test ratings with a learned blend of the neighbourhood score and the user and item means."""
    dataset = Dataset(spark, data_dir)
    return experiments.predict_with_blend(
        dataset.dated_ratings(),
        dataset.lists(),
        fit_from,
        test_from,
        create_scratch_folder(spark, "blend"),
    )


# Solve the 3x3 normal equations in closed form using cross products of the matrix rows.
BLENDED_PREDICTIONS_SQL = f"""WITH {sql.SPLIT_RATINGS_CTE}, {sql.EDGES_CTE},
history AS (SELECT *, avg(rating) OVER () AS m FROM ratings WHERE rated_at < TIMESTAMPTZ '2025-09-01 00:00:00+00'),
pairs AS (SELECT * FROM ratings ANTI JOIN history USING (user_id, item_id)), {sql.scores(ratings="history")},
features AS (
    SELECT user_id, item_id, rating, m, coalesce(u - m, 0) AS x, coalesce(i - m, 0) AS y, coalesce(score - m, 0) AS z
    FROM (SELECT DISTINCT m FROM history), pairs LEFT JOIN scores USING (user_id, item_id)
    LEFT JOIN (SELECT user_id, avg(rating) AS u FROM history GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT item_id, avg(rating) AS i FROM history GROUP BY 1) USING (item_id)),
fitting AS (SELECT x, y, z, rating - m AS t FROM features SEMI JOIN training USING (user_id, item_id)
            UNION ALL SELECT 0, 0, 0, 0),
equations AS (
    SELECT [sum(x * x) + 1, sum(x * y), sum(x * z)]::DOUBLE[3] AS a, sum(x * t) AS xt,
           [sum(x * y), sum(y * y) + 1, sum(y * z)]::DOUBLE[3] AS b, sum(y * t) AS yt,
           [sum(x * z), sum(y * z), sum(z * z) + 1]::DOUBLE[3] AS c, sum(z * t) AS zt
    FROM fitting)
SELECT user_id, item_id, rating,
       m + (xt * array_inner_product(f, array_cross_product(b, c))
            + yt * array_inner_product(f, array_cross_product(c, a))
            + zt * array_inner_product(f, array_cross_product(a, b)))
           / array_inner_product(a, array_cross_product(b, c)) AS predicted
FROM equations, (SELECT *, [x, y, z]::DOUBLE[3] AS f FROM features SEMI JOIN test USING (user_id, item_id))"""


def learn_cart_ranker(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train a ranker on carts started before ``test_from`` and return each test cart's ten most likely next items."""
    dataset = Dataset(spark, data_dir)
    return experiments.rerank_later_carts(
        dataset.table("cart_lines"),
        dataset.lists(),
        test_from,
        create_scratch_folder(spark, "ranker"),
    )


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by their ratings of the twenty most popular items."""
    return experiments.segment_users(
        Dataset(spark, data_dir).ratings(), create_scratch_folder(spark, "segments")
    )
