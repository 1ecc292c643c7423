"""Tests for item embeddings and nearest neighbors when the vectors are too large to broadcast."""

from unittest import mock

import numpy as np

from nearshelf import settings
from nearshelf.learning import embedding, vector_search
from nearshelf.sources.dataset import Dataset
from tests.rows import make_df, collect_sorted


def test_vectors_are_not_joined_to_every_rating(spark, sharded, skewed_dir):
    ratings = Dataset(sharded, skewed_dir).ratings()
    heavy_user_ratings = sharded.range(300).selectExpr(
        "-1L AS user_id", "shiftleft(id, 40) AS item_id", "3D AS rating"
    )
    with mock.patch.object(embedding, "lookup", wraps=embedding.lookup) as lookup_spy:
        actual = collect_sorted(
            embedding.embed(ratings.union(heavy_user_ratings), 2).as_rows(),
            "kind",
            "id",
            "ratings",
            "vector",
        )
    assert lookup_spy.call_args.args[0].count() == 300

    unsharded_embedding = embedding.embed(
        spark.createDataFrame(ratings.union(heavy_user_ratings).toArrow()), 2
    )
    expected = collect_sorted(
        unsharded_embedding.as_rows(), "kind", "id", "ratings", "vector"
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose(
        [row[3] for row in actual], [row[3] for row in expected], rtol=0, atol=1e-9
    )


def test_queries_are_shuffled_per_region_not_per_cell(spark):
    session = spark.newSession()
    vectors = np.random.default_rng(3).normal(size=(1500, embedding.DIMENSIONS))
    session.conf.set(settings.BLOCK_ROWS.key, 16)
    session.conf.set(settings.TASK_ROWS.key, 1600)
    rows = [(item_id, 5, vector) for item_id, vector in enumerate(vectors.tolist())]
    items = make_df(session, rows, "id bigint, ratings bigint, vector array<double>")
    with mock.patch.object(
        vector_search, "lookup", wraps=vector_search.lookup
    ) as lookup_spy:
        actual = collect_sorted(
            embedding.nearest_items(embedding.Embedding(items, items)),
            "item_id",
            "neighbor_ids",
        )
    assert sum(call.args[0].count() for call in lookup_spy.call_args_list) < 8 * len(
        vectors
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [neighbors for _, neighbors in actual] == np.argsort(
        -unit_vectors @ unit_vectors.T
    )[:, 1:11].tolist()
