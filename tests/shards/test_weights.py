"""Tests for sharded fitting of neighbor weights."""

import numpy as np

from nearshelf.operators.model import explode_edges
from nearshelf.queries.learning import learn_neighbor_weights
from nearshelf.sources.dataset import Dataset


def test_fits_weights_without_shuffling_rating_neighbor_pairs(sharded, skewed_dir):
    dataset = Dataset(sharded, skewed_dir)
    weights_df = learn_neighbor_weights(sharded, skewed_dir)
    plan_lines = weights_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not any("Exchange" in line and "neighbor_id" in line for line in plan_lines)

    actual = weights_df.toPandas()
    matrix = (
        dataset.ratings().toPandas().pivot(index="user_id", columns="item_id").rating
    )
    matrix = matrix.sub(matrix.mean(axis=1), axis=0)
    assert len(actual) == explode_edges(dataset.lists()).count()
    for item, edges in actual.groupby("item_id"):
        raters = matrix[matrix[item].notna()]
        features = raters[edges.neighbor_id].fillna(0).to_numpy()
        expected = np.linalg.solve(
            features.T @ features + 10 * np.eye(len(edges)), features.T @ raters[item]
        )
        assert np.allclose(edges.weight, expected, rtol=0, atol=2e-9)
        assert (
            edges.common_raters.tolist() == raters[edges.neighbor_id].count().tolist()
        )
