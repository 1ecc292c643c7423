"""Tests for sharded similar-user search, including matches through hot items."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest

from nearshelf import settings
from nearshelf.operators import parcels, similar_users
from tests import brute_force
from tests.shards.circles import deliveries

NUM_USERS = 900


def make_skewed_ratings() -> pd.DataFrame:
    """Generate sparse synthetic ratings with three hot items and one user who rates every item."""
    rng = np.random.default_rng(5)
    is_rated = rng.random((NUM_USERS, 600)) < np.append(
        [0.9, 0.7, 0.5], np.full(597, 0.003)
    )
    is_rated[0] = True
    user_indices, item_ids = np.nonzero(is_rated)
    user_ids = rng.integers(-(2**62), 2**62, NUM_USERS)
    return pd.DataFrame(
        {
            "user_id": user_ids[user_indices],
            "item_id": item_ids,
            "rating": rng.integers(0, 11, len(user_indices)) / 2,
        }
    )


@pytest.mark.parametrize(("share", "broadcast_bytes"), [(1.0, 10**6), (0.98, -1)])
def test_similarity_bound_holds_at_every_rank_with_limited_shuffle(
    spark, share, broadcast_bytes
):
    session = spark.newSession()
    ratings = make_skewed_ratings()
    session.conf.set(settings.SHARD_ROWS.key, 4000)
    session.conf.set(settings.BLOCK_ROWS.key, 64)
    session.conf.set(settings.BROADCAST_BYTES.key, broadcast_bytes)
    with deliveries() as shuffled_dfs, mock.patch.object(
        parcels, "deliver_more", wraps=parcels.deliver_more
    ) as deliver_more_spy:
        actual = similar_users.find_similar_users(
            session.createDataFrame(ratings), share=share
        ).toPandas()
    assert deliver_more_spy.call_count == 2
    assert (
        parcels.opened(
            shuffled_dfs[1], "matches", "id bigint, match_id bigint, units int"
        ).count()
        < 30 * NUM_USERS
    )

    exact_cosines = brute_force.cosines(
        brute_force.build_centered_matrix(ratings).T
    ).round(9)
    top_indices = np.argsort(-exact_cosines.to_numpy(), kind="stable")[:, :10]
    top_cosines = np.take_along_axis(exact_cosines.to_numpy(), top_indices, 1)
    actual = actual.sort_values(["user_id", "rank"])
    user_indices, rank_indices = np.nonzero(top_cosines > 0)
    assert (
        actual.user_id.tolist() == exact_cosines.index[user_indices].tolist()
        and actual["rank"].tolist() == (rank_indices + 1).tolist()
    )
    expected_cosines = brute_force.cells(
        exact_cosines, actual.user_id, actual.similar_user_id
    )
    assert np.allclose(actual.similarity, expected_cosines, rtol=0, atol=2e-9)
    assert (actual.similarity >= share * top_cosines[top_cosines > 0] - 2e-9).all()
    assert (
        share < 1
        or actual.similar_user_id.tolist()
        == exact_cosines.columns[top_indices[top_cosines > 0]].tolist()
    )
