"""Tests for user erasure that invalidates most neighbor lists."""

from unittest import mock

import numpy as np
import pytest

from nearshelf.operators import parcels, similarity
from nearshelf.queries import training
from tests.comparison import assert_matches_sql


def test_skips_rater_filter_when_most_items_are_stale(roomy, circles_dir):
    with mock.patch.object(
        similarity, "matching", wraps=similarity.matching
    ) as matching_spy:
        edges = training.erase_users(roomy, circles_dir)
    assert [call.args[2] for call in matching_spy.call_args_list] == [["neighbor_id"]]
    assert_matches_sql(edges, training.MODEL_AFTER_ERASURE_SQL, circles_dir)


def test_fast_top_k_distinguishes_scores_that_tie_in_float32():
    rng = np.random.default_rng(1)
    group_ids = np.sort(rng.integers(0, 40, 2000))
    is_eligible = rng.random(2000) < 0.7
    scores = (
        rng.choice([-1.0, 0.0, 0.5, 1e300], 2000) + rng.integers(0, 3, 2000) * 1e-12
    )
    for limit in (1, 12, 30, 100):
        expected = parcels.top_k_indices(group_ids, is_eligible, limit, scores)
        assert (
            parcels.highest(group_ids, is_eligible, limit, scores).tolist()
            == expected.tolist()
        )


@pytest.mark.parametrize("largest", [9, 2**62])
def test_stable_argsort_preserves_order_of_equal_keys(largest):
    assert parcels.stable_argsort(np.array([largest, 0, largest, 3, 0])).tolist() == [
        1,
        4,
        3,
        0,
        2,
    ]
