"""Tests for sharded similarity threshold search."""

from unittest import mock

from nearshelf.operators import search
from nearshelf.queries.training import SIMILARITY_MATRIX_SQL
from nearshelf.sources.dataset import Dataset
from tests.comparison import assert_matches_sql


def test_generates_candidate_pairs_without_joining_profiles_to_ratings(
    sharded, skewed_dir
):
    with mock.patch.object(
        search, "pair_totals", wraps=search.pair_totals
    ) as pair_totals_spy:
        pairs = search.find_similar_pairs(Dataset(sharded, skewed_dir).ratings(), 0.25)
    assert not pair_totals_spy.called
    expected_sql = f"SELECT item_id, neighbor_id, similarity FROM ({SIMILARITY_MATRIX_SQL}) WHERE similarity >= 0.25"
    assert_matches_sql(pairs, expected_sql, skewed_dir)
