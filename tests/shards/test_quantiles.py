"""Tests for sharded computation of the similarity distribution."""

from nearshelf.operators import similarity
from nearshelf.queries.approximate import approx_similarity_quantiles
from nearshelf.queries.training import SIMILARITY_MATRIX_SQL
from nearshelf.sources.dataset import Dataset
from tests.comparison import assert_matches_sql, run_sql
from tests.rows import collect_sorted

BANDS = {"1": (1, 1), "2-4": (2, 4), "5-19": (5, 19), "20+": (20, 2**31)}


def test_hot_item_pairs_are_computed_without_join(crowded, blockbusters_dir):
    matrix = similarity.compute_similarity_matrix(
        Dataset(crowded, blockbusters_dir).ratings()
    )
    plan = matrix._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "Join" not in plan
    assert_matches_sql(matrix, SIMILARITY_MATRIX_SQL, blockbusters_dir)
