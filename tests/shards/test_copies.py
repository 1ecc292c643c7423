"""Test duplicate account detection when most accounts are unique."""

from unittest import mock

from nearshelf.operators import copies
from tests.rows import make_ratings_df, collect_sorted


def test_shuffles_only_ratings_of_candidate_duplicates(spark):
    profiles = {
        user: {item: item % 3 for item in range(user, user + 5)} for user in range(100)
    }
    ratings = make_ratings_df(spark, profiles | {100: profiles[7]})
    with mock.patch.object(copies, "lookup", wraps=copies.lookup) as lookup_spy:
        deduplicated_df = copies.deduplicate_profiles(ratings)
    assert collect_sorted(deduplicated_df) == collect_sorted(
        ratings.filter("user_id < 100")
    )
    (candidate_ratings,) = (
        call.args[1]
        for call in lookup_spy.call_args_list
        if "rating" in call.args[1].columns
    )
    assert candidate_ratings.count() == 10
