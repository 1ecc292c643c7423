"""Tests for the cart ranker when the model is too large to broadcast."""

from unittest import mock

import pytest

from nearshelf.operators import fanout
from nearshelf.queries.learning import learn_cart_ranker
from tests.rows import collect_sorted


def test_sharded_ranker_matches_unsharded_without_joining_lists_to_cart_items(
    spark, sharded, circles_dir
):
    with mock.patch.object(fanout, "fan_out", wraps=fanout.fan_out) as fan_out_spy:
        actual = collect_sorted(learn_cart_ranker(sharded, circles_dir))
    assert all(call.args[0].isEmpty() for call in fan_out_spy.call_args_list)
    expected = collect_sorted(learn_cart_ranker(spark, circles_dir))
    assert actual and [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
