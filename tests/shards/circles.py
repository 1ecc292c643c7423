"""Synthetic tables of item communities, where ratings, neighbor lists and carts mostly stay within one community."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.operators import parcels, similarity
from tests.rows import at

CIRCLES = 24
CIRCLE_ITEMS = 30
USERS = 2400
USER_RATINGS = 20
NUM_RATINGS = USERS * USER_RATINGS


def make_community_rows() -> dict[str, list[tuple]]:
    """Generate rows for each table. Item IDs are independent of community, take both signs and require 64 bits."""
    rng = np.random.default_rng(3)
    communities = rng.integers(-(2**62), 2**62, (CIRCLES, CIRCLE_ITEMS))

    def sample_items(community: int, count: int) -> list[int]:
        return rng.choice(
            communities[community % CIRCLES], count, replace=False
        ).tolist()

    rating_log = []
    neighbor_lists = []
    cart_lines = []
    for user in range(USERS):
        for item in sample_items(user, USER_RATINGS - 1) + sample_items(
            user + (user % 50 == 0), 1
        ):
            timestamp = at(seconds=int(rng.integers(0, 365 * 86_400)))
            rating_log.append(
                (
                    len(rating_log),
                    user,
                    item,
                    int(rng.integers(0, 11)) / 2,
                    timestamp,
                    timestamp,
                )
            )
    for (community, _), item in np.ndenumerate(communities):
        neighbors = sample_items(community, rng.integers(0, 12)) + sample_items(
            community + 1, 1
        )
        neighbor_lists.append(
            (
                int(item),
                [(neighbor, int(rng.integers(1, 9)) / 8) for neighbor in neighbors],
                at(),
            )
        )
    for cart in range(300):
        for position, item in enumerate(sample_items(cart, rng.integers(1, 12))):
            cart_lines.append(
                (cart - 150, None, item, at(days=cart + 60, minutes=position))
            )
    titles = [
        (item, f' "Film", {item}', at())
        for item in communities.ravel().tolist()
        if item % 9
    ]
    return {
        "rating_log": rating_log,
        "stored_model": neighbor_lists,
        "cart_lines": cart_lines,
        "movie_titles": titles,
        "erasure_requests": [(user, user, at(days=360)) for user in range(20)],
    }


def make_hot_item_rows() -> dict[str, list[tuple]]:
    """Generate a skewed rating log in which most users rate the same three hot items plus a few others."""
    rng = np.random.default_rng(4)
    pairs = np.argwhere(
        rng.random((500, 120)) < np.append([0.9, 0.8, 0.8], np.full(117, 0.04))
    ).tolist()
    return {
        "rating_log": [
            (event_id, *pair, int(rng.integers(0, 11)) / 2, at(), at())
            for event_id, pair in enumerate(pairs)
        ]
    }


@contextmanager
def deliveries() -> Iterator[list[DataFrame]]:
    """Capture the payload DataFrames shuffled to shards in the ``with`` block. The list is populated on exit."""
    shuffled_dfs: list[DataFrame] = []
    with mock.patch.object(parcels, "deliver", wraps=parcels.deliver) as deliver_spy:
        yield shuffled_dfs
    shuffled_dfs += [call.args[0] for call in deliver_spy.call_args_list]


@contextmanager
def ranked_by_shuffle() -> Iterator[set[int]]:
    """Capture items whose neighbors are shuffled for ranking in the ``with`` block. The set is populated on exit."""
    items: set[int] = set()
    with mock.patch.object(
        similarity, "top_neighbors", wraps=similarity.top_neighbors
    ) as top_neighbors_spy:
        yield items
    items |= {
        item
        for call in top_neighbors_spy.call_args_list
        for (item,) in call.args[0].select("item_id").collect()
    }


def bytes_per_rating(shuffled_df: DataFrame) -> float:
    """Return the total payload size in bytes divided by the number of ratings in the log."""
    return shuffled_df.agg(F.sum(F.length("parcel"))).first()[0] / NUM_RATINGS
