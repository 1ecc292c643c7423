"""Synthetic ratings and neighbor lists, skewed by a few hot items and one heavy user."""

import numpy as np

from tests.rows import at

NUM_ITEMS = 120


def make_skewed_rows() -> dict[str, list[tuple]]:
    """Generate rows for ``rating_log`` and ``stored_model``. Item IDs can be negative and require 64 bits."""
    rng = np.random.default_rng(7)
    item_ids = (np.arange(NUM_ITEMS) - 40) * 2**40
    popularity = 1 / np.arange(1, NUM_ITEMS + 1)

    def sample_items(count: int) -> list[int]:
        return rng.choice(
            item_ids, count, replace=False, p=popularity / popularity.sum()
        ).tolist()

    log_rows = []
    for user, num_ratings in enumerate([100, *rng.integers(1, 16, 400)]):
        for item in sample_items(num_ratings):
            timestamp = at(
                days=364.5 if rng.random() < 0.002 else int(rng.integers(0, 364))
            )
            log_rows.append(
                (
                    len(log_rows),
                    user,
                    item,
                    int(rng.integers(0, 11)) / 2,
                    timestamp,
                    timestamp,
                )
            )
    neighbor_lists = [
        (
            item,
            [
                (neighbor, int(rng.integers(1, 9)) / 8)
                for neighbor in sample_items(rng.integers(0, 14))
            ],
            at(),
        )
        for item in item_ids.tolist()
    ]
    return {"rating_log": log_rows, "stored_model": neighbor_lists}
