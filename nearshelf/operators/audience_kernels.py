"""The step of ``audience_shards`` that NumPy applies inside the task of one shard of items."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from nearshelf.operators.parcels import (
    Batches,
    Kernel,
    coded,
    highest,
    meetings,
    pair_keys,
    rounded,
    unpack,
)

# These functions travel with the tasks, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A user's remainder by this prime decides their piece of an audience, so that evenly spaced ids fill all pieces.
PRIME = 1_000_003


def lead_audiences(size: int) -> Kernel:
    """For each item that a shard's ``edges`` lead to, the best users in its piece who have not rated it."""

    def lead(batches: Batches) -> Batches:
        ratings, edges = unpack(batches, "ratings", "edges")
        if not ratings or not edges:
            return
        edges = edges.sort_by([("neighbor_id", "ascending"), ("item_id", "ascending")])
        named = (ratings["item_id"], edges["item_id"], edges["neighbor_id"])
        ids, codes = coded(
            pa.chunked_array([chunk for column in named for chunk in column.chunks])
        )
        items, sources, targets = np.split(
            codes, [len(ratings), len(ratings) + len(edges)]
        )
        user_ids, users = coded(ratings["user_id"])
        rated = np.sort(
            pair_keys(items, 2 * users.astype(np.int64) + ratings["liked"].to_numpy())
        )
        del named, ratings, users
        liked = rated[rated & 1 == 1]
        sizes = np.bincount(liked >> 32, minlength=len(ids))
        fans = (liked % 2**32 >> 1).astype(np.int32)
        rated |= 1

        similarities, piece, pieces = (
            edges[name].to_numpy() for name in ("similarity", "piece", "pieces")
        )
        remainders = user_ids % PRIME
        for left, right, firsts in meetings(
            targets, (sizes.cumsum() - sizes)[sources], sizes[sources], fans
        ):
            edge = left[firsts]
            user = fans[right[firsts]].astype(np.int64)
            keys = pair_keys(targets[edge], 2 * user + 1)
            is_new = rated.take(np.searchsorted(rated, keys), mode="clip") != keys
            affinity = rounded(np.add.reduceat(similarities[left], firsts))
            kept = highest(
                targets[edge],
                is_new & (remainders[user] % pieces[edge] == piece[edge]),
                size,
                affinity,
            )
            found = {
                "user_id": user_ids[user[kept]],
                "item_id": ids[targets[edge[kept]]],
                "affinity": affinity[kept],
            }
            yield pa.record_batch(
                found | {"liked_items": np.diff(firsts, append=len(left))[kept]}
            )

    return lead
