"""NumPy aggregations for an embedding sweep, run in one task per user shard."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from nearshelf.learning.kernels import as_lists, as_matrix
from nearshelf.operators.parcels import Batches, Kernel, factorize, deserialize_parcels

# Pickle this module by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 2**14


def propagate_through_users(key_column: str, width: int) -> Kernel:
    """Build a kernel that averages item vectors per ``user_id``, or sums those means over each ``item_id``'s raters."""

    def aggregate_vectors(batches: Batches) -> Batches:
        pairs, items = deserialize_parcels(batches, "rows", "items")
        if not items:
            return
        ids, user_codes = factorize(pairs["user_id"])
        item_codes = pc.index_in(pairs["item_id"], items["item_id"]).to_numpy()
        ids, key_codes = (
            (ids, user_codes)
            if key_column == "user_id"
            else (items["item_id"].to_numpy(), item_codes)
        )
        vectors = as_matrix(items["vector"], width)
        user_weights = 1 / np.bincount(user_codes)
        counts = np.bincount(key_codes)
        del pairs, items
        sums = np.empty((len(ids), width))
        for axis in range(width):
            means = (
                np.bincount(user_codes, vectors[:, axis].copy()[item_codes])
                * user_weights
            )
            sums[:, axis] = (
                means
                if key_column == "user_id"
                else np.bincount(item_codes, means[user_codes])
            )
        for start in range(0, len(ids), _BATCH_ROWS):
            chunk = slice(start, start + _BATCH_ROWS)
            yield pa.record_batch(
                [ids[chunk], counts[chunk], as_lists(sums[chunk])],
                [key_column, "ratings", "vector"],
            )

    return aggregate_vectors
