"""NumPy kernel that computes ``cart_ranker`` candidate features for a shard of carts within its task."""

import sys

import numpy as np
from pyspark import cloudpickle

from nearshelf.operators.edge_kernels import TopKSelector, top_k_by_sum
from nearshelf.operators.parcels import Arrays

# Pickle this module by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def all_candidates(cart_columns: list[str]) -> TopKSelector:
    """Build a selector that returns every candidate with ``score``, ``sources``, ``closest`` and ``cart_columns``."""

    def select(
        edges: Arrays, starts: np.ndarray, owners: np.ndarray, eligible: np.ndarray
    ) -> tuple[Arrays, np.ndarray]:
        aggregates, selected = top_k_by_sum()(edges, starts, owners, eligible)
        aggregates["sources"] = np.diff(starts, append=len(edges["similarity"]))
        aggregates["closest"] = np.maximum.reduceat(edges["similarity"], starts)
        return (
            aggregates | {name: edges[name][starts] for name in cart_columns},
            selected,
        )

    return select
