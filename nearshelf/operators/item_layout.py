"""Order items to co-locate those with common raters, and range-partition that order into shards.

A profile is replicated to every shard that holds one of its items, so co-locating related items reduces
replication. It also shrinks the gaps between item positions, which are used to delta-encode profiles. The order
comes from a few iterations of label propagation (Raghavan et al., 2007). It affects only data placement, never results.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from nearshelf.operators import parcels, profile_kernels

# Additional iterations cost more than they save in replication.
_NUM_ITERATIONS = 2


def build_shard_layout(
    groups: DataFrame,
    num_tasks: int,
    loads: np.ndarray,
    is_hot: np.ndarray,
    num_shards: int,
) -> Broadcast:
    """Broadcast the ordered item ``codes``, their positions (``places``) and the ``bounds`` of load-balanced shards.

    Hot items are ordered first, before the first shard boundary.

    :param groups: materialized output of ``profile_kernels.make_group_encoder``, in ``num_tasks`` partitions
    :param loads: number of member rows that each item adds to its shard, indexed by item code
    """
    sc = groups.sparkSession.sparkContext
    labels = np.where(is_hot, -1, np.argsort(np.argsort(loads, kind="stable"))).astype(
        np.int32
    )
    for _ in range(_NUM_ITERATIONS):
        broadcast_labels = sc.broadcast(labels)
        votes = groups.mapInArrow(
            profile_kernels.make_label_vote_kernel(broadcast_labels, num_tasks),
            parcels.PARCEL_SCHEMA,
        )
        new_labels = parcels.deliver(
            votes, num_tasks, profile_kernels.count_votes, "code int, label int"
        ).toArrow()
        labels[new_labels["code"].to_numpy()] = new_labels["label"].to_numpy()
        broadcast_labels.unpersist()

    codes = np.lexsort([-loads, labels]).astype(np.int32)
    cumulative_load = np.append(0, loads[codes[is_hot.sum() :]].cumsum())
    bounds = is_hot.sum() + np.searchsorted(
        cumulative_load, np.linspace(0, cumulative_load[-1], num_shards + 1)
    )
    return sc.broadcast(
        {"codes": codes, "places": np.argsort(codes).astype(np.int32), "bounds": bounds}
    )
