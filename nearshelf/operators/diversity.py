"""Diversified cart recommendations using maximal marginal relevance (MMR).

See Carbonell and Goldstein (1998).
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numbers import require_positive
from nearshelf.operators import parcels
from nearshelf.operators.carts import select_top_candidates
from nearshelf.operators.diversity_kernels import make_selection_kernel
from nearshelf.operators.owner_shards import get_item_shard_routes
from nearshelf.settings import SHARD_ROWS
from nearshelf.sources.scratch import materialize

# Number of candidates that a task holds and emits as a single parcel, as a fraction of SHARD_ROWS.
_POOL_FRACTION = 0.25


def recommend_diversified(
    carts: DataFrame, neighbor_lists: DataFrame, size: int = 5, penalty: float = 0.5
) -> DataFrame:
    """Greedily select ``size`` new items per cart by highest ``gain``, breaking ties by smaller id.

    A candidate's gain is its cart score minus ``penalty`` times the maximum similarity of any edge to
    it from an already selected item.

    Each selection removes one candidate and lowers the gain of at most one neighbor list's entries. At least one
    of the top ``(size - 1) * (max list length + 1) + 1`` candidates is therefore never penalized and outranks all
    lower candidates, so limiting the pool to that size does not change the result.

    Candidate pools are sharded by cart and stay compressed between iterations. A selected item's neighbor list is
    sent once to each shard that selected it, and is only used to update the candidates' maximum similarity.
    """
    require_positive(size=size)
    if penalty < 0:
        raise ValueError(f"penalty must not be negative, not {penalty}")
    spark = carts.sparkSession
    carts = materialize(carts, release_shuffles=True)
    neighbor_lists = materialize(neighbor_lists)
    list_length = F.array_size("neighbors")
    max_length, avg_length = neighbor_lists.agg(
        F.zeroifnull(F.max(list_length)), F.zeroifnull(F.avg(list_length))
    ).first()
    required_shards = math.ceil(
        carts.count() * avg_length / (_POOL_FRACTION * SHARD_ROWS.of(spark))
    )
    num_shards = max(required_shards, spark.sparkContext.defaultParallelism)
    shard_id = parcels.get_shard_id("cart_id", num_shards)

    candidates = select_top_candidates(
        carts, neighbor_lists, (size - 1) * (max_length + 1) + 1
    )
    schema = f"{candidates.schema.toNullable().toDDL()}, rank bigint, gain double"
    serialized = parcels.packed(
        candidates.withColumns(
            {"resemblance": F.lit(0.0), "shards": F.array(shard_id)}
        ),
        "pool",
    )
    state = parcels.deliver(
        serialized,
        num_shards,
        make_selection_kernel(1, size, penalty),
        parcels.PARCEL_SCHEMA,
    )
    state = materialize(state, release_shuffles=True)
    selections = [parcels.opened(state, "picks", schema)]
    flat_lists = neighbor_lists.select(
        "item_id", "neighbors.neighbor_id", "neighbors.similarity"
    )
    for iteration in range(2, size + 1):
        serialized = parcels.packed(
            flat_lists.join(get_item_shard_routes(selections[-1], shard_id), "item_id"),
            "lists",
        )
        state = parcels.deliver_more(
            state,
            serialized,
            num_shards,
            make_selection_kernel(iteration, size, penalty),
        )
        state = materialize(state, release_shuffles=True)
        selections.append(parcels.opened(state, "picks", schema))
    return reduce(DataFrame.union, selections).select(
        "cart_id", "item_id", "rank", "score", "gain"
    )
