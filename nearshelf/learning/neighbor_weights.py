"""Interpolation weights for each item's stored neighbours, learned by ridge regression.

Similarity weighting treats neighbours as independent, so three near-identical neighbours are counted three times.
Fitting the weights jointly avoids this overcounting (Bell and Koren, 2007).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numbers import round_half_up
from nearshelf.learning import weight_kernels
from nearshelf.learning.kernels import solve_sparse_ridge
from nearshelf.operators import pair_kernels, parcels
from nearshelf.operators.item_shards import ItemShards
from nearshelf.operators.model import EDGE_KEYS
from nearshelf.operators.similarity import build_centered_members
from nearshelf.operators.skew import repartition_for_fanout

_WEIGHTS_SCHEMA = (
    "item_id bigint, neighbor_id bigint, weight double, common_raters bigint"
)
_CELLS_SCHEMA = "item_id bigint, row int, column int, total double, samples bigint"


def learn_weights(
    ratings: DataFrame, neighbors: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Fit each edge's ``weight`` to predict the item's centred ratings, and count its ``common_raters``.

    A non-hot item is fitted within its shard, which holds all ratings by its raters (see ``item_shards``). For a hot
    item, ratings are pre-aggregated into a Gram matrix, so the solver task receives at most one value per pair of
    neighbour list entries, regardless of the item's popularity.
    """
    if penalty <= 0:
        raise ValueError(f"penalty must be above 0, not {penalty}")
    shards = ItemShards.of(build_centered_members(ratings))
    users = shards.by_group(shards.members)
    edge_columns = [
        F.col("item_id").cast("long"),
        F.col("neighbors.neighbor_id").cast("array<long>"),
    ]
    neighbors = (
        neighbors.filter(F.array_size("neighbors") > 0)
        .select(*edge_columns)
        .toDF(*EDGE_KEYS)
    )

    non_hot = parcels.packed(
        neighbors.filter(~shards.is_hot()).withColumn(
            "shards", F.array(shards.shard())
        ),
        "lists",
    )
    payloads = users.mapInArrow(pair_kernels.pack_groups, parcels.PARCEL_SCHEMA).union(
        non_hot
    )
    edges = parcels.deliver(
        payloads, shards.shards, weight_kernels.fit_lists(penalty), _WEIGHTS_SCHEMA
    )
    if shards.hot:
        edges = edges.union(
            _fit_hot_items(users, neighbors.filter(shards.is_hot()), penalty)
        )
    return edges.withColumn("weight", round_half_up("weight"))


def _fit_hot_items(users: DataFrame, neighbors: DataFrame, penalty: float) -> DataFrame:
    """Fit the few hot items by broadcasting their lists. Gram index 0 is the item, followed by its neighbours."""
    broadcast_neighbors = users.sparkSession.sparkContext.broadcast(neighbors.toArrow())
    partials = users.mapInArrow(
        weight_kernels.partial_products(broadcast_neighbors), _CELLS_SCHEMA
    )
    gram_entries = partials.groupBy("item_id", "row", "column").agg(
        *(F.sum(x).alias(x) for x in ("total", "samples"))
    )
    common_raters_entry = F.when(F.col("row") == 0, F.struct("column", "samples"))
    systems = (
        repartition_for_fanout(gram_entries, "item_id")
        .groupBy("item_id")
        .agg(
            F.collect_list(F.struct("row", "column", "total")).alias("cells"),
            F.map_from_entries(F.collect_list(common_raters_entry)).alias("common"),
        )
    )
    solutions = systems.select(
        "item_id",
        "common",
        solve_sparse_ridge(F.col("cells"), penalty).alias("weights"),
    )
    indexed_neighbors = F.posexplode("neighbor_id").alias("place", "neighbor_id")
    edges = neighbors.join(solutions, "item_id", "left").select(
        "item_id", "common", "weights", indexed_neighbors
    )
    return edges.select(
        *EDGE_KEYS,
        F.zeroifnull(F.get("weights", "place")).alias("weight"),
        F.zeroifnull(F.try_element_at("common", F.col("place") + 1)).alias(
            "common_raters"
        ),
    )
