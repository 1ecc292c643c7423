"""Top users per item, computed without shuffling the many lower-ranked candidates.

The items to promote are partitioned into shards along with their incoming edges. A liked rating is sent once to every
shard that its item has an edge into. Every rating also goes to its own item's shard, to exclude that user there.

A skewed item that would overload one task is salted by user into buckets (``pieces``) in consecutive shards.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.operators import parcels
from nearshelf.operators.audience_kernels import PRIME, top_audiences
from nearshelf.operators.model import EDGE_KEYS
from nearshelf.operators.ratings import USER_ITEM_KEYS
from nearshelf.operators.skew import lookup
from nearshelf.settings import SHARD_ROWS
from nearshelf.sources.scratch import materialize

# The fraction of a shard that one salt bucket may fill.
_PIECE_SHARE = 0.25

_AFFINITY_SCHEMA = "user_id bigint, item_id bigint, affinity double, liked_items bigint"


def compute_top_affinities(
    ratings: DataFrame, lists: DataFrame, is_liked: Column, size: int
) -> DataFrame:
    """Return the top ``size`` ``audiences.affinities`` per item and salt bucket. Expects materialized ratings."""
    spark = ratings.sparkSession
    shard_rows = SHARD_ROWS.of(ratings.sparkSession)
    ratings = ratings.select(
        *(F.col(name).cast("long") for name in USER_ITEM_KEYS),
        is_liked.eqNullSafe(True).alias("liked")
    )
    counts = ratings.groupBy("item_id").agg(
        F.count("*").alias("raters"), F.count_if("liked").alias("fans")
    )
    counts = materialize(counts, release_shuffles=True)
    liked_item_lists = materialize(
        counts.filter("fans > 0").join(lists, "item_id"), release_shuffles=True
    )
    edges = liked_item_lists.select("item_id", "fans", F.inline("neighbors"))
    edges = edges.withColumn("neighbor_id", F.col("neighbor_id").cast("long"))

    row_counts = counts.select("item_id", "raters").union(
        edges.select("neighbor_id", F.col("fans") + 1)
    )
    loads = materialize(
        row_counts.groupBy("item_id").agg(F.sum("raters").alias("load")),
        release_shuffles=True,
    )
    min_shards = math.ceil(
        loads.agg(F.zeroifnull(F.sum("load"))).first()[0] / shard_rows
    )
    num_shards = max(min_shards, spark.sparkContext.defaultParallelism)
    num_salts = F.least(
        F.ceil(F.col("load") / (_PIECE_SHARE * shard_rows)), F.lit(num_shards)
    ).cast("int")
    # Safe to broadcast: each skewed item fills a sizable fraction of a shard, so there are only a few per shard.
    skewed_items = F.broadcast(
        loads.select(
            F.col("item_id").alias("cut_id"), num_salts.alias("pieces")
        ).filter("pieces > 1")
    )

    def with_shard_range(df: DataFrame, item_col: str) -> DataFrame:
        shard_range = {
            "first": parcels.get_shard_id(item_col, num_shards),
            "pieces": F.coalesce("pieces", F.lit(1)),
        }
        return df.join(
            skewed_items.withColumnRenamed("cut_id", item_col), item_col, "left"
        ).withColumns(shard_range)

    def get_user_shard(first_shard: Column, num_salts: Column) -> Column:
        return (
            (first_shard + F.pmod("user_id", F.lit(PRIME)) % num_salts) % num_shards
        ).cast("int")

    edges = with_shard_range(edges, "neighbor_id")
    is_salted = F.col("pieces") > 1
    routes = edges.groupBy("item_id").agg(
        F.collect_set(F.when(~is_salted, F.col("first"))).alias("to_whole"),
        F.collect_set(F.when(is_salted, F.struct("first", "pieces"))).alias("to_cut"),
    )
    own_shard = F.array(get_user_shard(F.col("first"), F.col("pieces")))
    salted_shards = F.transform(
        "to_cut", lambda item: get_user_shard(item["first"], item["pieces"])
    )
    rating_shards = F.coalesce(
        F.when(
            F.col("liked"),
            F.array_union("to_whole", F.concat(own_shard, salted_shards)),
        ),
        own_shard,
    )
    routed = lookup(ratings, routes, "item_id", "left")
    routed = with_shard_range(routed, "item_id").select(
        *USER_ITEM_KEYS, "liked", rating_shards.alias("shards")
    )

    salted_edges = edges.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    edge_shard = F.array((F.col("first") + F.col("piece")) % num_shards).alias("shards")
    packed_edges = parcels.packed(
        salted_edges.select(*EDGE_KEYS, "similarity", "piece", "pieces", edge_shard),
        "edges",
    )
    return parcels.deliver(
        packed_edges.union(parcels.packed(routed, "ratings")),
        num_shards,
        top_audiences(size),
        _AFFINITY_SCHEMA,
    )
