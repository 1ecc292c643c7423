"""Top-k user similarity search that scales even when one popular item connects nearly all pairs of users.

With items ordered from least to most rated, a user's *suffix norm* at an item is the norm of their unit vector from
that item on. The cosine of two users is at most the product of their suffix norms at their first common item
(Anastasiu and Karypis, 2015). An item's raters are therefore scanned by descending suffix norm, and only while they
could still beat a user's *threshold*, the lowest similarity in that user's current top k.

The raters of a regular item are compared in its shard (see ``item_shards``). For hot items, which have no shard, users
are bucketed into *levels* by their norm over all hot items. Each user is compared with the first level, which raises
the threshold, and then with the levels that could still beat it. Candidate pairs are never shuffled: a task sends only
each user's top matches to that user's output partition.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numbers import as_long, require_positive, require_fraction
from nearshelf.operators import parcels, user_kernels
from nearshelf.operators.item_shards import ItemShards
from nearshelf.operators.similarity import build_centered_members
from nearshelf.operators.user_kernels import SIMILARITY_SCALE, SearchConfig
from nearshelf.settings import BLOCK_ROWS, SHARD_ROWS
from nearshelf.sources.scratch import materialize, materialize_as_table

# Number of buckets that suffix norms are quantized into when planning levels.
_NORM_BUCKETS = 4096

# Ratings per block of points or queries, as a fraction of a shard. The first level holds half as many.
_BLOCK_FRACTION = 0.25


def find_similar_users(
    ratings: DataFrame, size: int = 10, share: float = 0.98
) -> DataFrame:
    """Return up to ``size`` similar users per user, with the exact cosine of their centred ratings, if positive.

    At every rank, the returned cosine is at least ``share`` times the best possible, regardless of data size.
    """
    require_positive(size=size)
    require_fraction(share=share)
    spark = ratings.sparkSession
    members = build_centered_members(ratings).filter(
        (F.col("value") != 0) & F.isnotnull("item_id")
    )
    shards = ItemShards.of(members.withColumn("owner", as_long(F.col("group_id"))))
    num_partitions = max(
        math.ceil(shards.rows * size / SHARD_ROWS.of(spark)),
        spark.sparkContext.defaultParallelism,
    )
    config = SearchConfig(size, share, BLOCK_ROWS.of(spark), num_partitions)

    shard_parcels, read_shard = shards.dealt(
        shards.loads.withColumn("popularity", F.col("load"))
    )
    matches = parcels.deliver(
        shard_parcels,
        shards.shards,
        user_kernels.make_shard_match_kernel(read_shard, config),
        parcels.PARCEL_SCHEMA,
    )
    top_matches = parcels.deliver(
        matches,
        num_partitions,
        user_kernels.make_top_matches_kernel(size),
        parcels.PARCEL_SCHEMA,
    )
    if shards.hot:
        top_matches = _add_hot_item_matches(
            materialize(top_matches, release_shuffles=True), shards, config
        )
    ranked = top_matches.mapInArrow(
        user_kernels.ranked_matches,
        "id bigint, match_id bigint, units int, rank bigint",
    )
    edges = ranked.withColumn("units", F.col("units") / SIMILARITY_SCALE)
    return edges.toDF("user_id", "similar_user_id", "similarity", "rank")


def _bucketize_norm(norm: Column) -> Column:
    """Map a suffix norm to its bucket index, where bucket 0 holds the largest norms."""
    return F.floor((1 - norm) * _NORM_BUCKETS)


def _get_hot_item_raters(shards: ItemShards) -> DataFrame:
    """Return the vectors of users who rated a hot item, with their suffix norm over the hot items as ``reach``."""
    squares = F.col("value") * F.col("value")
    hot_norm = F.sqrt(
        F.try_divide(F.sum(F.when(shards.is_hot(), squares)), F.sum(squares))
    ).alias("reach")
    entries = F.collect_list(
        F.struct(as_long(F.col("item_id")).alias("item_id"), "value")
    ).alias("entries")
    users = (
        shards.members.repartition("owner")
        .groupBy("owner")
        .agg(entries, hot_norm)
        .filter("reach > 0 AND reach <= 1")
    )
    return users.select("owner", "entries.item_id", "entries.value", "reach").toDF(
        "id", "items", "values", "reach"
    )


def _plan_levels(points: DataFrame) -> tuple[list[int], list[int]]:
    """Return each level's first bucket and block count. Only a single oversized bucket spans multiple blocks."""
    max_load = _BLOCK_FRACTION * SHARD_ROWS.of(points.sparkSession)
    first_buckets = []
    loads = []
    for bucket, load in sorted(
        points.groupBy(_bucketize_norm(F.col("reach")))
        .agg(F.sum(F.array_size("items")))
        .collect()
    ):
        if not loads or loads[-1] + load > (
            max_load if len(loads) > 1 else max_load / 2
        ):
            first_buckets.append(bucket)
            loads.append(0)
        loads[-1] += load
    return first_buckets, [math.ceil(load / max_load) for load in loads]


def _with_threshold(users: DataFrame, top_matches: DataFrame) -> DataFrame:
    """Set ``bar`` to each user's top-k threshold. Until a user has k matches, any positive match qualifies."""
    thresholds = parcels.opened(top_matches, "bars", "id bigint, bar int")
    return users.drop("bar").join(thresholds, "id", "left").fillna({"bar": 1})


def _add_hot_item_matches(
    top_matches: DataFrame, shards: ItemShards, config: SearchConfig
) -> DataFrame:
    """Merge matches between users who share only hot items into the materialized ``top_matches``."""
    queries = materialize_as_table(
        _with_threshold(_get_hot_item_raters(shards), top_matches)
    )
    first_buckets, point_blocks = _plan_levels(queries)
    points = queries.withColumn(
        "level",
        parcels.get_range_index(_bucketize_norm(F.col("reach")), first_buckets[1:]),
    )
    last_bucket = _bucketize_norm(
        (F.col("bar") - 1)
        / SIMILARITY_SCALE
        / (config.share * F.greatest("reach", F.lit(1 / SIMILARITY_SCALE)))
    )
    for levels in filter(
        None, (range(len(first_buckets))[:1], range(len(first_buckets))[1:])
    ):
        can_improve = last_bucket >= first_buckets[levels[0]]
        queries = queries.filter(can_improve)
        if levels[0] > 0:
            queries = materialize_as_table(
                _with_threshold(queries, top_matches).filter(can_improve)
            )
        last_level = parcels.get_range_index(
            last_bucket, first_buckets[1 : levels.stop]
        )
        tile_parcels, num_tiles = _build_tiles(
            queries.withColumn("levels", F.sequence(F.lit(levels[0]), last_level)),
            points,
            point_blocks,
        )
        if not num_tiles:
            break
        matches = parcels.deliver(
            tile_parcels,
            num_tiles,
            user_kernels.make_tile_match_kernel(shards.hot, config),
            parcels.PARCEL_SCHEMA,
        )
        merged = parcels.deliver_more(
            top_matches,
            matches,
            config.homes,
            user_kernels.make_top_matches_kernel(config.size),
        )
        top_matches = materialize(merged, release_shuffles=True)
    return top_matches


def _build_tiles(
    queries: DataFrame, points: DataFrame, point_blocks: list[int]
) -> tuple[DataFrame, int]:
    """Pair each level's query blocks with its point blocks, one tile per pair. Return the parcels and tile count."""
    spark = queries.sparkSession
    query_levels = queries.select(
        F.array_size("items").alias("load"), F.explode("levels").alias("level")
    )
    loads = dict(query_levels.groupBy("level").sum("load").collect())
    max_load = min(
        _BLOCK_FRACTION * SHARD_ROWS.of(spark),
        sum(loads.values()) / spark.sparkContext.defaultParallelism + 1,
    )
    query_blocks = [
        math.ceil(loads.get(level, 0) / max_load) for level in range(len(point_blocks))
    ]
    tile_offsets = [
        0,
        *accumulate(
            width * height for width, height in zip(point_blocks, query_blocks)
        ),
    ]
    offsets = F.lit(tile_offsets)
    widths = F.lit(point_blocks)
    heights = F.lit(query_blocks)
    point_level = F.col("level")

    def get_query_tiles(level: Column) -> Column:
        first_tile = (
            offsets[level] + F.pmod(F.hash("id"), heights[level]) * widths[level]
        )
        return F.sequence(first_tile, first_tile + widths[level] - 1)

    point_tiles = F.sequence(
        offsets[point_level] + F.pmod(F.hash("id"), widths[point_level]),
        offsets[point_level + 1] - 1,
        widths[point_level],
    )
    routed_queries = queries.select(
        "id",
        "items",
        "values",
        "bar",
        F.flatten(F.transform("levels", get_query_tiles)).alias("shards"),
    )
    routed_points = points.filter(heights[point_level] > 0).select(
        "id", "items", "values", point_tiles.alias("shards")
    )
    return (
        parcels.packed(routed_queries, "queries").union(
            parcels.packed(routed_points, "points")
        ),
        tile_offsets[-1],
    )
