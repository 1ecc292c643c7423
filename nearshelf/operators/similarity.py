"""Item-to-item similarity: adjusted cosine, its variants, and the neighbour lists trained from them.

centered(u, i)   = rating(u, i) - the mean of all ratings by u
norm(i)          = sqrt(sum of centered(u, i)^2 over all raters of i)
similarity(i, j) = sum of centered(u, i) * centered(u, j) over common raters / (norm(i) * norm(j))
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numbers import (
    as_long,
    require_positive,
    require_fraction,
    round_half_up,
)
from nearshelf.functions.times import micros
from nearshelf.operators.fanout import ENTRY_BYTES
from nearshelf.operators.item_shards import ItemShards, apply_time_decay
from nearshelf.operators.lone_pairs import (
    TopKSingleGroupPairs,
    get_strategy_for_support,
)
from nearshelf.operators.model import (
    EDGE_KEYS,
    MODEL_SIZE,
    explode_edges,
    top_neighbors,
)
from nearshelf.operators.nearest import (
    find_dominant_groups,
    find_support_weighted_neighbors,
    find_nearest_neighbors,
)
from nearshelf.operators.pair_kernels import TERMS, top_k_by_similarity
from nearshelf.operators.pairs import one, pair_totals, product
from nearshelf.operators.parcels import Arrays
from nearshelf.operators.ratings import center_ratings
from nearshelf.operators.skew import (
    NARROW_ROW_BYTES,
    lookup,
    matching,
    with_group_size,
    should_shard,
)
from nearshelf.sources.scratch import materialize

# A smaller norm is rounding noise, as left by users who give every item the same rating.
MIN_NORM = 1e-12

# Beyond this share of stale items, nearly every user has rated one, and picking out their raters saves nothing.
_MAX_STALE_FRACTION = 0.5

RANKED_EDGE_COLUMNS = [*EDGE_KEYS, "similarity", "rank"]


def _to_members(centered_ratings: DataFrame, value: Column, *more: Column) -> DataFrame:
    group = F.col("user_id").alias("group_id")
    size = F.col("user_ratings").alias("group_size")
    return centered_ratings.select(group, "item_id", value.alias("value"), size, *more)


def build_centered_members(ratings: DataFrame) -> DataFrame:
    """The centred ratings in the form that ``pair_totals`` takes, with users as the groups; materialized."""
    return materialize(
        _to_members(center_ratings(ratings), F.col("centered")), release_shuffles=True
    )


def plan_item_shards(
    members: DataFrame, attributes: int = 0, half_life: int | None = None
) -> ItemShards | None:
    """Shards for materialized members, unless they are few enough to broadcast cheaply or a group is dominant."""
    rows = members.count()
    if not should_shard(
        members.sparkSession, rows, rows * ENTRY_BYTES * (1 + attributes / 2)
    ):
        return None
    return None if find_dominant_groups(members) else ItemShards.of(members, half_life)


def _compute_norms(members: DataFrame) -> DataFrame:
    norms = members.groupBy("item_id").agg(
        F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm")
    )
    return norms.filter(F.col("norm") >= MIN_NORM)


def with_norm(members: DataFrame) -> DataFrame:
    """Add each item's ``norm``, and drop the items that have none to speak of."""
    return lookup(members, _compute_norms(members), "item_id")


def l2_normalize(members: DataFrame) -> DataFrame:
    """Scale each item's values to length 1, so that a dot product is already the cosine."""
    return (
        with_norm(members)
        .withColumn("value", F.col("value") / F.col("norm"))
        .drop("norm")
    )


def _rank_edges(
    totals: DataFrame, similarity: Column, model_size: int, *kept: str
) -> DataFrame:
    edges = top_neighbors(
        totals.select(*EDGE_KEYS, round_half_up(similarity).alias("similarity"), *kept),
        model_size,
    )
    return edges.select(*RANKED_EDGE_COLUMNS, *kept)


def _rank_sharded_edges(
    totals: Callable[..., DataFrame], similarity: Column, model_size: int, *kept: str
) -> DataFrame:
    """``_ranked`` without a shuffle of the lists, for ``ItemShards.pair_totals`` that choose by the same similarity."""
    scored = {"similarity": round_half_up(similarity)}
    edges = totals(
        rank_hot=lambda pairs: top_neighbors(pairs.withColumns(scored), model_size)
    )
    return edges.withColumns(scored).select(*RANKED_EDGE_COLUMNS, *kept)


def _nearest_by_cosine(
    members: DataFrame,
    model_size: int,
    share: float = 1.0,
    half_life: int | None = None,
) -> DataFrame:
    counts = F.col("value") != 0
    weighted = apply_time_decay(members, half_life)
    if shards := plan_item_shards(members.filter(counts), half_life=half_life):
        totals = partial(
            shards.pair_totals,
            items=_compute_norms(weighted),
            unit=True,
            choose=top_k_by_similarity(model_size),
        )
        return _rank_sharded_edges(totals, F.col("dot"), model_size)
    return find_nearest_neighbors(
        materialize(l2_normalize(weighted).filter(counts)), model_size, share
    )


def train(
    ratings: DataFrame, model_size: int = MODEL_SIZE, share: float = 1.0
) -> DataFrame:
    """Each item's most similar items by adjusted cosine, as ranked edges.

    A ``share`` below 1 saves work on the pairs of dominant raters. Every similarity is still exact, and at every
    rank it is at least that share of the best possible.
    """
    require_positive(model_size=model_size)
    require_fraction(share=share)
    return _nearest_by_cosine(build_centered_members(ratings), model_size, share)


def train_centered(
    centered_ratings: DataFrame, model_size: int = MODEL_SIZE
) -> DataFrame:
    """The result of ``train`` from stored ratings that are centred already."""
    members = materialize(
        _to_members(centered_ratings, F.col("centered")), release_shuffles=True
    )
    return _nearest_by_cosine(members, model_size)


def compute_similarity_matrix(ratings: DataFrame) -> DataFrame:
    """Every pair of items with a common rater, once, whatever the sign of its similarity."""
    members = build_centered_members(ratings)
    if shards := plan_item_shards(members, attributes=1):
        totals = shards.pair_totals(items=_compute_norms(members), half=True)
    else:
        totals = pair_totals(
            materialize(with_norm(members)),
            {"common_raters": one, "dot": product},
            half=True,
        )
    cosine = F.col("dot") / (F.col("norm") * F.col("neighbor_norm"))
    return totals.select(
        *EDGE_KEYS,
        "common_raters",
        round_half_up("dot").alias("dot"),
        round_half_up(cosine).alias("similarity"),
    )


def train_on_common_raters(
    ratings: DataFrame, model_size: int = MODEL_SIZE, min_raters: int = 3
) -> DataFrame:
    """The variant of Sarwar et al. (2001), whose norms run over a pair's common raters only.

    One common rater would always give a similarity of 1 or -1, hence ``min_raters``.
    """

    def if_supported(pairs: Arrays) -> np.ndarray:
        own = np.sqrt(pairs["own_squares"])
        other = np.sqrt(pairs["other_squares"])
        is_supported = (pairs["common_raters"] >= min_raters) & (
            np.minimum(own, other) >= MIN_NORM
        )
        return np.where(is_supported, pairs["dot"] / (own * other), 0)

    own_norm = F.sqrt("own_squares")
    other_norm = F.sqrt("other_squares")
    has_support = (F.col("common_raters") >= min_raters) & (
        F.least(own_norm, other_norm) >= MIN_NORM
    )
    members = build_centered_members(ratings)
    cosine = F.when(has_support, F.try_divide("dot", own_norm * other_norm))
    if shards := plan_item_shards(members):
        chosen = partial(
            shards.pair_totals,
            list(TERMS),
            choose=top_k_by_similarity(model_size, if_supported),
        )
        return _rank_sharded_edges(chosen, cosine, model_size, "common_raters")
    totals = pair_totals(
        members,
        {"common_raters": one, **TERMS},
        lone_pairs=get_strategy_for_support(min_raters),
    )
    return _rank_edges(totals, cosine, model_size, "common_raters")


def train_shrunk(
    ratings: DataFrame, model_size: int = MODEL_SIZE, shrinkage: float = 10.0
) -> DataFrame:
    """Adjusted cosine times ``n / (n + shrinkage)`` for ``n`` common raters, so that evidence counts."""

    def shrunk(pairs: dict[str, Column] | Arrays) -> Column | np.ndarray:
        return (
            pairs["dot"] * pairs["common_raters"] / (pairs["common_raters"] + shrinkage)
        )

    members = build_centered_members(ratings)
    similarity = shrunk({name: F.col(name) for name in ("dot", "common_raters")})
    if shards := plan_item_shards(members):
        totals = partial(
            shards.pair_totals,
            items=_compute_norms(members),
            unit=True,
            choose=top_k_by_similarity(model_size, shrunk),
        )
        return _rank_sharded_edges(totals, similarity, model_size, "common_raters")
    vectors = materialize(l2_normalize(members))
    if len(dominant := find_dominant_groups(vectors)) > 1:
        edges = find_support_weighted_neighbors(
            vectors,
            dominant,
            model_size,
            lambda n: n / F.greatest(n + shrinkage, F.lit(1)),
        )
        return edges.withColumnRenamed("support", "common_raters")
    terms = {"common_raters": one, "dot": product}
    lone = TopKSingleGroupPairs(model_size, resolution=1e-9 * (1 + shrinkage))
    return _rank_edges(
        pair_totals(vectors, terms, lone_pairs=lone),
        similarity,
        model_size,
        "common_raters",
    )


def train_decayed(
    dated_ratings: DataFrame,
    model_size: int = MODEL_SIZE,
    half_life: timedelta = timedelta(days=180),
) -> DataFrame:
    """Adjusted cosine with each centred rating halved for every ``half_life`` before the newest rating."""
    ratings = materialize(dated_ratings)
    newest = ratings.agg(F.max(F.unix_micros("rated_at"))).first()[0]
    age = (as_long(newest) - F.unix_micros("rated_at")).alias("age")
    members = _to_members(center_ratings(ratings), F.col("centered"), age).filter(
        F.isnotnull("age")
    )
    return _nearest_by_cosine(
        materialize(members, release_shuffles=True),
        model_size,
        half_life=micros(half_life),
    )


def train_on_carts(
    carts: DataFrame, model_size: int = MODEL_SIZE, min_carts: int = 2
) -> DataFrame:
    """Neighbours by the cosine of cart membership, among pairs that at least ``min_carts`` carts hold."""
    memberships = materialize(
        carts.select(
            F.col("cart_id").alias("group_id"), "item_id", F.lit(1.0).alias("value")
        )
    )
    cart_counts = memberships.groupBy("item_id").agg(F.sum("value").alias("carts"))
    members = materialize(
        lookup(with_group_size(memberships, "group_id"), cart_counts, "item_id")
    )
    if len(dominant := find_dominant_groups(members)) > 1:
        vectors = members.withColumn("value", 1 / F.sqrt("carts")).drop("carts")
        edges = find_support_weighted_neighbors(
            vectors, dominant, model_size, lambda n: (n >= min_carts).cast("double")
        )
        return edges.withColumnRenamed("support", "together")
    totals = pair_totals(
        members, {"together": one}, lone_pairs=get_strategy_for_support(min_carts)
    )
    cosine = round_half_up(
        F.col("together") / F.sqrt(F.col("carts") * F.col("neighbor_carts"))
    )
    similarities = totals.filter(F.col("together") >= min_carts).select(
        *EDGE_KEYS, cosine.alias("similarity"), "together"
    )
    return top_neighbors(similarities, model_size).select(
        *RANKED_EDGE_COLUMNS, "together"
    )


def retrain_incrementally(
    lists: DataFrame,
    ratings: DataFrame,
    changed: DataFrame,
    model_size: int = MODEL_SIZE,
) -> DataFrame:
    """The result of ``train`` on centred ``ratings``, reusing ``lists`` that predate the ``changed`` ones among them.

    A changed rating moves its user's mean, and with it the vector of every item that the user rated.
    A full list that names such an item may need a successor from below its cut. Those two kinds of
    item are *stale* and have all their similarities recomputed. Any other list keeps its entries
    for items that are not stale and is offered the recomputed ones, as similarity is symmetric.
    Only the raters of stale items are needed. Several dominant ones among them would offer every stale item to
    nearly all lists, so the model is then trained afresh. The ratings are read several times.
    """
    moved = materialize(changed.select("item_id").distinct())
    full_lists = explode_edges(lists.filter(F.array_size("neighbors") >= model_size))
    at_risk = matching(
        full_lists, moved.withColumnRenamed("item_id", "neighbor_id"), ["neighbor_id"]
    )
    stale = materialize(moved.union(at_risk.select("item_id")).distinct()).withColumn(
        "stale", F.lit(True)
    )

    norms = ratings.groupBy("item_id").agg(
        F.sqrt(F.sum(F.col("centered") * F.col("centered"))).alias("norm")
    )
    items = materialize(
        norms.filter(F.col("norm") >= MIN_NORM)
        .join(stale, "item_id", "left")
        .fillna({"stale": False})
    )
    involved = _to_members(ratings, F.col("centered")).filter(F.col("value") != 0)
    if stale.count() <= _MAX_STALE_FRACTION * items.count():
        raters = materialize(
            matching(ratings, stale, ["item_id"]).select("user_id").distinct()
        )
        involved = materialize(
            matching(involved, raters.toDF("group_id"), ["group_id"]),
            release_shuffles=True,
        )
    if shards := plan_item_shards(involved, attributes=1):
        choose = top_k_by_similarity(
            model_size,
            lambda pairs: pairs["dot"] * (pairs["stale"] | pairs["neighbor_stale"]),
        )
        totals = shards.pair_totals(items=items, unit=True, choose=choose).filter(
            "stale OR neighbor_stale"
        )
        offered = totals.select(*EDGE_KEYS, round_half_up("dot").alias("similarity"))
    else:
        vectors = lookup(
            involved, items, "item_id", other_bytes=items.count() * NARROW_ROW_BYTES
        )
        flagged = materialize(
            vectors.withColumn("value", F.col("value") / F.col("norm")).drop("norm")
        )
        if len(find_dominant_groups(flagged)) > 1:
            return train_centered(ratings, model_size)
        offered = _compute_stale_item_edges(flagged, model_size)

    size = stale.count() * NARROW_ROW_BYTES
    intact = explode_edges(lookup(lists, stale, "item_id", "left_anti", size))
    kept = lookup(
        intact,
        stale.select(F.col("item_id").alias("neighbor_id")),
        "neighbor_id",
        "left_anti",
        size,
    )
    if shards:
        return top_neighbors(offered.unionByName(kept), model_size)
    # A dominant rater's items are recomputed even if not stale, so an edge can come from both sides.
    shortlist = offered.unionByName(kept).repartition("item_id")
    return top_neighbors(
        shortlist.groupBy(*EDGE_KEYS).agg(F.max("similarity").alias("similarity")),
        model_size,
    )


def _compute_stale_item_edges(vectors: DataFrame, model_size: int) -> DataFrame:
    """Each item's best edges among those that lead from or to a stale item."""
    totals = pair_totals(
        vectors,
        {"cosine": product},
        only="stale",
        lone_pairs=TopKSingleGroupPairs(model_size),
    )
    fresh = totals.withColumn("similarity", round_half_up("cosine")).filter(
        F.col("similarity") > 0
    )
    forward = F.struct(*EDGE_KEYS, "similarity")
    backward = F.struct(
        F.col("neighbor_id").alias("item_id"),
        F.col("item_id").alias("neighbor_id"),
        "similarity",
    )
    directions = F.when(F.col("neighbor_stale"), F.array(forward)).otherwise(
        F.array(forward, backward)
    )
    return top_neighbors(fresh.select(F.inline(directions)), model_size).drop("rank")
