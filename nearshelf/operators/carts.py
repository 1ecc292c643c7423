"""Recommendations for shopping carts.

A *candidate* is any item with an incoming edge from a cart item. Its *cart score* is the sum of those
edges' similarities, and does not depend on users or ratings.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.numbers import require_positive, round_half_up
from nearshelf.operators.edge_kernels import TopKSelector, top_k_by_sum
from nearshelf.operators.fanout import aggregate_neighbors
from nearshelf.operators.keyed import get_latest_by_key
from nearshelf.operators.model import explode_edges
from nearshelf.operators.ordering import top_per_group
from nearshelf.operators.popularity import get_popular_unseen_items
from nearshelf.operators.scoring import NEIGHBORHOOD_SIZE, with_scores
from nearshelf.operators.skew import lookup
from nearshelf.operators.titles import attach_titles
from nearshelf.sources.scratch import materialize


def score_desc_order() -> list[Column]:
    """Return the candidate sort order: descending score, then ascending item id."""
    return [F.desc("score"), F.asc("item_id")]


def get_cart_items(cart_lines: DataFrame) -> DataFrame:
    """Return the distinct items of each cart."""
    return (
        cart_lines.filter(F.col("item_id").isNotNull())
        .select("cart_id", "item_id")
        .distinct()
    )


def get_cart_owners(cart_lines: DataFrame) -> DataFrame:
    """Return each cart's latest signed-in user, breaking ties by the larger id. Guest carts are omitted."""
    signed_in = cart_lines.filter(F.col("user_id").isNotNull())
    return get_latest_by_key(signed_in, ["cart_id"], ["added_at", "user_id"]).drop(
        "added_at"
    )


def score_candidates(
    carts: DataFrame,
    lists: DataFrame,
    *,
    outside: bool = False,
    cart: str = "cart_id",
    leaders: TopKSelector | None = None,
    cut: Callable[[DataFrame], DataFrame] = lambda df: df,
    **extra_aggs: Column,
) -> DataFrame:
    """Return each cart's candidates with their ``score``. With ``outside``, exclude items already in the cart.

    ``extra_aggs`` are additional aggregates over a candidate's incoming edges. See ``aggregate_neighbors`` for
    ``leaders`` and ``cut``.
    """
    aggs = {"score": round_half_up(F.sum("similarity")), **extra_aggs}
    return aggregate_neighbors(
        carts,
        lists,
        cart,
        aggs,
        exclude_own=outside,
        leaders=leaders,
        cut=cut,
        seeds_per_list=1,
    )


def score_single_cart(items: Sequence[int], lists: DataFrame) -> DataFrame:
    """Score the candidates of one cart. The item filter is pushed down to the model scan."""
    edges = explode_edges(lists.filter(F.col("item_id").isin(list(items))))
    return edges.groupBy(F.col("neighbor_id").alias("item_id")).agg(
        round_half_up(F.sum("similarity")).alias("score")
    )


def filter_titled_neighbors(lists: DataFrame, titles: DataFrame) -> DataFrame:
    """Drop untitled neighbors from the lists, in one pass over the model instead of one over all candidates."""
    titled_ids = titles.select(F.col("item_id").alias("neighbor_id"))
    untitled_edges = lookup(
        explode_edges(lists), titled_ids, "neighbor_id", "left_anti"
    )
    untitled = untitled_edges.groupBy("item_id").agg(
        F.collect_list("neighbor_id").alias("untitled")
    )
    titled_neighbors = F.filter(
        "neighbors", lambda e: ~F.array_contains("untitled", e.neighbor_id)
    )
    neighbors = F.when(F.col("untitled").isNull(), F.col("neighbors")).otherwise(
        titled_neighbors
    )
    return materialize(
        lists.join(untitled, "item_id", "left").select(
            "item_id", neighbors.alias("neighbors")
        )
    )


def rank_top_candidates(
    carts: DataFrame,
    lists: DataFrame,
    size: int,
    *,
    outside: bool = True,
    **extra_aggs: Column,
) -> DataFrame:
    """Return each cart's top ``size`` candidates, with their ``rank``."""
    require_positive(size=size)
    return top_per_group(
        score_candidates(carts, lists, outside=outside, **extra_aggs),
        ["cart_id"],
        score_desc_order(),
        size,
    )


def select_top_candidates(carts: DataFrame, lists: DataFrame, size: int) -> DataFrame:
    """Return ``rank_top_candidates`` without ranks, which avoids shuffling results already limited within a shard."""

    def keep_top_k(candidates: DataFrame) -> DataFrame:
        return top_per_group(candidates, ["cart_id"], score_desc_order(), size).drop(
            "rank"
        )

    return score_candidates(
        carts, lists, outside=True, leaders=top_k_by_sum(size), cut=keep_top_k
    )


def recommend_titled_items(
    carts: DataFrame, lists: DataFrame, titles: DataFrame, size: int = 10
) -> DataFrame:
    """Return each cart's top titled candidates, ranked by score, including items already in the cart."""
    top_k = rank_top_candidates(
        carts, filter_titled_neighbors(lists, titles), size, outside=False
    )
    return attach_titles(top_k, titles).select(
        "cart_id", "item_id", "rank", "score", "title"
    )


def recommend_with_explanations(
    carts: DataFrame, lists: DataFrame, size: int = 10
) -> DataFrame:
    """Return each cart's top new items, with the number of contributing cart items and the most similar one."""
    closest = F.min(F.struct((-F.col("similarity")).alias("negated"), "item_id"))
    top_k = rank_top_candidates(
        carts, lists, size, sources=F.count("*"), closest=closest
    )
    explanation_cols = [
        F.col("closest.item_id").alias("because_id"),
        (-F.col("closest.negated")).alias("because_similarity"),
    ]
    return top_k.select("cart_id", "item_id", "score", "sources", *explanation_cols)


def recommend_personalized(
    cart_lines: DataFrame,
    lists: DataFrame,
    ratings: DataFrame,
    size: int = 10,
    k: int = NEIGHBORHOOD_SIZE,
) -> DataFrame:
    """Return each signed-in cart's top new items, reranked by the owner's predicted ratings."""
    owners = get_cart_owners(cart_lines)
    owned_carts = materialize(
        lookup(
            get_cart_items(cart_lines), owners.select("cart_id"), "cart_id", "left_semi"
        )
    )
    top_k = rank_top_candidates(owned_carts, lists, size).select(
        "cart_id", "item_id", F.col("rank").alias("cart_rank")
    )
    scored = with_scores(materialize(top_k.join(owners, "cart_id")), lists, ratings, k)
    rank_window = Window.partitionBy("cart_id").orderBy(
        F.desc_nulls_last("score"), "cart_rank"
    )
    rank = F.row_number().over(rank_window).cast("long")
    return scored.select(
        "cart_id",
        "item_id",
        "user_id",
        "cart_rank",
        F.col("score").alias("predicted"),
        rank.alias("rank"),
    )


def recommend_with_backfill(
    cart_lines: DataFrame, lists: DataFrame, ratings: DataFrame, size: int = 20
) -> DataFrame:
    """Return ``size`` new items per cart: its candidates first, backfilled with the most rated items."""
    carts = materialize(get_cart_items(cart_lines))
    similar = materialize(rank_top_candidates(carts, lists, size))
    carts_to_backfill = (
        cart_lines.select("cart_id")
        .distinct()
        .join(similar.filter(F.col("rank") == size), "cart_id", "left_anti")
    )
    excluded_items = carts.union(similar.select("cart_id", "item_id"))
    popular = get_popular_unseen_items(carts_to_backfill, excluded_items, ratings, size)
    combined = similar.withColumn("source", F.lit("similar")).unionByName(
        popular.select(
            "cart_id",
            "item_id",
            F.col("popularity").alias("rank"),
            F.lit("popular").alias("source"),
        ),
        allowMissingColumns=True,
    )
    top_k = top_per_group(
        combined, ["cart_id"], [F.col("source") == "popular", "rank"], size
    )
    return top_k.select("cart_id", "item_id", "rank", "source", "score")
