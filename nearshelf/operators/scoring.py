"""Rating prediction using the similarity-weighted mean of a user's ratings of an item's neighbours.

The ``k`` nearest neighbours are selected from those that the user has rated. Ties go to the larger id.
Raw ratings are used, with no mean offset or clipping. Items that the user has already rated
are scored like any other.

``pairs`` contains ``user_id``, ``item_id`` and any additional columns that identify a request. Its rows
must be distinct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.numbers import require_positive, round_half_up, format_score
from nearshelf.operators.ordering import asof_join_max
from nearshelf.operators.ratings import (
    USER_ITEM_KEYS,
    VERSION_ORDER,
    global_mean,
    has_both_ids,
    compute_item_means,
    filter_valid_ratings,
    compute_user_means,
)
from nearshelf.operators.skew import lookup, repartition_for_fanout
from nearshelf.operators.titles import attach_titles
from nearshelf.sources.scratch import materialize

NEIGHBORHOOD_SIZE = 20

REQUEST_KEYS = ["request_id", *USER_ITEM_KEYS]

_RATING_JOIN_KEYS = ["user_id", "neighbor_id"]

# Number of 64-bit words in the Bloom filter (signature) of a user's rated items.
_SIGNATURE_WORDS = 4


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs from requests that have both ids."""
    return requests.filter(has_both_ids()).select(*USER_ITEM_KEYS).distinct()


def _signature_bit(item_col: str) -> tuple[Column, Column]:
    """Return an item's word index and bit mask in the Bloom filter."""
    return F.expr(f"pmod(shiftright(hash({item_col}), 6), {_SIGNATURE_WORDS})"), F.expr(
        f"shiftleft(1L, hash({item_col}) & 63)"
    )


def _prefilter_neighbors(
    pairs: DataFrame, neighbor_lists: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Join each pair to its item's neighbours, dropping most of those that the user has not rated.

    A user has rated few of any item's neighbours, so shuffling the rest is wasteful. A fixed-size Bloom
    filter of each user's items prunes them before the shuffle. It has no false negatives.
    """
    word_index, bit_mask = _signature_bit("item_id")
    signature = F.array(
        *(
            F.bit_or(F.when(word_index == i, bit_mask).otherwise(0))
            for i in range(_SIGNATURE_WORDS)
        )
    )
    with_signature = lookup(
        pairs, ratings.groupBy("user_id").agg(signature.alias("_signature")), "user_id"
    )
    candidates = lookup(
        repartition_for_fanout(with_signature, *pairs.columns),
        neighbor_lists,
        "item_id",
    ).select(*with_signature.columns, F.inline("neighbors"))
    word_index, bit_mask = _signature_bit("neighbor_id")
    return candidates.filter(
        F.get("_signature", word_index).bitwiseAND(bit_mask) != 0
    ).drop("_signature")


def join_rated_neighbors(
    pairs: DataFrame, neighbor_lists: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Join each pair to the item's neighbours that the user has rated, with their similarity and rating."""
    neighbor_ratings = ratings.select(
        "user_id", F.col("item_id").alias("neighbor_id"), "rating"
    )
    return lookup(
        _prefilter_neighbors(pairs, neighbor_lists, ratings),
        neighbor_ratings,
        _RATING_JOIN_KEYS,
    )


def select_top_k_neighbors(
    rated_neighbors: DataFrame, keys: list[str], k: int | Column
) -> DataFrame:
    """Return the ``k`` most similar rated neighbours of each pair, with their ``rank``; ``k`` may be a column.

    Each window partition is bounded by the size of one neighbour list.
    """
    if isinstance(k, int):
        require_positive(k=k)
    by_similarity = Window.partitionBy(*keys).orderBy(
        F.desc("similarity"), F.desc("neighbor_id")
    )
    return rated_neighbors.withColumn(
        "rank", F.row_number().over(by_similarity).cast("long")
    ).filter(F.col("rank") <= k)


def weighted_mean(condition: Column | None = None) -> Column:
    """Return an aggregate for the similarity-weighted mean rating, optionally limited to rows matching ``condition``."""
    weight = (
        F.col("similarity")
        if condition is None
        else F.when(condition, F.col("similarity"))
    )
    return round_half_up(F.try_divide(F.sum(weight * F.col("rating")), F.sum(weight)))


def _compute_scores(
    rated_neighbors: DataFrame, keys: list[str], k: int | Column
) -> DataFrame:
    return (
        select_top_k_neighbors(rated_neighbors, keys, k)
        .groupBy(*keys)
        .agg(weighted_mean().alias("score"), F.count("*").alias("neighbors_used"))
    )


def predict(
    pairs: DataFrame,
    neighbor_lists: DataFrame,
    ratings: DataFrame,
    k: int | Column = NEIGHBORHOOD_SIZE,
) -> DataFrame:
    """Compute ``score`` and ``neighbors_used`` for each pair that has a rated neighbour."""
    return _compute_scores(
        join_rated_neighbors(pairs, neighbor_lists, ratings), pairs.columns, k
    )


def with_scores(
    df: DataFrame,
    neighbor_lists: DataFrame,
    ratings: DataFrame,
    k: int = NEIGHBORHOOD_SIZE,
) -> DataFrame:
    """Add ``score`` and ``neighbors_used`` to every row. Rows with no rated neighbour get null and 0.

    Pairs are deduplicated before scoring, so each is scored only once.
    """
    scores = predict(df.select(*USER_ITEM_KEYS).distinct(), neighbor_lists, ratings, k)
    return lookup(df, scores, USER_ITEM_KEYS, "left").select(
        *df.columns, "score", F.zeroifnull("neighbors_used").alias("neighbors_used")
    )


def format_report(
    scores: DataFrame, titles: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``title`` and ``score_str`` to scored items, drop items without a title, and optionally sort."""
    with_titles = attach_titles(scores, titles)
    return (with_titles.orderBy(*order_by) if order_by else with_titles).withColumn(
        "score_str", format_score("score")
    )


def explain_scores(
    pairs: DataFrame,
    neighbor_lists: DataFrame,
    ratings: DataFrame,
    k: int = NEIGHBORHOOD_SIZE,
) -> DataFrame:
    """Return the ratings that contribute to each score, with their normalized ``weight``."""
    top_neighbors = select_top_k_neighbors(
        join_rated_neighbors(pairs, neighbor_lists, ratings), pairs.columns, k
    )
    weight = F.col("similarity") / F.sum("similarity").over(
        Window.partitionBy(*pairs.columns)
    )
    return top_neighbors.select(
        *pairs.columns,
        "neighbor_id",
        "rank",
        "similarity",
        "rating",
        weight.alias("weight"),
    )


def predict_with_fallback(
    pairs: DataFrame,
    neighbor_lists: DataFrame,
    ratings: DataFrame,
    k: int = NEIGHBORHOOD_SIZE,
) -> DataFrame:
    """Score every pair from its neighbours, falling back to the item mean, user mean and global mean, in that order."""
    ratings = materialize(ratings)
    estimates = pairs.join(
        predict(pairs, neighbor_lists, ratings, k).withColumnRenamed(
            "score", "neighbors"
        ),
        pairs.columns,
        "left",
    )
    estimates = lookup(
        lookup(estimates, compute_item_means(ratings), "item_id", "left"),
        compute_user_means(ratings),
        "user_id",
        "left",
    )
    estimates = estimates.withColumn("global_mean", global_mean(ratings))
    sources = ["neighbors", "item_mean", "user_mean", "global_mean"]
    source = F.coalesce(*(F.when(F.col(name).isNotNull(), name) for name in sources))
    return estimates.select(
        *pairs.columns,
        round_half_up(F.coalesce(*sources)).alias("score"),
        source.alias("source"),
    )


def predict_as_of_request(
    requests: DataFrame,
    neighbor_lists: DataFrame,
    log: DataFrame,
    k: int = NEIGHBORHOOD_SIZE,
) -> DataFrame:
    """Compute a point-in-time score for each request, using only the log rows received by the request time."""
    valid_requests = materialize(
        requests.filter(has_both_ids()).select(*REQUEST_KEYS, "requested_at").distinct()
    )
    asof_versions = asof_join_max(
        _prefilter_neighbors(valid_requests, neighbor_lists, filter_valid_ratings(log)),
        filter_valid_ratings(log).withColumnRenamed("item_id", "neighbor_id"),
        _RATING_JOIN_KEYS,
        probe_time=F.unix_micros("requested_at"),
        event_time=F.unix_micros("received_at"),
        value=F.struct(*VERSION_ORDER),
        name="version",
    )
    rated_neighbors = asof_versions.withColumn("rating", F.col("version.rating"))
    scored_requests = valid_requests.join(
        _compute_scores(rated_neighbors, ["request_id"], k), "request_id", "left"
    )
    return scored_requests.select(
        *REQUEST_KEYS, "score", F.zeroifnull("neighbors_used").alias("neighbors_used")
    )
