"""Leave-last-out evaluation of the cart recommender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numbers import round_half_up
from nearshelf.operators.carts import score_candidates
from nearshelf.operators.skew import lookup
from nearshelf.sources.scratch import materialize


def hold_out_last_item(cart_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hold out the last item added to each cart of two or more items, breaking ties by the larger id.

    Returns the trials ``cart_id, cart_size, hidden_id`` and the remaining cart items.
    """
    lines = cart_lines.filter(F.col("item_id").isNotNull())
    items = materialize(
        lines.groupBy("cart_id", "item_id").agg(F.min("added_at").alias("added_at"))
    )
    carts = items.groupBy("cart_id").agg(
        F.count("*").alias("cart_size"),
        F.max(F.struct("added_at", "item_id")).item_id.alias("hidden_id"),
    )
    trials = materialize(carts.filter(F.col("cart_size") > 1))
    remaining_items = lookup(items, trials, "cart_id").filter(
        F.col("item_id") != F.col("hidden_id")
    )
    return trials, materialize(remaining_items.select("cart_id", "item_id"))


def rank_held_out_items(cart_lines: DataFrame, lists: DataFrame) -> DataFrame:
    """Rank each cart's held-out item among the candidates generated from its remaining items.

    The rank is one plus the number of candidates that outrank the item, which avoids a sort.
    """
    trials, remaining_items = hold_out_last_item(cart_lines)
    target_similarity = F.get(
        F.filter("neighbors", lambda e: e.neighbor_id == F.col("hidden_id")), 0
    ).similarity
    with_target = lookup(
        remaining_items, trials.select("cart_id", "hidden_id"), "cart_id"
    )
    targets = (
        lookup(with_target, lists, "item_id")
        .groupBy("cart_id", "hidden_id")
        .agg(round_half_up(F.sum(target_similarity)).alias("hidden_score"))
    )
    seeds = materialize(lookup(remaining_items, targets, "cart_id"))
    scored = score_candidates(
        seeds,
        lists,
        outside=True,
        hidden_id=F.max("hidden_id"),
        hidden_score=F.max("hidden_score"),
    )

    score = F.col("score")
    target_score = F.col("hidden_score")
    is_other = F.col("item_id") != F.col("hidden_id")
    ranks_higher = is_other & (
        (score > target_score)
        | ((score == target_score) & (F.col("item_id") < F.col("hidden_id")))
    )
    outcomes = scored.groupBy("cart_id").agg(
        F.count("*").alias("candidates"),
        F.when(F.count(target_score) > 0, F.count_if(ranks_higher) + 1).alias(
            "hidden_rank"
        ),
    )
    return trials.join(outcomes, "cart_id", "left").fillna({"candidates": 0})


def summarize_completion(trials: DataFrame, cutoff: int = 10) -> DataFrame:
    """Return one row with the hit rate at ``cutoff`` and the mean reciprocal rank; a miss counts as 0."""
    rank = F.col("hidden_rank")
    return trials.agg(
        F.count("*").alias("carts"),
        F.try_divide(F.count_if(rank <= cutoff), F.count("*")).alias(
            f"hit_rate_at_{cutoff}"
        ),
        F.avg(F.zeroifnull(1 / rank)).alias("mean_reciprocal_rank"),
    )
