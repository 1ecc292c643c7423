"""Next-item ranker for cart candidates, trained on historical carts.

The last item of each historical cart is held out. A logistic regression learns to distinguish it from the other
candidates, using each candidate's incoming similarity edges and how often it was the held-out item in other carts.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.arrays import array_sum
from nearshelf.functions.numbers import sum_columns, require_positive
from nearshelf.learning.offer_kernels import all_candidates
from nearshelf.operators.carts import score_desc_order, score_candidates
from nearshelf.operators.ordering import top_per_group
from nearshelf.operators.skew import NARROW_ROW_BYTES, fits_broadcast, lookup
from nearshelf.sources.parameters import number_row
from nearshelf.sources.scratch import materialize


@dataclass(frozen=True)
class CartRanker:
    """``weights``: one row with an ``intercept`` and a column per feature. ``item_records``: per-item statistics."""

    weights: DataFrame
    item_records: DataFrame


def build_candidates(
    cart_items: DataFrame, neighbors: DataFrame, holdouts: DataFrame | None = None
) -> DataFrame:
    """Generate candidates that are not already in each cart, with candidate and cart features from the model.

    If ``holdouts`` is given, also include the cart's ``hidden_id``, joined before the fan-out to candidates.
    """
    list_totals = neighbors.select(
        "item_id", array_sum("neighbors.similarity").alias("list_total")
    )
    item_totals = lookup(cart_items, list_totals, "item_id", "left")
    carts = item_totals.groupBy("cart_id").agg(
        F.count("*").alias("items"), F.sum("list_total").alias("cart_total")
    )
    if holdouts is not None:
        carts = carts.join(holdouts.select("cart_id", "hidden_id"), "cart_id")
    cart_columns = carts.columns[1:]
    aggs = {"sources": F.count("*"), "closest": F.max("similarity")} | {
        name: F.max(name) for name in cart_columns
    }
    seeds = materialize(
        lookup(cart_items.select("cart_id", "item_id"), carts, "cart_id"),
        release_shuffles=True,
    )
    return score_candidates(
        seeds, neighbors, outside=True, leaders=all_candidates(cart_columns), **aggs
    )


def _features() -> dict[str, Column]:
    return {
        "score": F.log(F.col("score") + 0.01),
        "closest": F.log(F.col("closest") + 0.01),
        "sources": F.log("sources"),
        "items": F.log("items"),
        "cart_total": F.log1p("cart_total"),
        "offered": F.log1p(F.zeroifnull("offered")),
        "chosen": F.log1p(F.zeroifnull("chosen")),
        "carts": F.log1p(F.zeroifnull("carts")),
    }


def fit(candidates: DataFrame, cart_items: DataFrame) -> CartRanker:
    """Train the ranker on historical carts, using the output of ``build_candidates`` with holdouts.

    Each example's own label is excluded from its item's statistics (leave-one-out) to prevent target leakage.
    Unless there are both positive and negative examples, the ranker falls back to the cart score.
    """
    label = (F.col("item_id") == F.col("hidden_id")).cast("long")
    examples = candidates.withColumn("label", label).drop("cart_id", "hidden_id")
    events = examples.select("item_id", "label").unionByName(
        cart_items.select("item_id"), allowMissingColumns=True
    )
    item_stats = materialize(
        events.groupBy("item_id").agg(
            F.count("label").alias("offered"),
            F.count_if(F.col("label") == 1).alias("chosen"),
            F.count_if(F.isnull("label")).alias("carts"),
        )
    )
    features = _features()
    weights = {
        "intercept": -math.log(100),
        **dict.fromkeys(features, 0.0),
        "score": 1.0,
    }
    num_examples, num_positives = item_stats.agg(
        F.zeroifnull(F.sum("offered")), F.zeroifnull(F.sum("chosen"))
    ).first()
    if 0 < num_positives < num_examples:
        leave_one_out = {
            "offered": F.col("offered") - 1,
            "chosen": F.col("chosen") - F.col("label"),
        }
        stats_bytes = item_stats.count() * NARROW_ROW_BYTES
        train_df = lookup(
            examples, item_stats, "item_id", other_bytes=stats_bytes
        ).withColumns(leave_one_out)
        if not fits_broadcast(train_df.sparkSession, stats_bytes):
            # MLlib plans its input more than once, and would repeat the shuffle each time.
            train_df = materialize(train_df, release_shuffles=True)
        train_df = train_df.select(
            "label", array_to_vector(F.array(*features.values())).alias("features")
        )
        model = LogisticRegression(maxIter=25, regParam=1 / num_examples, tol=1e-5).fit(
            train_df
        )
        weights = {
            "intercept": model.intercept,
            **dict(zip(features, model.coefficients)),
        }
    return CartRanker(number_row(candidates.sparkSession, weights), item_stats)


def rerank(candidates: DataFrame, ranker: CartRanker, size: int = 10) -> DataFrame:
    """Return the top ``size`` candidates per cart by predicted ``probability``."""
    require_positive(size=size)
    weight_row = ranker.weights.first()
    logit = weight_row["intercept"] + sum_columns(
        feature * weight_row[name] for name, feature in _features().items()
    )
    joined = lookup(
        candidates,
        ranker.item_records,
        "item_id",
        "left",
        ranker.item_records.count() * NARROW_ROW_BYTES,
    )
    scored = joined.withColumn("probability", 1 / (1 + F.exp(-logit)))
    top_k = top_per_group(
        scored, ["cart_id"], [F.desc("probability"), *score_desc_order()], size
    )
    return top_k.select("cart_id", "rank", "item_id", "probability")


def hit_rates(
    reranked: DataFrame, candidates: DataFrame, holdouts: DataFrame, size: int = 10
) -> DataFrame:
    """Return one row with the hit rates of the learned ranker and the cart-score baseline on the held-out items."""
    targets = holdouts.select("cart_id", F.col("hidden_id").alias("item_id"))
    baseline = top_per_group(candidates, ["cart_id"], score_desc_order(), size)
    for name, ranking in {"learned": reranked, "plain": baseline}.items():
        targets = targets.join(
            ranking.select("cart_id", "item_id", F.col("rank").alias(name)),
            ["cart_id", "item_id"],
            "left",
        )
    rates = (
        F.try_divide(F.count(name), F.count("*")).alias(f"{name}_hit_rate")
        for name in ("learned", "plain")
    )
    return targets.agg(F.count("*").alias("carts"), *rates)
