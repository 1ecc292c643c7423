"""Association rule mining over carts, for frequent itemsets of two or three items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numbers import require_positive
from nearshelf.operators.lone_pairs import get_strategy_for_support
from nearshelf.operators.pairs import one, pair_totals
from nearshelf.operators.skew import lookup, repartition_for_fanout, with_group_size
from nearshelf.sources.scratch import materialize


def _find_frequent_pairs(cart_items: DataFrame, min_carts: int) -> DataFrame:
    """Return frequent pairs as directed edges ``item_id -> next_id``, from the rarer item to the more common one.

    This orientation keeps the out-degree low even for the most common item.
    """
    memberships = cart_items.select(
        F.col("cart_id").alias("group_id"),
        "item_id",
        F.lit(1.0).alias("value"),
        "item_carts",
    )
    members = materialize(with_group_size(memberships, "group_id"))
    totals = pair_totals(
        members, {"carts": one}, lone_pairs=get_strategy_for_support(min_carts)
    )
    is_ascending = F.array("item_carts", "item_id") < F.array(
        "neighbor_item_carts", "neighbor_id"
    )
    frequent = totals.filter((F.col("carts") >= min_carts) & is_ascending)
    return materialize(
        frequent.select("item_id", F.col("neighbor_id").alias("next_id"), "carts")
    )


def _find_frequent_triples(
    cart_items: DataFrame, pairs: DataFrame, min_carts: int
) -> DataFrame:
    """Count only the triples whose three pairs are all frequent, without enumerating each cart's combinations."""

    def select_edges(source: str, target: str) -> DataFrame:
        return pairs.select(
            F.col("item_id").alias(source), F.col("next_id").alias(target)
        )

    def select_items(alias: str) -> DataFrame:
        return cart_items.select("cart_id", F.col("item_id").alias(alias))

    paths = lookup(
        select_edges("first", "second"), select_edges("second", "third"), "second"
    )
    triangles = materialize(
        lookup(paths, select_edges("first", "third"), ["first", "third"], "left_semi")
    )
    candidate_pairs = lookup(
        repartition_for_fanout(select_items("first"), "cart_id", "first"),
        triangles.select("first", "second").distinct(),
        "first",
    )
    cart_pairs = lookup(
        candidate_pairs, select_items("second"), ["cart_id", "second"], "left_semi"
    )
    cart_triples = lookup(
        lookup(cart_pairs, triangles, ["first", "second"]),
        select_items("third"),
        ["cart_id", "third"],
        "left_semi",
    )
    counts = cart_triples.groupBy("first", "second", "third").agg(
        F.count("*").alias("carts")
    )
    return counts.filter(F.col("carts") >= min_carts)


def mine_association_rules(carts: DataFrame, min_carts: int = 5) -> DataFrame:
    """Mine Apriori-style rules, one per frequent itemset and consequent item, with confidence and lift."""
    require_positive(min_carts=min_carts)
    carts = materialize(carts)
    items = (
        carts.groupBy("item_id")
        .agg(F.count("*").alias("item_carts"))
        .filter(F.col("item_carts") >= min_carts)
    )
    cart_items = materialize(lookup(carts, items, "item_id"))
    pairs = _find_frequent_pairs(cart_items, min_carts)
    triples = _find_frequent_triples(cart_items, pairs, min_carts)

    pair_itemsets = pairs.select(
        F.sort_array(F.array("item_id", "next_id")).alias("bundle"), "carts"
    )
    itemsets = pair_itemsets.union(
        triples.select(F.sort_array(F.array("first", "second", "third")), "carts")
    )
    antecedents = pair_itemsets.union(
        items.select(F.array("item_id"), "item_carts")
    ).toDF("given", "given_carts")
    rules = itemsets.withColumn("item_id", F.explode("bundle")).withColumn(
        "given", F.array_remove("bundle", F.col("item_id"))
    )
    rules_with_counts = lookup(lookup(rules, antecedents, "given"), items, "item_id")
    confidence = F.col("carts") / F.col("given_carts")
    consequent_support = (
        F.col("item_carts") / carts.agg(F.count_distinct("cart_id")).scalar()
    )
    return rules_with_counts.select(
        F.array_join(F.col("given").cast("array<string>"), ",").alias("given_items"),
        "item_id",
        "carts",
        confidence.alias("confidence"),
        (confidence / consequent_support).alias("lift"),
    )
