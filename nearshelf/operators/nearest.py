"""Nearest-neighbour search over sparse unit vectors, robust to raters who have rated most of the catalogue.

These *dominant* raters would generate nearly all item pairs, so their ratings are stored as one short dense vector per
item instead. The other raters generate candidate pairs as usual, and an item's k-th best candidate sets a similarity
threshold. Pairs that share only dominant raters are then found by a vector search, pruned by that threshold.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.numbers import sum_columns, round_half_up
from nearshelf.learning.vector_search import TIE_TOLERANCE, top_k_matches
from nearshelf.operators.lone_pairs import TopKSingleGroupPairs
from nearshelf.operators.model import EDGE_KEYS, top_neighbors
from nearshelf.operators.pairs import (
    Term,
    join_common_groups,
    complete_dot_products,
    one,
    pair_totals,
    product,
)
from nearshelf.operators.skew import lookup
from nearshelf.settings import BLOCK_ROWS
from nearshelf.sources.scratch import materialize

# Maximum number of raters stored in the dense vector. Any others are expanded into pairs like regular raters.
MAX_DOMINANT_GROUPS = 32

# The same limit for support-weighted search, where vector width grows with the combinations of dominant raters.
MAX_PATTERN_GROUPS = 6

# Each dense column adds about this fraction to the cost of every remaining pair. The pairs it saves must outweigh that.
_DENSE_COLUMN_COST = 0.25

# The smallest dot product that can round to a positive similarity.
MIN_POSITIVE_SIMILARITY = 4e-10


def find_nearest_neighbors(
    vectors: DataFrame, size: int, share: float = 1.0
) -> DataFrame:
    """Return ranked edges to each item's ``size`` nearest neighbours, given materialized members of unit vectors.

    A ``share`` below 1 makes the search approximate: each rank is only guaranteed that fraction of the exact
    result's similarity.
    """
    dominant = find_dominant_groups(vectors)
    if len(dominant) < 2:
        totals = pair_totals(
            vectors, {"dot": product}, lone_pairs=TopKSingleGroupPairs(size)
        )
        return top_neighbors(_similarities(totals), size)

    dense, dense_cols, sparse = _split_dense_sparse(vectors, dominant)
    totals = _compute_sparse_pairs(
        sparse, dense.drop("pattern"), dense_cols, {"dot": product}
    )
    sparse_edges = materialize(top_neighbors(_similarities(totals), size))

    points = dense.select(
        "item_id",
        F.array(*dense_cols).alias("vector"),
        F.array(*dense_cols).alias("query"),
    )
    dense_edges = _similarities(
        complete_dot_products(
            _compute_dense_pairs(
                points, len(dense_cols), sparse, sparse_edges, size, share
            ),
            sparse,
        )
    )
    candidates = (
        sparse_edges.drop("rank")
        .union(dense_edges)
        .groupBy(*EDGE_KEYS)
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_neighbors(candidates, size)


def find_support_weighted_neighbors(
    vectors: DataFrame,
    dominant: list[int],
    size: int,
    weight: Callable[[Column], Column],
) -> DataFrame:
    """Return edges ranked by cosine times ``weight(support)``, where ``support`` is the number of common groups.

    An item's *pattern* is a bitmask of its dominant groups. All items with the same pattern share the same number of
    dominant groups with a query item, so each pattern gets its own dimensions and the query is weighted per pattern.
    """
    dense, dense_cols, sparse = _split_dense_sparse(
        vectors, dominant[:MAX_PATTERN_GROUPS]
    )
    item_pattern = F.col("pattern")
    dense_support = F.bit_count(item_pattern.bitwiseAND(F.col("neighbor_pattern")))
    totals = _compute_sparse_pairs(
        sparse, dense, dense_cols, {"dot": product, "support": one}
    )
    support = F.col("support") + dense_support
    weighted = totals.withColumns(
        {"dot": F.col("dot") * weight(support), "support": support}
    )
    sparse_edges = materialize(top_neighbors(_similarities(weighted, "support"), size))

    patterns = sorted(
        pattern for (pattern,) in dense.select("pattern").distinct().collect()
    )
    dimensions = [
        (pattern, F.col(name))
        for pattern in patterns
        for n, name in enumerate(dense_cols)
        if pattern >> n & 1
    ]
    vector = F.array(
        *(
            F.when(item_pattern == pattern, value).otherwise(0.0)
            for pattern, value in dimensions
        )
    )
    query = F.array(
        *(
            value * weight(F.bit_count(item_pattern.bitwiseAND(pattern)))
            for pattern, value in dimensions
        )
    )
    points = dense.select("item_id", vector.alias("vector"), query.alias("query"))
    dense_pairs = _compute_dense_pairs(
        points, len(dimensions), sparse, sparse_edges, size, 1.0
    )

    pattern_lookup = dense.select("item_id", "pattern")
    dense_only = lookup(
        dense_pairs.join(
            join_common_groups(dense_pairs, sparse), EDGE_KEYS, "left_anti"
        ),
        pattern_lookup,
        "item_id",
    )
    dense_only = lookup(
        dense_only,
        pattern_lookup.toDF("neighbor_id", "neighbor_pattern"),
        "neighbor_id",
    ).withColumn("support", dense_support)
    ranked = top_neighbors(
        sparse_edges.drop("rank").union(_similarities(dense_only, "support")), size
    )
    return ranked.select(*EDGE_KEYS, "similarity", "rank", "support")


def find_dominant_groups(members: DataFrame) -> list[int]:
    """Return the largest groups, down to the last one that is cheaper as a dense column than expanded into pairs."""
    oversized = members.filter(
        F.col("group_size") > BLOCK_ROWS.of(members.sparkSession)
    )
    sizes = oversized.select("group_id", "group_size").distinct()
    largest = sizes.orderBy(F.desc("group_size"), "group_id").take(MAX_DOMINANT_GROUPS)
    if not largest:
        return []
    total_pairs = members.agg(F.sum(F.col("group_size").cast("double"))).first()[0]
    pair_counts = [size**2 for _, size in largest]
    reduces_cost = [
        count >= _DENSE_COLUMN_COST * (total_pairs - saved)
        for count, saved in zip(pair_counts, accumulate(pair_counts))
    ]
    return [group for i, (group, _) in enumerate(largest) if any(reduces_cost[i:])]


def _split_dense_sparse(
    vectors: DataFrame, dominant: list[int]
) -> tuple[DataFrame, list[str], DataFrame]:
    """Pivot the dominant groups into one row per item, with a ``pattern`` bitmask of its memberships.

    Returns the dense rows, the pivoted column names and the remaining sparse members.
    """
    is_dominant = F.col("group_id").isin(dominant)
    dense_cols = [f"anchor_{n}" for n in range(len(dominant))]
    dense = (
        vectors.filter(is_dominant)
        .groupBy("item_id")
        .pivot("group_id", dominant)
        .sum("value")
    )
    pattern = sum_columns(
        [
            F.shiftleft(F.isnotnull(name).cast("long"), n)
            for n, name in enumerate(dense_cols)
        ]
    )
    dense = (
        dense.toDF("item_id", *dense_cols)
        .withColumn("pattern", pattern)
        .fillna(0.0, dense_cols)
    )
    return materialize(dense), dense_cols, vectors.filter(~is_dominant)


def _compute_sparse_pairs(
    sparse: DataFrame, dense: DataFrame, dense_cols: list[str], terms: dict[str, Term]
) -> DataFrame:
    """Aggregate the pairs that share a non-dominant group, adding the dominant groups' contribution to ``dot``."""
    totals = pair_totals(
        materialize(
            lookup(sparse, dense, "item_id", "left").fillna(0, dense.columns[1:])
        ),
        terms,
    )
    products = (F.col(name) * F.col(f"neighbor_{name}") for name in dense_cols)
    return totals.withColumn("dot", sum_columns([F.col("dot"), *products]))


def _similarities(totals: DataFrame, *kept: str) -> DataFrame:
    return totals.select(*EDGE_KEYS, round_half_up("dot").alias("similarity"), *kept)


def _compute_dense_pairs(
    points: DataFrame,
    width: int,
    sparse: DataFrame,
    sparse_edges: DataFrame,
    size: int,
    share: float,
) -> DataFrame:
    """Find candidate pairs by searching the dense vectors.

    Only the item itself and its sparse partners can outrank its best dense-only pairs, which bounds the search depth.
    """
    partner_counts = sparse.groupBy("item_id").agg(
        F.sum(F.col("group_size") - 1).alias("partners")
    )
    thresholds = sparse_edges.filter(F.col("rank") == size).select(
        "item_id", "similarity"
    )
    query_cols = {
        "id": F.col("item_id"),
        "vector": F.col("query"),
        "depth": F.zeroifnull("partners") + size + 1,
        "floor": F.greatest(
            F.col("similarity") - TIE_TOLERANCE, F.lit(MIN_POSITIVE_SIMILARITY)
        ),
    }
    queries = (
        points.join(partner_counts, "item_id", "left")
        .join(thresholds, "item_id", "left")
        .withColumns(query_cols)
    )
    matches = top_k_matches(
        queries, points.withColumnRenamed("item_id", "id"), width, share
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(round_half_up("product").desc(), "match_id")
    )
    within_depth = (
        matches.join(queries.select("id", "depth"), "id")
        .withColumn("rank", rank)
        .filter("rank <= depth")
    )
    return materialize(
        within_depth.filter("id != match_id")
        .select("id", "match_id", "product")
        .toDF(*EDGE_KEYS, "dot")
    )
