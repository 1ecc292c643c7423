"""All-pairs similarity search: find item pairs above a threshold without computing the full similarity matrix.

Each search generates candidate pairs from a subset of the data and then computes their exact similarity.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numbers import round_half_up
from nearshelf.operators.fanout import ENTRY_BYTES
from nearshelf.operators.item_shards import ItemShards
from nearshelf.operators.lone_pairs import ThresholdSingleGroupPairs
from nearshelf.operators.model import EDGE_KEYS
from nearshelf.operators.nearest import find_dominant_groups
from nearshelf.operators.pairs import complete_dot_products, pair_totals, product
from nearshelf.operators.parcels import Arrays
from nearshelf.operators.ratings import USER_ITEM_KEYS, filter_valid_ratings
from nearshelf.operators.similarity import MIN_NORM, build_centered_members
from nearshelf.operators.skew import (
    NARROW_ROW_BYTES,
    fits_broadcast,
    lookup,
    matching,
    with_group_size,
)
from nearshelf.sources.scratch import materialize

# Floating-point tolerance, so that a pair exactly at the threshold is not dropped.
_TOLERANCE = 1e-8

# Fraction of all ratings, taken from the most active raters, that candidate generation tries to skip.
_TAIL_FRACTION = 0.12


def _find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return a superset of the pairs that meet the threshold, with their exact cosine as ``dot`` and both norms.

    Uses prefix filtering (Bayardo et al., 2007). The few largest groups generate most of the pairs. An item's
    entries in those groups form its *tail*, which is skipped if its norm is below the threshold. By the
    Cauchy-Schwarz inequality, two tails contribute at most the product of their norms, so the prefixes must
    contribute the rest. The full dot product is computed only for the few pairs that pass this bound.
    """
    size_cutoff = members.agg(
        F.percentile_approx("group_size", 1 - _TAIL_FRACTION, 100)
    ).first()[0]
    in_tail = F.col("group_size") >= F.lit(size_cutoff)
    square = F.col("value") * F.col("value")
    norms = members.groupBy("item_id").agg(
        F.sqrt(F.sum(square)).alias("norm"),
        F.sqrt(F.sum(F.when(in_tail, square).otherwise(0.0))).alias("tail"),
    )
    norms = materialize(
        norms.filter(F.col("norm") >= MIN_NORM).withColumn(
            "tail", F.col("tail") / F.col("norm")
        )
    )
    vectors = lookup(
        members, norms, "item_id", other_bytes=norms.count() * NARROW_ROW_BYTES
    )
    vectors = vectors.withColumn("value", F.col("value") / F.col("norm"))
    min_cosine = threshold - _TOLERANCE

    def is_candidate(pairs: Arrays) -> np.ndarray:
        tail = pairs["tail"]
        neighbor_tail = pairs["neighbor_tail"]
        return ~(
            pairs["dot"]
            + np.where(
                np.fmin(tail, neighbor_tail) < min_cosine, tail * neighbor_tail, 0
            )
            < min_cosine
        )

    if fits_broadcast(
        members.sparkSession, 2 * ENTRY_BYTES * members.count()
    ) or find_dominant_groups(members):
        prefixes = materialize(vectors.filter(~in_tail | (F.col("tail") >= min_cosine)))
        prefix_totals = pair_totals(
            prefixes,
            {"dot": product},
            half=True,
            lone_pairs=ThresholdSingleGroupPairs(min_cosine),
        )
    else:
        retained_tails = matching(
            members.filter(in_tail),
            norms.filter(F.col("tail") >= min_cosine),
            ["item_id"],
        )
        shards = ItemShards.of(
            members.filter(~in_tail).unionByName(materialize(retained_tails))
        )
        prefix_totals = shards.pair_totals(
            items=norms, unit=True, half=True, choose=is_candidate
        ).drop("common_raters")
    tail_bound = F.when(
        F.least("tail", "neighbor_tail") < min_cosine,
        F.col("tail") * F.col("neighbor_tail"),
    ).otherwise(0.0)
    candidates = materialize(
        prefix_totals.filter(F.col("dot") + tail_bound >= min_cosine)
    )
    completed_pairs = complete_dot_products(
        candidates.filter(tail_bound > 0), vectors.filter(in_tail)
    )
    return candidates.filter(tail_bound == 0).unionByName(completed_pairs)


def find_similar_pairs(ratings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return all item pairs whose adjusted cosine is at least the positive ``threshold``. The search is exact."""
    if threshold <= 0:
        raise ValueError(f"threshold must be above 0, not {threshold}")
    members = build_centered_members(ratings).filter(F.col("value") != 0)
    pairs = _find_candidate_pairs(members, threshold).select(
        *EDGE_KEYS, round_half_up("dot").alias("similarity")
    )
    return pairs.filter(F.col("similarity").between(threshold, 1))


def find_overlapping_audiences(
    log: DataFrame, threshold: float = 0.5, min_audience: int = 5
) -> DataFrame:
    """Return all item pairs whose audiences have a Jaccard ``overlap`` of at least ``threshold``. The search is exact.

    An overlap of t implies a cosine of at least 2t / (1 + t) between the membership vectors, whose squared
    norms are the audience sizes.
    """
    if threshold <= 0:
        raise ValueError(f"threshold must be above 0, not {threshold}")
    audiences = materialize(
        filter_valid_ratings(log).select(*USER_ITEM_KEYS).distinct()
    ).withColumnRenamed("user_id", "group_id")
    eligible_items = (
        audiences.groupBy("item_id").count().filter(F.col("count") >= min_audience)
    )
    members = lookup(
        with_group_size(audiences, "group_id"), eligible_items, "item_id", "left_semi"
    )
    pairs = _find_candidate_pairs(
        materialize(members).withColumn("value", F.lit(1.0)),
        2 * threshold / (1 + threshold),
    )
    norm = F.col("norm")
    neighbor_norm = F.col("neighbor_norm")
    intersection_size = F.rint(F.col("dot") * norm * neighbor_norm)
    overlap = intersection_size / (
        F.rint(norm * norm + neighbor_norm * neighbor_norm) - intersection_size
    )
    return pairs.select(*EDGE_KEYS, overlap.alias("overlap")).filter(
        F.col("overlap") >= threshold
    )
