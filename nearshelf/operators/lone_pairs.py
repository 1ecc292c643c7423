"""Strategies for pruning candidate pairs within one very large group when the caller does not need them all.

A *single-group pair* is two items that have only this group in common. Each strategy takes the group's members and
assigns each one a ``block`` and a range of blocks to compare against (``first_block`` to ``last_block``), with
``group_size`` set to the number of members compared against. Only values of the same sign can have a positive
product, so positive members go in blocks 1, 2, ... and negative members in blocks -1, -2, ...
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.operators.ordering import with_row_number
from nearshelf.operators.skew import block_count, get_block_id, lookup, with_group_size
from nearshelf.sources.scratch import materialize

# Blocks of ranked members are smaller than regular blocks by this factor.
_RANKED_BLOCK_DIVISOR = 16


def _split_by_sign(members: DataFrame) -> DataFrame:
    sign_and_magnitude = {
        "side": F.signum("value").cast("long"),
        "height": F.abs("value"),
    }
    return members.filter(F.col("value") != 0).withColumns(sign_and_magnitude)


def _with_block_range(
    members: DataFrame, block_number: Column, last_block_number: Column, block_rows: int
) -> DataFrame:
    sign = F.col("side")
    return members.withColumns(
        {
            "block": sign * block_number,
            "first_block": sign,
            "last_block": sign * last_block_number,
            "group_size": last_block_number * block_rows,
        }
    )


@dataclass(frozen=True)
class SkipSingleGroupPairs:
    """Strategy for callers that require at least two common groups."""

    def arrange(
        self, members: DataFrame, other_members: DataFrame, block_rows: int
    ) -> DataFrame:
        """Return an empty block assignment so that no pairs are generated."""
        return _with_block_range(
            _split_by_sign(members), F.lit(1), F.lit(1), block_rows
        ).filter(F.lit(False))


@dataclass(frozen=True)
class ThresholdSingleGroupPairs:
    """Strategy for callers that require a product of at least ``threshold``. Values must be in [-1, 1]."""

    threshold: float

    def arrange(
        self, members: DataFrame, other_members: DataFrame, block_rows: int
    ) -> DataFrame:
        """Assign blocks only to members whose absolute value is at least the threshold."""
        eligible = with_group_size(
            _split_by_sign(members)
            .filter(F.col("height") >= self.threshold)
            .drop("group_size"),
            "side",
        )
        block_number = get_block_id("item_id", "group_size", block_rows) + 1
        return _with_block_range(
            eligible, block_number, block_count("group_size", block_rows), block_rows
        )


@dataclass(frozen=True)
class TopKSingleGroupPairs:
    """Strategy for callers that keep each item's top ``count`` positive totals, breaking ties by smaller id.

    The caller may treat products within ``resolution`` of each other as tied.
    """

    count: int
    resolution: float = 1e-9

    def arrange(
        self, members: DataFrame, other_members: DataFrame, block_rows: int
    ) -> DataFrame:
        """Assign block ranges so that each member is compared only with the top-ranked members of the same sign.

        Members are ranked by descending absolute value, then by id, so an item's products with them decrease in
        rank order. Its search depth exceeds the number of partners it has through other groups by ``count``, so
        its best single-group pairs lie within that depth, unless the caller's rounding turns a later, smaller
        product into a tie. It is therefore compared with one extra block, and falls back to all blocks if its
        products do not drop by more than the resolution across that block. Members tied for the maximum value
        need no such margin among themselves, as they are already in id order.
        """
        block_rows = max(block_rows // _RANKED_BLOCK_DIVISOR, 1)
        ranked = with_row_number(
            _split_by_sign(members), ["side"], [F.desc("height"), "item_id"]
        )
        ranked = materialize(
            ranked.withColumn("step", F.ceil(F.col("position") / block_rows))
        )

        partner_counts = other_members.groupBy("item_id").agg(
            F.sum("group_size").alias("partners")
        )
        search_depth = F.zeroifnull("partners") + self.count + 1
        with_bounds = ranked.join(partner_counts, "item_id", "left").withColumn(
            "spare", F.ceil(search_depth / block_rows) + 1
        )
        with_bounds = lookup(
            with_bounds.join(_summarize_by_sign(ranked), "side"),
            _compute_block_bounds(ranked),
            ["side", "spare"],
            "left",
        )

        product_gap = F.col("height") * (
            F.col("top") - F.least("beyond", F.zeroifnull("runner_up"))
        )
        last_block_number = F.when(
            product_gap > 2 * self.resolution, F.col("spare")
        ).otherwise(F.col("steps"))
        return _with_block_range(
            with_bounds, F.col("step"), last_block_number, block_rows
        )


def _summarize_by_sign(ranked: DataFrame) -> DataFrame:
    """Return the block count and the second-largest distinct absolute value for each sign."""
    max_by_sign = ranked.groupBy("side").agg(F.max("height").alias("peak"))
    second_largest = F.max(F.when(F.col("height") < F.col("peak"), F.col("height")))
    grouped = ranked.join(F.broadcast(max_by_sign), "side").groupBy("side")
    return F.broadcast(
        grouped.agg(F.max("step").alias("steps"), second_largest.alias("runner_up"))
    )


def _compute_block_bounds(ranked: DataFrame) -> DataFrame:
    """Return the maximum absolute value in each block (``top``) and in the next block (``beyond``).

    The block number is aliased to ``spare`` for joining to each member's extra block.
    """
    block_max = ranked.groupBy("side", F.col("step").alias("spare")).agg(
        F.max("height").alias("top")
    )
    next_block_max = block_max.select(
        "side", (F.col("spare") - 1).alias("spare"), F.col("top").alias("beyond")
    )
    return block_max.join(next_block_max, ["side", "spare"])


SingleGroupPairStrategy = (
    SkipSingleGroupPairs | ThresholdSingleGroupPairs | TopKSingleGroupPairs
)


def get_strategy_for_support(min_groups: int) -> SingleGroupPairStrategy | None:
    """Return the pruning strategy, if any, for callers that require at least ``min_groups`` common groups."""
    return SkipSingleGroupPairs() if min_groups > 1 else None
