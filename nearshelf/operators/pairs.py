"""Pairwise aggregations over the groups (users or carts) that two items have in common.

The input, *members*, is a sparse matrix with columns ``group_id, item_id, value, group_size``. Any additional
column is treated as an item attribute and is returned for both sides, as ``x`` and ``neighbor_x``.

A group of n items contributes to n squared totals. Three optimizations limit the cost while keeping results exact:

* Groups are never exploded into pair rows before a shuffle. Their items are sent in packed blocks of bounded size
  to the task that owns an item, and are aggregated there (see ``fanout``).
* A popular item is split across many tasks, which shuffle only their partial aggregates.
* A dominant group, one that would cost more than all others combined, is not expanded. Its values become an item
  attribute, whose contribution is added to every pair found through another group. Pairs that share only the
  dominant group are generated only if the caller needs them (see ``lone_pairs``).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.concurrency import concurrently
from nearshelf.operators.fanout import Workload, fan_out
from nearshelf.operators.lone_pairs import SingleGroupPairStrategy
from nearshelf.operators.model import EDGE_KEYS
from nearshelf.operators.skew import (
    block_count,
    get_block_id,
    lookup,
    repartition_for_fanout,
)
from nearshelf.settings import BLOCK_ROWS
from nearshelf.sources.scratch import materialize

Term = Callable[[Column, Column], Column]

_RESERVED_COLUMNS = (
    "group_id",
    "item_id",
    "value",
    "group_size",
    "block",
    "first_block",
    "last_block",
)


def product(own: Column, other: Column) -> Column:
    """Return one group's contribution to a dot product."""
    return own * other


def one(own: Column, other: Column) -> Column:
    """Return 1 when both values are non-null, so that the sum counts common groups."""
    return F.when(own.isNotNull() & other.isNotNull(), F.lit(1))


def _with_anchor(members: DataFrame, is_in_group: Column) -> DataFrame:
    """Add an ``anchor`` attribute with the item's value in the selected group, or null if it is not a member."""
    anchors = members.filter(is_in_group).select(
        "item_id", F.col("value").alias("anchor")
    )
    return lookup(members, anchors, "item_id", "left")


def pair_totals(
    members: DataFrame,
    terms: dict[str, Term],
    *,
    half: bool = False,
    only: str | None = None,
    lone_pairs: SingleGroupPairStrategy | None = None,
) -> DataFrame:
    """Sum each term over the common groups of each ``(item_id, neighbor_id)`` pair, excluding self-pairs.

    :param members: the sparse matrix; it is read several times, so it should be materialized
    :param terms: functions of the two items' values in one group, keyed by output column
    :param half: return each pair once, with the smaller id as ``item_id``
    :param only: a boolean attribute that filters the ``item_id`` side. Items in an unexpanded dominant
        group are also included, with the attribute set to true.
    :param lone_pairs: selects which pairs with a single common group must be returned; defaults to all
    """
    block_rows = BLOCK_ROWS.of(members.sparkSession)
    group_size = F.col("group_size")
    (entry_count, max_group_size, largest_group_id), workload = concurrently(
        members.sparkSession,
        members.agg(
            F.count("*"),
            F.zeroifnull(F.max(group_size)),
            F.max_by("group_id", group_size),
        ).first,
        lambda: Workload.measure(
            members.filter(only) if only else members, "item_id", group_size
        ),
    )
    if (
        lone_pairs is None
        or max_group_size <= block_rows
        or 2 * max_group_size**2 <= workload.total
    ):
        return _sum_terms(
            _assign_blocks(members, block_rows),
            terms,
            entry_count,
            workload,
            half,
            only,
        )

    is_dominant = F.col("group_id") == largest_group_id
    anchored = _with_anchor(members, is_dominant)
    if only:
        anchored = anchored.withColumn(only, F.col(only) | F.col("anchor").isNotNull())
    regular_members = _assign_blocks(anchored.filter(~is_dominant), block_rows)
    dominant_members = lone_pairs.arrange(
        anchored.filter(is_dominant), members.filter(~is_dominant), block_rows
    )
    # The dominant group is only used to generate pairs. Its term is added below, once per pair, from the anchors.
    placeholders = dominant_members.withColumn(
        "value", F.lit(None).cast("double")
    ).select(*regular_members.columns)
    blocked = materialize(regular_members.union(placeholders))
    workload = Workload.measure(
        blocked.filter(only) if only else blocked, "item_id", group_size
    )
    totals = _sum_terms(blocked, terms, entry_count, workload, half, only)
    own = F.col("anchor")
    other = F.col("neighbor_anchor")
    both_in_dominant = own.isNotNull() & other.isNotNull()
    final_totals = {
        name: F.zeroifnull(name)
        + F.when(both_in_dominant, term(own, other)).otherwise(0)
        for name, term in terms.items()
    }
    return totals.withColumns(final_totals).drop("anchor", "neighbor_anchor")


def complete_dot_products(pairs: DataFrame, remaining_members: DataFrame) -> DataFrame:
    """Add the contribution of the remaining vector entries to each pair's partial ``dot``."""
    remaining_dot = F.sum(F.col("short_value") * F.col("long_value")).alias("addition")
    remaining_dots = (
        join_common_groups(pairs, remaining_members)
        .groupBy(*EDGE_KEYS)
        .agg(remaining_dot)
    )
    dot = F.col("dot") + F.zeroifnull("addition")
    return (
        pairs.join(remaining_dots, EDGE_KEYS, "left")
        .withColumn("dot", dot)
        .drop("addition")
    )


def join_common_groups(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row with both values per pair and common group, expanding only the pair's shorter vector."""
    entries = materialize(members.select("item_id", "group_id", "value"))
    lengths = entries.groupBy("item_id").agg(F.count("*").alias("length"))
    with_lengths = lookup(pairs.select(*EDGE_KEYS), lengths, "item_id")
    with_lengths = lookup(
        with_lengths, lengths.toDF("neighbor_id", "neighbor_length"), "neighbor_id"
    )
    ids_by_length = F.when(
        F.col("length") <= F.col("neighbor_length"), F.array(*EDGE_KEYS)
    ).otherwise(F.array(*reversed(EDGE_KEYS)))
    oriented = repartition_for_fanout(with_lengths, *EDGE_KEYS).select(
        *EDGE_KEYS,
        ids_by_length[0].alias("short_id"),
        ids_by_length[1].alias("long_id"),
    )

    short_entries = lookup(
        oriented, entries.toDF("short_id", "group_id", "short_value"), "short_id"
    )
    return lookup(
        short_entries,
        entries.toDF("long_id", "group_id", "long_value"),
        ["long_id", "group_id"],
    )


def _assign_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign each member to a block within its group, and set its join range to all of that group's blocks."""
    return members.withColumns(
        {
            "block": get_block_id("item_id", "group_size", block_rows),
            "first_block": F.lit(0).cast("long"),
            "last_block": block_count("group_size", block_rows) - 1,
        }
    )


def _sum_terms(
    blocked: DataFrame,
    terms: dict[str, Term],
    entry_count: int,
    workload: Workload,
    half: bool,
    only: str | None,
) -> DataFrame:
    attributes = [name for name in blocked.columns if name not in _RESERVED_COLUMNS]
    neighbor_struct = F.struct(
        F.col("item_id").alias("neighbor_id"),
        *(F.col(name).alias(f"neighbor_{name}") for name in ["value", *attributes]),
    )
    block_keys = ["group_id", "block"]
    neighbor_lists = (
        blocked.repartition(*block_keys)
        .groupBy(*block_keys)
        .agg(F.collect_list(neighbor_struct).alias("neighbors"))
    )
    seeds = (blocked.filter(only) if only else blocked).select(
        "group_id",
        "item_id",
        "value",
        *attributes,
        F.explode(F.sequence("first_block", "last_block")).alias("block"),
    )
    aggregations = {
        name: F.sum(term(F.col("value"), F.col("neighbor_value")))
        for name, term in terms.items()
    }
    aggregations |= {
        prefix + name: F.max(prefix + name)
        for name in attributes
        for prefix in ("", "neighbor_")
    }
    item = F.col("item_id")
    neighbor = F.col("neighbor_id")
    return fan_out(
        seeds,
        neighbor_lists,
        on=block_keys,
        owner="item_id",
        totals=aggregations,
        workload=workload,
        list_entries=entry_count,
        keep=item < neighbor if half else item != neighbor,
    )
