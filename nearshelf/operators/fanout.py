"""Sparse matrix multiplication shared by training and recommendation.

In both cases an *owner* (an item, cart or user) has *seeds* (its raters or items), each seed joins
to a list, and the list entries are aggregated by owner and neighbor. Exploding the lists multiplies
the row count by the list length, so the exploded rows are never shuffled: the lists are sent to the
owner's task as arrays, then exploded and aggregated there.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.concurrency import concurrently
from nearshelf.functions.arrays import neighbor_entry
from nearshelf.operators.edge_kernels import TopKSelector, make_edge_traversal_kernel
from nearshelf.operators.owner_shards import OwnerShards
from nearshelf.operators.skew import fits_broadcast, lookup, task_count, should_shard
from nearshelf.settings import SHARD_ROWS, TASK_ROWS

# Size of a two-field list entry in a broadcast table, including its share of the row overhead.
ENTRY_BYTES = 32

# Shard sizing assumes this many seeds share each list. With no sharing, a shard is larger by this factor.
_SEEDS_PER_LIST = 4


@dataclass(frozen=True)
class Workload:
    """Estimated number of list entries the seeds expand to: the ``load`` per owner, its total and its maximum."""

    per_owner: DataFrame
    total: float
    largest: float

    @classmethod
    def measure(
        cls, seeds: DataFrame, owner: str, entries_per_seed: Column
    ) -> "Workload":
        """Estimate the workload by summing ``entries_per_seed`` for each owner."""
        loads = seeds.groupBy(owner).agg(
            F.sum(entries_per_seed.cast("double")).alias("load")
        )
        return cls(
            loads,
            *loads.agg(
                F.zeroifnull(F.sum("load")), F.zeroifnull(F.max("load"))
            ).first(),
        )

    def times(self, factor: float) -> "Workload":
        """Return the workload scaled by ``factor``."""
        loads = self.per_owner.withColumn("load", F.col("load") * factor)
        return Workload(loads, self.total * factor, self.largest * factor)


def fan_out(
    seeds: DataFrame,
    lists: DataFrame,
    *,
    on: Sequence[str],
    owner: str,
    totals: dict[str, Column],
    workload: Workload,
    list_entries: int,
    entries: dict[str, Column] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Join seeds to their lists, explode the entries and aggregate ``totals`` by owner and ``neighbor_id``.

    To handle skew, the seeds of a hot owner (one with too much work for a single task) are spread across
    many tasks, and only the partial aggregates are shuffled.

    :param lists: ``neighbors`` arrays, joined to the seeds using the join keys in ``on``
    :param workload: used to size tasks and detect hot owners
    :param list_entries: total number of entries across all lists; small lists are broadcast
    :param entries: optional arrays, one per field, to explode instead of the joined list
    :param keep: filter condition applied to the exploded rows
    """
    spark = seeds.sparkSession
    # One plain array per field takes half the space of an array of structs.
    fields = lists.schema["neighbors"].dataType.elementType.names
    flat_lists = lists.select(
        *on, *(F.col("neighbors")[field].alias(field) for field in fields)
    )
    can_broadcast = fits_broadcast(spark, list_entries * ENTRY_BYTES * len(fields) / 2)

    def explode_and_aggregate(
        seed_subset: DataFrame, load: float, by_owner: bool
    ) -> DataFrame:
        num_tasks = task_count(spark, load)
        if can_broadcast:
            partitioned = (
                seed_subset.repartition(num_tasks, owner)
                if by_owner
                else seed_subset.repartition(num_tasks, owner, *on)
            )
            joined = partitioned.join(
                F.broadcast(flat_lists), list(on), "left"
            ).withColumns(entries or {})
        else:
            joined = lookup(seed_subset, flat_lists, on, "left").withColumns(
                entries or {}
            )
            joined = joined.repartition(num_tasks, owner) if by_owner else joined
        indexed = joined.select(
            *seed_subset.columns,
            *fields[1:],
            F.posexplode(fields[0]).alias("_place", fields[0]),
        )
        exploded = indexed.withColumns(
            {field: F.get(field, "_place") for field in fields[1:]}
        )
        filtered = exploded if keep is None else exploded.filter(keep)
        return filtered.groupBy(owner, "neighbor_id").agg(
            *(agg_expr.alias(name) for name, agg_expr in totals.items())
        )

    skew_threshold = 2 * max(
        workload.total / task_count(spark, workload.total), TASK_ROWS.of(spark)
    )
    if workload.largest <= skew_threshold:
        return explode_and_aggregate(seeds, workload.total, by_owner=True)

    # Safe to collect: each hot owner exceeds one task's share, so there are fewer hot owners than tasks.
    load_by_hot_owner = dict(
        workload.per_owner.filter(F.col("load") > skew_threshold).collect()
    )
    is_hot = F.col(owner).isin(list(load_by_hot_owner))
    hot_load = sum(load_by_hot_owner.values())
    regular_totals = explode_and_aggregate(
        seeds.filter(~is_hot), workload.total - hot_load, by_owner=True
    )
    return regular_totals.unionByName(
        explode_and_aggregate(seeds.filter(is_hot), hot_load, by_owner=False)
    )


def aggregate_neighbors(
    seeds: DataFrame,
    lists: DataFrame,
    owner: str,
    totals: dict[str, Column],
    *,
    exclude_own: bool = False,
    follow: Column | None = None,
    leaders: TopKSelector | None = None,
    cut: Callable[[DataFrame], DataFrame] = lambda df: df,
    seeds_per_list: int = _SEEDS_PER_LIST,
) -> DataFrame:
    """Aggregate the outgoing edges of each owner's items by owner and destination ``item_id``.

    The aggregates can reference the seed columns, where ``item_id`` is the edge's source, and the edge's
    ``similarity``. Only seeds matching ``follow`` are traversed. With ``exclude_own``, all of the owner's
    items are excluded from the result, traversed or not: each seed also emits a sentinel entry for itself
    with a null similarity, which avoids joining the exploded rows back to the seeds.

    Callers that only need each owner's top items can also express their aggregates and top-k filter as ``leaders``.
    Unless the job is small, lists are then sent once per owner shard instead of once per seed (see ``owner_shards``).
    Rows aggregated outside the shards bypass ``leaders`` and are passed through ``cut`` instead.
    """
    (num_lists, num_entries), seed_counts = concurrently(
        seeds.sparkSession,
        lists.agg(F.count("*"), F.zeroifnull(F.sum(F.array_size("neighbors")))).first,
        lambda: Workload.measure(seeds, owner, F.lit(1)),
    )
    entries_per_seed = num_entries / max(num_lists, 1) + 1
    flat_lists = lists.select(
        "item_id", "neighbors.neighbor_id", "neighbors.similarity"
    )
    should_traverse = F.lit(True) if follow is None else follow
    entries = {
        field: F.when(should_traverse, F.col(field))
        for field in ("neighbor_id", "similarity")
    }
    if exclude_own:
        sentinel = F.array(neighbor_entry(F.col("item_id"), F.lit(None).cast("double")))
        lists = lists.withColumn("neighbors", F.concat("neighbors", sentinel))
        entries = {
            field: F.coalesce(values, sentinel[field])
            for field, values in entries.items()
        }
        totals = {**totals, "_is_own": F.bool_or(F.col("similarity").isNull())}

    def aggregate_by_join(seed_subset: DataFrame, subset_counts: Workload) -> DataFrame:
        candidates = fan_out(
            seed_subset,
            lists.select("item_id", "neighbors"),
            on=["item_id"],
            owner=owner,
            totals=totals,
            workload=subset_counts.times(entries_per_seed),
            list_entries=num_entries + 2 * num_lists,
            entries=entries,
        )
        if exclude_own:
            candidates = candidates.filter(~F.col("_is_own")).drop("_is_own")
        return cut(candidates.withColumnRenamed("neighbor_id", "item_id"))

    spark = seeds.sparkSession
    if leaders is None or not should_shard(
        spark,
        seed_counts.total * entries_per_seed,
        (num_entries + 2 * num_lists) * ENTRY_BYTES,
    ):
        return aggregate_by_join(seeds, seed_counts)
    flagged_seeds = seeds.filter(F.isnotnull("item_id")).withColumn(
        "followed", should_traverse.eqNullSafe(True)
    )
    shards = OwnerShards.of(
        flagged_seeds, owner, seeds_per_list * SHARD_ROWS.of(spark) / entries_per_seed
    )
    id_columns = {name: F.col(name).cast("long") for name in (owner, "item_id")}
    schema = (
        aggregate_by_join(seeds.limit(0), seed_counts.times(0))
        .withColumns(id_columns)
        .schema.toNullable()
        .toDDL()
    )
    top_items = shards.meet(
        flat_lists.filter("size(neighbor_id) > 0"),
        make_edge_traversal_kernel(owner, leaders, exclude_own),
        schema,
    )
    if shards.rest is None:
        return top_items
    return top_items.unionByName(
        aggregate_by_join(shards.rest, Workload.measure(shards.rest, owner, F.lit(1)))
    )
