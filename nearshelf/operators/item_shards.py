"""Aggregate item pairs over their common raters when the ratings are too large to broadcast.

Joining a user's ratings to each item they rated would shuffle them once per rating. Instead, items are partitioned
into *shards*, and a user's ratings are compressed and sent once to every shard that holds one of their items. Each
shard's task aggregates a few items at a time and returns only the requested pairs, so no others are shuffled or
spilled. Shards follow ``item_layout`` if the item ids can be broadcast, and are hash-partitioned by id otherwise.

A *hot* item would pull most users into one task, so it is not assigned to a shard. A pair of a hot and a regular item
is aggregated in the regular item's shard, which has all their common raters. Pairs of hot items are aggregated
map-side, before the groups are sent, and only partial aggregates are shuffled. Without a layout they use a self-join.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.operators import pair_kernels, parcels, profile_kernels
from nearshelf.operators.item_layout import build_shard_layout
from nearshelf.operators.skew import fits_broadcast, lookup
from nearshelf.settings import SHARD_ROWS
from nearshelf.sources.scratch import materialize

# An item is hot if its load exceeds this fraction of SHARD_ROWS.
_HOT_FRACTION = 0.25

# Number of member rows that one task sorts and serializes, as a fraction of SHARD_ROWS.
_SOURCE_FRACTION = 0.25


@dataclass(frozen=True)
class _EncodedGroups:
    """Materialized parcels from ``profile_kernels.make_group_encoder``, with the item ``catalog`` and ``loads``."""

    groups: DataFrame
    catalog: Broadcast
    loads: np.ndarray


@dataclass(frozen=True)
class ItemShards:
    """Materialized ``members`` (see ``pairs``), their row count and the assignment of their items to shards.

    If ``half_life`` is set, members also have an ``age`` column and their values are weighted by ``apply_time_decay``.
    Group ids are not sent to the shards unless they are copied to an ``owner`` column, which shards read as ``owners``.
    """

    members: DataFrame
    rows: int
    shards: int
    hot: list[int]
    loads: DataFrame
    half_life: int | None

    @classmethod
    def of(cls, members: DataFrame, half_life: int | None = None) -> "ItemShards":
        """Plan the fewest shards that satisfy the size limit, given that a group is sent at most once per shard."""
        spark = members.sparkSession
        max_shard_rows = SHARD_ROWS.of(spark)
        size_histogram = members.groupBy("group_size").count().collect()

        def estimate_required_shards(num_shards: float) -> int:
            replicated_rows = sum(
                count * min(size, num_shards) for size, count in size_histogram
            )
            return max(
                math.ceil(replicated_rows / max_shard_rows),
                spark.sparkContext.defaultParallelism,
            )

        num_shards = estimate_required_shards(math.inf)
        while (required_shards := estimate_required_shards(num_shards)) < num_shards:
            num_shards = required_shards
        loads = members.groupBy("item_id").agg(
            F.sum(F.least("group_size", F.lit(num_shards))).alias("load")
        )
        loads = materialize(
            loads.withColumn("item_id", F.col("item_id").cast("long")),
            release_shuffles=True,
        )
        hot_item_ids = [
            item_id
            for item_id, _ in loads.filter(
                F.col("load") > _HOT_FRACTION * max_shard_rows
            ).collect()
        ]
        return cls(
            members.drop("group_size"),
            sum(count for _, count in size_histogram),
            num_shards,
            hot_item_ids,
            loads,
            half_life,
        )

    def is_hot(self) -> Column:
        """Return a condition that is true when ``item_id`` is hot."""
        return F.col("item_id").isin(self.hot)

    def shard(self) -> Column:
        """Return the shard id expression for ``item_id``."""
        return F.when(self.is_hot(), pair_kernels.HOT_SHARD).otherwise(
            parcels.get_shard_id("item_id", self.shards)
        )

    def by_group(self, members: DataFrame) -> DataFrame:
        """Repartition members by ``group_id`` and add the ``shard`` column."""
        partitioned = members.repartition(self._source_tasks(), "group_id")
        return partitioned.withColumn(
            "item_id", F.col("item_id").cast("long")
        ).withColumn("shard", self.shard())

    def dealt(self, items: DataFrame) -> tuple[DataFrame, pair_kernels.ShardReader]:
        """Serialize the groups into per-shard parcels and return them with a matching reader.

        :param items: ``loads`` plus any item attribute columns
        """
        return self._dealt(items, self._coded(items))

    def _dealt(
        self, items: DataFrame, encoded: _EncodedGroups | None
    ) -> tuple[DataFrame, pair_kernels.ShardReader]:
        if encoded:
            return self._by_layout(encoded)
        members = apply_time_decay(self.members, self.half_life)
        attributes = items.drop("item_id", "load").columns
        groups = self.by_group(
            members
            if items is self.loads
            else lookup(members, items.drop("load"), "item_id")
        )
        serialized = groups.mapInArrow(pair_kernels.pack_groups, parcels.PARCEL_SCHEMA)
        return serialized, pair_kernels.make_group_reader(attributes, self.hot)

    def pair_totals(
        self,
        terms: Sequence[str] = ("dot",),
        items: DataFrame | None = None,
        *,
        unit: bool = False,
        half: bool = False,
        choose: pair_kernels.PairSelector | None = None,
        rank_hot: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Compute ``common_raters`` and the sums in ``terms`` per ``(item_id, neighbor_id)``, excluding self-pairs.

        :param items: items to include. Each attribute ``x`` is returned as ``x`` and ``neighbor_x``.
        :param unit: divide each value by its item's ``norm`` attribute. Unnormalized values compress much better.
        :param half: return each pair once, with the smaller id as ``item_id``
        :param choose: selects the pairs that must be returned (default: all). It may see only a subset of an item's
            pairs at a time, so the caller must apply the final filter.
        :param rank_hot: applies that final filter and adds a ``rank``. Only hot items' pairs are shuffled for it. All
            others are complete within their shard and are ranked there in the order returned by ``choose``.
        """
        items = (
            self.loads
            if items is None
            else materialize(self.loads.join(items, "item_id"), release_shuffles=True)
        )
        attribute_types = dict(items.drop("item_id", "load").dtypes)
        encoded = self._coded(items)
        serialized, reader = self._dealt(items, encoded)

        column_types = dict.fromkeys(
            ["item_id", "neighbor_id", "common_raters"], "bigint"
        ) | dict.fromkeys(terms, "double")
        column_types |= {
            prefix + name: dtype
            for name, dtype in attribute_types.items()
            for prefix in ("", "neighbor_")
        }
        schema = ", ".join(map(" ".join, column_types.items()))
        sides = ["hot"] if rank_hot else pair_kernels.SIDES
        kernel = pair_kernels.make_pair_totals_kernel(
            reader, list(column_types), unit, half, choose, sides
        )
        totals = parcels.deliver(serialized, self.shards, kernel, schema)
        if len(self.hot) > 1 and encoded:
            hot_reader = pair_kernels.make_hot_item_reader(
                encoded.catalog, self.hot, self.half_life
            )
            partial_totals = encoded.groups.mapInArrow(
                pair_kernels.make_pair_totals_kernel(
                    hot_reader, list(column_types), unit, half, None
                ),
                schema,
            )
            totals = totals.unionByName(
                _merge_partial_totals(partial_totals, ["common_raters", *terms])
            )
        elif len(self.hot) > 1:
            totals = totals.unionByName(
                _aggregate_pairs_by_join(
                    self._hot_members(items, unit), terms, list(attribute_types), half
                )
            )
        if not rank_hot:
            return totals
        kernel = pair_kernels.make_pair_totals_kernel(
            reader, [*column_types, "rank"], unit, half, choose, ["own"]
        )
        ranked = parcels.deliver(
            serialized, self.shards, kernel, f"{schema}, rank bigint"
        )
        return (
            ranked.union(rank_hot(totals).select(*ranked.columns))
            if self.hot
            else ranked
        )

    def _hot_members(self, items: DataFrame, unit: bool) -> DataFrame:
        members = apply_time_decay(self.members, self.half_life).filter(self.is_hot())
        members = members.join(
            F.broadcast(items.filter(self.is_hot()).drop("load")), "item_id"
        )
        return (
            members.withColumn("value", F.col("value") / F.col("norm"))
            if unit
            else members
        )

    def _source_tasks(self) -> int:
        spark = self.members.sparkSession
        return max(
            math.ceil(self.rows / (_SOURCE_FRACTION * SHARD_ROWS.of(spark))),
            spark.sparkContext.defaultParallelism,
        )

    def _coded(self, items: DataFrame) -> _EncodedGroups | None:
        """Partition by group and dictionary-encode item ids, or return None if ``items`` is too large to broadcast."""
        if not fits_broadcast(
            items.sparkSession, 8 * len(items.columns) * items.count()
        ):
            return None
        table = items.withColumnRenamed("item_id", "id").toArrow().sort_by("id")
        item_columns = {name: table[name].to_numpy() for name in table.column_names}
        loads = item_columns.pop("load")
        catalog = items.sparkSession.sparkContext.broadcast(item_columns)
        partitioned = self.members.repartition(self._source_tasks(), "group_id")
        groups = partitioned.mapInArrow(
            profile_kernels.make_group_encoder(catalog), parcels.PARCEL_SCHEMA
        )
        return _EncodedGroups(
            materialize(groups, release_shuffles=True), catalog, loads
        )

    def _by_layout(
        self, encoded: _EncodedGroups
    ) -> tuple[DataFrame, pair_kernels.ShardReader]:
        """Serialize the groups for shards that co-locate related items, and return the parcels and their reader."""
        is_hot = np.isin(encoded.catalog.value["id"], self.hot)
        layout = build_shard_layout(
            encoded.groups, self._source_tasks(), encoded.loads, is_hot, self.shards
        )
        serialized = encoded.groups.mapInArrow(
            profile_kernels.make_profile_serializer(layout), parcels.PARCEL_SCHEMA
        )
        return serialized, pair_kernels.make_profile_reader(
            encoded.catalog, layout, self.half_life
        )


def apply_time_decay(members: DataFrame, half_life: int | None) -> DataFrame:
    """Decay ``value`` exponentially by ``age``, or return the members unchanged if ``half_life`` is None."""
    if half_life is None:
        return members
    return members.withColumn(
        "value", F.col("value") * F.pow(0.5, F.col("age") / half_life)
    ).drop("age")


def _merge_partial_totals(
    partial_totals: DataFrame, sum_columns: list[str]
) -> DataFrame:
    pair_keys = ["item_id", "neighbor_id"]
    agg_exprs = [
        (F.sum if name in sum_columns else F.max)(name).alias(name)
        for name in partial_totals.drop(*pair_keys).columns
    ]
    return partial_totals.groupBy(*pair_keys).agg(*agg_exprs)


def _aggregate_pairs_by_join(
    members: DataFrame, terms: Sequence[str], attributes: list[str], half: bool
) -> DataFrame:
    renames = {"item_id": "neighbor_id"} | {
        name: f"neighbor_{name}" for name in ["value", *attributes]
    }
    item_id = F.col("item_id")
    neighbor_id = F.col("neighbor_id")
    joined = members.join(members.withColumnsRenamed(renames), "group_id")
    sum_exprs = [
        F.sum(pair_kernels.TERMS[name](F.col("value"), F.col("neighbor_value"))).alias(
            name
        )
        for name in terms
    ]
    attribute_exprs = [
        F.max(prefix + name).alias(prefix + name)
        for name in attributes
        for prefix in ("", "neighbor_")
    ]
    pairs = joined.filter(
        item_id < neighbor_id if half else item_id != neighbor_id
    ).groupBy(item_id, neighbor_id)
    return pairs.agg(F.count("*").alias("common_raters"), *sum_exprs, *attribute_exprs)
