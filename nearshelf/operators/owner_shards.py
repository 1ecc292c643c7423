"""Co-locate each owner's rows with item data that is too large to broadcast.

A join would shuffle an item's list or vector once per row that references it. Instead, owners (e.g. users) are
partitioned into *shards*, and each item's row is sent once, compressed, to every shard that references it.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.operators import parcels
from nearshelf.sources.scratch import materialize


@dataclass(frozen=True)
class OwnerShards:
    """Rows sharded by owner.

    ``packed`` holds the rows serialized as parcels, ``routes`` maps each item to its shards, and ``rest`` holds
    any rows left unsharded because their owner is null or a hot key.
    """

    shards: int
    packed: DataFrame
    routes: DataFrame
    rest: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        owner_col: str,
        rows_per_shard: float,
        by_range: bool = False,
    ) -> "OwnerShards":
        """Partition rows with an ``item_id`` into shards of about ``rows_per_shard``. The input is read several times.

        With ``by_range``, shards hold ascending ranges of owners.
        """
        hot_owners_agg = F.collect_list(
            F.when(F.col("count") > rows_per_shard / 4, F.col(owner_col))
        )
        summary_aggs = [
            F.zeroifnull(F.sum("count")),
            hot_owners_agg,
            F.bool_or(F.isnull(owner_col)),
        ]
        total_rows, hot_owners, has_null = (
            rows.groupBy(owner_col).count().agg(*summary_aggs).first()
        )
        num_shards = max(
            math.ceil(total_rows / rows_per_shard),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        is_unsharded = F.isnull(owner_col) | F.col(owner_col).isin(hot_owners)
        shard_id = parcels.get_shard_id(owner_col, num_shards)
        if by_range:
            quantiles = [i / num_shards for i in range(num_shards)]
            lower_bounds = (
                rows.agg(
                    F.percentile_approx(owner_col, quantiles, 20 * num_shards)
                ).first()[0]
                or []
            )
            shard_id = parcels.get_range_index(owner_col, lower_bounds[1:])
        sharded_rows = rows.filter(~is_unsharded).withColumns(
            {name: F.col(name).cast("long") for name in (owner_col, "item_id")}
        )
        return cls(
            num_shards,
            materialize(
                parcels.packed(
                    sharded_rows.withColumn("shards", F.array(shard_id)), "rows"
                )
            ),
            materialize(
                get_item_shard_routes(sharded_rows, shard_id), release_shuffles=True
            ),
            rows.filter(is_unsharded) if hot_owners or has_null else None,
        )

    def meet(self, items: DataFrame, kernel: parcels.Kernel, schema: str) -> DataFrame:
        """Run a kernel on each shard's ``rows`` parcels and the parcels of the ``items`` they reference."""
        routed = items.withColumn("item_id", F.col("item_id").cast("long")).join(
            self.routes, "item_id"
        )
        return parcels.deliver(
            self.packed.union(parcels.packed(routed, "items")),
            self.shards,
            kernel,
            schema,
        )


def get_item_shard_routes(rows: DataFrame, shard_id: Column) -> DataFrame:
    """Map each ``item_id`` to the ``shards`` whose rows reference it."""
    item_shards = rows.select("item_id", shard_id.alias("shard")).repartition("item_id")
    return item_shards.groupBy("item_id").agg(F.collect_set("shard").alias("shards"))
