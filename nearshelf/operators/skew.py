"""Joins and task sizing for skewed data, where one key accounts for a large fraction of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.functions.numbers import as_column
from nearshelf.settings import (
    BROADCAST_BYTES,
    SHARD_ROWS,
    SHUFFLE_PARTITIONS,
    TASK_ROWS,
)

# Estimated size of a narrow row in a broadcast hash table.
NARROW_ROW_BYTES = 96

# Maximum task count for a fan-out step, as a multiple of the session's shuffle partitions.
MAX_TASK_FACTOR = 16

# Above this fraction of one shard, the gain from aggregating rows as arrays outweighs the cost of sharding them.
_MIN_SHARDING_FRACTION = 0.25


def fits_broadcast(spark: SparkSession, size_in_bytes: float) -> bool:
    """Return whether a table of this measured size is small enough to broadcast."""
    return size_in_bytes <= BROADCAST_BYTES.of(spark)


def should_shard(spark: SparkSession, rows: float, size_in_bytes: float) -> bool:
    """Return whether to shard a step, based on its row count and the size of the data it would otherwise broadcast."""
    return rows > _MIN_SHARDING_FRACTION * SHARD_ROWS.of(spark) or not fits_broadcast(
        spark, size_in_bytes
    )


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    other_bytes: float | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``other`` without sending a hot key to a single task.

    If ``other_bytes`` is given and small enough, ``other`` is broadcast. Otherwise adaptive query
    execution (AQE) splits a skewed partition across tasks. Spark does that only if both sides are
    shuffled specifically for this join and nothing downstream relies on its partitioning, which rules out
    the common case of joining rows to their own per-key aggregates. Adding a hash of the join key as a
    temporary join column satisfies both conditions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if other_bytes is not None and fits_broadcast(rows.sparkSession, other_bytes):
        return rows.join(F.broadcast(other), join_keys, how)
    key_hash = F.hash(*join_keys)
    joined = rows.withColumn("_route", key_hash).join(
        other.withColumn("_route", key_hash), [*join_keys, "_route"], how
    )
    return joined.drop("_route")


def matching(
    rows: DataFrame,
    filter_df: DataFrame,
    join_keys: Sequence[str],
    only_if_cheap: bool = False,
) -> DataFrame:
    """Semi-join ``rows`` to ``filter_df``, which is counted first and so should be cheap to read.

    A small key set is broadcast, so filtering a large table needs only a scan and no shuffle. With
    ``only_if_cheap``, ``rows`` is returned unfiltered when there are too many keys to broadcast.
    """
    filter_bytes = filter_df.count() * NARROW_ROW_BYTES
    if only_if_cheap and not fits_broadcast(rows.sparkSession, filter_bytes):
        return rows
    return lookup(
        rows,
        filter_df.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
        other_bytes=filter_bytes,
    )


def repartition_for_fanout(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition rows across all tasks before a fan-out step.

    AQE sizes tasks by their input and would give such a step too few. The partition count differs from the
    session's so that Spark cannot reuse an earlier shuffle on the same columns, which it may coalesce.
    """
    return rows.repartition(2 * SHUFFLE_PARTITIONS.of(rows.sparkSession), *columns)


def task_count(spark: SparkSession, rows: float) -> int:
    """Return the number of tasks for a step that produces this many rows."""
    shuffle_partitions = SHUFFLE_PARTITIONS.of(spark)
    return shuffle_partitions * min(
        MAX_TASK_FACTOR,
        max(1, math.ceil(rows / TASK_ROWS.of(spark) / shuffle_partitions)),
    )


def block_count(group_size: Column | str, block_rows: int) -> Column:
    """Return the number of blocks of about ``block_rows`` members that a group is split into."""
    return F.greatest(F.ceil(as_column(group_size) / block_rows), F.lit(1))


def get_block_id(member_col: str, group_size: Column | str, block_rows: int) -> Column:
    """Hash a member to a block within its group. The block is always 0 in a small group."""
    return F.pmod(F.xxhash64(member_col), block_count(group_size, block_rows))


def with_group_size(rows: DataFrame, group_col: str) -> DataFrame:
    """Add ``group_size``, the number of rows in each row's group."""
    return lookup(
        rows, rows.groupBy(group_col).agg(F.count("*").alias("group_size")), group_col
    )
