"""Skew-resistant ranks, row numbers and running aggregates that split large groups across tasks."""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nearshelf.functions.times import micros
from nearshelf.operators.skew import NARROW_ROW_BYTES, lookup, matching
from nearshelf.settings import SHUFFLE_PARTITIONS, TASK_ROWS
from nearshelf.sources.scratch import materialize

# Time bucket width, which bounds how much of one key's history a single task may have to sort.
TIME_SLOT = timedelta(minutes=10)

# Size in a broadcast hash table of one metadata row for a chunk of a file or sorted table.
CHUNK_BYTES = 400


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit within each task before the shuffle.
    Above the threshold, a preliminary limit on salted subgroups has the same effect.
    """
    spark = rows.sparkSession

    def apply_limit(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn("_number", row_number).filter(
            F.col("_number") <= min(limit, 2**31 - 1)
        )

    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = math.isqrt(SHUFFLE_PARTITIONS.of(spark)) + 1
        rows = apply_limit(
            rows, *group, F.pmod(F.xxhash64(*rows.columns), F.lit(num_salts))
        ).drop("_number")
    return (
        apply_limit(rows, *group)
        .withColumn(name, F.col("_number").cast("long"))
        .drop("_number")
    )


def chunk_extent_aggs() -> list[Column]:
    """Return the aggregates for a chunk's first index and row count.

    A *chunk* is a run of rows written by one task, with consecutive ``_place`` values.
    """
    return [F.min("_place").alias("_first"), F.count("*").alias("_rows")]


def chunk_offset(window: WindowSpec) -> Column:
    """Return the offset that converts a chunk's ``_place`` values to 1-based row numbers across the whole window."""
    return F.sum("_rows").over(window) - F.col("_rows") - F.col("_first") + 1


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number per group using a range-partitioned sort. An empty ``group`` numbers rows globally.

    Suited to a few large groups. Only the per-chunk row counts pass through a window.
    """
    index_cols = {
        "_piece": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(rows.orderBy(*group, *order).withColumns(index_cols))
    extents = materialize(
        indexed.groupBy(*group, "_piece").agg(
            *chunk_extent_aggs(), F.lit(True).alias("_all")
        )
    )
    offset = chunk_offset(Window.partitionBy("_all", *group).orderBy("_piece"))
    offsets = extents.select(*group, "_piece", offset.alias("_shift"))
    joined = lookup(
        indexed, offsets, [*group, "_piece"], other_bytes=extents.count() * CHUNK_BYTES
    )
    return joined.withColumn(name, F.col("_place") + F.col("_shift")).drop(
        *index_cols, "_shift"
    )


def with_row_number_many_groups(
    rows: DataFrame, group: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position`` like ``with_row_number``, for a high-cardinality group key. The input is read twice.

    Each group is numbered in a single task, except for groups that exceed ``TASK_ROWS``.
    """
    group_sizes = rows.groupBy(group).count()
    large_groups = materialize(
        group_sizes.filter(F.col("count") > TASK_ROWS.of(rows.sparkSession)).select(
            group
        )
    )
    lookup_bytes = large_groups.count() * NARROW_ROW_BYTES
    position = (
        F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long")
    )
    if not lookup_bytes:
        return rows.withColumn("position", position)
    small_group_rows = lookup(
        rows, large_groups, group, "left_anti", lookup_bytes
    ).withColumn("position", position)
    return small_group_rows.unionByName(
        with_row_number(
            lookup(rows, large_groups, group, "left_semi", lookup_bytes), [group], order
        )
    )


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    bucketed = rows.withColumn("_slot", bucket)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals = bucketed.groupBy(*keys, "_slot").agg(
        aggregate(name).alias("_total")
    )
    prefix_totals = bucket_totals.select(
        *keys, "_slot", aggregate("_total").over(preceding_window).alias("_carried")
    )
    running_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = bucketed.join(prefix_totals, [*keys, "_slot"])
    return joined.withColumn(
        name, combine(aggregate(name).over(running_window), F.col("_carried"))
    ).drop("_slot", "_carried")


def with_running_sum(
    rows: DataFrame, keys: Sequence[str], position_col: str, amount_col: str, name: str
) -> DataFrame:
    """Add the running sum of ``amount_col``, ordered by ``position_col``.

    Each bucket of positions is summed independently, so only the bucket totals are combined in a single task.
    """
    bucket = F.shiftright(position_col, 16)
    amounts = rows.withColumn(name, F.col(amount_col))
    return _with_running_aggregate(
        amounts,
        keys,
        bucket,
        [position_col],
        name,
        F.sum,
        lambda local, prefix: local + F.zeroifnull(prefix),
    )


def asof_join_max(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: Column,
    event_time: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """As-of join each probe to the maximum ``value`` among its key's events at or before the probe time.

    Unmatched probes are dropped. Times are in microseconds; negate both for a forward as-of join.

    Probes are never joined to individual events. Most fall before or after all events for their key and are resolved
    from one summary row per key. The rest are unioned with the events into a timeline sorted within time buckets.
    """
    timed_events = events.select(*keys, event_time.alias("_time"), value.alias(name))
    summaries = timed_events.groupBy(*keys).agg(
        F.min("_time").alias("_first"),
        F.max("_time").alias("_last"),
        F.max(name).alias(name),
    )
    matched_probes = materialize(
        lookup(probes.withColumn("_time", probe_time), summaries, keys).filter(
            "_time >= _first"
        )
    )

    in_range_probes = matched_probes.filter("_time < _last").select(
        *probes.columns, "_time", F.lit(True).alias("_is_probe")
    )
    matched_events = matching(timed_events, in_range_probes, keys)
    event_maxima = matched_events.groupBy(*keys, "_time").agg(
        F.max(name).alias(name), F.lit(False).alias("_is_probe")
    )
    timeline = materialize(
        event_maxima.unionByName(in_range_probes, allowMissingColumns=True)
    )
    bucket = F.floor(F.col("_time") / micros(TIME_SLOT))
    resolved = _with_running_aggregate(
        timeline, keys, bucket, ["_time", "_is_probe"], name, F.max, F.greatest
    ).filter("_is_probe")
    return (
        matched_probes.filter("_time >= _last")
        .select(*probes.columns, name)
        .union(resolved.select(*probes.columns, name))
    )
