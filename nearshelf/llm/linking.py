"""Link similar rows without materializing the matching pairs.

A similarity join runs in two passes over *tiles*. Each tile compares two bounded sets of rows within one task.

1. Candidate generation screens lightweight entries in the same bucket. Each entry represents a *unit* of rows, and
   each unit belongs to a bounded-size *block*, where similar units tend to be co-located. The output is a set of
   *routes*, mapping each unit to the blocks that contain a candidate match.
2. Verification shuffles the full rows according to their unit's routes. Each candidate pair is verified in the single
   tile for its two blocks. A tile emits each row's link count and the smallest node reachable within the tile.

Buckets and near-duplicate families can be arbitrarily large, as they are split across as many tiles as needed. Rows
whose relationship is already known to the caller share a *cluster* and are not compared with each other.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.llm.batches import map_batches
from nearshelf.llm.ragged import run_offsets
from nearshelf.operators.graph import find_connected_components
from nearshelf.operators.skew import (
    block_count,
    get_block_id,
    lookup,
    repartition_for_fanout,
)
from nearshelf.sources.scratch import materialize

Rows = dict[str, np.ndarray]

# Takes two columnar sets of rows and returns a boolean matrix of shape (left rows, right rows).
Comparison = Callable[[Rows, Rows], np.ndarray]

NO_CLUSTER = -1

_TILE_KEYS = ["bucket", "low", "high"]
_RESULTS_PER_BATCH = 256


def assign_family_block(
    family: Column | str, family_load: Column | str, block_load: int
) -> Column:
    """Return the block id for each ``unit``, splitting each family into blocks of about ``block_load``."""
    return F.xxhash64(family, get_block_id("unit", family_load, block_load))


def bucket_sizes(entries: DataFrame, **min_cols: Column | str) -> DataFrame:
    """Compute size statistics for each ``bucket``.

    ``settled`` is the largest cluster, ``settled_size`` its entry count, and ``bucket_size`` the count of all other
    entries. Each item in ``min_cols`` adds the per-bucket minimum of a column.
    """
    min_aggs = (F.min(column).alias(name) for name, column in min_cols.items())
    per_cluster = entries.groupBy("bucket", "cluster").agg(
        F.count("*").alias("size"), *min_aggs
    )
    largest = F.max(F.when(F.col("cluster") != NO_CLUSTER, F.struct("size", "cluster")))
    return per_cluster.groupBy("bucket").agg(
        largest["cluster"].alias("settled"),
        F.zeroifnull(largest["size"]).alias("settled_size"),
        (F.sum("size") - F.zeroifnull(largest["size"])).alias("bucket_size"),
        *(F.min(name).alias(name) for name in min_cols),
    )


def is_in_largest_cluster() -> Column:
    """Return whether a row belongs to the largest cluster in its bucket."""
    return F.col("cluster").eqNullSafe(F.col("settled"))


def screen_candidate_pairs(
    entries: DataFrame, candidate_filter: Comparison, tile_rows: int
) -> DataFrame:
    """Return routes (``unit``, ``partner_block``) for the pairs within a bucket that pass ``candidate_filter``.

    The result may contain duplicates. ``entries`` must have ``bucket``, the columns from ``bucket_sizes``,
    ``cluster``, ``unit``, ``block`` and any columns the filter reads.
    """

    def emit_routes(
        left: Rows, right: Rows, candidate_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for source, target, matrix in _directions(left, right, candidate_mask):
            block_starts = run_offsets(target["block"])[:-1]
            rows, blocks = np.logical_or.reduceat(
                matrix, block_starts, axis=1
            ).nonzero()
            yield source["unit"][rows], target["block"][block_starts[blocks]]

    # Entries in a bucket's largest cluster go to parts -1, -2, ... and all others to parts 0, 1, ...
    in_largest_cluster = is_in_largest_cluster()
    entries = entries.filter(F.col("bucket_size") > 0)
    source_part = F.when(
        in_largest_cluster, -1 - get_block_id("unit", "settled_size", tile_rows)
    )
    source_part = source_part.otherwise(get_block_id("unit", "bucket_size", tile_rows))
    first_part = F.when(in_largest_cluster, 0).otherwise(
        -F.ceil(F.col("settled_size") / tile_rows)
    )
    target_parts = F.explode(
        F.sequence(first_part, block_count("bucket_size", tile_rows) - 1)
    )
    paired = entries.withColumns({"own": source_part, "other": target_parts}).drop(
        "bucket_size", "settled_size", "settled"
    )
    return _compare_tiles(
        paired, candidate_filter, emit_routes, ["unit", "partner_block"]
    )


def verify(
    members: DataFrame, routes: DataFrame | None, links: Comparison
) -> DataFrame:
    """Verify candidate pairs and return one row per tile and linked member.

    Each row has the member's ``node``, its ``root`` within the tile and the total weight of its ``links``.
    ``members`` must have ``node``, ``weight``, ``cluster``, ``unit``, ``block`` and any columns the comparison reads.
    If ``routes`` is None, each block is compared with itself.
    """

    def emit_matches(
        left: Rows, right: Rows, match_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        adjacency = (
            match_mask | np.eye(len(match_mask), dtype=bool)
            if left is right
            else match_mask
        )
        labels = _propagate_min_labels(left["node"], right["node"], adjacency)
        for (source, target, matrix), roots in zip(
            _directions(left, right, match_mask), labels
        ):
            weights = matrix @ target["weight"]
            yield source["node"][weights > 0], roots[weights > 0], weights[weights > 0]

    routed = members.withColumn("other", F.col("block"))
    if routes is not None:
        routed = lookup(
            members,
            routes.distinct().withColumnRenamed("partner_block", "other"),
            "unit",
        )
    paired = routed.withColumns({"bucket": F.lit(0), "own": F.col("block")})
    return materialize(
        _compare_tiles(paired, links, emit_matches, ["node", "root", "links"])
    )


def find_component_roots(matches: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component across all tiles."""
    edges = matches.filter("node != root").select(
        F.col("node").alias("high"), F.col("root").alias("low")
    )
    return find_connected_components(edges.distinct()).toDF("node", "root")


def assign_components(
    df: DataFrame, key: str, nodes: DataFrame, matches: DataFrame
) -> DataFrame:
    """Replace the nullable ``node`` column with ``n_links`` and ``component_id``, the component's smallest key.

    ``nodes`` provides ``first_id``, the smallest key among a node's rows, and ``inner_links``, the number of links
    from one of those rows to the others.
    """
    node_links = nodes.select("node", "first_id", F.col("inner_links").alias("links"))
    by_node = (
        node_links.unionByName(matches.drop("root"), True)
        .unionByName(find_component_roots(matches), True)
        .groupBy("node")
    )
    root = F.coalesce(F.min("root"), "node").alias("root")
    linked = by_node.agg(
        F.min("first_id").alias("first_id"), F.sum("links").alias("n_links"), root
    ).filter("n_links > 0")
    component_ids = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = lookup(
        df.filter(F.isnotnull("node")),
        lookup(linked, component_ids, "root"),
        "node",
        "left",
    )
    all_rows = labelled.unionByName(
        df.filter(F.isnull("node")), allowMissingColumns=True
    )
    output_cols = {
        "n_links": F.zeroifnull("n_links"),
        "component_id": F.coalesce("component_id", key),
    }
    return all_rows.withColumns(output_cols).drop("node", "root", "first_id")


def _directions(
    left: Rows, right: Rows, matrix: np.ndarray
) -> list[tuple[Rows, Rows, np.ndarray]]:
    return (
        [(left, right, matrix)]
        if left is right
        else [(left, right, matrix), (right, left, matrix.T)]
    )


def _propagate_min_labels(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    while True:
        right = np.minimum(right, np.where(adjacency, left[:, None], right).min(axis=0))
        next_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        if np.array_equal(next_left, left):
            return left, right
        left = next_left


def _compare_tiles(
    paired: DataFrame, compare: Comparison, emit: Callable, output_cols: list[str]
) -> DataFrame:
    """Partition rows into tiles by ``bucket`` and the unordered pair (``own``, ``other``), then compare each tile."""

    def iter_results(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for left, right in _iter_tiles(batches):
            cross_cluster = np.not_equal.outer(left["cluster"], right["cluster"]) | (
                right["cluster"] == NO_CLUSTER
            )
            matrix = compare(left, right) & cross_cluster
            if left is right:
                matrix = matrix | matrix.T
                np.fill_diagonal(matrix, False)
            if matrix.any():
                yield from emit(left, right, matrix)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(iter_results(batches), _RESULTS_PER_BATCH):
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*results)], output_cols
            )

    source, target = F.col("own"), F.col("other")
    tiled = paired.withColumns(
        {
            "low": F.least(source, target),
            "high": F.greatest(source, target),
            "side": source > target,
        }
    )
    sorted_tiles = repartition_for_fanout(
        tiled.drop("own", "other"), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "side", "block")
    return map_batches(
        sorted_tiles,
        process_partition,
        ", ".join(f"{name} long" for name in output_cols),
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Rows, Rows]]:
    """Yield the left and right side of each tile. Both are the same object when a part is compared with itself."""

    def iter_runs() -> Iterator[tuple[tuple, bool, Rows]]:
        for batch in batches:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
            }
            bucket, low, high, side = map(columns.pop, [*_TILE_KEYS, "side"])
            for start, stop in pairwise(run_offsets(bucket, low, high, side).tolist()):
                yield (bucket[start], low[start], high[start]), side[start], {
                    name: v[start:stop] for name, v in columns.items()
                }

    def concat_rows(parts: list[Rows]) -> Rows:
        return (
            parts[0]
            if len(parts) == 1
            else {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
        )

    for (_, low, high), tile in groupby(iter_runs(), itemgetter(0)):
        sides = [
            concat_rows([rows for _, _, rows in side])
            for _, side in groupby(tile, itemgetter(1))
        ]
        if low == high or len(sides) == 2:
            yield sides[0], sides[-1]
