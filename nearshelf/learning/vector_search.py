"""Maximum inner product search over ``id, vector`` rows, pruning only what an upper bound rules out.

Points are bucketed into *cells* by nearest pivot and norm. A cell's maximum angle from its pivot and its maximum norm
bound the product of any query with any of its points. A query first probes its highest-scoring cells to establish a
threshold, then searches every cell whose bound reaches that threshold. The points with the largest norms score well
for most queries, so one block of them forms the *head*, a cell that every query probes first.

A query can have hundreds of candidate cells, so the second pass groups cells into *regions* by descending maximum
norm. The query is shuffled once to each candidate region, where the same bound selects its cells.

An oversized cell or region is split into blocks on both sides, so no task holds more than one block of each.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from nearshelf.learning import search_kernels
from nearshelf.learning.search_kernels import TIE_TOLERANCE
from nearshelf.operators.skew import (
    NARROW_ROW_BYTES,
    block_count,
    get_block_id,
    lookup,
    repartition_for_fanout,
)
from nearshelf.settings import BLOCK_ROWS, TASK_ROWS
from nearshelf.sources.scratch import materialize

# These limit the size of the broadcast cell table. Fewer cells make a search slower but do not affect accuracy.
MAX_PIVOTS = 2**14
_LENGTH_BANDS = 12

# Number of vector coordinates per region, as a multiple of the rows per task.
_REGION_FACTOR = 5


def top_k_matches(
    queries: DataFrame, points: DataFrame, width: int, share: float = 1.0
) -> DataFrame:
    """Return ``id, match_id, product`` rows that include each query's top ``depth`` points, breaking ties by lowest id.

    Queries must have the columns ``depth`` and ``floor``, the minimum product to return. A ``share`` below 1 makes the
    search approximate: a point may be missed if the floor, or ``depth`` other matches, reach ``share`` times its product.
    """
    spark = queries.sparkSession
    region_rows = max(
        _REGION_FACTOR * TASK_ROWS.of(spark) // max(width, 16), 4 * BLOCK_ROWS.of(spark)
    )
    cell_points, cells = _assign_cells(points, width, region_rows)
    queries = materialize(
        queries.select("id", "vector", "depth", "floor"), release_shuffles=True
    )
    product_fn = search_kernels.dense_products(width)

    probe_cell = F.explode(search_kernels.select_probe_cells("vector", "depth", cells))
    first_pass = materialize(
        search_cells(queries.withColumn("cell", probe_cell), cell_points, product_fn),
        release_shuffles=True,
    )
    match_stats = first_pass.groupBy("id").agg(
        F.count("*").alias("found"), F.min("product").alias("least")
    )
    threshold = F.greatest(
        "floor",
        F.when(F.col("found") >= F.col("depth"), F.col("least") - TIE_TOLERANCE),
    )
    bounded_queries = queries.join(match_stats, "id", "left").select(
        "id", "vector", "depth", threshold.alias("floor")
    )

    regions = search_kernels.candidate_regions(
        "vector", F.greatest("floor", F.col("floor") / share), cells
    )
    region_queries = repartition_for_fanout(bounded_queries, "id").withColumn(
        "cell", F.explode(regions)
    )
    cell_ids = cells.value["cell"]
    region_mapping = pa.table(
        {
            "cell": cell_ids,
            "region": cells.value["region"],
            "place": np.arange(len(cell_ids)),
        }
    )
    region_points = cell_points.join(
        F.broadcast(spark.createDataFrame(region_mapping)), "cell"
    )
    region_points = region_points.drop("cell").withColumnRenamed("region", "cell")
    queries_per_core = math.ceil(
        queries.count() / spark.sparkContext.defaultParallelism
    )
    block_rows = {
        "queries": min(max(queries_per_core, 4 * BLOCK_ROWS.of(spark)), region_rows),
        "points": 2 * region_rows,
    }
    second_pass = _search_tiles(
        region_queries,
        region_points,
        search_kernels.top_k_in_cells(cells, share),
        block_rows,
    )
    second_pass = materialize(second_pass, release_shuffles=True)
    return (
        first_pass.union(second_pass)
        .groupBy("id", "match_id")
        .agg(F.max("product").alias("product"))
    )


def search_cells(
    queries: DataFrame, points: DataFrame, product_fn: Callable
) -> DataFrame:
    """Return each query's top ``depth`` points scoring at least its ``floor``, per block of its ``cell``.

    ``points`` is read twice, so it should be materialized.
    """
    block_rows = dict.fromkeys(
        ["queries", "points"], 4 * BLOCK_ROWS.of(queries.sparkSession)
    )
    return _search_tiles(
        queries, points, search_kernels.top_k_points(product_fn), block_rows
    )


def _search_tiles(
    queries: DataFrame,
    points: DataFrame,
    select_top_k: Callable,
    block_rows: dict[str, int],
) -> DataFrame:
    queries = materialize(queries, release_shuffles=True)
    query_counts = queries.groupBy("cell").agg(F.count("*").alias("queries"))
    cell_sizes = materialize(
        query_counts.join(
            points.groupBy("cell").agg(F.count("*").alias("points")), "cell"
        )
    )
    tile_keys = ["cell", "queries_block", "points_block"]
    size_bytes = cell_sizes.count() * NARROW_ROW_BYTES

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        other_blocks = F.explode(
            F.sequence(F.lit(0), block_count(other_side, block_rows[other_side]) - 1)
        )
        block_columns = {
            f"{side}_block": get_block_id("id", side, block_rows[side]),
            f"{other_side}_block": other_blocks,
        }
        replicated = lookup(df, cell_sizes, "cell", other_bytes=size_bytes).withColumns(
            block_columns
        )
        # Re-alias the columns so that Spark does not treat the two sides of the cogroup as an ambiguous self-join.
        columns = [
            F.col(name).alias(name)
            for name in replicated.columns
            if name not in (side, other_side)
        ]
        return repartition_for_fanout(replicated.select(*columns), *tile_keys).groupBy(
            *tile_keys
        )

    cogrouped = group_by_tile(queries, "queries", "points").cogroup(
        group_by_tile(points, "points", "queries")
    )
    return cogrouped.applyInArrow(
        select_top_k, "id bigint, match_id bigint, product double"
    )


def _sample_pivots(points: DataFrame, width: int) -> np.ndarray:
    """Sample about one point per block by id hash and return the unit vectors."""
    num_pivots = min(
        math.ceil(points.count() / BLOCK_ROWS.of(points.sparkSession)), MAX_PIVOTS
    )
    sample = points.orderBy(F.xxhash64("id")).select("vector").take(num_pivots)
    matrix = np.array([[1.0] * width, *(row.vector for row in sample)])
    norms = np.linalg.norm(matrix, axis=1)
    return matrix[norms > 0] / norms[norms > 0, None]


def _assign_cells(
    points: DataFrame, width: int, region_rows: int
) -> tuple[DataFrame, Broadcast]:
    """Return the points with their ``cell``, and broadcast arrays of cell ids, regions, directions and bounds."""
    points = materialize(points.select("id", "vector"))
    pivots = _sample_pivots(points, width)
    sc = points.sparkSession.sparkContext
    with_pivot = materialize(
        points.withColumn(
            "place", search_kernels.nearest_pivot("vector", sc.broadcast(pivots))
        )
    )
    norm_band = F.pmod(
        F.zeroifnull(F.floor(F.log2("place.length"))), F.lit(_LENGTH_BANDS)
    )
    top_norms = (
        with_pivot.select("place.length")
        .orderBy(F.desc("length"))
        .limit(BLOCK_ROWS.of(points.sparkSession))
    )
    in_head = (
        F.col("place.length")
        > F.lit(top_norms.agg(F.min("length")).first()[0]) + TIE_TOLERANCE
    )
    cell_id = F.when(in_head, search_kernels.HEAD).otherwise(
        F.col("place.pivot") * _LENGTH_BANDS + norm_band
    )
    cell_points = with_pivot.withColumn("cell", cell_id)
    cell_stats = cell_points.groupBy("cell").agg(
        F.count("*").alias("points"),
        F.min(F.when(in_head, -1.0).otherwise(F.col("place.cosine"))).alias("cosine"),
        F.min("place.length").alias("shortest"),
        F.max("place.length").alias("longest"),
    )
    table = cell_stats.toArrow().sort_by(
        [("longest", "descending"), ("cell", "ascending")]
    )
    cells = {name: table[name].to_numpy() for name in cell_stats.columns}
    cells["region"] = (cells["points"].cumsum() - cells["points"]) // region_rows
    return cell_points.drop("place"), sc.broadcast(
        cells | {"direction": pivots[cells["cell"] // _LENGTH_BANDS]}
    )
