"""Near-duplicate detection for embeddings, using binary codes to prefilter pairs before computing exact cosines.

Only compact sketches are shuffled to the LSH buckets. Within a bucket, each pair's cosine similarity is estimated
from the codes, and the full vectors are fetched only if the upper confidence bound reaches the threshold.

Buckets come from banded random-hyperplane LSH. Labels with more rows get more bits per band to keep the bucket size
stable, and as many bands as are needed to maintain the same false negative bound.

A bucket that is still hot contains a group of near-duplicates. Vectors within half the threshold angle of its centroid
form a *clique*: all pairs match by the triangle inequality, so their links are counted without pairwise comparison.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.arrays import array_sum, let
from nearshelf.llm import linking
from nearshelf.llm.batches import map_batches
from nearshelf.llm.binary_codes import Quantizer, may_reach, normalize_rows
from nearshelf.llm.linking import NO_CLUSTER, Rows
from nearshelf.llm.ragged import binary_array, value_lengths, list_array
from nearshelf.llm.words import mix_hash
from nearshelf.operators.skew import NARROW_ROW_BYTES, lookup
from nearshelf.sources.scratch import materialize, materialize_as_table

_SKETCH_FIELDS = {
    "code": "binary",
    "factor": "float",
    "levels": "binary",
    "step": "float",
}

# A bucket is considered hot once it reaches this multiple of its target size.
_HOT_BUCKET_FACTOR = 4

# Floating-point safety margin for cosine comparisons.
_MARGIN = 1e-9


def mark_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-6,
    tile_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity of their
    ``embedding`` is at least ``threshold``. There are no false positives, and a matching pair is missed with
    probability at most ``miss_rate``. ``component_id`` is the smallest id in the connected component, and the row
    with that id is kept.

    A row is never linked if its id or label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Identical rows are linked to each other
    like any other duplicates. Other columns are ignored.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    rows = vectors.select("vec_id", "label", "embedding")
    valid = rows.filter(_is_valid_vector())
    nodes = materialize_as_table(
        _with_sketches(
            _distinct_vectors(valid, tile_rows), threshold, miss_rate / 2, seed
        )
    )

    cliques = _find_cliques(nodes, threshold, _HOT_BUCKET_FACTOR * tile_rows)
    clustered = lookup(
        nodes,
        cliques.select("node", "root"),
        "node",
        "left",
        cliques.count() * NARROW_ROW_BYTES,
    )
    clustered = clustered.withColumn("cluster", F.coalesce("root", F.lit(NO_CLUSTER)))
    links = _compare_pairs(clustered, threshold, miss_rate / 2, tile_rows).union(
        cliques
    )

    node_map = lookup(
        valid, nodes.select("label", "embedding", "node"), ["label", "embedding"]
    )
    node_map = node_map.unionByName(
        rows.filter(~_is_valid_vector()), allowMissingColumns=True
    ).select("vec_id", "node")
    labelled = linking.assign_components(
        node_map, "vec_id", nodes.withColumn("inner_links", F.col("weight") - 1), links
    )
    is_kept = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return labelled.select("vec_id", "n_links", "component_id", is_kept)


def band_count(band_bits: int, threshold: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed to miss a pair at the threshold with probability at most ``miss_rate``."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** band_bits
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)) if band_bits else 1
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return F.coalesce(is_valid, F.lit(False))


def _distinct_vectors(vectors: DataFrame, bucket_rows: int) -> DataFrame:
    deduped = vectors.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("weight")
    )
    bits = F.greatest(F.ceil(F.log2(F.count("*") / bucket_rows)), F.lit(0)).alias(
        "band_bits"
    )
    with_band_bits = lookup(deduped, vectors.groupBy("label").agg(bits), "label")
    scope = F.xxhash64("label", F.size("embedding"))
    return with_band_bits.withColumns(
        {"node": F.monotonically_increasing_id(), "scope": scope}
    )


def _with_sketches(
    nodes: DataFrame, threshold: float, miss_rate: float, seed: int
) -> DataFrame:
    """Add the sketch columns and a ``buckets`` array with one LSH bucket per band."""

    def generate_hyperplanes(dimension: int, bits: int) -> np.ndarray:
        shape = (dimension, band_count(bits, threshold, miss_rate), bits)
        return np.random.default_rng([seed, dimension, bits, 1]).standard_normal(shape)

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_quantizer = cache(Quantizer)
        get_hyperplanes = cache(generate_hyperplanes)
        for batch in batches:
            shapes = np.column_stack(
                [value_lengths(batch["embedding"]), batch["band_bits"]]
            )
            for dimension, bits in np.unique(shapes, axis=0).tolist():
                group = batch.filter((shapes == (dimension, bits)).all(axis=1))
                unit_vectors = normalize_rows(
                    group["embedding"].to_numpy(zero_copy_only=False)
                )
                bands = (
                    np.tensordot(unit_vectors, get_hyperplanes(dimension, bits), 1) > 0
                ) @ (1 << np.arange(bits))
                buckets = mix_hash(np.arange(bands.shape[1]) << bits | bands).view(
                    np.int64
                )
                buckets ^= group["scope"].to_numpy()[:, None]
                for name, values in (
                    get_quantizer(dimension, seed).sketch(unit_vectors).items()
                ):
                    group = group.append_column(name, _as_column(values))
                yield group.append_column("buckets", _as_column(buckets, list_array))

    new_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in (_SKETCH_FIELDS | {"buckets": "array<long>"}).items()
    }
    return map_batches(nodes, sketch_batches, nodes.withColumns(new_cols).schema)


def _find_cliques(
    nodes: DataFrame, threshold: float, min_bucket_size: int
) -> DataFrame:
    """Find cliques in hot buckets and return one row per member ``node``.

    ``root`` is the smallest node in the clique, and ``links`` is the total weight of the other members.
    """
    exploded = nodes.withColumn("bucket", F.explode("buckets"))
    hot_buckets = materialize(
        exploded.groupBy("bucket").count().filter(F.col("count") >= min_bucket_size)
    )
    if not (num_hot := hot_buckets.count()):
        return nodes.select(
            "node", F.col("node").alias("root"), F.col("weight").alias("links")
        ).limit(0)
    hot_rows = lookup(
        exploded.select("node", "bucket"),
        hot_buckets,
        "bucket",
        other_bytes=num_hot * NARROW_ROW_BYTES,
    )
    members = nodes.join(
        hot_rows.groupBy("node").agg(
            F.max(F.struct("count", "bucket")).bucket.alias("home")
        ),
        "node",
    )
    members = materialize(
        members.select(
            "node", "weight", "home", _normalize(F.col("embedding")).alias("unit")
        )
    )

    sums = (
        members.select("home", F.posexplode("unit"))
        .groupBy("home", "pos")
        .agg(F.sum("col").alias("col"))
    )
    centroids = sums.groupBy("home").agg(
        F.sort_array(F.collect_list(F.struct("pos", "col")))["col"].alias("centre")
    )
    centroids = materialize(centroids.withColumn("centre", _normalize(F.col("centre"))))
    cosine = array_sum(F.zip_with("unit", "centre", lambda x, y: x * y))
    core = lookup(members, centroids, "home").filter(
        cosine >= math.sqrt((1 + threshold) / 2) + _MARGIN
    )
    core = materialize(core.select("node", "weight", "home"))
    totals = core.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("weight").alias("total")
    )
    return materialize(
        lookup(core, totals, "home").selectExpr(
            "node", "root", "total - weight AS links"
        )
    )


def _normalize(vector: Column) -> Column:
    """L2-normalize the vector. All elements are null if its norm is zero."""
    norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return let(
        norm, lambda divisor: F.transform(vector, lambda x: F.try_divide(x, divisor))
    )


def _compare_pairs(
    nodes: DataFrame, threshold: float, miss_rate: float, tile_rows: int
) -> DataFrame:
    """Screen and verify candidate pairs that do not share a clique. Vectors are co-located by first-band bucket."""
    sizes = materialize(
        linking.bucket_sizes(nodes.withColumn("bucket", F.explode("buckets")))
    )
    with_sizes = partial(
        lookup, other=sizes, on="bucket", other_bytes=sizes.count() * NARROW_ROW_BYTES
    )
    units = with_sizes(
        nodes.withColumns({"unit": F.col("node"), "bucket": F.col("buckets")[0]})
    )
    group_size = F.when(
        linking.is_in_largest_cluster(), F.col("settled_size")
    ).otherwise(F.col("bucket_size"))
    group_key = F.xxhash64("bucket", linking.is_in_largest_cluster())
    units = units.withColumn(
        "block", linking.assign_family_block(group_key, group_size, tile_rows)
    )

    entries = with_sizes(
        units.select(
            F.explode("buckets").alias("bucket"),
            "cluster",
            "unit",
            "block",
            *_SKETCH_FIELDS,
        )
    )
    candidates = linking.screen_candidate_pairs(
        entries, partial(may_reach, threshold, miss_rate), 2 * tile_rows
    )
    members = units.select("node", "weight", "cluster", "unit", "block", "embedding")
    return linking.verify(members, candidates, partial(_links, threshold))


def _as_column(values: np.ndarray, pack_rows: Callable = binary_array) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    return pack_rows(values.ravel(), np.arange(len(values) + 1) * values.shape[1])


def _links(threshold: float, left: Rows, right: Rows) -> np.ndarray:
    return (
        normalize_rows(left["embedding"]) @ normalize_rows(right["embedding"]).T
        >= threshold
    )
