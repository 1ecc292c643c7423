"""User and item embeddings learned from implicit feedback, ignoring rating values.

The vectors span the leading singular subspace of the degree-normalized user-item matrix (Cremonesi et
al., 2010; Shen et al., 2021), found by subspace iteration. Each iteration is two joins and two aggregations; only a
``DIMENSIONS`` x ``DIMENSIONS`` matrix is collected to the driver. If the vectors are too large to broadcast, users
are partitioned into shards once, and each iteration runs both aggregations within each shard (see ``owner_shards``).
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.arrays import dot, collect_ranked_list, build_vector
from nearshelf.functions.numbers import require_positive
from nearshelf.learning import vector_search
from nearshelf.learning.factors import starting_vector
from nearshelf.learning.kernels import times_matrix
from nearshelf.learning.sweep_kernels import propagate_through_users
from nearshelf.operators.ordering import top_per_group
from nearshelf.operators.owner_shards import OwnerShards
from nearshelf.operators.ratings import USER_ITEM_KEYS
from nearshelf.operators.skew import NARROW_ROW_BYTES, fits_broadcast, lookup
from nearshelf.settings import SHARD_ROWS
from nearshelf.sources.scratch import materialize

DIMENSIONS = 16

_VECTOR_ROW_BYTES = NARROW_ROW_BYTES + 8 * DIMENSIONS

# Directions whose variance is below this fraction of the largest variance are treated as having zero variance.
_MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class Embedding:
    """User and item embeddings as ``id, ratings, vector``. A higher dot product means an interaction is more likely."""

    users: DataFrame
    items: DataFrame

    def as_rows(self) -> DataFrame:
        """Union users and items into one DataFrame with a ``kind`` discriminator column."""
        return self.users.withColumn("kind", F.lit("user")).unionByName(
            self.items.withColumn("kind", F.lit("item"))
        )

    @classmethod
    def from_rows(cls, df: DataFrame) -> "Embedding":
        """Rebuild an embedding from the output of ``as_rows``."""
        return cls(
            *(
                df.filter(F.col("kind") == kind).drop("kind")
                for kind in ("user", "item")
            )
        )


def _scale_vector(factor: str) -> Column:
    return build_vector(f"vector[{{axis}}] * ({factor})", DIMENSIONS)


def _orthonormalize(vectors: DataFrame) -> DataFrame:
    """Whiten the vectors so that the matrix they form has orthonormal columns."""
    by_axis = vectors.select(
        "vector", F.posexplode("vector").alias("axis", "value")
    ).groupBy("axis")
    gram = np.zeros((DIMENSIONS, DIMENSIONS))
    for axis, totals in by_axis.agg(
        build_vector("sum(value * vector[{axis}])", DIMENSIONS)
    ).collect():
        gram[axis] = totals
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    nonzero = eigenvalues > _MIN_VARIANCE * eigenvalues.max()
    whitening = (
        eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])
    ) @ eigenvectors[:, nonzero].T
    return vectors.withColumn("vector", times_matrix("vector", whitening))


def embed(pairs: DataFrame, sweeps: int = 4) -> Embedding:
    """Learn embeddings from distinct ``user_id, item_id`` pairs.

    Item degrees are regularized by adding the mean degree, which prevents a few rarely rated items from
    dominating a dimension.
    """
    require_positive(sweeps=sweeps)
    spark, pairs = pairs.sparkSession, materialize(
        pairs.select(*USER_ITEM_KEYS), release_shuffles=True
    )
    items = materialize(
        pairs.groupBy("item_id").agg(F.count("*").alias("ratings")),
        release_shuffles=True,
    )
    counts = {
        "user_id": pairs.select("user_id").distinct().count(),
        "item_id": items.count(),
    }
    weight = f"(1 / sqrt(ratings + {pairs.count() / max(counts['item_id'], 1)}D))"
    vector_sum = build_vector("sum(vector[{axis}])", DIMENSIONS).alias("vector")
    can_broadcast = fits_broadcast(spark, max(counts.values()) * _VECTOR_ROW_BYTES)
    shards = (
        None
        if can_broadcast
        else OwnerShards.of(pairs, "user_id", SHARD_ROWS.of(spark) / 2)
    )

    def sum_vectors(edges: DataFrame, group_key: str, vectors: DataFrame) -> DataFrame:
        join_key = vectors.columns[0]
        joined = lookup(
            edges,
            vectors.select(join_key, "vector"),
            join_key,
            other_bytes=counts[join_key] * _VECTOR_ROW_BYTES,
        )
        return joined.groupBy(group_key).agg(F.count("*").alias("ratings"), vector_sum)

    def propagate_with_joins(
        edges: DataFrame, group_key: str, vectors: DataFrame
    ) -> DataFrame:
        users = sum_vectors(edges, "user_id", vectors).withColumn(
            "vector", _scale_vector("1 / ratings")
        )
        return users if group_key == "user_id" else sum_vectors(edges, group_key, users)

    def propagate(group_key: str, basis: DataFrame) -> DataFrame:
        vectors = basis.select("item_id", _scale_vector(weight).alias("vector"))
        if shards is None:
            return propagate_with_joins(pairs, group_key, vectors)
        schema = f"{group_key} bigint, ratings bigint, vector array<double>"
        sums = shards.meet(
            vectors, propagate_through_users(group_key, DIMENSIONS), schema
        )
        if shards.rest is not None:
            sums = sums.union(propagate_with_joins(shards.rest, group_key, vectors))
        if group_key == "user_id":
            return sums
        return (
            sums.repartition(group_key)
            .groupBy(group_key)
            .agg(F.sum("ratings").alias("ratings"), vector_sum)
        )

    items = items.withColumn("vector", starting_vector("item_id", DIMENSIONS))
    for _ in range(sweeps):
        items = propagate("item_id", items).withColumn("vector", _scale_vector(weight))
        items = _orthonormalize(materialize(items, release_shuffles=True))
    return Embedding(
        propagate("user_id", items).withColumnRenamed("user_id", "id"),
        items.withColumn("vector", _scale_vector(f"1 / {weight}")).withColumnRenamed(
            "item_id", "id"
        ),
    )


def _top_k_items(queries: DataFrame, items: DataFrame, depth: Column) -> DataFrame:
    limits = {"depth": depth, "floor": F.lit(-math.inf)}
    return vector_search.top_k_matches(queries.withColumns(limits), items, DIMENSIONS)


def nearest_items(
    embedding: Embedding, size: int = 10, min_raters: int = 5
) -> DataFrame:
    """Return the unit vector and cosine-nearest ``neighbor_ids`` of each item with at least ``min_raters`` raters."""
    require_positive(size=size)
    items = embedding.items.filter(F.col("ratings") >= min_raters)
    items = items.withColumn("length", F.sqrt(dot("vector", "vector", DIMENSIONS)))
    fallback_vector = F.lit([1.0] + [0.0] * (DIMENSIONS - 1))
    unit_vector = F.when(F.col("length") > 0, _scale_vector("1 / length")).otherwise(
        fallback_vector
    )
    items = materialize(items.withColumn("vector", unit_vector))

    matches = _top_k_items(items, items, F.lit(size + 1)).filter(
        F.col("id") != F.col("match_id")
    )
    top_k = top_per_group(matches, ["id"], [F.desc("product"), "match_id"], size)
    neighbors = top_k.groupBy("id").agg(
        collect_ranked_list("match_id").match_id.alias("neighbor_ids")
    )
    return items.join(neighbors, "id", "left").select(
        F.col("id").alias("item_id"),
        F.col("ratings").alias("raters"),
        "vector",
        F.coalesce("neighbor_ids", F.array()).alias("neighbor_ids"),
    )


def recommend_unseen(
    embedding: Embedding, seen: DataFrame, size: int = 10
) -> DataFrame:
    """Return up to ``size`` top-scoring items per user, excluding the user-item pairs in ``seen``."""
    require_positive(size=size)
    matches = _top_k_items(
        embedding.users, embedding.items, F.col("ratings") + size
    ).toDF(*USER_ITEM_KEYS, "score")
    top_k = top_per_group(
        matches.join(seen, USER_ITEM_KEYS, "left_anti"),
        ["user_id"],
        [F.desc("score"), "item_id"],
        size,
    )
    return top_k.select("user_id", "rank", "item_id", "score")
