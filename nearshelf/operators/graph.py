"""Connected components and community detection on the model's directed, weighted item graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numbers import round_half_up
from nearshelf.operators.model import EDGE_KEYS, clean_lists, explode_edges, get_nodes
from nearshelf.operators.skew import (
    NARROW_ROW_BYTES,
    lookup,
    repartition_for_fanout,
    with_group_size,
)
from nearshelf.sources.scratch import iterate, materialize, materialize_as_table


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root item to its ``root_id``, the smallest id in its component. Edges must have ``high > low``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which shorten paths geometrically.
    Each step is a min aggregate and a join, so a hub's edges are never collected in one task. The loop ends
    when the edges form stars, that is, when no item with a smaller neighbor has any other neighbor.
    """
    high = F.col("high")
    low = F.col("low")
    node = F.col("node")
    neighbor = F.col("other")
    edges = materialize_as_table(edges)
    while True:
        symmetric_edges = edges.select(
            F.stack(F.lit(2), high, low, low, high).alias("node", "other")
        )
        node_stats = symmetric_edges.groupBy("node").agg(
            F.min(neighbor).alias("smallest"), F.count("*").alias("links")
        )
        if node_stats.filter(
            (F.col("smallest") < node) & (F.col("links") > 1)
        ).isEmpty():
            return edges.select(high.alias("item_id"), low.alias("root_id"))
        larger_neighbors = lookup(
            symmetric_edges.filter(neighbor > node), node_stats, "node"
        )
        large_star = larger_neighbors.select(
            neighbor.alias("high"), F.least(node, "smallest").alias("low")
        )
        small_star = lookup(
            large_star, large_star.groupBy("high").agg(F.min(low).alias("root")), "high"
        )
        relinked_node = F.when(low == F.col("root"), high).otherwise(low)
        edges = materialize_as_table(
            small_star.select(
                relinked_node.alias("high"), F.col("root").alias("low")
            ).distinct()
        )


def find_item_clusters(
    stored_model: DataFrame, min_similarity: float = 0.4
) -> DataFrame:
    """Cluster stored items into components connected by edges of at least ``min_similarity`` in both directions."""
    strong_edges = explode_edges(clean_lists(stored_model)).filter(
        F.col("similarity") >= min_similarity
    )
    direction_counts = strong_edges.groupBy(
        F.greatest(*EDGE_KEYS).alias("high"), F.least(*EDGE_KEYS).alias("low")
    ).count()
    roots = find_connected_components(
        direction_counts.filter(F.col("count") == 2).drop("count")
    )
    cluster_id = F.coalesce("root_id", "item_id").alias("cluster_id")
    clusters = with_group_size(
        stored_model.join(roots, "item_id", "left").select("item_id", cluster_id),
        "cluster_id",
    )
    return clusters.select(
        "item_id", "cluster_id", F.col("group_size").alias("cluster_size")
    )


def detect_communities(
    neighbor_lists: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Detect communities using weighted label propagation.

    In each iteration, every item takes the label with the highest total weight among its neighbors, breaking ties
    by smaller label. Items without a neighbor list get a self-loop so that they keep their label.
    """
    nodes = materialize(get_nodes(neighbor_lists))
    label_bytes = nodes.count() * NARROW_ROW_BYTES
    self_loops = nodes.join(neighbor_lists, "item_id", "left_anti").select(
        "item_id", "item_id", F.lit(1.0)
    )
    edges = repartition_for_fanout(
        materialize(explode_edges(neighbor_lists).union(self_loops)), "item_id"
    )

    def propagate_labels(labels: DataFrame) -> DataFrame:
        labeled_edges = lookup(
            edges,
            labels.withColumnRenamed("item_id", "neighbor_id"),
            "neighbor_id",
            other_bytes=label_bytes,
        )
        weights = labeled_edges.groupBy("item_id", "community_id").agg(
            round_half_up(F.sum("similarity")).alias("weight")
        )
        best_label = F.min(F.struct(-F.col("weight"), "community_id")).community_id
        return weights.groupBy("item_id").agg(best_label.alias("community_id"))

    labels = iterate(
        nodes.withColumn("community_id", F.col("item_id")),
        propagate_labels,
        num_iterations,
    )
    communities = with_group_size(labels, "community_id")
    return communities.select(
        "item_id", "community_id", F.col("group_size").alias("community_size")
    )
