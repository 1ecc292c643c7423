"""Catalogue analysis on the serving model's item similarity graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nearshelf.operators import graph, walks
from nearshelf.queries import shared_sql as sql
from nearshelf.sources.dataset import Dataset
from nearshelf.sources.parameters import id_table

_NODES_CTE = "nodes AS (SELECT item_id FROM edges UNION SELECT neighbor_id FROM edges)"


def _unroll_steps(template: str, steps: int) -> str:
    return ",\n".join(
        template.format(done=step, following=step + 1) for step in range(steps)
    )


def item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of items linked by strong mutual similarity."""
    return graph.find_item_clusters(Dataset(spark, data_dir).table("stored_model"))


ITEM_CLUSTERS_SQL = f"""WITH RECURSIVE {sql.EDGES_CTE},
links AS (
    SELECT item_id, neighbor_id FROM edges WHERE similarity >= 0.4
    INTERSECT SELECT neighbor_id, item_id FROM edges WHERE similarity >= 0.4),
reach AS (
    SELECT item_id, item_id AS other_id FROM stored_model
    UNION SELECT reach.item_id, neighbor_id FROM reach JOIN links ON links.item_id = other_id)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT item_id, min(other_id) AS cluster_id FROM reach GROUP BY 1)"""


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect genre-like communities by label propagation, for a catalogue without genre metadata."""
    return graph.detect_communities(Dataset(spark, data_dir).lists())


_LABEL_PROPAGATION_STEP = """labels{following} AS MATERIALIZED (
    SELECT item_id, coalesce(heaviest, label) AS label FROM labels{done} LEFT JOIN (
        SELECT item_id, first(label ORDER BY total DESC, label) AS heaviest
        FROM (SELECT e.item_id, label, round(sum(similarity), 9) AS total
              FROM edges e JOIN labels{done} l ON l.item_id = e.neighbor_id GROUP BY 1, 2)
        GROUP BY 1) USING (item_id))"""

ITEM_COMMUNITIES_SQL = f"""WITH {sql.EDGES_CTE}, {_NODES_CTE}, labels0 AS (SELECT item_id, item_id AS label FROM nodes),
{_unroll_steps(_LABEL_PROPAGATION_STEP, 10)}
SELECT item_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size FROM labels10"""

_WALK_STEP = """passed{done} AS MATERIALIZED (
    SELECT neighbor_id AS item_id, sum(0.85::DOUBLE * mass * share) AS mass, min(hops) + 1 AS hops
    FROM mass{done} JOIN shares USING (item_id) GROUP BY 1),
mass{following} AS MATERIALIZED (
    SELECT item_id, sum(mass) AS mass, min(hops) AS hops
    FROM (FROM passed{done}
          UNION ALL SELECT item_id, mass * (SELECT 1 - coalesce(sum(mass), 0) FROM passed{done}), hops FROM mass0)
    GROUP BY 1)"""

_WALK_CTE = f"""shares AS (SELECT *, similarity / sum(similarity) OVER (PARTITION BY item_id) AS share FROM edges),
mass0 AS (SELECT item_id, 1 / count(*) OVER () AS mass, 0::BIGINT AS hops FROM nodes),
{_unroll_steps(_WALK_STEP, 20)}"""


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank: how often a shopper following "more like this" links visits each item."""
    return walks.pagerank(Dataset(spark, data_dir).lists())


PAGERANK_SQL = (
    f"WITH {sql.EDGES_CTE}, {_NODES_CTE}, {_WALK_CTE} SELECT item_id, mass FROM mass20"
)


def cart_random_walk(
    spark: SparkSession, data_dir: str, cart: Sequence[int] = (1, 7, 77)
) -> DataFrame:
    """Recommend items beyond a cart's direct neighbours using a random walk with restart seeded by the cart."""
    return walks.random_walk(
        Dataset(spark, data_dir).lists(), id_table(spark, item_id=cart)
    )


CART_WALK_SQL = f"""WITH {sql.EDGES_CTE}, nodes AS (SELECT unnest([1, 7, 77])::BIGINT AS item_id), {_WALK_CTE}
SELECT * FROM mass20"""
