"""PageRank and personalized PageRank (random walk with restart) over the neighbour lists.

At each step an item distributes a ``damping`` fraction of its probability mass along its edges, weighted by
similarity. The remainder, and all the mass of dangling nodes, is redistributed uniformly to the *seed* items.

Redistributing the restart mass directly would need a global sum at every step. Instead it is held on one virtual
restart node, flagged ``is_returning``, whose transitions equal those of the seeds combined. Each step is then one
join and one aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.arrays import array_sum, evaluate_once
from nearshelf.functions.numbers import as_long, require_positive
from nearshelf.operators.fanout import ENTRY_BYTES
from nearshelf.operators.model import get_nodes
from nearshelf.operators.skew import (
    block_count,
    get_block_id,
    lookup,
    repartition_for_fanout,
)
from nearshelf.settings import BLOCK_ROWS
from nearshelf.sources.scratch import iterate, materialize

DAMPING = 0.85

_NODE_KEYS = ["is_returning", "item_id"]


def _transition_to_restart(fraction: float) -> Column:
    return F.struct(
        F.lit(True).alias("is_returning"),
        as_long(0).alias("item_id"),
        F.lit(fraction).alias("fraction"),
    )


def _build_item_transitions(lists: DataFrame, damping: float) -> DataFrame:
    """Build ``moves`` for each item with a neighbour list: its target nodes and their transition probabilities."""

    def transition_to_neighbor(neighbor: Column) -> Column:
        fraction = damping * neighbor.similarity / F.col("total")
        return F.struct(
            F.lit(False).alias("is_returning"),
            neighbor.neighbor_id.alias("item_id"),
            fraction.alias("fraction"),
        )

    with_totals = repartition_for_fanout(lists, "item_id").withColumn(
        "total", evaluate_once(array_sum("neighbors.similarity"))
    )
    transitions = F.array_append(
        F.transform("neighbors", transition_to_neighbor),
        _transition_to_restart(1 - damping),
    )
    return with_totals.select(
        F.lit(False).alias("is_returning"), "item_id", transitions.alias("moves")
    )


def _build_restart_transitions(first_state: DataFrame, row_count: int) -> DataFrame:
    """Build the restart node's transitions, in numbered blocks, from the mass distribution after the first step."""
    block_id = get_block_id(
        "item_id", F.lit(row_count), BLOCK_ROWS.of(first_state.sparkSession)
    )
    transitions = F.collect_list(F.struct(*_NODE_KEYS, F.col("mass").alias("fraction")))
    blocks = first_state.groupBy(block_id.alias("block")).agg(
        transitions.alias("moves")
    )
    return blocks.select(
        F.lit(True).alias("is_returning"), F.col("block").alias("item_id"), "moves"
    )


def _compute_flows(
    state: DataFrame,
    transitions: DataFrame,
    item_transition_count: int,
    restart_transition_count: int = 0,
) -> DataFrame:
    """Join each node to its transitions, salting the restart node by block ID to spread it across tasks."""
    block_ids = F.sequence(
        F.lit(0),
        block_count(F.lit(restart_transition_count), BLOCK_ROWS.of(state.sparkSession))
        - 1,
    )
    salted = state.withColumn(
        "item_id",
        F.explode(
            F.when(F.col("is_returning"), block_ids).otherwise(F.array("item_id"))
        ),
    )
    joined = lookup(
        salted,
        transitions,
        _NODE_KEYS,
        "left",
        other_bytes=(item_transition_count + restart_transition_count) * ENTRY_BYTES,
    )
    hops = F.when(F.col("is_returning"), 1).otherwise(F.col("hops") + 1)
    return joined.select(
        "mass",
        hops.alias("hops"),
        F.inline(F.coalesce("moves", F.array(_transition_to_restart(1.0)))),
    )


def _aggregate_inflows(flows: DataFrame) -> DataFrame:
    return flows.groupBy(*_NODE_KEYS).agg(
        F.sum(F.col("mass") * F.col("fraction")).alias("mass"),
        F.min("hops").alias("hops"),
    )


def random_walk(
    lists: DataFrame, seeds: DataFrame, steps: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Return each item's probability ``mass`` after a random walk that starts and restarts at ``seeds``.

    ``hops`` is the shortest distance from any seed. Items more than ``steps`` hops away are omitted.
    """
    require_positive(steps=steps)
    seeds = materialize(seeds.select("item_id").distinct())
    seed_mass = F.lit(1 / max(seeds.count(), 1))
    initial_state = seeds.withColumns(
        {"is_returning": F.lit(False), "mass": seed_mass, "hops": as_long(0)}
    )
    item_transitions = materialize(_build_item_transitions(lists, damping))
    item_transition_count = item_transitions.agg(
        F.zeroifnull(F.sum(F.array_size("moves")))
    ).first()[0]

    first_state = materialize(
        _aggregate_inflows(
            _compute_flows(initial_state, item_transitions, item_transition_count)
        )
    )
    reached_count = first_state.count()
    transitions = item_transitions.union(
        materialize(_build_restart_transitions(first_state, reached_count))
    )
    final_state = iterate(
        first_state,
        lambda state: _aggregate_inflows(
            _compute_flows(state, transitions, item_transition_count, reached_count)
        ),
        steps - 1,
    )

    restart_mass = (
        final_state.filter("is_returning").agg(F.zeroifnull(F.sum("mass"))).first()[0]
    )
    item_masses = final_state.filter(~F.col("is_returning")).unionByName(
        initial_state.withColumn("mass", seed_mass * restart_mass)
    )
    return item_masses.groupBy("item_id").agg(
        F.sum("mass").alias("mass"), F.min("hops").alias("hops")
    )


def pagerank(lists: DataFrame, steps: int = 20, damping: float = DAMPING) -> DataFrame:
    """Compute each item's PageRank in the similarity-weighted neighbour graph."""
    lists = materialize(lists)
    return random_walk(lists, get_nodes(lists), steps, damping).drop("hops")
