"""Baseline predictor: the global mean plus a bias for each user and each item (Koren, 2010)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.concurrency import concurrently
from nearshelf.functions.numbers import require_positive, round_half_up
from nearshelf.operators.fanout import ENTRY_BYTES
from nearshelf.operators.skew import get_block_id, lookup
from nearshelf.settings import BLOCK_ROWS
from nearshelf.sources.scratch import iterate, materialize


class _BiasSide:
    """One side (users or items) of the bipartite rating graph, stored as blocked adjacency lists of partner ids.

    A bias is ``(residual - explained) / (ratings + damping)``, where ``explained`` sums the partners' biases.
    Only that sum changes between iterations, so each iteration joins one row per block instead of one per rating.
    """

    def __init__(
        self,
        kind: str,
        residuals: DataFrame,
        partner_col: str,
        damping: float,
        size_in_bytes: int,
    ) -> None:
        edges = residuals.select(
            F.col(f"{kind}_id").alias("entity_id"), partner_col, "residual"
        )
        totals = edges.groupBy("entity_id").agg(
            F.count("*").alias("ratings"), F.sum("residual").alias("residual")
        )
        block_id = get_block_id(
            partner_col, "ratings", BLOCK_ROWS.of(edges.sparkSession)
        )
        blocked_edges = lookup(edges.drop("residual"), totals, "entity_id").withColumn(
            "block", block_id
        )
        blocks = blocked_edges.repartition("entity_id", "block").groupBy(
            *totals.columns, "block"
        )
        self.kind = kind
        self.totals = totals
        self.blocks = materialize(
            blocks.agg(F.collect_list(partner_col).alias("partners"))
        )
        self.damping = damping
        self.size_in_bytes = size_in_bytes

    def pass_on(self, bias_sums: DataFrame) -> DataFrame:
        """Compute this side's biases from its ``explained`` sums and aggregate them into the other side's sums."""
        joined = lookup(
            bias_sums, self.blocks, "entity_id", other_bytes=self.size_in_bytes
        )
        contributions = joined.select(
            F.explode("partners").alias("entity_id"), self._bias().alias("bias")
        )
        return contributions.groupBy("entity_id").agg(F.sum("bias").alias("explained"))

    def biases(self, bias_sums: DataFrame) -> DataFrame:
        """Return ``kind, entity_id, ratings, bias`` for each entity on this side."""
        bias = round_half_up(self._bias()).alias("bias")
        return self.totals.join(bias_sums, "entity_id").select(
            F.lit(self.kind).alias("kind"), "entity_id", "ratings", bias
        )

    def _bias(self) -> Column:
        return (F.col("residual") - F.col("explained")) / (
            F.col("ratings") + self.damping
        )


def fit_biases(
    ratings: DataFrame,
    sweeps: int = 10,
    item_damping: float = 25,
    user_damping: float = 10,
) -> DataFrame:
    """Fit biases by alternately updating items and then users for ``sweeps`` iterations, starting from zero.

    Each bias is the sum of the entity's residuals divided by its rating count plus the damping term.
    Returns ``kind, entity_id, ratings, bias``.
    """
    require_positive(sweeps=sweeps)
    ratings = materialize(ratings)
    mean, count = ratings.agg(F.avg("rating"), F.count("*")).first()
    residuals = ratings.withColumn("residual", F.col("rating") - F.lit(mean))
    items, users = concurrently(
        ratings.sparkSession,
        lambda: _BiasSide(
            "item", residuals, "user_id", item_damping, count * ENTRY_BYTES
        ),
        lambda: _BiasSide(
            "user", residuals, "item_id", user_damping, count * ENTRY_BYTES
        ),
    )
    initial_sums = items.totals.select("entity_id", F.lit(0.0).alias("explained"))
    user_bias_sums = iterate(
        initial_sums,
        lambda bias_sums: users.pass_on(items.pass_on(bias_sums)),
        sweeps - 1,
    )
    return items.biases(user_bias_sums).union(
        users.biases(items.pass_on(user_bias_sums))
    )
