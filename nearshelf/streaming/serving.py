"""Streaming jobs that serve request scores and cart recommendations from a static model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.arrays import collect_ranked_list
from nearshelf.operators import carts, scoring
from nearshelf.operators.ratings import has_both_ids, filter_by_users
from nearshelf.operators.skew import matching
from nearshelf.sources import schemas
from nearshelf.sources.scratch import materialize
from nearshelf.sources.tables import Batch, Table
from nearshelf.streaming.job import StreamJob, first_arrivals


@dataclass(frozen=True)
class ScoreRequestsJob(StreamJob):
    """Scores each request exactly once, even if late or redelivered. Spark's state store tracks the IDs seen."""

    lists: DataFrame
    ratings: DataFrame
    k: int = scoring.NEIGHBORHOOD_SIZE

    output_mode = "update"

    @property
    def answers(self) -> Table:
        """The scored requests. The score is null if the user has rated none of the item's neighbors."""
        schema = "request_id bigint, user_id bigint, item_id bigint, score double, neighbors_used bigint"
        return self._table("answers", schema)

    def quarantine(self) -> DataFrame:
        """Return the requests quarantined for a missing user or item ID."""
        return self._collected("quarantine", schemas.SCORE_REQUESTS)

    def set_aside(self, stream: DataFrame) -> dict[str, DataFrame]:
        return {"quarantine": stream.filter(~has_both_ids())}

    def changes(self, stream: DataFrame) -> DataFrame:
        return first_arrivals(
            stream.filter(has_both_ids()).select(*scoring.REQUEST_KEYS)
        )

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        ratings = filter_by_users(self.ratings, batch_df, only_if_cheap=True)
        self.answers.append(
            scoring.with_scores(batch_df, self.lists, ratings, self.k), batch_id
        )

    def result(self) -> DataFrame:
        return self.answers.read()


@dataclass(frozen=True)
class CartRecommendationsJob(StreamJob):
    """Maintains the top new items to recommend for each cart. Only the carts in a batch are recomputed."""

    lists: DataFrame
    size: int = 5

    @property
    def contents(self) -> Table:
        """The items added to carts so far."""
        return self._table(
            "contents",
            "cart_id bigint, item_id bigint",
            partitioning=self._bucket_of("cart_id"),
        )

    @property
    def shortlists(self) -> Table:
        """One ranked recommendation list per cart; null for a cart without candidates."""
        schema = "cart_id bigint, items array<struct<rank: bigint, item_id: bigint, score: double>>"
        return self._table("shortlists", schema, ["cart_id"])

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.select("cart_id", "item_id")

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        self.contents.append(carts.get_cart_items(batch_df), batch_id)
        affected_carts = batch_df.select("cart_id").distinct()
        cart_items = materialize(
            carts.get_cart_items(
                matching(self.contents.read_around(batch_df), batch_df, ["cart_id"])
            )
        )
        top_candidates = carts.rank_top_candidates(cart_items, self.lists, self.size)
        ranked_lists = top_candidates.groupBy("cart_id").agg(
            collect_ranked_list("item_id", "score").alias("items")
        )
        self.shortlists.upsert(
            affected_carts.join(ranked_lists, "cart_id", "left"), batch_id
        )

    def result(self) -> DataFrame:
        return (
            self.shortlists.read()
            .select("cart_id", F.inline("items"))
            .select("cart_id", "item_id", "rank", "score")
        )
