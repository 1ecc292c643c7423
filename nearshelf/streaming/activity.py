"""Streaming jobs for user activity: trending items, sessions and prediction feedback."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.times import micros, utc_date
from nearshelf.operators import activity
from nearshelf.operators.audiences import LIKED
from nearshelf.operators.keyed import upsert
from nearshelf.operators.ordering import top_per_group
from nearshelf.operators.ratings import (
    USER_ITEM_KEYS,
    has_both_ids,
    filter_valid_ratings,
)
from nearshelf.operators.skew import lookup, matching, task_count
from nearshelf.sources import schemas
from nearshelf.sources.scratch import materialize
from nearshelf.sources.tables import Batch, Table
from nearshelf.streaming.job import StreamJob

# Time span covered by one partition of stored history, in days and in microseconds.
_PERIOD_DAYS = 14
_PERIOD_MICROS = micros(timedelta(days=_PERIOD_DAYS))

_log = logging.getLogger(__name__)


def _period_expr(timestamp_col: str) -> str:
    return f"floor(unix_micros({timestamp_col}) / {_PERIOD_MICROS})"


def _get_period_range(df: DataFrame, start_micros: Column, end_micros: Column) -> range:
    """Return the partitions spanning the earliest start to the latest end; empty if ``df`` has no rows."""
    start, end = df.agg(F.min(start_micros), F.max(end_micros)).first()
    return (
        range(0)
        if start is None
        else range(start // _PERIOD_MICROS, end // _PERIOD_MICROS + 1)
    )


@dataclass(frozen=True)
class TrendingItemsJob(StreamJob):
    """Maintains the items liked by the most users in sliding windows that start at every UTC midnight.

    Lateness is based on each row's event and arrival times rather than a watermark, so batch boundaries cannot
    affect rankings. Likes are partitioned by time, and each batch recounts distinct users for its items in the
    windows it spans; the stream itself is stateless. Counts never decrease, so the new top N is computed from
    the previous top N and the highest updated counts.
    """

    size: int = 10
    window_days: int = 7
    max_delay: timedelta = timedelta(days=7)

    @property
    def likes(self) -> Table:
        """The days on which each user liked each item."""
        schema = "user_id bigint, item_id bigint, day date"
        return self._table(
            "likes", schema, partitioning=f"floor(unix_date(day) / {_PERIOD_DAYS})"
        )

    @property
    def counts(self) -> Table:
        """The number of distinct users who liked each item in each window."""
        return self._table(
            "counts",
            "window_start date, item_id bigint, fans bigint",
            ["window_start", "item_id"],
        )

    @property
    def charts(self) -> Table:
        """The top-N item ranking for each window."""
        return self._table(
            "charts",
            "window_start date, item_id bigint, fans bigint, rank bigint",
            ["window_start"],
        )

    def late_rows(self) -> DataFrame:
        """Return the likes that were dropped for arriving late."""
        return self._collected("late", schemas.RATING_LOG)

    def _is_late(self) -> Column:
        return F.unix_micros("received_at") - F.unix_micros("rated_at") > micros(
            self.max_delay
        )

    def set_aside(self, stream: DataFrame) -> dict[str, DataFrame]:
        return {
            "late": filter_valid_ratings(stream).filter(
                (F.col("rating") >= LIKED) & self._is_late()
            )
        }

    def changes(self, stream: DataFrame) -> DataFrame:
        likes = filter_valid_ratings(stream).filter(
            (F.col("rating") >= LIKED) & ~self._is_late()
        )
        return likes.select(*USER_ITEM_KEYS, utc_date("rated_at").alias("day"))

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        min_day, max_day = batch_df.agg(
            F.min(F.unix_date("day")), F.max(F.unix_date("day"))
        ).first()
        if max_day is None:
            return
        self.likes.append(batch_df.distinct(), batch_id)
        scan_start = min_day - self.window_days + 1
        scan_end = max_day + self.window_days - 1
        stored_likes = self.likes.read(
            range(scan_start // _PERIOD_DAYS, scan_end // _PERIOD_DAYS + 1)
        )
        likes_in_range = stored_likes.filter(
            F.unix_date("day").between(scan_start, scan_end)
        )
        likes = matching(
            likes_in_range,
            materialize(batch_df.select("item_id").distinct()),
            ["item_id"],
        )
        is_affected = F.unix_date("window_start").between(scan_start, max_day)
        self.counts.upsert(
            self._fans(likes, likes_in_range.count()).filter(is_affected), batch_id
        )

        def rank_top_items(counts: DataFrame) -> DataFrame:
            return top_per_group(
                counts, ["window_start"], [F.desc("fans"), "item_id"], self.size
            )

        top_updates = materialize(
            rank_top_items(self.counts.written_since(self.counts.versions()[-1].number))
        )
        candidates = upsert(
            self.charts.read().filter(is_affected), top_updates, self.counts.keys
        )
        self.charts.upsert(rank_top_items(candidates.drop("rank")), batch_id)

    def _fans(self, likes: DataFrame, row_count: int) -> DataFrame:
        """Count distinct users per item and window.

        A like counts only in windows that do not contain the same user's previous like of the item.
        """
        previous_day = F.lag("day").over(
            Window.partitionBy(*USER_ITEM_KEYS).orderBy("day")
        )
        first_start = F.greatest(
            F.date_sub("day", self.window_days - 1), F.date_add(previous_day, 1)
        )
        spans = (
            likes.withColumn("since", first_start)
            .filter("since <= day")
            .groupBy("item_id", "since", "day")
            .count()
        )
        partitioned = spans.repartition(
            task_count(self.spark, row_count * self.window_days), "item_id"
        )
        starts = partitioned.withColumn(
            "start", F.explode(F.sequence(F.unix_date("since"), F.unix_date("day")))
        )
        windows = starts.groupBy(
            "item_id", F.date_from_unix_date("start").alias("window_start")
        )
        return windows.agg(F.sum("count").alias("fans"))

    def result(self) -> DataFrame:
        late_count = self.late_rows().count()
        level = logging.WARNING if late_count else logging.INFO
        _log.log(
            level, "%d likes were dropped as late; see %s/late", late_count, self.folder
        )
        return self.charts.read()


@dataclass(frozen=True)
class RatingSessionsJob(StreamJob):
    """Maintains each user's rating sessions.

    Spark finalizes session windows at the watermark, but here an arbitrarily late row can still merge two
    sessions. The job therefore stores submissions and recomputes a user's sessions from the earliest one
    that a batch can affect. Earlier sessions are neither read nor written.
    """

    gap: timedelta = activity.SESSION_GAP

    @property
    def submissions(self) -> Table:
        """The valid rating events received so far, including duplicates."""
        return self._table(
            "submissions",
            f"event_id bigint, {schemas.DATED_RATINGS}",
            (),
            _period_expr("rated_at"),
        )

    @property
    def sessions(self) -> Table:
        """The user sessions. A session that was merged or extended leaves a tombstone with a null ``started_at``."""
        schema = (
            "user_id bigint, started_at timestamp, ended_at timestamp, "
            "submissions bigint, rated_items bigint, mean_rating double"
        )
        return self._table(
            "sessions", schema, ["user_id", "ended_at"], _period_expr("ended_at")
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream).drop("received_at")

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        self.submissions.append(batch_df, batch_id)
        batch_starts = batch_df.groupBy("user_id").agg(F.min("rated_at").alias("since"))
        cutoff = F.unix_micros("since") - micros(self.gap)
        unbounded = F.lit(2**62)
        recent = self.sessions.read(
            _get_period_range(batch_starts, cutoff, unbounded)
        ).filter(F.isnotnull("started_at"))
        reopened = materialize(
            lookup(recent, batch_starts, "user_id").filter(
                F.unix_micros("ended_at") >= cutoff
            )
        )
        starts = batch_starts.union(reopened.select("user_id", "started_at"))
        recompute_from = starts.groupBy("user_id").agg(F.min("since").alias("since"))

        history = self.submissions.read(
            _get_period_range(starts, F.unix_micros("since"), unbounded)
        )
        events = (
            lookup(history, recompute_from, "user_id")
            .filter("rated_at >= since")
            .select(*batch_df.columns)
            .distinct()
        )
        recomputed = materialize(activity.sessions(materialize(events), self.gap))
        tombstones = reopened.select(*self.sessions.keys).join(
            recomputed, self.sessions.keys, "left_anti"
        )
        self.sessions.upsert(
            recomputed.unionByName(tombstones, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        return self.sessions.read().filter(F.isnotnull("started_at"))


@dataclass(frozen=True)
class RequestFeedbackJob(StreamJob):
    """Matches each score request with the rating that followed it, regardless of arrival order.

    A stream-stream join would pair every request with every rating for a hot user-item key. Instead, each
    batch's keys are looked up in the stored requests and ratings and matched with an as-of join.
    """

    window: timedelta = activity.FEEDBACK_WINDOW

    @staticmethod
    def merge(requests: DataFrame, rating_log: DataFrame) -> DataFrame:
        """Union the valid requests and ratings into the job's single input stream."""
        submissions = filter_valid_ratings(rating_log).select(
            *USER_ITEM_KEYS, "rating", "rated_at"
        )
        return requests.filter(has_both_ids()).unionByName(
            submissions, allowMissingColumns=True
        )

    @property
    def submissions(self) -> Table:
        """The valid ratings received so far."""
        return self._table(
            "submissions", schemas.DATED_RATINGS, (), _period_expr("rated_at")
        )

    @property
    def matches(self) -> Table:
        """All requests received so far, with their feedback where available."""
        schema = f"{schemas.SCORE_REQUESTS}, rating double, rated_at timestamp"
        return self._table(
            "matches",
            schema,
            ["request_id", "requested_at"],
            _period_expr("requested_at"),
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        is_request = F.col("request_id").isNotNull()
        request_cols = ["request_id", *USER_ITEM_KEYS, "requested_at"]
        self.submissions.append(batch_df.filter(~is_request), batch_id)

        rated_at = F.unix_micros("rated_at")
        requested_at = F.unix_micros("requested_at")
        spans = (
            batch_df.filter(~is_request)
            .groupBy(*USER_ITEM_KEYS)
            .agg(F.min(rated_at).alias("first"), F.max(rated_at).alias("last"))
        )
        in_window = requested_at.between(
            F.col("first") - micros(self.window), F.col("last")
        )
        stored_matches = self.matches.read(
            _get_period_range(batch_df, rated_at - micros(self.window), rated_at)
        )
        reopened = (
            lookup(stored_matches, spans, USER_ITEM_KEYS)
            .filter(in_window)
            .select(*request_cols)
        )
        requests = materialize(
            reopened.union(batch_df.filter(is_request).select(*request_cols)).distinct()
        )
        history = self.submissions.read(
            _get_period_range(
                requests, requested_at, requested_at + micros(self.window)
            )
        )
        candidate_ratings = matching(
            history, requests, USER_ITEM_KEYS, only_if_cheap=True
        )
        self.matches.upsert(
            activity.with_feedback(requests, candidate_ratings, self.window), batch_id
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop("requested_at")
