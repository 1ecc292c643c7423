"""User activity over time: sessionization, and the ratings that follow score requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.numbers import round_half_up
from nearshelf.functions.times import micros, time_slot
from nearshelf.operators.ordering import asof_join_max
from nearshelf.operators.ratings import USER_ITEM_KEYS
from nearshelf.operators.skew import lookup

SESSION_GAP = timedelta(minutes=30)
FEEDBACK_WINDOW = timedelta(days=7)


def sessions(submissions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's distinct, valid submissions into sessions, split where inactivity exceeds ``gap``.

    Submissions in the same time bucket of width ``gap`` always share a session, so only one row per user
    and bucket is sorted. That row count is bounded by the time range, however much an account submits.
    """
    bucketed = submissions.withColumn("slot", time_slot("rated_at", gap))
    buckets = bucketed.groupBy("user_id", "slot").agg(
        F.min("rated_at").alias("first"), F.max("rated_at").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_micros = F.unix_micros("first") - F.unix_micros(
        F.lag("last").over(user_window)
    )
    flagged = buckets.withColumn(
        "opens", F.when(idle_micros <= micros(gap), None).otherwise(F.col("first"))
    )
    session_starts = flagged.select(
        "user_id", "slot", F.max("opens").over(user_window).alias("started_at")
    )
    return (
        lookup(bucketed, session_starts, ["user_id", "slot"])
        .groupBy("user_id", "started_at")
        .agg(
            F.max("rated_at").alias("ended_at"),
            F.count("*").alias("submissions"),
            F.count_distinct("item_id").alias("rated_items"),
            round_half_up(F.avg("rating")).alias("mean_rating"),
        )
    )


def with_feedback(
    requests: DataFrame, submissions: DataFrame, window: timedelta = FEEDBACK_WINDOW
) -> DataFrame:
    """Add the first ``rating`` that the user gave the item within ``window`` after the request, and its timestamp.

    Both window bounds are inclusive, and timestamp ties go to the highest rating. Null if there is no feedback.
    """
    request_time = F.unix_micros("requested_at")
    rating_time = F.unix_micros("rated_at")
    priority = F.struct((-rating_time).alias("earliness"), "rating", "rated_at")
    matched = asof_join_max(
        requests,
        submissions,
        USER_ITEM_KEYS,
        probe_time=-request_time,
        event_time=-rating_time,
        value=priority,
        name="next",
    )
    feedback = matched.filter(
        F.unix_micros("next.rated_at") - request_time <= micros(window)
    )
    return requests.join(
        feedback.select("request_id", "next.rating", "next.rated_at"),
        "request_id",
        "left",
    )
