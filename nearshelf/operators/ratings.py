"""Transforms from the versioned rating log and wide per-user formats to one rating per user and item."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.arrays import evaluate_once
from nearshelf.functions.numbers import is_finite
from nearshelf.functions.text import as_integer
from nearshelf.functions.times import time_slot
from nearshelf.operators.keyed import get_latest_by_key
from nearshelf.operators.ordering import TIME_SLOT
from nearshelf.operators.skew import lookup, matching

USER_ITEM_KEYS = ["user_id", "item_id"]

# The latest version of a rating takes precedence. Timestamp ties go to the highest rating.
VERSION_ORDER = ["rated_at", "rating"]


def has_both_ids() -> Column:
    """Check that ``user_id`` and ``item_id`` are both non-null."""
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def is_valid_rating() -> Column:
    """Check that a row has both ids and a finite rating. Zero is valid, and no rating scale is enforced."""
    return has_both_ids() & F.col("rating").isNotNull() & is_finite("rating")


def filter_valid_ratings(log: DataFrame) -> DataFrame:
    """Return the valid rows of a rating log."""
    return log.filter(is_valid_rating())


def get_latest_ratings(log: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user and item. Invalid rows never overwrite or delete a rating."""
    return get_latest_by_key(
        filter_valid_ratings(log), USER_ITEM_KEYS, VERSION_ORDER
    ).select(*USER_ITEM_KEYS, "rating", "rated_at")


def _deduplicate_versions(log: DataFrame) -> DataFrame:
    return (
        filter_valid_ratings(log)
        .groupBy(*USER_ITEM_KEYS, "rated_at")
        .agg(F.max("rating").alias("rating"))
    )


def build_snapshot(log: DataFrame) -> DataFrame:
    """Return the current rating and the number of distinct rating timestamps for each user and item."""
    return (
        _deduplicate_versions(log)
        .groupBy(*USER_ITEM_KEYS)
        .agg(
            F.max_by("rating", "rated_at").alias("rating"),
            F.max("rated_at").alias("rated_at"),
            F.count("*").alias("versions"),
        )
    )


def build_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with ``[valid_from, valid_to)`` intervals; the current rating has a null ``valid_to``.

    A shared account can revise one rating any number of times. To limit skew, each pair's versions are
    first collapsed into intervals within short time slots. Only the first and last interval of each slot,
    which may extend into adjacent slots, are then merged in a common window partition.
    """
    slot_window = Window.partitionBy(*USER_ITEM_KEYS, "slot").orderBy("valid_from")
    versions = _deduplicate_versions(log).withColumnRenamed("rated_at", "valid_from")
    intervals = (
        versions.withColumn("slot", time_slot("valid_from", TIME_SLOT))
        .withColumn("before", F.lag("rating").over(slot_window))
        .filter(~F.col("rating").eqNullSafe(F.col("before")))
        .withColumn("ends", F.lead("valid_from").over(slot_window))
    )
    is_interior = F.col("before").isNotNull() & F.col("ends").isNotNull()
    merge_window = Window.partitionBy(*USER_ITEM_KEYS, "lane").orderBy("valid_from")
    continues_previous = F.col("before").isNull() & F.lag("rating").over(
        merge_window
    ).eqNullSafe(F.col("rating"))
    is_continued = F.col("ends").isNull() & F.lead("rating").over(
        merge_window
    ).eqNullSafe(F.col("rating"))
    with_bounds = intervals.withColumn(
        "lane", F.when(is_interior, F.col("slot"))
    ).withColumns(
        {
            "opens": F.when(~continues_previous, F.col("valid_from")),
            "valid_to": F.coalesce("ends", F.lead("valid_from").over(merge_window)),
            "is_continued": is_continued,
        }
    )
    forward_filled = with_bounds.withColumn("opened", F.max("opens").over(merge_window))
    return forward_filled.filter(~F.col("is_continued")).select(
        *USER_ITEM_KEYS, F.col("opened").alias("valid_from"), "valid_to", "rating"
    )


def filter_by_users(
    df: DataFrame, users: DataFrame, only_if_cheap: bool = False
) -> DataFrame:
    """Return the rows whose ``user_id`` appears in ``users``; see ``matching``."""
    return matching(df, users, ["user_id"], only_if_cheap)


def split_by_time(ratings: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split ratings into those made before ``cutoff`` and those made at or after it."""
    is_before_cutoff = F.col("rated_at") < F.lit(cutoff)
    return ratings.filter(is_before_cutoff), ratings.filter(~is_before_cutoff)


def compute_user_means(ratings: DataFrame) -> DataFrame:
    """Compute each user's mean rating (``user_mean``) and rating count (``user_ratings``)."""
    return ratings.groupBy("user_id").agg(
        F.avg("rating").alias("user_mean"), F.count("*").alias("user_ratings")
    )


def compute_item_means(ratings: DataFrame) -> DataFrame:
    """Compute each item's mean rating (``item_mean``) and rater count (``raters``)."""
    return ratings.groupBy("item_id").agg(
        F.avg("rating").alias("item_mean"), F.count("*").alias("raters")
    )


def global_mean(ratings: DataFrame) -> Column:
    """Return the mean of all ratings as a scalar subquery; null if there are none."""
    return ratings.agg(F.avg("rating")).scalar()


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Add ``centered`` (the rating minus the user's mean) and ``user_ratings`` (the user's rating count)."""
    with_means = lookup(ratings, compute_user_means(ratings), "user_id")
    return with_means.withColumn("centered", F.col("rating") - F.col("user_mean")).drop(
        "user_mean"
    )


def unpivot_cells(wide_rows: DataFrame) -> DataFrame:
    """Unpivot wide rows into a rating log, dropping invalid cells. A cell's qualifier is its item id as a string."""
    cells = wide_rows.select("user_id", F.inline("cells"))
    log = cells.select(
        "user_id",
        evaluate_once(as_integer(F.col("qualifier"))).alias("item_id"),
        "rating",
        "rated_at",
    )
    return filter_valid_ratings(log).filter(F.col("rated_at").isNotNull())


def explode_profiles(profiles: DataFrame) -> DataFrame:
    """Explode per-user rating maps into one row per user and item."""
    return profiles.select("user_id", F.explode("ratings").alias("item_id", "rating"))


def to_wide_rows(ratings: DataFrame) -> DataFrame:
    """Aggregate to exactly one row per user, with ``item_ids`` in ascending order and the corresponding ``ratings``.

    Versions must already be deduplicated, so a row holds at most one entry per catalogue item.
    """
    entries = F.sort_array(F.collect_list(F.struct("item_id", "rating")))
    user_rows = (
        ratings.repartition("user_id").groupBy("user_id").agg(entries.alias("entries"))
    )
    return user_rows.select(
        "user_id",
        F.array_size("entries").cast("long").alias("item_count"),
        F.col("entries.item_id").alias("item_ids"),
        F.col("entries.rating").alias("ratings"),
    )
