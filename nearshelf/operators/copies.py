"""Deduplication of accounts with identical ratings, which would overweight one opinion in every similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.operators.skew import NARROW_ROW_BYTES, lookup, matching
from nearshelf.sources.scratch import materialize


def find_duplicate_profiles(
    ratings: DataFrame, min_ratings: int = 5, fingerprint_bits: int = 64
) -> DataFrame:
    """Find groups of users with identical ratings. Each group's ``ring_id`` is its smallest user id.

    Profiles are never collected. Users are grouped by a fingerprint, the XOR of their rating hashes,
    and each is then compared with the smallest user in the group. Users that do not match are regrouped
    among themselves, so a hash collision affects run time but not correctness.
    """
    ratings = materialize(ratings)
    fingerprint = F.shiftrightunsigned(
        F.bit_xor(F.xxhash64("item_id", "rating")), 64 - fingerprint_bits
    )
    users = ratings.groupBy("user_id").agg(
        fingerprint.alias("fingerprint"), F.count("*").alias("ratings")
    )
    candidates = users.filter(F.col("ratings") >= min_ratings)
    duplicates = None
    while True:
        compared = materialize(_verify_duplicates(candidates, ratings))
        confirmed = compared.filter("is_copy").select("user_id", "ring_id", "ratings")
        duplicates = confirmed if duplicates is None else duplicates.union(confirmed)
        candidates = compared.filter(~F.col("is_copy")).select(*users.columns)
        if candidates.isEmpty():
            break
    group_sizes = (
        duplicates.groupBy("ring_id")
        .agg(F.count("*").alias("ring_size"))
        .filter(F.col("ring_size") > 1)
    )
    return lookup(duplicates, group_sizes, "ring_id").select(
        "user_id", "ring_id", "ring_size", "ratings"
    )


def deduplicate_profiles(ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Drop the ratings of duplicate profiles, keeping the smallest user id in each group."""
    ratings = materialize(ratings, release_shuffles=True)
    duplicates = find_duplicate_profiles(ratings, min_ratings)
    users_to_drop = materialize(
        duplicates.filter(F.col("user_id") != F.col("ring_id")).select("user_id")
    )
    return materialize(
        lookup(
            ratings,
            users_to_drop,
            "user_id",
            "left_anti",
            users_to_drop.count() * NARROW_ROW_BYTES,
        )
    )


def _verify_duplicates(candidates: DataFrame, ratings: DataFrame) -> DataFrame:
    group_keys = ["fingerprint", "ratings"]
    groups = candidates.groupBy(*group_keys).agg(
        F.min("user_id").alias("ring_id"), F.count("*").alias("users")
    )
    members = materialize(
        lookup(candidates, groups.filter(F.col("users") > 1).drop("users"), group_keys)
    )
    ratings = materialize(
        matching(ratings, members, ["user_id"]), release_shuffles=True
    )
    member_ratings = lookup(ratings, members.select("user_id", "ring_id"), "user_id")
    matched_ratings = lookup(
        member_ratings,
        ratings.withColumnRenamed("user_id", "ring_id"),
        ["ring_id", "item_id", "rating"],
        "left_semi",
    )
    match_counts = members.join(
        matched_ratings.groupBy("user_id").count(), "user_id", "left"
    )
    return match_counts.withColumn(
        "is_copy", F.col("count").eqNullSafe(F.col("ratings"))
    )
