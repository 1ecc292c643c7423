"""Profiling of ratings before training: user statistics, item statistics and cost estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numbers import round_half_up
from nearshelf.functions.times import utc_month
from nearshelf.operators.ratings import center_ratings, filter_valid_ratings
from nearshelf.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8%; small sets of raters are stored and counted exactly.
SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_user_stats(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, mean, population standard deviation, minimum and maximum."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("ratings"),
        round_half_up(F.avg("rating")).alias("mean_rating"),
        round_half_up(F.stddev_pop("rating")).alias("spread"),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    )


def compute_item_stats(ratings: DataFrame) -> DataFrame:
    """Compute each item's rater count, raw and centred means, and the L2 norm used to normalize similarity."""
    return (
        center_ratings(ratings)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("raters"),
            round_half_up(F.avg("rating")).alias("mean_rating"),
            round_half_up(F.avg("centered")).alias("mean_centered"),
            round_half_up(F.sqrt(F.sum(F.col("centered") * F.col("centered")))).alias(
                "norm"
            ),
        )
    )


def estimate_training_cost(ratings: DataFrame) -> DataFrame:
    """Count the item pairs that users generate, grouping users into power-of-two bands by rating count."""
    n = F.col("count")
    band_start = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(n)) - 1
    )
    bands = materialize(
        ratings.groupBy("user_id")
        .count()
        .groupBy(band_start.alias("band_start"))
        .agg(
            F.count("*").alias("users"),
            F.sum(n).alias("ratings"),
            F.sum(F.shiftright(n * (n - 1), 1)).alias("pairs"),
            F.max(n).alias("most_ratings"),
        )
    )
    return bands.withColumn(
        "pair_share", F.try_divide("pairs", bands.agg(F.sum("pairs")).scalar())
    )


def estimate_similarity_quantiles(
    matrix: DataFrame, percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate similarity percentiles for each band of common-rater counts, using per-task sketches."""
    common_raters = F.col("common_raters")
    band = (
        F.when(common_raters == 1, "1")
        .when(common_raters < 5, "2-4")
        .when(common_raters < 20, "5-19")
        .otherwise("20+")
    )
    estimates = F.percentile_approx(
        "similarity", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    bands = matrix.groupBy(band.alias("band")).agg(
        F.count("*").alias("pairs"), estimates.alias("similarity")
    )
    labelled = bands.withColumn(
        "percent", F.lit(list(percentiles)).cast("array<bigint>")
    )
    quantiles = labelled.select(
        "band", "pairs", F.inline(F.arrays_zip("percent", "similarity"))
    )
    return quantiles.select("band", "percent", "pairs", "similarity")


def build_monthly_rater_sketches(log: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of raters per item and UTC month. Sketches merge without double counting."""
    by_month = filter_valid_ratings(log).groupBy(
        "item_id", utc_month("rated_at").alias("period")
    )
    return by_month.agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate each item's distinct raters per month and overall (period ``all``) from the monthly sketches."""
    overall = sketches.groupBy("item_id").agg(
        F.lit("all").alias("period"), F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(overall).select(
        "item_id", "period", F.hll_sketch_estimate("sketch").alias("raters")
    )
