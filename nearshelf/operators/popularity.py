"""Cold-start recommendations based on the most-rated and top-rated items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numbers import round_half_up
from nearshelf.functions.text import release_year
from nearshelf.operators.ordering import top_per_group, with_row_number
from nearshelf.operators.skew import lookup, repartition_for_fanout
from nearshelf.settings import BLOCK_ROWS
from nearshelf.sources.scratch import materialize


def get_popular_unseen_items(
    owners: DataFrame, seen_items: DataFrame, ratings: DataFrame, top_n: int
) -> DataFrame:
    """Return at least the ``top_n`` most-rated unseen items for each owner, if that many exist.

    ``owners`` has a single key column, and ``seen_items`` has that column and ``item_id``. The result adds each
    item's ``popularity`` rank. For an owner with n seen items, only the first ``top_n + n`` ranks are considered,
    so the cost is linear in the input.
    """
    (owner_col,) = owners.columns
    rater_counts = ratings.groupBy("item_id").agg(F.count("*").alias("raters"))
    ranked_items = with_row_number(
        rater_counts, [], [F.desc("raters"), "item_id"], "popularity"
    ).drop("raters")
    depths = owners.join(
        seen_items.groupBy(owner_col).count(), owner_col, "left"
    ).select(owner_col, (F.zeroifnull("count") + top_n).alias("depth"))

    block_rows = BLOCK_ROWS.of(owners.sparkSession)
    rank_blocks = repartition_for_fanout(
        depths.withColumn(
            "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(block_rows)))
        ),
        owner_col,
        "start",
    )
    ranks = F.sequence("start", F.least(F.col("start") + block_rows - 1, "depth"))
    candidates = lookup(
        rank_blocks.select(owner_col, F.explode(ranks).alias("popularity")),
        ranked_items,
        "popularity",
    )
    return candidates.join(seen_items, [owner_col, "item_id"], "left_anti")


def get_top_rated_by_year(
    ratings: DataFrame, titles: DataFrame, top_n: int = 10, prior_ratings: int = 10
) -> DataFrame:
    """Return the top-rated items for each release year, ranked by Bayesian average.

    Each item's mean is smoothed with ``prior_ratings`` ratings at the global mean, so one high rating cannot dominate.
    """
    item_stats = materialize(
        ratings.groupBy("item_id").agg(
            F.sum("rating").alias("total"), F.count("*").alias("raters")
        )
    )
    global_mean = item_stats.agg(F.sum("total") / F.sum("raters")).scalar()
    titles_with_year = titles.withColumn("release_year", release_year("title")).filter(
        F.col("release_year").isNotNull()
    )
    bayesian_average = (F.col("total") + prior_ratings * F.col("mean")) / (
        F.col("raters") + prior_ratings
    )
    scored = (
        item_stats.withColumn("mean", global_mean)
        .join(titles_with_year, "item_id")
        .withColumn("score", round_half_up(bayesian_average))
    )
    top_items = top_per_group(
        scored, ["release_year"], [F.desc("score"), "item_id"], top_n
    )
    return top_items.select(
        "release_year", "item_id", "rank", "score", "raters", "title"
    )
