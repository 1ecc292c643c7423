"""Queries over stored ratings: current snapshot, history, wide formats and statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.functions.numbers import round_half_up
from nearshelf.operators import copies, profiling, ratings, similarity
from nearshelf.operators.titles import attach_titles
from nearshelf.plans import snapshots
from nearshelf.queries import shared_sql as sql
from nearshelf.sources.dataset import Dataset
from nearshelf.sources.scratch import create_scratch_folder

_CELLS_CTE = f"""cell_rows AS (
    SELECT user_id, {sql.parse_bigint("cell.qualifier")} AS item_id, cell.rating AS rating, cell.rated_at AS rated_at
    FROM (SELECT user_id, unnest(cells) AS cell FROM user_ratings)
    WHERE item_id IS NOT NULL AND isfinite(cell.rating) AND cell.rated_at IS NOT NULL)"""

_QUALIFY_LATEST = "QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1"


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the rating log to the latest rating for each user and item."""
    return snapshots.compact_log(
        spark,
        Dataset(spark, data_dir).path("rating_log"),
        create_scratch_folder(spark, "snapshot"),
    )


CURRENT_RATINGS_SQL = f"""WITH {sql.RATINGS_CTE}
SELECT * FROM ratings
JOIN (SELECT user_id, item_id, count(DISTINCT rated_at) AS versions FROM usable GROUP BY 1, 2)
USING (user_id, item_id)"""


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each rating (SCD Type 2) for point-in-time queries."""
    return ratings.build_history(Dataset(spark, data_dir).table("rating_log"))


RATING_HISTORY_SQL = f"""WITH {sql.VALID_RATINGS_CTE},
versions AS (SELECT user_id, item_id, rated_at, max(rating) AS rating FROM usable GROUP BY 1, 2, 3),
changes AS (
    SELECT * FROM versions
    QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY user_id, item_id ORDER BY rated_at))
SELECT user_id, item_id, rated_at AS valid_from,
       lead(rated_at) OVER (PARTITION BY user_id, item_id ORDER BY rated_at) AS valid_to, rating
FROM changes"""


def ratings_of_user(
    spark: SparkSession, data_dir: str, user_id: int = 1024
) -> DataFrame:
    """Return one user's current ratings of items with a title. The user filter is pushed down to the log scan."""
    dataset = Dataset(spark, data_dir)
    user_ratings_df = dataset.ratings().filter(F.col("user_id") == user_id)
    return attach_titles(user_ratings_df, dataset.titles()).select(
        *user_ratings_df.columns, "title"
    )


RATINGS_OF_USER_SQL = f"""WITH {sql.RATINGS_CTE}, {sql.TITLES_CTE}
SELECT user_id, item_id, rating, title FROM ratings JOIN titles USING (item_id) WHERE user_id = 1024"""


def unpivot_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide per-user export to one row per user and item."""
    return ratings.get_latest_ratings(
        ratings.unpivot_cells(Dataset(spark, data_dir).table("user_ratings"))
    )


UNPIVOTED_CELLS_SQL = f"WITH {_CELLS_CTE} SELECT * FROM cell_rows {_QUALIFY_LATEST}"


def merge_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export and the log into one wide row per user, keeping the latest value of each cell."""
    dataset = Dataset(spark, data_dir)
    return snapshots.merge_into_wide_rows(
        spark,
        dataset.path("user_ratings"),
        dataset.path("rating_log"),
        create_scratch_folder(spark, "wide"),
    )


MERGED_WIDE_ROWS_SQL = f"""WITH {_CELLS_CTE}, {sql.VALID_RATINGS_CTE},
winners AS (SELECT * FROM (FROM cell_rows UNION ALL SELECT user_id, item_id, rating, rated_at FROM usable) {_QUALIFY_LATEST})
SELECT user_id, count(*) AS item_count, list(item_id ORDER BY item_id) AS item_ids,
       list(rating ORDER BY item_id) AS ratings
FROM winners GROUP BY 1"""


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, mean (used for centering in training), standard deviation and range."""
    return profiling.compute_user_stats(Dataset(spark, data_dir).ratings())


USER_STATS_SQL = f"""WITH {sql.RATINGS_CTE}
SELECT user_id, count(*) AS ratings, round(avg(rating), 9) AS mean_rating, round(stddev_pop(rating), 9) AS spread,
       min(rating) AS lowest, max(rating) AS highest
FROM ratings GROUP BY 1"""


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current rating with its deviation from the user's mean, which is the input to training."""
    centered_df = ratings.center_ratings(Dataset(spark, data_dir).ratings())
    return centered_df.select(
        *ratings.USER_ITEM_KEYS, "rating", round_half_up("centered").alias("centered")
    )


CENTERED_RATINGS_SQL = f"""WITH {sql.RATINGS_CTE}
SELECT user_id, item_id, rating, round(rating - avg(rating) OVER (PARTITION BY user_id), 9) AS centered FROM ratings"""


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's rater count, raw and centered mean ratings, and the L2 norm of its centered ratings."""
    return profiling.compute_item_stats(Dataset(spark, data_dir).ratings())


ITEM_STATS_SQL = f"""WITH {sql.RATINGS_CTE}
SELECT item_id, count(*) AS raters, round(avg(rating), 9) AS mean_rating, round(avg(c), 9) AS mean_centered,
       round(sqrt(sum(c * c)), 9) AS norm
FROM (SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS c FROM ratings) GROUP BY 1"""


def copied_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts with identical rating profiles, which inflate similarities."""
    return copies.find_duplicate_profiles(Dataset(spark, data_dir).ratings())


COPIED_PROFILES_SQL = f"""WITH {sql.RATINGS_CTE},
profiles AS (SELECT user_id, count(*) AS n, list((item_id, rating) ORDER BY item_id) AS profile FROM ratings GROUP BY 1)
SELECT user_id, min(user_id) OVER ring AS ring_id, count(*) OVER ring AS ring_size, n AS ratings
FROM profiles WHERE n >= 5 WINDOW ring AS (PARTITION BY profile) QUALIFY ring_size > 1"""


def train_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on deduplicated rating profiles, so that duplicate accounts cannot boost an item."""
    return similarity.train(
        copies.deduplicate_profiles(Dataset(spark, data_dir).ratings())
    )


MODEL_WITHOUT_COPIES_SQL = f"""WITH {sql.RATINGS_CTE},
genuine AS (SELECT * FROM ratings ANTI JOIN (FROM ({COPIED_PROFILES_SQL}) WHERE user_id <> ring_id) USING (user_id)),
{sql.model("genuine")}
SELECT * FROM model"""


def merge_duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ratings after merging items with the same normalized title into the lowest item ID."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "merged")
    return snapshots.merge_duplicate_items(
        spark, dataset.path("rating_log"), dataset.path("movie_titles"), scratch_dir
    )


MERGED_ITEM_RATINGS_SQL = f"""WITH {sql.RATINGS_CTE}, {sql.TITLES_CTE},
survivors AS (
    SELECT item_id, min(item_id) OVER (PARTITION BY plain) AS survivor_id
    FROM (SELECT item_id, regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g') AS plain FROM titles)
    WHERE plain <> ''),
moved AS (
    SELECT user_id, coalesce(survivor_id, item_id) AS item_id, rating, rated_at, ratings.item_id AS source_item_id
    FROM ratings LEFT JOIN survivors USING (item_id))
SELECT * FROM moved
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC, source_item_id) = 1"""
