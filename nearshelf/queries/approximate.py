"""Approximate queries whose exact versions would need the full similarity matrix or the full rating log."""

from pyspark.sql import DataFrame, SparkSession

from nearshelf.operators import profiling, search, similarity
from nearshelf.operators.similar_users import find_similar_users
from nearshelf.queries import shared_sql as sql
from nearshelf.sources.dataset import Dataset
from nearshelf.sources.scratch import create_scratch_folder
from nearshelf.sources.tables import overwrite_table


def approx_train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train neighbour lists within 8% of the exact result at every rank, pruning some pairs from dominant raters."""
    return similarity.train(Dataset(spark, data_dir).ratings(), share=0.92)


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with an adjusted cosine similarity of at least 0.5 without computing the full matrix."""
    return search.find_similar_pairs(Dataset(spark, data_dir).ratings())


SIMILAR_PAIRS_SQL = f"""WITH {sql.RATINGS_CTE}, {sql.cosines("ratings")}
SELECT item_id, neighbor_id, round(cosine, 9) AS similarity
FROM cosines WHERE item_id < neighbor_id AND similarity >= 0.5"""


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs whose rater sets have a Jaccard similarity of at least 0.5, such as sequels and duplicates."""
    return search.find_overlapping_audiences(
        Dataset(spark, data_dir).table("rating_log")
    )


AUDIENCE_OVERLAP_SQL = f"""WITH {sql.RATINGS_CTE},
audiences AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM ratings QUALIFY n >= 5)
SELECT a.item_id, b.item_id AS neighbor_id, count(*) / (a.n + b.n - count(*)) AS overlap
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.n, b.n HAVING overlap >= 0.5"""


def approx_item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's distinct rater count, per month and overall, from stored monthly sketches."""
    sketches = profiling.build_monthly_rater_sketches(
        Dataset(spark, data_dir).table("rating_log")
    )
    return profiling.estimate_distinct_raters(
        overwrite_table(sketches, create_scratch_folder(spark, "sketches"))
    )


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate similarity quantiles by number of common raters, for tuning thresholds and model size."""
    return profiling.estimate_similarity_quantiles(
        similarity.compute_similarity_matrix(Dataset(spark, data_dir).ratings())
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten approximate nearest neighbours by mean-centred ratings."""
    return find_similar_users(Dataset(spark, data_dir).ratings())
