"""Queries that train and update the item similarity model and its variants."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.functions.times import utc
from nearshelf.operators import model, profiling, similarity
from nearshelf.plans import training
from nearshelf.plans.erasure import ErasableStore
from nearshelf.queries import shared_sql as sql
from nearshelf.queries.imports import ratings_to_import
from nearshelf.sources.dataset import Dataset, model_table
from nearshelf.sources.scratch import create_scratch_folder

LAST_TRAINED = utc("2025-12-31")


def train_model(
    spark: SparkSession, data_dir: str, model_size: int = model.MODEL_SIZE
) -> DataFrame:
    """Compute each item's top neighbors by adjusted cosine, write them to a model table and return them."""
    return training.train_model(
        spark,
        Dataset(spark, data_dir).path("rating_log"),
        create_scratch_folder(spark, "model"),
        model_size,
    )


MODEL_SQL = f"WITH {sql.RATINGS_CTE}, {sql.model('ratings')} SELECT * FROM model"


def similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjusted cosine, dot product and common rater count of every co-rated item pair, without pruning."""
    return similarity.compute_similarity_matrix(Dataset(spark, data_dir).ratings())


SIMILARITY_MATRIX_SQL = f"""WITH {sql.RATINGS_CTE}, {sql.cosines("ratings")}
SELECT item_id, neighbor_id, common_raters, round(dot, 9) AS dot, round(cosine, 9) AS similarity
FROM cosines WHERE item_id < neighbor_id"""


def training_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users by rating count and count the item pairs each bucket generates, to size a training run."""
    return profiling.estimate_training_cost(Dataset(spark, data_dir).ratings())


TRAINING_COST_SQL = f"""WITH {sql.RATINGS_CTE},
bands AS (
    SELECT (2 ** floor(log2(n)))::BIGINT AS band_start, count(*) AS users, sum(n)::BIGINT AS ratings,
           sum(n * (n - 1) // 2)::BIGINT AS pairs, max(n) AS most_ratings
    FROM (SELECT count(*) AS n FROM ratings GROUP BY user_id) GROUP BY 1)
SELECT *, pairs / nullif(sum(pairs) OVER (), 0) AS pair_share FROM bands"""


def refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the pending ratings files and retrain a copy of the production model."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "refresh")
    model_copy = model_table(spark, f"{scratch_dir}/model")
    model_copy.replace(model.sort_neighbor_lists(dataset.lists()))
    return training.refresh_model(
        spark, *ratings_to_import(dataset, scratch_dir), model_copy.path
    )


REFRESHED_MODEL_SQL = f"""WITH {sql.IMPORTED_RATINGS_CTE}, {sql.EDGES_CTE}, {sql.model("imported")}
SELECT item_id, neighbor_id, similarity, true AS refreshed FROM model
UNION ALL SELECT item_id, neighbor_id, similarity, false FROM edges ANTI JOIN model USING (item_id)"""


def update_model(
    spark: SparkSession, data_dir: str, last_trained: datetime = LAST_TRAINED
) -> DataFrame:
    """Incrementally update a model with the ratings received since ``last_trained`` and return the changed edges."""
    log_df = Dataset(spark, data_dir).table("rating_log")
    is_new = F.col("received_at") >= F.lit(last_trained)
    incremental_model = training.IncrementalModel(
        spark, create_scratch_folder(spark, "update")
    )
    incremental_model.update(log_df.filter(~is_new))
    incremental_model.update(log_df.filter(is_new))
    return incremental_model.changes()


_EARLIER_LOG_CTE = """rating_log AS (
    SELECT * FROM main.rating_log WHERE received_at < TIMESTAMPTZ '2025-12-31 00:00:00+00')"""

MODEL_CHANGES_SQL = f"""
SELECT item_id, neighbor_id,
       CASE WHEN earlier.rank IS NULL THEN 'added' WHEN later.rank IS NULL THEN 'removed' ELSE 'changed' END AS change,
       earlier.similarity AS old_similarity, later.similarity AS new_similarity
FROM (WITH {_EARLIER_LOG_CTE}, {sql.RATINGS_CTE}, {sql.model("ratings")} SELECT * FROM model) earlier
FULL JOIN ({MODEL_SQL}) later USING (item_id, neighbor_id)
WHERE earlier.similarity IS DISTINCT FROM later.similarity"""


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to a copy of the ratings and return the updated model with its previous similarities."""
    dataset = Dataset(spark, data_dir)
    store = ErasableStore(spark, create_scratch_folder(spark, "erasure"))
    store.create(dataset.table("rating_log"), dataset.table("user_ratings"))
    old_edges_df = model.explode_edges(store.lists.read()).withColumnRenamed(
        "similarity", "old_similarity"
    )
    store.erase(dataset.table("erasure_requests"))
    return model.explode_ranked_edges(store.lists.read()).join(
        old_edges_df, model.EDGE_KEYS, "left"
    )


_REMAINING_LOG_CTE = "rating_log AS (SELECT * FROM main.rating_log ANTI JOIN erasure_requests USING (user_id))"

MODEL_AFTER_ERASURE_SQL = f"""
SELECT item_id, neighbor_id, later.similarity, later.rank, earlier.similarity AS old_similarity
FROM (WITH {_REMAINING_LOG_CTE}, {sql.RATINGS_CTE}, {sql.model("ratings")} SELECT * FROM model) later
LEFT JOIN ({MODEL_SQL}) earlier USING (item_id, neighbor_id)"""


def train_corater_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the textbook adjusted cosine model, which computes norms over each pair's common raters."""
    return similarity.train_on_common_raters(Dataset(spark, data_dir).ratings())


CORATER_MODEL_SQL = (
    f"WITH {sql.RATINGS_CTE}, {sql.corater_model('ratings')} SELECT * FROM model"
)


def train_shrunk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with shrinkage, which discounts similarities based on few common raters."""
    return similarity.train_shrunk(Dataset(spark, data_dir).ratings())


SHRUNK_MODEL_SQL = (
    f"WITH {sql.RATINGS_CTE}, {sql.shrunk_model('ratings')} SELECT * FROM model"
)


def train_decayed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model that favors recent ratings, using exponential time decay with a 180-day half-life."""
    return similarity.train_decayed(Dataset(spark, data_dir).dated_ratings())


DECAYED_MODEL_SQL = (
    f"WITH {sql.RATINGS_CTE}, {sql.decayed_model('ratings')} SELECT * FROM model"
)


def train_cart_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train neighbor lists from cart co-occurrence alone, for shops and items without ratings."""
    return similarity.train_on_carts(Dataset(spark, data_dir).carts())


CART_MODEL_SQL = f"""WITH {sql.CARTS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM carts),
shared AS (
    SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS together, max(a.n) * max(b.n) AS product
    FROM counted a JOIN counted b ON a.cart_id = b.cart_id AND a.item_id <> b.item_id
    GROUP BY 1, 2 HAVING together >= 2)
{sql.top_neighbors("shared", "together / sqrt(product)", extra=", together")}"""


def extend_short_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two-hop neighbors to pad the production model's short neighbor lists."""
    return model.find_two_hop_neighbors(Dataset(spark, data_dir).lists())


TWO_HOP_NEIGHBORS_SQL = f"""WITH {sql.EDGES_CTE},
short AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM edges QUALIFY n < 50),
paths AS (
    SELECT a.item_id, b.neighbor_id, round(a.similarity * b.similarity, 12) AS similarity, b.item_id AS via_id, n
    FROM short a JOIN edges b ON b.item_id = a.neighbor_id AND b.neighbor_id <> a.item_id),
strongest AS (
    SELECT * FROM paths ANTI JOIN edges USING (item_id, neighbor_id)
    QUALIFY row_number() OVER (PARTITION BY item_id, neighbor_id ORDER BY similarity DESC, via_id) = 1)
SELECT item_id, neighbor_id, similarity,
       n + row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id) AS rank, via_id
FROM strongest QUALIFY rank <= 50"""


def get_neighbor_lists_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the production model to item titles to produce readable "more like this" lists."""
    dataset = Dataset(spark, data_dir)
    return model.get_titled_edges(dataset.lists(), dataset.titles())


NEIGHBOR_LISTS_WITH_TITLES_SQL = f"""WITH {sql.EDGES_CTE}, {sql.TITLES_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id) AS rank FROM edges)
SELECT e.item_id, neighbor_id, rank, similarity, a.title, b.title AS neighbor_title
FROM ranked e JOIN titles a ON a.item_id = e.item_id JOIN titles b ON b.item_id = e.neighbor_id"""
