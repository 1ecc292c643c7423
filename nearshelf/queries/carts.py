"""Shopping cart recommendations from the serving model."""

from pyspark.sql import DataFrame, SparkSession

from nearshelf.operators import bundles, carts, diversity
from nearshelf.plans import reports
from nearshelf.queries import shared_sql as sql
from nearshelf.sources.dataset import Dataset
from nearshelf.sources.scratch import create_scratch_folder

_CANDIDATES_CTE = f"{sql.CARTS_CTE}, {sql.EDGES_CTE}, {sql.candidates()}"


def recommend_cart(
    spark: SparkSession, data_dir: str, items: str = "1,7,77"
) -> DataFrame:
    """Generate the CSV report for one cart: every similar item with its title, sorted with the best match last."""
    table_paths = map(Dataset(spark, data_dir).path, ["stored_model", "movie_titles"])
    return reports.recommend_cart(
        spark,
        *table_paths,
        items,
        f"{create_scratch_folder(spark, 'report')}/recommendation",
    )


CART_REPORT_SQL = f"""WITH carts AS (SELECT 0 AS cart_id, unnest([1, 7, 77]) AS item_id),
{sql.EDGES_CTE}, {sql.TITLES_CTE}, {sql.candidates()}, {sql.CART_REPORT_CTE}
SELECT * EXCLUDE (cart_id) FROM report"""


def recommend_all_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the sorted CSV report for all carts as gzip-compressed part files."""
    table_paths = map(
        Dataset(spark, data_dir).path, ["cart_lines", "stored_model", "movie_titles"]
    )
    return reports.recommend_carts(
        spark,
        *table_paths,
        f"{create_scratch_folder(spark, 'report')}/recommendation",
        "gzip",
    )


ALL_CARTS_REPORT_SQL = f"WITH {_CANDIDATES_CTE}, {sql.TITLES_CTE}, {sql.CART_REPORT_CTE} SELECT * FROM report"


def run_recommend_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reports for all queued recommender calls, each with its own cart."""
    table_paths = map(
        Dataset(spark, data_dir).path, ["job_calls", "stored_model", "movie_titles"]
    )
    return reports.answer_recommend_calls(
        spark, *table_paths, create_scratch_folder(spark, "calls")
    )


RECOMMEND_CALLS_SQL = f"""WITH {sql.EDGES_CTE}, {sql.TITLES_CTE},
typed AS (
    SELECT call_id, {sql.parse_bigint("token")} AS item_id
    FROM (SELECT *, unnest(string_split(rtrim(argument, ','), ',')) AS token FROM job_calls WHERE job = 'recommend')),
carts AS (
    SELECT DISTINCT call_id AS cart_id, item_id FROM typed
    WHERE call_id NOT IN (SELECT call_id FROM typed WHERE item_id IS NULL)),
{sql.candidates()}, {sql.CART_REPORT_CTE}
SELECT * RENAME (cart_id AS call_id) FROM report"""


def top_cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart's top ten recommendations that have a title, ranked best first."""
    dataset = Dataset(spark, data_dir)
    return carts.recommend_titled_items(
        dataset.carts(), dataset.lists(), dataset.titles()
    )


TOP_CART_RECOMMENDATIONS_SQL = f"WITH {sql.TOP_TITLED_CTE} SELECT * FROM top_titled"


def explain_cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart's top ten new items, each with the cart item that explains the recommendation."""
    dataset = Dataset(spark, data_dir)
    return carts.recommend_with_explanations(dataset.carts(), dataset.lists())


EXPLAINED_RECOMMENDATIONS_SQL = (
    f"WITH {_CANDIDATES_CTE} SELECT * EXCLUDE (rank) FROM outside WHERE rank <= 10"
)


def personalized_cart_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank the top ten new items for each signed-in user's cart by that user's predicted ratings."""
    dataset = Dataset(spark, data_dir)
    return carts.recommend_personalized(
        dataset.table("cart_lines"), dataset.lists(), dataset.ratings()
    )


PERSONALIZED_RANKING_SQL = f"""WITH {_CANDIDATES_CTE}, {sql.RATINGS_CTE},
owners AS (
    SELECT cart_id, first(user_id ORDER BY added_at DESC, user_id DESC) AS user_id
    FROM cart_lines WHERE user_id IS NOT NULL GROUP BY 1),
kept AS (SELECT cart_id, item_id, user_id, rank AS cart_rank FROM outside JOIN owners USING (cart_id) WHERE rank <= 10),
pairs AS (SELECT DISTINCT user_id, item_id FROM kept), {sql.scores()}
SELECT kept.*, score AS predicted,
       row_number() OVER (PARTITION BY cart_id ORDER BY score DESC NULLS LAST, cart_rank) AS rank
FROM kept LEFT JOIN scores USING (user_id, item_id)"""


def backfilled_cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twenty recommendations per cart, backfilling with popular items when the model yields too few."""
    dataset = Dataset(spark, data_dir)
    return carts.recommend_with_backfill(
        dataset.table("cart_lines"), dataset.lists(), dataset.ratings()
    )


BACKFILLED_RECOMMENDATIONS_SQL = f"""WITH {_CANDIDATES_CTE}, {sql.RATINGS_CTE},
popular AS (
    SELECT * FROM (FROM (SELECT cart_id FROM cart_lines EXCEPT SELECT cart_id FROM outside WHERE rank = 20),
                        (SELECT item_id, count(*) AS raters FROM ratings GROUP BY 1))
    ANTI JOIN carts USING (cart_id, item_id) ANTI JOIN outside USING (cart_id, item_id))
SELECT cart_id, item_id,
       row_number() OVER (PARTITION BY cart_id ORDER BY source DESC, score DESC, raters DESC, item_id) AS rank,
       source, score
FROM (SELECT cart_id, item_id, 'similar' AS source, score, NULL AS raters FROM outside
      UNION ALL SELECT cart_id, item_id, 'popular', NULL, raters FROM popular)
QUALIFY rank <= 20"""


def diversified_cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five recommendations per cart, balancing relevance and diversity."""
    dataset = Dataset(spark, data_dir)
    return diversity.recommend_diversified(dataset.carts(), dataset.lists())


_SELECTION_STEP = """pick{turn} AS MATERIALIZED (
    SELECT cart_id, item_id, {turn}::BIGINT AS rank, score, round(score - resemblance / 2, 9) AS gain FROM left{turn}
    QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY gain DESC, item_id) = 1),
left{following} AS MATERIALIZED (
    SELECT c.cart_id, c.item_id, c.score, greatest(resemblance, e.similarity) AS resemblance
    FROM left{turn} c JOIN pick{turn} p ON p.cart_id = c.cart_id AND p.item_id <> c.item_id
    LEFT JOIN edges e ON e.item_id = p.item_id AND e.neighbor_id = c.item_id)"""

DIVERSIFIED_RECOMMENDATIONS_SQL = f"""WITH {_CANDIDATES_CTE},
left1 AS (SELECT cart_id, item_id, score, 0::DOUBLE AS resemblance FROM outside),
{", ".join(_SELECTION_STEP.format(turn=rank, following=rank + 1) for rank in range(1, 6))}
{" UNION ALL ".join(f"SELECT * FROM pick{rank}" for rank in range(1, 6))}"""


def frequent_cart_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from carts, with one or two antecedent items and a single consequent."""
    return bundles.mine_association_rules(Dataset(spark, data_dir).carts())


BUNDLE_RULES_SQL = f"""WITH {sql.CARTS_CTE},
ones AS (SELECT cart_id, [item_id] AS bundle FROM carts QUALIFY count(*) OVER (PARTITION BY item_id) >= 5),
twos AS (
    SELECT cart_id, a.bundle || b.bundle AS bundle FROM ones a JOIN ones b USING (cart_id)
    WHERE a.bundle[1] < b.bundle[1] QUALIFY count(*) OVER (PARTITION BY a.bundle, b.bundle) >= 5),
threes AS (
    SELECT cart_id, a.bundle || b.bundle AS bundle FROM twos a JOIN ones b USING (cart_id)
    WHERE a.bundle[2] < b.bundle[1]),
counts AS (
    SELECT bundle, count(*) AS n FROM (FROM ones UNION ALL FROM twos UNION ALL FROM threes) GROUP BY 1 HAVING n >= 5),
rules AS (
    SELECT *, list_filter(bundle, lambda member: member <> item_id) AS given
    FROM (SELECT *, unnest(bundle) AS item_id FROM counts WHERE len(bundle) > 1))
SELECT array_to_string(given, ',') AS given_items, item_id, rules.n AS carts, rules.n / premise.n AS confidence,
       confidence / (single.n / (SELECT count(DISTINCT cart_id) FROM carts)) AS lift
FROM rules JOIN counts premise ON premise.bundle = given JOIN counts single ON single.bundle = [item_id]"""
