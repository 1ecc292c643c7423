"""Data quality and monitoring queries for titles, the production model and its recommendations."""

from pyspark.sql import DataFrame, SparkSession

from nearshelf.operators import calls, model, monitoring, similarity, titles
from nearshelf.queries import shared_sql as sql
from nearshelf.sources.dataset import Dataset


def check_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored item has exactly one latest title, as the reports require."""
    return titles.validate_titles(Dataset(spark, data_dir).table("movie_titles"))


TITLE_CHECK_SQL = """
SELECT item_id, count(DISTINCT written_at) FILTER (title IS NOT NULL) AS versions,
       count(DISTINCT title) FILTER (written_at = newest) AS newest_titles,
       CASE newest_titles WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'conflict' END AS status,
       max(title) FILTER (written_at = newest) AS title
FROM (SELECT *, max(written_at) FILTER (title IS NOT NULL) OVER (PARTITION BY item_id) AS newest FROM movie_titles)
GROUP BY 1"""


def audit_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored neighbor list against the invariants that training guarantees."""
    return monitoring.audit_lists(Dataset(spark, data_dir).table("stored_model"))


MODEL_AUDIT_SQL = """WITH listed AS (
    SELECT item_id, place, e.neighbor_id AS id, e.similarity AS s,
           lag(if(isfinite(s), s, NULL) IGNORE NULLS) OVER (PARTITION BY item_id ORDER BY place) AS earlier
    FROM (SELECT item_id, unnest(neighbors) AS e, generate_subscripts(neighbors, 1) AS place FROM stored_model))
SELECT item_id, count(place) AS entries, count(place) - count(id) AS null_ids,
       count(*) FILTER (id = item_id) AS self_entries, count(id) - count(DISTINCT id) AS repeats,
       count(place) FILTER (s IS NULL OR isnan(s) OR s <= 0 OR s > 1) AS bad_similarities,
       count(*) FILTER (isfinite(s) AND s > earlier) = 0 AS is_sorted,
       entries BETWEEN 1 AND 50 AND is_sorted AND null_ids + self_entries + repeats + bad_similarities = 0 AS is_valid
FROM stored_model LEFT JOIN listed USING (item_id) GROUP BY 1"""


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-item drift between the production model and a freshly trained one."""
    dataset = Dataset(spark, data_dir)
    return monitoring.compute_drift(
        model.explode_edges(dataset.lists()), similarity.train(dataset.ratings())
    )


MODEL_DRIFT_SQL = f"""WITH {sql.RATINGS_CTE}, {sql.EDGES_CTE}, {sql.model("ratings")}
SELECT item_id, count(e.similarity) AS stored_count, count(m.similarity) AS fresh_count,
       count(e.similarity + m.similarity) AS shared_count, shared_count / count(*) AS overlap,
       first(neighbor_id ORDER BY e.similarity DESC, neighbor_id) FILTER (e.similarity > 0) AS stored_best,
       max(neighbor_id) FILTER (rank = 1) AS fresh_best, avg(abs(e.similarity - m.similarity)) AS mean_shift
FROM edges e FULL JOIN model m USING (item_id, neighbor_id) GROUP BY 1"""


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referenced items that are missing a title or a neighbor list, with their usage counts."""
    dataset = Dataset(spark, data_dir)
    return monitoring.find_catalog_gaps(
        dataset.ratings(),
        dataset.table("score_requests"),
        dataset.carts(),
        dataset.lists(),
        dataset.titles(),
    )


CATALOG_GAPS_SQL = f"""WITH {sql.RATINGS_CTE}, {sql.EDGES_CTE}, {sql.TITLES_CTE}, {sql.CARTS_CTE}
SELECT item_id, item_id IN (SELECT item_id FROM titles) AS has_title,
       item_id IN (SELECT item_id FROM edges) AS has_list, coalesce(a.n, 0) AS raters, coalesce(b.n, 0) AS requests,
       coalesce(c.n, 0) AS carts, coalesce(d.n, 0) AS listed_by
FROM (SELECT item_id, count(*) AS n FROM ratings GROUP BY 1) a
FULL JOIN (SELECT item_id, count(DISTINCT request_id) AS n FROM score_requests GROUP BY 1) b USING (item_id)
FULL JOIN (SELECT item_id, count(*) AS n FROM carts GROUP BY 1) c USING (item_id)
FULL JOIN (SELECT neighbor_id AS item_id, count(*) AS n FROM edges GROUP BY 1) d USING (item_id)
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM titles INTERSECT SELECT item_id FROM edges)"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure catalog coverage and popularity bias from the distribution of cart recommendations over items."""
    dataset = Dataset(spark, data_dir)
    return monitoring.compute_exposure(
        dataset.carts(), dataset.lists(), dataset.titles()
    )


EXPOSURE_SQL = f"""WITH {sql.TOP_TITLED_CTE},
counted AS (
    SELECT item_id, (SELECT count(*) FROM edges WHERE neighbor_id = t.item_id) AS listed_by,
           (SELECT count(*) FROM top_titled s WHERE s.item_id = t.item_id) AS shown
    FROM titles t)
SELECT *, row_number() OVER by_shown AS position,
       sum(shown) OVER by_shown / nullif(sum(shown) OVER (), 0) AS cumulative_share
FROM counted WINDOW by_shown AS (ORDER BY shown DESC, item_id)"""


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count score requests by day and outcome: either reported, or the reason they returned no result."""
    dataset = Dataset(spark, data_dir)
    return monitoring.summarize_request_outcomes(
        dataset.table("score_requests"),
        dataset.lists(),
        dataset.ratings(),
        dataset.titles(),
    )


REQUEST_OUTCOMES_SQL = f"""WITH {sql.REQUESTS_CTE}, {sql.RATINGS_CTE}, {sql.EDGES_CTE}, {sql.TITLES_CTE}, {sql.scores()},
outcomes AS (
    SELECT {sql.utc_date("requested_at")} AS request_day,
           CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'missing_id'
                WHEN user_id NOT IN (SELECT user_id FROM ratings) THEN 'unknown_user'
                WHEN item_id NOT IN (SELECT item_id FROM edges) THEN 'no_list'
                WHEN neighbors_used IS NULL THEN 'no_rated_neighbor'
                WHEN item_id NOT IN (SELECT item_id FROM titles) THEN 'no_title' ELSE 'reported' END AS outcome
    FROM (SELECT DISTINCT * FROM score_requests) LEFT JOIN scores USING (user_id, item_id))
SELECT request_day, outcome, count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY request_day) AS share
FROM outcomes GROUP BY 1, 2"""


def validate_job_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid queued job calls with a rejection reason, so that callers can correct them."""
    return calls.find_invalid_calls(Dataset(spark, data_dir).table("job_calls"))


UNANSWERABLE_CALLS_SQL = f"""WITH tokens AS (
    SELECT call_id, job, unnest(string_split(rtrim(argument, ','), ',')) AS token FROM job_calls),
malformed AS (
    SELECT call_id, min(token) AS token FROM (SELECT *, unnest(string_split(token, ':')) AS part FROM tokens)
    WHERE job IN ('score', 'recommend')
      AND (len(string_split(token, ':')) <> if(job = 'score', 2, 1) OR {sql.parse_bigint("part")} IS NULL)
    GROUP BY 1)
SELECT call_id,
       CASE WHEN job IS NULL OR job NOT IN ('score', 'recommend') THEN 'unknown_job'
            WHEN argument IS NULL THEN 'no_argument' WHEN token IS NOT NULL THEN 'bad_argument'
            WHEN job = 'score' AND coalesce(k, 0) < 1 THEN 'bad_k' END AS reason,
       token
FROM job_calls LEFT JOIN malformed USING (call_id) WHERE reason IS NOT NULL"""
