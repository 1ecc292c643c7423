"""Common table expressions (CTEs) shared by the reference SQL definitions of the queries.

They implement each rule as simply as possible, using self-joins and whole-partition windows, and share no code
with the Spark operators.
"""

VALID_RATINGS_CTE = """usable AS (
    SELECT * FROM rating_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating))"""

RATINGS_CTE = f"""{VALID_RATINGS_CTE},
ratings AS (
    SELECT user_id, item_id, rating, rated_at FROM usable
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1)"""

SPLIT_RATINGS_CTE = f"""{RATINGS_CTE},
training AS (SELECT * FROM ratings WHERE rated_at < TIMESTAMPTZ '2025-11-01 00:00:00+00'),
test AS (SELECT * FROM ratings WHERE rated_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00')"""

TITLES_CTE = """titles AS (
    SELECT item_id, title FROM movie_titles WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY written_at DESC, title DESC) = 1)"""

EDGES_CTE = """edges AS (
    SELECT item_id, e.neighbor_id AS neighbor_id, max(e.similarity) AS similarity
    FROM (SELECT item_id, unnest(neighbors) AS e FROM stored_model)
    WHERE e.neighbor_id <> item_id AND isfinite(e.similarity) AND e.similarity > 0
    GROUP BY 1, 2)"""

CARTS_CTE = "carts AS (SELECT DISTINCT cart_id, item_id FROM cart_lines WHERE item_id IS NOT NULL)"

REQUESTS_CTE = """requests AS (SELECT DISTINCT * FROM score_requests WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
pairs AS (SELECT DISTINCT user_id, item_id FROM requests)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def format_score(score: str) -> str:
    """Return a SQL expression that formats a score to four decimal places."""
    return f"round(({score})::DECIMAL(30, 9), 4)::VARCHAR"


def parse_bigint(text: str) -> str:
    """Return a SQL expression that parses text as a 64-bit integer, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def utc_date(timestamp: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def _build_csv_parse_cte(
    name: str, table: str, id_columns: list[str], value_column: str, value_expr: str
) -> str:
    line_pattern = ",".join([_CSV_FIELD_PATTERN] * (len(id_columns) + 1))

    def extract_field(index: int) -> str:
        raw = f"regexp_extract(line, '^{line_pattern}$', {index})"
        return f"""CASE WHEN starts_with({raw}, '"') THEN replace({raw}[2:-2], '""', '"') ELSE {raw} END"""

    id_exprs = ", ".join(
        f"{parse_bigint(extract_field(i))} AS {column}"
        for i, column in enumerate(id_columns, 1)
    )
    return f"""{name} AS (
    SELECT *, CASE WHEN NOT regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN 'quoting'
                   WHEN NOT regexp_full_match(line, '{line_pattern}') THEN 'field_count'
                   WHEN {" OR ".join(f"{column} IS NULL" for column in id_columns)} THEN 'bad_id'
                   WHEN {value_column} IS NULL THEN 'bad_value' END AS reason
    FROM (SELECT * EXCLUDE (last_field), {value_expr} AS {value_column}
          FROM (SELECT *, {id_exprs}, {extract_field(len(id_columns) + 1)} AS last_field FROM {table} WHERE line <> ''))),
sound_{name} AS (
    SELECT * FROM {name} WHERE file_name NOT IN (SELECT file_name FROM {name} WHERE reason IS NOT NULL))"""


RATING_ROWS_CTE = _build_csv_parse_cte(
    "rating_rows",
    "rating_lines",
    ["user_id", "item_id"],
    "rating",
    r"""CASE WHEN regexp_full_match(last_field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(TRY_CAST(last_field AS DOUBLE)) THEN TRY_CAST(last_field AS DOUBLE) END""",
)

TITLE_ROWS_CTE = _build_csv_parse_cte(
    "title_rows", "title_lines", ["item_id"], "title", "nullif(last_field, '')"
)


def last_lines(source: str, keys: str) -> str:
    """Build a query that deduplicates by key, keeping the last line by file name and line number."""
    return f"""SELECT * FROM {source}
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY file_name DESC, line_no DESC) = 1"""


IMPORTED_RATINGS_CTE = f"""{RATINGS_CTE}, {RATING_ROWS_CTE},
imported AS (
    SELECT user_id, item_id, coalesce(fresh.rating, ratings.rating) AS rating
    FROM ratings FULL JOIN ({last_lines("sound_rating_rows", "user_id, item_id")}) fresh USING (user_id, item_id))"""


def cosines(ratings: str, weight: str = "1") -> str:
    """Build the ``cosines`` CTE: the unrounded adjusted cosine of all co-rated pairs, in both directions."""
    return f"""centered AS (
    SELECT user_id, item_id, (rating - avg(rating) OVER (PARTITION BY user_id)) * {weight} AS c FROM {ratings}),
norms AS (SELECT item_id, sqrt(sum(c * c)) AS norm FROM centered GROUP BY 1 HAVING norm >= 1e-12),
dots AS (
    SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS common_raters, sum(a.c * b.c) AS dot,
           sqrt(sum(a.c * a.c)) AS common_norm, sqrt(sum(b.c * b.c)) AS neighbor_common_norm
    FROM centered a JOIN centered b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
cosines AS (
    SELECT dots.*, dot / (a.norm * b.norm) AS cosine
    FROM dots JOIN norms a ON a.item_id = dots.item_id JOIN norms b ON b.item_id = dots.neighbor_id)"""


def top_neighbors(
    source: str, similarity_expr: str, model_size: int = 50, extra: str = ""
) -> str:
    """Build a query for each item's top ``model_size`` neighbors with positive similarity."""
    return f"""SELECT * FROM (
        SELECT item_id, neighbor_id, similarity,
               row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id) AS rank{extra}
        FROM (SELECT *, round({similarity_expr}, 9) AS similarity FROM {source}) WHERE similarity > 0)
    WHERE rank <= {model_size}"""


def model(ratings: str, model_size: int = 50, weight: str = "1") -> str:
    """Build the ``model`` CTE: ranked edges trained on the given ratings."""
    return f"{cosines(ratings, weight)},\nmodel AS ({top_neighbors('cosines', 'cosine', model_size)})"


def corater_model(ratings: str) -> str:
    """Build the ``model`` CTE with norms over common raters, requiring at least three per pair."""
    supported_pairs = "(FROM dots WHERE common_raters >= 3 AND least(common_norm, neighbor_common_norm) >= 1e-12)"
    neighbors_sql = top_neighbors(
        supported_pairs,
        "dot / (common_norm * neighbor_common_norm)",
        extra=", common_raters",
    )
    return f"{cosines(ratings)},\nmodel AS ({neighbors_sql})"


def shrunk_model(ratings: str) -> str:
    """Build the ``model`` CTE with similarity shrinkage based on the number of common raters."""
    neighbors_sql = top_neighbors(
        "cosines",
        "cosine * common_raters / (common_raters + 10)",
        extra=", common_raters",
    )
    return f"{cosines(ratings)},\nmodel AS ({neighbors_sql})"


def decayed_model(ratings: str) -> str:
    """Build the ``model`` CTE with exponential time decay and a half-life of 180 days."""
    return model(
        ratings,
        weight="0.5 ** ((max(epoch_us(rated_at)) OVER () - epoch_us(rated_at)) / 86400e6 / 180)",
    )


def scores(
    pairs: str = "pairs",
    edges: str = "edges",
    ratings: str = "ratings",
    k: str = "20",
    keys: str = "user_id, item_id",
) -> str:
    """Build the CTEs ``used`` (each pair's k nearest rated neighbors) and ``scores`` (their weighted mean rating)."""
    return f"""used AS (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY similarity DESC, neighbor_id DESC) AS rank
    FROM (SELECT p.*, e.neighbor_id, e.similarity, r.rating AS neighbor_rating
          FROM {pairs} p JOIN {edges} e ON e.item_id = p.item_id
          JOIN {ratings} r ON r.user_id = p.user_id AND r.item_id = e.neighbor_id)
    QUALIFY rank <= {k}),
scores AS (
    SELECT {keys}, round(sum(similarity * neighbor_rating) / sum(similarity), 9) AS score, count(*) AS neighbors_used
    FROM used GROUP BY {keys})"""


def candidates(carts: str = "carts", edges: str = "edges") -> str:
    """Build the CTEs ``candidates`` (item scores per cart) and ``outside`` (those not in the cart, best first)."""
    return f"""candidates AS (
    SELECT cart_id, e.neighbor_id AS item_id, round(sum(similarity), 9) AS score, count(*) AS sources,
           first(e.item_id ORDER BY similarity DESC, e.item_id) AS because_id, max(similarity) AS because_similarity
    FROM {carts} c JOIN {edges} e ON e.item_id = c.item_id GROUP BY 1, 2),
outside AS (
    SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY score DESC, item_id) AS rank
    FROM candidates ANTI JOIN {carts} USING (cart_id, item_id))"""


CART_REPORT_CTE = f"""report AS (
    SELECT cart_id, item_id, row_number() OVER (PARTITION BY cart_id ORDER BY score, item_id) AS position,
           {format_score("score")} AS score_str, title
    FROM candidates JOIN titles USING (item_id))"""

TOP_TITLED_CTE = f"""{CARTS_CTE}, {EDGES_CTE}, {TITLES_CTE}, {candidates()},
top_titled AS (
    SELECT cart_id, item_id, row_number() OVER (PARTITION BY cart_id ORDER BY score DESC, item_id) AS rank, score, title
    FROM candidates JOIN titles USING (item_id) QUALIFY rank <= 10)"""
