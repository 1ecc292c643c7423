"""Declared schemas of the input tables, the CSV files and the stored tables."""

NEIGHBORS = "array<struct<neighbor_id: bigint, similarity: double>>"

# Input tables.
RATING_LOG = "event_id bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp, received_at timestamp"
FILE_LINES = "file_name string, line_no bigint, line string"
TITLE_LOG = "item_id bigint, title string, written_at timestamp"
RATING_CELLS = "user_id bigint, cells array<struct<qualifier: string, rating: double, rated_at: timestamp>>"
STORED_MODEL = f"item_id bigint, neighbors {NEIGHBORS}, written_at timestamp"
SCORE_REQUESTS = (
    "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp"
)
CART_LINES = "cart_id bigint, user_id bigint, item_id bigint, added_at timestamp"
JOB_CALLS = "call_id bigint, job string, argument string, k int"
ERASURE_REQUESTS = "erasure_id bigint, user_id bigint, requested_at timestamp"

# Tables maintained by the jobs. RATINGS and TITLES are also the schemas of the imported CSV files.
RATINGS = "user_id bigint, item_id bigint, rating double"
DATED_RATINGS = f"{RATINGS}, rated_at timestamp"
TITLES = "item_id bigint, title string"
MODEL = f"item_id bigint, neighbors {NEIGHBORS}"

# CSV reports.
SCORE_REPORT = "user_id bigint, item_id bigint, score_str string, title string"
CART_REPORT = "item_id bigint, score_str string, title string"
ALL_CARTS_REPORT = f"cart_id bigint, {CART_REPORT}"
