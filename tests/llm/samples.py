"""Sample data and helpers for the corpus tests. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_df

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """ids decoded spans score log_weight draw row partition fingerprint repeated bytes winner keep_id kept leads
variant node weight bucket n_links component_id sequence_id toxic""".split()


def random_text(num_words: int, seed: int) -> str:
    """Generate random text whose word 4-grams are unlikely to occur anywhere else."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "one"),
    (6, random_text(40, 1)),
    (6, random_text(40, 1)),
    (7, random_text(40, 1)),
    (8, random_text(40, 2)),
    (8, random_text(40, 3)),
    (None, random_text(40, 2)),
    (None, None),
    (-(2**63), "naïve 😀 文字\xa0x\x00y <|endoftext|>'s"),
    (2**63 - 1, random_text(60_000, 4)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and repartition into three partitions."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, with the conflicting columns added."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def read_columns(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_nulls_last(rows) -> list[tuple]:
    """Sort tuples with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_documents_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the documents table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()


def brute_force_components(ids: list, is_linked) -> list[tuple]:
    """Compare all pairs and return each row's ID, link count and the smallest ID in its connected component."""
    nodes = [node for node, key in enumerate(ids) if key is not None]
    neighbors = {
        node: [other for other in nodes if other != node and is_linked(node, other)]
        for node in nodes
    }
    summary = [(None, 0, None)] * len(ids)
    for node in nodes:
        component = [node]
        for member in component:
            component += set(neighbors[member]).difference(component)
        summary[node] = (
            ids[node],
            len(neighbors[node]),
            min(ids[member] for member in component),
        )
    return summary
