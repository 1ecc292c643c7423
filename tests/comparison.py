"""Helpers for comparing Spark results against reference SQL queries."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nearshelf.sources.dataset import INPUT_TABLES

# Results are rounded to nine decimal places, and summation order can change the last digit.
TOLERANCE = 1.5e-9


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_timestamp(expected_col.type):
            expected_col = expected_col.cast(actual_col.type)
        if pa.types.is_nested(actual_col.type):
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        else:
            assert (
                actual_col.type == expected_col.type
            ), f"{name} is {actual_col.type} instead of {expected_col.type}"
            is_equal = pc.equal(actual_col, expected_col)
            if pa.types.is_floating(actual_col.type):
                is_equal = pc.less_equal(
                    pc.abs(pc.subtract(actual_col, expected_col)), TOLERANCE
                )
            matches = pc.coalesce(
                is_equal, pc.and_(actual_col.is_null(), expected_col.is_null())
            ).to_numpy()
        mismatches = np.flatnonzero(~matches)
        samples = [
            table.take(mismatches[:2]).to_pylist() for table in (actual, expected)
        ]
        assert not len(
            mismatches
        ), f"{len(mismatches)} rows differ in {name}: {samples[0]} instead of {samples[1]}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a Spark result matches the output of ``query`` on the tables in ``data_dir``."""
    assert_same_table(result.toArrow(), run_sql(query, data_dir))
