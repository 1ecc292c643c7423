"""Helpers for building and collecting small test DataFrames."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearshelf.sources import schemas


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a Spark DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_ratings_df(
    spark: SparkSession, profiles: dict[int, dict[int, float]]
) -> DataFrame:
    """Build a ratings DataFrame from a ``{user: {item: rating}}`` mapping."""
    rows = [
        (user, item, float(rating))
        for user, ratings in profiles.items()
        for item, rating in ratings.items()
    ]
    return make_df(spark, rows, schemas.RATINGS)


def make_neighbor_lists_df(
    spark: SparkSession, neighbor_lists: dict[int, list[tuple[int, float]]]
) -> DataFrame:
    """Build a DataFrame of neighbor lists from an ``{item: [(neighbor, similarity)]}`` mapping."""
    return make_df(spark, neighbor_lists.items(), schemas.MODEL)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def at(**offset: float) -> datetime:
    """Return the timestamp at the given ``timedelta`` offset from 2025-01-01 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(**offset)
