"""Deduplication and upsert helpers for tables that do not enforce unique keys or versioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.operators.skew import lookup


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key with its greatest ``order_by`` values, compared lexicographically.

    Map-side aggregation reduces a key with many versions to one row per task before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows in ``updates``, plus the existing rows whose key has no update."""
    unchanged = lookup(existing, updates.select(*keys), keys, "left_anti")
    return unchanged.select(*existing.columns).union(updates.select(*existing.columns))


def filter_newer_records(
    updates: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the updates that have a new key or are newer than the existing row according to ``order_by``."""
    existing_versions = existing.select(*keys, F.struct(*order_by).alias("_stored"))
    joined = updates.join(existing_versions, list(keys), "left")
    return joined.filter(
        F.col("_stored").isNull() | (F.struct(*order_by) > F.col("_stored"))
    ).drop("_stored")
