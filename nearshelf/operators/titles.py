"""Resolve versioned item titles and join them to results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.operators.keyed import get_latest_by_key
from nearshelf.operators.skew import lookup


def get_latest_titles(title_log: DataFrame) -> DataFrame:
    """Return each item's latest non-null title, breaking ties by the greatest title. Empty strings are valid titles."""
    non_null_titles = title_log.filter(F.col("title").isNotNull())
    return get_latest_by_key(
        non_null_titles, ["item_id"], ["written_at", "title"]
    ).select("item_id", "title")


def require_unique_titles(titles: DataFrame) -> DataFrame:
    """Deduplicate an unversioned title table. Evaluating the result fails if an item has conflicting titles."""
    conflict_error = F.raise_error(
        F.format_string("item %d has more than one title", "item_id")
    )
    title = F.when(F.min("title") != F.max("title"), conflict_error).otherwise(
        F.max("title")
    )
    return (
        titles.filter(F.col("title").isNotNull())
        .groupBy("item_id")
        .agg(title.alias("title"))
    )


def attach_titles(
    rows: DataFrame, titles: DataFrame, on: str = "item_id", name: str = "title"
) -> DataFrame:
    """Add the title of the item in column ``on``. Rows whose item has no title are dropped."""
    return lookup(
        rows, titles.select(F.col("item_id").alias(on), F.col("title").alias(name)), on
    )


def validate_titles(title_log: DataFrame) -> DataFrame:
    """Report whether each item's latest version has one title (``ok``), none (``missing``) or several (``conflict``)."""
    per_version = (
        title_log.select("item_id", "written_at", "title")
        .distinct()
        .groupBy("item_id", "written_at")
        .agg(F.count("title").alias("titles"), F.max("title").alias("title"))
    )
    has_title = F.col("titles") > 0
    per_item = per_version.groupBy("item_id").agg(
        F.count_if(has_title).alias("versions"),
        F.max(F.when(has_title, F.struct("written_at", "titles", "title"))).alias(
            "newest"
        ),
    )
    title_count = F.zeroifnull("newest.titles")
    status = (
        F.when(title_count == 0, "missing")
        .when(title_count == 1, "ok")
        .otherwise("conflict")
    )
    return per_item.select(
        "item_id",
        "versions",
        title_count.alias("newest_titles"),
        status.alias("status"),
        "newest.title",
    )
