"""Deduplicate catalog items by title and remap their ratings to the surviving item id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.operators.keyed import get_latest_by_key
from nearshelf.operators.ratings import USER_ITEM_KEYS, VERSION_ORDER
from nearshelf.operators.skew import lookup


def find_duplicate_items(titles: DataFrame) -> DataFrame:
    """Map each duplicate ``item_id`` to its ``survivor_id``, the smallest id with the same title.

    Titles are normalized by lowercasing, trimming and collapsing repeated spaces. Empty titles never match.
    """
    normalized_title = F.regexp_replace(F.trim(F.lower("title")), " +", " ")
    titled_items = titles.select("item_id", normalized_title.alias("plain")).filter(
        F.col("plain") != ""
    )
    with_survivor = lookup(
        titled_items,
        titled_items.groupBy("plain").agg(F.min("item_id").alias("survivor_id")),
        "plain",
    )
    return with_survivor.filter("item_id != survivor_id").drop("plain")


def remap_ratings(dated_ratings: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remap ratings to surviving item ids, keeping the original id as ``source_item_id``.

    If a user has several ratings for one survivor, keep the latest, breaking ties by highest rating and then by
    smallest original id.
    """
    # Bitwise NOT reverses the sort order of ids and, unlike negation, cannot overflow.
    id_columns = {
        "inverted": F.bitwise_not("item_id"),
        "item_id": F.coalesce("survivor_id", "item_id"),
    }
    remapped = lookup(dated_ratings, duplicates, "item_id", "left").withColumns(
        id_columns
    )
    latest = get_latest_by_key(remapped, USER_ITEM_KEYS, [*VERSION_ORDER, "inverted"])
    return latest.select(
        *USER_ITEM_KEYS,
        "rating",
        "rated_at",
        F.bitwise_not("inverted").alias("source_item_id")
    )
