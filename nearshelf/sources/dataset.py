"""Access to the recommender's stored data, as raw tables and as DataFrames prepared for the operators."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nearshelf.operators import carts, model, ratings, scoring, titles
from nearshelf.sources import schemas
from nearshelf.sources.tables import Table, load

INPUT_TABLES = {
    "rating_log": schemas.RATING_LOG,
    "rating_lines": schemas.FILE_LINES,
    "title_lines": schemas.FILE_LINES,
    "movie_titles": schemas.TITLE_LOG,
    "user_ratings": schemas.RATING_CELLS,
    "stored_model": schemas.STORED_MODEL,
    "score_requests": schemas.SCORE_REQUESTS,
    "cart_lines": schemas.CART_LINES,
    "job_calls": schemas.JOB_CALLS,
    "erasure_requests": schemas.ERASURE_REQUESTS,
}


@dataclass(frozen=True)
class Dataset:
    """A directory that contains each of ``INPUT_TABLES`` as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw input table with its declared schema."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def dated_ratings(self) -> DataFrame:
        """Return the latest rating for each user and item, including ``rated_at``."""
        return ratings.get_latest_ratings(self.table("rating_log"))

    def ratings(self) -> DataFrame:
        """Return the latest rating for each user and item, without ``rated_at``."""
        return self.dated_ratings().drop("rated_at")

    def titles(self) -> DataFrame:
        """Return the latest title for each item."""
        return titles.get_latest_titles(self.table("movie_titles"))

    def lists(self) -> DataFrame:
        """Return the production model's neighbor lists with invalid entries removed."""
        return model.clean_lists(self.table("stored_model"))

    def carts(self) -> DataFrame:
        """Return the distinct items in each cart."""
        return carts.get_cart_items(self.table("cart_lines"))

    def requested_pairs(self) -> DataFrame:
        """Return the distinct user-item pairs in the score requests."""
        return scoring.requested_pairs(self.table("score_requests"))


def titles_table(spark: SparkSession, path: str) -> Table:
    """Return the keyed table that stores one title per item."""
    return Table(spark, path, schemas.TITLES, ["item_id"])


def model_table(spark: SparkSession, path: str) -> Table:
    """Return the keyed table that stores one neighbor list per item."""
    return Table(spark, path, schemas.MODEL, ["item_id"])


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read current ratings from a versioned log, per-user maps, per-user cells or plain keyed rows."""
    df = load(spark, path, ratings.USER_ITEM_KEYS)
    if "ratings" in df.columns:
        df = ratings.explode_profiles(df)
    elif "cells" in df.columns:
        df = ratings.unpivot_cells(df)
    df = (
        ratings.get_latest_ratings(df)
        if "rated_at" in df.columns
        else ratings.filter_valid_ratings(df)
    )
    return df.select(*ratings.USER_ITEM_KEYS, "rating")


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read current titles from a versioned log, or from a keyed table that must have one title per item."""
    df = load(spark, path, ["item_id"])
    return (
        titles.get_latest_titles(df)
        if "written_at" in df.columns
        else titles.require_unique_titles(df)
    )


def read_neighbor_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read stored neighbor lists and remove invalid entries."""
    return model.clean_lists(load(spark, path, ["item_id"]))
