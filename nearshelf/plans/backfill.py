"""Backfill the ratings table from historical data before the feed starts."""

from pyspark.sql import SparkSession

from nearshelf.operators import ratings
from nearshelf.plans.imports import ImportResult, import_ratings
from nearshelf.sources.rating_table import RatingTable
from nearshelf.sources.tables import load


def backfill_ratings(
    spark: SparkSession, export_path: str, ratings_folder: str, table_path: str
) -> ImportResult:
    """Import the wide per-user export, then the ratings files that contain no invalid lines.

    Files take precedence over the export, and neither overwrites rows written by ``RatingFeedJob``, so the backfill
    is safe to interrupt and rerun at any time.
    """
    RatingTable(spark, table_path).merge(
        ratings.get_latest_ratings(ratings.unpivot_cells(load(spark, export_path))),
        "export",
    )
    return import_ratings(spark, ratings_folder, table_path, backfill=True)
