"""Incrementally import a growing folder of ratings files, recording each file's changes in a ledger."""

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearshelf.functions.numbers import require_positive
from nearshelf.operators import validation
from nearshelf.operators.keyed import get_latest_by_key
from nearshelf.operators.ratings import USER_ITEM_KEYS
from nearshelf.plans.imports import parse_once
from nearshelf.sources import schemas
from nearshelf.sources.csv_files import list_files, read_lines
from nearshelf.sources.rating_table import RatingTable
from nearshelf.sources.scratch import materialize
from nearshelf.sources.tables import Table


@dataclass(frozen=True)
class RatingsBacklog:
    """Imports a folder of ratings files in batches, processing each file exactly once.

    Each batch commits its ratings and ledger rows as a single table version, so the two stay consistent
    and a new instance resumes where the previous one stopped.
    """

    spark: SparkSession
    ratings_folder: str
    table_path: str
    files_per_step: int = 10_000

    LEDGER = (
        f"{validation.FILE_SUMMARY}, inserted bigint, changed bigint, unchanged bigint"
    )

    @property
    def table(self) -> Table:
        """The ratings table."""
        return RatingTable(self.spark, self.table_path).table

    def ledger(self) -> DataFrame:
        """Return one row per processed file, with upsert counts relative to the table state just before that file."""
        return self.table.side_table("ledger", self.LEDGER)

    def run(self, max_steps: int | None = None) -> int:
        """Import pending files, in at most ``max_steps`` batches if set. Return the number of files processed."""
        require_positive(files_per_step=self.files_per_step)
        files = materialize(list_files(self.spark, self.ratings_folder))
        processed_count = 0
        for _ in islice(count(), max_steps):
            pending_files = (
                files.select("file_name")
                .distinct()
                .join(self.ledger(), "file_name", "left_anti")
            )
            file_names = materialize(
                pending_files.orderBy("file_name").limit(self.files_per_step)
            )
            paths = [row.path for row in files.join(file_names, "file_name").collect()]
            if not paths:
                break
            self._apply(file_names, paths)
            processed_count += file_names.count()
        return processed_count

    def _apply(self, file_names: DataFrame, paths: list[str]) -> None:
        rating_table = RatingTable(self.spark, self.table_path)
        parsed = parse_once(
            read_lines(self.spark, self.ratings_folder, only=paths), schemas.RATINGS
        )
        writes = materialize(_get_file_writes(validation.lines_of_sound_files(parsed)))
        upsert_counts = _count_upsert_outcomes(
            writes, rating_table.read(writes).select(*USER_ITEM_KEYS, "rating")
        )
        ledger = (
            validation.file_summary(parsed, file_names)
            .join(upsert_counts, "file_name", "left")
            .fillna(0)
        )
        rating_table.overwrite(
            writes.filter("is_last"),
            "file",
            ledger=ledger,
            bad_lines=validation.bad_lines(parsed),
        )


def _get_file_writes(lines: DataFrame) -> DataFrame:
    """Return each file's last rating per user-item pair, with the preceding file's rating as ``previous``.

    Each window partition holds at most one row per file in the batch.
    """
    latest_per_file = get_latest_by_key(
        lines, [*USER_ITEM_KEYS, "file_name"], ["line_no", "rating"]
    )
    window = Window.partitionBy(*USER_ITEM_KEYS).orderBy("file_name")
    previous_rating = F.lag("rating").over(window)
    next_rating = F.lead("rating").over(window)
    return latest_per_file.withColumns(
        {"previous": previous_rating, "is_last": next_rating.isNull()}
    )


def _count_upsert_outcomes(writes: DataFrame, stored_ratings: DataFrame) -> DataFrame:
    """Count the user-item pairs that each file inserted, changed or left unchanged."""
    previous_rating = F.coalesce("previous", "stored")
    return (
        writes.join(
            stored_ratings.withColumnRenamed("rating", "stored"), USER_ITEM_KEYS, "left"
        )
        .groupBy("file_name")
        .agg(
            F.count_if(previous_rating.isNull()).alias("inserted"),
            F.count_if(previous_rating != F.col("rating")).alias("changed"),
            F.count_if(previous_rating == F.col("rating")).alias("unchanged"),
        )
    )
