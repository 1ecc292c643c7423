"""Streaming jobs that ingest ratings files or the rating feed into the ratings table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from nearshelf.operators import ratings, validation
from nearshelf.operators.ratings import USER_ITEM_KEYS
from nearshelf.sources import schemas
from nearshelf.sources.csv_files import number_lines
from nearshelf.sources.rating_table import RatingTable
from nearshelf.sources.tables import Batch
from nearshelf.streaming.job import StreamJob


@dataclass(frozen=True)
class RatingFilesJob(StreamJob):
    """Upserts into a ratings table from the files in ``ratings_folder``, read with ``stream_lines``.

    Files must arrive by atomic rename. A file with any invalid line is rejected. Each rating records its source
    file and line, so a late-arriving file never overrides one whose name sorts after it.
    """

    ratings_folder: str
    table_path: str | None = None

    @property
    def ratings(self) -> RatingTable:
        """The ratings table at ``table_path``, defaulting to one in the job's directory."""
        return RatingTable(self.spark, self.table_path or f"{self.folder}/ratings")

    def rejected_lines(self) -> DataFrame:
        """Return the invalid lines from all rejected files."""
        return self.ratings.table.side_table("bad_lines", validation.BAD_LINES)

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        updates = validation.last_lines(
            validation.lines_of_sound_files(batch_df), USER_ITEM_KEYS, "rating"
        )
        self.ratings.merge(
            updates, "file", batch_id, bad_lines=validation.bad_lines(batch_df)
        )

    def result(self) -> DataFrame:
        return self.ratings.read().select(*USER_ITEM_KEYS, "rating", "file_name")

    def _prepare(self, batch_df: DataFrame) -> DataFrame:
        return validation.parse_lines(
            number_lines(batch_df, self.ratings_folder), schemas.RATINGS
        )


@dataclass(frozen=True)
class RatingFeedJob(StreamJob):
    """Merges the rating log into the existing contents of the ratings table at ``table_path``."""

    table_path: str

    def changes(self, stream: DataFrame) -> DataFrame:
        return ratings.filter_valid_ratings(stream).select(
            *USER_ITEM_KEYS, *ratings.VERSION_ORDER
        )

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        RatingTable(self.spark, self.table_path).merge(
            ratings.get_latest_ratings(batch_df), "feed", batch_id
        )

    def result(self) -> DataFrame:
        return (
            RatingTable(self.spark, self.table_path)
            .read()
            .select(*USER_ITEM_KEYS, "rating", "source")
        )
