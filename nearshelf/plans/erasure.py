"""Process user erasure requests: delete the users' stored ratings and remove their influence from the model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.concurrency import concurrently
from nearshelf.operators import model, ratings, similarity
from nearshelf.operators.skew import NARROW_ROW_BYTES, lookup
from nearshelf.sources import filesystem, schemas
from nearshelf.sources.dataset import model_table
from nearshelf.sources.scratch import materialize, scratch_scope
from nearshelf.sources.tables import Table


@dataclass(frozen=True)
class ErasableStore:
    """A folder containing the rating log, the wide per-user ratings and the model trained on the log.

    Only the two ratings tables contain user IDs. An erasure rewrites them and reports the expired copies, but never
    deletes files. It is complete only once the storage owner has removed those copies.
    """

    spark: SparkSession
    folder: str
    model_size: int = model.MODEL_SIZE

    @property
    def log(self) -> Table:
        """The rating log, with every version of every rating."""
        return Table(self.spark, f"{self.folder}/rating_log", schemas.RATING_LOG)

    @property
    def cells(self) -> Table:
        """The wide per-user ratings table, which is never used for training."""
        return Table(self.spark, f"{self.folder}/user_ratings", schemas.RATING_CELLS)

    @property
    def lists(self) -> Table:
        """The model table. An empty list marks an item that no longer has any neighbours."""
        return model_table(self.spark, f"{self.folder}/model")

    def create(self, log: DataFrame, cells: DataFrame) -> None:
        """Write both ratings tables unchanged, along with a model trained on the log's latest ratings."""
        concurrently(
            self.spark,
            lambda: self.log.replace(log),
            lambda: self.cells.replace(cells),
            lambda: self.lists.replace(
                model.collect_neighbor_lists(
                    similarity.train(ratings.get_latest_ratings(log), self.model_size)
                )
            ),
        )

    def erase(self, requests: DataFrame) -> list[str]:
        """Delete all rows for each requested ``user_id``, upsert changed neighbour lists, and return ``expired()``.

        Null, unknown and duplicate IDs are ignored, and rows with a null ``user_id`` are kept. Tables with no matching
        rows are not rewritten, so the operation is idempotent. Pending work is derived from the log, which is written
        after the model, so rerunning completes an interrupted erasure. Intermediate results are cleaned up on exit.
        """
        with scratch_scope(self.spark):
            users = materialize(
                requests.filter(F.isnotnull("user_id")).select("user_id").distinct()
            )
            users_bytes = users.count() * NARROW_ROW_BYTES

            def split_erased_rows(table: Table) -> list[DataFrame]:
                return [
                    lookup(table.read(), users, "user_id", how, users_bytes)
                    for how in ("left_semi", "left_anti")
                ]

            erased, remaining = split_erased_rows(self.log)
            if not (erased := materialize(erased)).isEmpty():
                self._unlearn(erased, remaining)
                self.log.replace(remaining)
            erased, remaining = split_erased_rows(self.cells)
            if not erased.isEmpty():
                self.cells.replace(remaining)
        return self.expired()

    def expired(self) -> list[str]:
        """List the folders of superseded and uncommitted ratings table writes, which may still hold erased users."""
        tables = (self.log, self.cells)
        current_folders = {
            version.folder for table in tables for version in table.versions()[-1:]
        }
        all_folders = (
            folder
            for table in tables
            for folder in filesystem.glob_paths(self.spark, table.path, "[!._]*")
        )
        return [folder for folder in all_folders if folder not in current_folders]

    def _unlearn(self, erased: DataFrame, remaining: DataFrame) -> None:
        """Retrain the model incrementally without the erased users.

        Other users' means are unaffected, so only the vectors of items rated by erased users change.
        """
        latest_ratings = materialize(
            ratings.get_latest_ratings(remaining).drop("rated_at")
        )
        old_lists = self.lists.read()
        centered = materialize(ratings.center_ratings(latest_ratings))
        new_edges = similarity.retrain_incrementally(
            old_lists, centered, ratings.filter_valid_ratings(erased), self.model_size
        )
        self.lists.upsert(
            model.find_changed_lists(old_lists, model.collect_neighbor_lists(new_edges))
        )
