"""Checkpoints and scratch directories on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from nearshelf.settings import is_local
from nearshelf.sources.filesystem import get_filesystem_and_path

# Number of iterations that run as one Spark plan before a checkpoint truncates the lineage.
STEPS_PER_CHECKPOINT = 5

# Directories created so far within the innermost ``scratch_scope``.
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="nearshelf-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory, deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    path = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/nearshelf-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scratch_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories and checkpoints created inside the ``with`` block when it exits."""
    scratch_paths: list[str] = []
    token = _scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = get_filesystem_and_path(spark, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint.

    Set ``release_shuffles`` to delete upstream shuffle files immediately instead of waiting for garbage collection.
    Inside a ``scratch_scope`` they are always deleted immediately.
    """
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    scratch_paths = _scratch_folders.get(None)
    if release_shuffles or scratch_paths is not None:
        df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    if scratch_paths is not None:
        scratch_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def iterate(
    state_df: DataFrame, step: Callable[[DataFrame], DataFrame], num_iterations: int
) -> DataFrame:
    """Apply ``step`` a fixed number of times with periodic checkpoints. It should reference its input only once."""
    for iteration in range(1, num_iterations + 1):
        state_df = step(state_df)
        if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == num_iterations:
            state_df = materialize(state_df)
    return state_df


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, so that downstream plans get accurate size statistics and column pruning.

    Use this instead of ``materialize`` in loops that self-join their state: a checkpoint inherits the planner's
    size estimate, which is squared by every self-join.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'step')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
