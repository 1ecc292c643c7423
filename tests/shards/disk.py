"""Helpers for inspecting a local Spark session's on-disk state."""

from pathlib import Path

from pyspark.sql import SparkSession

from nearshelf.sources.scratch import get_checkpoint_dir


def list_checkpoints(spark: SparkSession) -> set[Path]:
    """Return this application's RDD checkpoint directories."""
    get_checkpoint_dir(spark)
    return set(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )
