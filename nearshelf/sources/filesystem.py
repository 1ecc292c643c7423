"""Path utilities for any file system that Spark supports, built on the Hadoop FileSystem API."""

import re

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape the glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, f"{literal(directory)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def resolve_folder(spark: SparkSession, path: str) -> str:
    """Return the absolute path of a directory, or of a file's parent directory, without scheme or host."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    directory = (
        hadoop_path
        if fs.getFileStatus(hadoop_path).isDirectory()
        else hadoop_path.getParent()
    )
    return directory.toUri().getPath().rstrip("/")
