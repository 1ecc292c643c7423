"""Crash-safe keyed tables stored as plain Parquet.

Parquet files are immutable, so each write goes to a new version directory::

    <table>/00000000-replace-<layout>-<token>/rows/
    <table>/00000001-upsert-<layout>-<token>-<stream>-<batch>/rows/
    <table>/00000001-upsert-<layout>-<token>-<stream>-<batch>/<side table>/

A version is committed once Spark writes the ``_SUCCESS`` marker in ``rows``. Side tables, such as an
import ledger, are written first, so they become visible atomically with the rows. Nothing is overwritten
or deleted. A table supports one writer at a time, and all writers must declare the same layout.
"""

import hashlib
import re
import uuid
from collections.abc import Container, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearshelf.operators.keyed import upsert
from nearshelf.operators.skew import lookup
from nearshelf.sources import filesystem

# Maximum number of upserts that a read has to merge onto the latest full snapshot.
MAX_PENDING_UPSERTS = 8

# Ratio of pending upsert size to snapshot size at which a full rewrite pays off.
REWRITE_RATIO = 0.25

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_VERSION_FOLDER = re.compile(
    r".*/(\d+)-(replace|upsert|fold|append)-(?:(\w+)-)?\w+(?:-(\w+)-(\d+))?"
)


class Batch(NamedTuple):
    """Identifies a micro-batch by its alphanumeric stream ID and batch number."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """Metadata for one committed write."""

    number: int
    kind: str
    folder: str
    layout: str | None
    batch: Batch | None


def list_committed_versions(spark: SparkSession, path: str) -> list[Version]:
    """List the committed versions in a table directory, oldest first."""
    markers = filesystem.glob_paths(spark, path, "*/rows/_SUCCESS")
    matches = (
        _VERSION_FOLDER.fullmatch(marker.removesuffix("/rows/_SUCCESS"))
        for marker in markers
    )
    return [
        Version(int(m[1]), m[2], m[0], m[3], m[4] and Batch(m[4], int(m[5])))
        for m in matches
        if m
    ]


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. Upserts match rows on ``keys``.

    Write methods take an optional ``batch``. A write is skipped if that batch of that stream is already
    committed, which makes batch replays idempotent.

    ``partitioning`` is an integer SQL expression, which must be derived from the keys if the table has any. Each
    value is stored in its own directory, so readers can prune partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str] = ()
    partitioning: str | None = None

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return list_committed_versions(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has any committed version."""
        return bool(self.versions())

    def next_batch(self, stream: str) -> int:
        """Return the stream's latest committed batch number plus one, or 0 if there is none."""
        return (
            max(
                (
                    v.batch.number
                    for v in self.versions()
                    if v.batch and v.batch.stream == stream
                ),
                default=-1,
            )
            + 1
        )

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. An unwritten table reads as empty."""
        return self._resolve(_get_active_versions(self.versions()), partitions)

    def read_as_of(self, version_number: int) -> DataFrame:
        """Read the snapshot as of the given version."""
        return self._resolve(
            _get_active_versions(
                [v for v in self.versions() if v.number <= version_number]
            )
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the current snapshot, pruned to the partitions that the rows of ``df`` belong to."""
        return self.read(
            {
                value
                for (value,) in df.selectExpr(self.partitioning).distinct().collect()
            }
        )

    def written_since(self, version_number: int) -> DataFrame:
        """Return all rows written in or after the given version, including superseded rows."""
        return self._scan([v for v in self.versions() if v.number >= version_number])

    def side_table(
        self, name: str, schema: str, latest_only: bool = False
    ) -> DataFrame:
        """Read the named side table from all committed versions, or from the latest only."""
        versions = self.versions()[-1:] if latest_only else self.versions()
        paths = [
            path
            for v in versions
            if filesystem.exists(self.spark, path := f"{v.folder}/{name}")
        ]
        return self.spark.read.schema(schema).parquet(*map(filesystem.literal, paths))

    def replace(
        self, df: DataFrame, batch: Batch | None = None, **side_tables: DataFrame
    ) -> None:
        """Replace the table contents with ``df``, regardless of the previous layout."""
        self._write("replace", df, batch, side_tables)

    def append(
        self, df: DataFrame, batch: Batch | None = None, **side_tables: DataFrame
    ) -> None:
        """Append rows to a table without keys."""
        if self.keys:
            raise ValueError(
                f"{self.path} is keyed by {', '.join(self.keys)}; upsert into it instead"
            )
        self.require_same_layout()
        self._write("append", df, batch, side_tables)

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, **side_tables: DataFrame
    ) -> None:
        """Upsert ``df``, replacing all stored rows for its keys and leaving other keys unchanged.

        To keep reads cheap, accumulated upserts are compacted into a single ``fold`` version. The full table is
        rewritten only once they reach ``REWRITE_RATIO`` of the base snapshot's size.
        """
        self.require_same_layout()
        versions = _get_active_versions(self.versions())
        base, pending = versions[:1], versions[1:]
        if len(pending) < MAX_PENDING_UPSERTS:
            self._write("upsert", df, batch, side_tables)
        elif self._bytes(pending) < REWRITE_RATIO * self._bytes(base):
            self._write(
                "fold",
                upsert(self._resolve(pending), df, self.keys),
                batch,
                side_tables,
            )
        else:
            self._write(
                "replace",
                upsert(self._resolve(versions), df, self.keys),
                batch,
                side_tables,
            )

    def superseded(self) -> list[str]:
        """Return glob patterns for superseded data files, for a retention policy to expire."""
        versions = self.versions()
        active_versions = _get_active_versions(versions)
        return [
            f"{filesystem.literal(v.folder)}/rows/part*"
            for v in versions
            if v not in active_versions
        ]

    def require_same_layout(self) -> None:
        """Raise ``ValueError`` if the latest version has a different schema, keys or partitioning."""
        if any(v.layout != self._layout() for v in self.versions()[-1:]):
            raise ValueError(
                f"{self.path} is stored in another layout; read it and replace it to convert it"
            )

    def _layout(self) -> str:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return hashlib.sha256(
            repr((schema.simpleString(), *self.keys, self.partitioning)).encode()
        ).hexdigest()[:8]

    def _resolve(
        self, versions: list[Version], partitions: Container[int] | None = None
    ) -> DataFrame:
        if all(v.kind == "append" for v in versions[1:]):
            return self._scan(versions, partitions)
        if not self.keys:
            raise ValueError(
                f"{self.path} holds upserts and cannot be read without its keys"
            )
        df = self._scan(versions[-1:], partitions)
        for index, version in enumerate(versions[:-1]):
            updated_keys = self._scan(versions[index + 1 :], partitions).select(
                *self.keys
            )
            df = df.unionByName(
                lookup(
                    self._scan([version], partitions),
                    updated_keys,
                    self.keys,
                    "left_anti",
                )
            )
        return df

    def _bytes(self, versions: list[Version]) -> int:
        return sum(
            filesystem.size_in_bytes(self.spark, f"{v.folder}/rows") for v in versions
        )

    def _write(
        self,
        kind: str,
        df: DataFrame,
        batch: Batch | None,
        side_tables: dict[str, DataFrame],
    ) -> None:
        if any(
            not _VERSION_FOLDER.fullmatch(entry)
            for entry in filesystem.glob_paths(self.spark, self.path, "[!._]*")
        ):
            raise ValueError(
                f"{self.path} holds other data; give the table a folder of its own"
            )
        if batch and batch.number < self.next_batch(batch.stream):
            return
        next_version = max((v.number for v in self.versions()), default=-1) + 1
        dir_name = "-".join(
            map(
                str,
                [
                    f"{next_version:08d}",
                    kind,
                    self._layout(),
                    uuid.uuid4().hex[:12],
                    *(batch or ()),
                ],
            )
        )
        for side_name, side_df in side_tables.items():
            side_df.write.parquet(f"{self.path}/{dir_name}/{side_name}")

        df = df.select(*self._scan([]).columns)
        partition_cols = ["partition"] if self.partitioning else []
        if partition_cols:
            df = df.withColumn("partition", F.expr(self.partitioning)).hint(
                "rebalance", "partition"
            )
        # Sort by key so readers can skip row groups that cannot contain a given key.
        df = df.sortWithinPartitions(*partition_cols, *self.keys) if self.keys else df
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path}/{dir_name}/rows", partitionBy=partition_cols or None
        )

    def _scan(
        self, versions: list[Version], partitions: Container[int] | None = None
    ) -> DataFrame:
        paths = [f"{v.folder}/rows" for v in versions]
        if partitions is not None:
            folders = (
                folder
                for path in paths
                for folder in filesystem.glob_paths(self.spark, path, "partition=*")
            )
            paths = [
                folder
                for folder in folders
                if int(folder.rpartition("=")[2]) in partitions
            ]
        return self.spark.read.schema(self.schema).parquet(
            *map(filesystem.literal, paths), recursiveFileLookup=True
        )


def _get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the latest full snapshot and the later versions that compaction has not superseded."""
    active_versions: list[Version] = []
    for version in versions:
        if version.kind == "replace":
            active_versions = []
        elif version.kind == "fold":
            active_versions = active_versions[:1]
        active_versions.append(version)
    return active_versions


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def load(spark: SparkSession, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """Read a versioned table or plain Parquet. Any ``keys`` missing from the schema are ignored."""
    versions = list_committed_versions(spark, path)
    if not versions:
        return spark.read.parquet(path)
    active_paths = [
        filesystem.literal(f"{v.folder}/rows") for v in _get_active_versions(versions)
    ]
    schema = spark.read.parquet(*active_paths, recursiveFileLookup=True).schema
    return Table(
        spark, path, schema, [key for key in keys if key in schema.names]
    ).read()
