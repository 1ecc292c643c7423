"""Parcel serialization and NumPy helpers. A parcel is a compressed Arrow table that one task sends to one shard."""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from nearshelf.functions import numbers

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[Batches], Batches]
Arrays = dict[str, np.ndarray]

PARCEL_SCHEMA = "shard int, label string, parcel binary"

# Target number of expanded rows that a task holds in memory. A single owner may exceed it.
_BATCH_ROWS = 2**16

# Bytes of input that a task buffers before serializing parcels.
_CHUNK_BYTES = 2**25


def get_shard_id(key: str, shards: int) -> Column:
    """Return the shard id for a key using hash partitioning."""
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def get_range_index(key: Column | str, bounds: list[int], first: int = 0) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to the key, using binary search."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    left = get_range_index(key, bounds[:middle], first)
    right = get_range_index(key, bounds[middle + 1 :], first + middle + 1)
    return F.when(numbers.as_column(key) < bounds[middle], left).otherwise(right)


def packed(df: DataFrame, label: str) -> DataFrame:
    """Serialize rows into parcels, replicating each row to every shard in its ``shards`` array."""

    def chunk_batches(batches: Batches) -> Iterator[list[pa.RecordBatch]]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            if (buffered_bytes := buffered_bytes + batch.nbytes) >= _CHUNK_BYTES:
                yield buffer
                buffer, buffered_bytes = [], 0
        yield buffer

    def serialize(batches: Batches) -> Batches:
        for chunk in filter(None, chunk_batches(batches)):
            table = pa.Table.from_batches(chunk).combine_chunks()
            targets = pc.list_flatten(table["shards"]).to_numpy()
            order = np.argsort(targets, kind="stable")
            targets = targets[order]
            row_indices = pc.list_parent_indices(table["shards"]).to_numpy()[order]
            for run in get_run_slices(targets):
                yield parcel(
                    targets[run.start],
                    label,
                    table.drop_columns("shards").take(row_indices[run]),
                )

    return df.mapInArrow(serialize, PARCEL_SCHEMA)


def deliver(parcels: DataFrame, shards: int, kernel: Kernel, schema: str) -> DataFrame:
    """Repartition parcels by shard and apply a kernel, with one task per shard."""
    return parcels.repartitionById(shards, "shard").mapInArrow(kernel, schema)


def deliver_more(
    previous: DataFrame, parcels: DataFrame, shards: int, kernel: Kernel
) -> DataFrame:
    """Apply a parcel-producing kernel to each shard's ``previous`` and new parcels.

    ``previous`` must be the materialized result of the preceding delivery. It is read in place, without a shuffle.
    """
    rdds = [previous.rdd, parcels.repartitionById(shards, "shard").rdd]
    # Adaptive query execution leaves an empty input with no partitions.
    if any(rdd.getNumPartitions() != shards for rdd in rdds):
        return deliver(previous.union(parcels), shards, kernel, PARCEL_SCHEMA)

    def apply_kernel(partitions: tuple[list[Row], list[Row]]) -> Iterator[tuple]:
        for batch in kernel(
            pa.RecordBatch.from_pylist([row.asDict()])
            for rows in partitions
            for row in rows
        ):
            yield from zip(*batch.to_pydict().values())

    return previous.sparkSession.createDataFrame(
        rdds[0].glom().zip(rdds[1].glom()).flatMap(apply_kernel), PARCEL_SCHEMA
    )


def opened(parcels: DataFrame, label: str, schema: str) -> DataFrame:
    """Deserialize the parcels with the given label into rows, without a shuffle."""

    def deserialize(batches: Batches) -> Batches:
        for batch in batches:
            for table in filter(None, deserialize_parcels([batch], label)):
                yield from table.to_batches(_BATCH_ROWS)

    return parcels.filter(F.col("label") == label).mapInArrow(deserialize, schema)


def _transpose_bytes(table: pa.Table, inverse: bool = False) -> pa.Table:
    """Group the bytes of integer columns by byte position to improve compression, or undo this if ``inverse``."""

    def transpose_column(column: pa.Array) -> pa.Array:
        if column.null_count or not len(column):
            return column
        if pa.types.is_list(column.type):
            offsets = pc.subtract(column.offsets, column.offsets[0])
            return pa.ListArray.from_arrays(
                offsets, transpose_column(column.flatten()), column.type
            )
        if not pa.types.is_integer(column.type):
            return column
        values = column.to_numpy()
        byte_matrix = values.view(np.uint8).reshape(
            values.itemsize if inverse else len(values), -1
        )
        return pa.array(byte_matrix.T.ravel().view(values.dtype))

    return pa.table(
        [transpose_column(column.combine_chunks()) for column in table.columns],
        schema=table.schema,
    )


def parcel(shard: int, label: str, table: pa.Table) -> pa.RecordBatch:
    """Serialize a table into a single row with ``PARCEL_SCHEMA``."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(_transpose_bytes(table))
    payload = sink.getvalue().to_pybytes()
    return pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), "label": [label], "parcel": [payload]}
    )


def deserialize_parcels(batches: Batches, *labels: str) -> list[pa.Table | None]:
    """Deserialize parcels into one table per label, or None for a label with no parcels."""
    tables = {label: [] for label in labels}
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for label, payload in zip(batch["label"].to_pylist(), batch["parcel"]):
            if label in tables:
                tables[label].append(
                    _transpose_bytes(
                        pa.ipc.open_stream(payload.as_py(), options=options).read_all(),
                        True,
                    )
                )
    return [pa.concat_tables(parts) if parts else None for parts in tables.values()]


def factorize(ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and the index of each input id among them."""
    distinct = pc.unique(ids).sort()
    return distinct.to_numpy(), pc.index_in(ids, distinct).to_numpy()


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.append(np.ones(min(len(values), 1), bool), values[1:] != values[:-1])


def get_run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    return [
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(is_run_start(values)), len(values)])
    ]


def run_positions(values: np.ndarray) -> np.ndarray:
    """Return each element's 1-based position within its run of equal values."""
    indices = np.arange(len(values))
    return (
        indices - np.maximum.accumulate(np.where(is_run_start(values), indices, 0)) + 1
    )


def get_batch_slices(
    counts: np.ndarray, can_start: np.ndarray | bool = True
) -> list[slice]:
    """Return slices whose ``counts`` sum to about ``_BATCH_ROWS``, splitting only where ``can_start`` is true."""
    return get_run_slices(
        np.maximum.accumulate(
            np.where(can_start, (counts.cumsum() - counts) // _BATCH_ROWS, 0)
        )
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts + counts - counts.cumsum(), counts
    )


def encode_pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack two codes into a 64-bit composite key that sorts by ``first``, then ``second``."""
    return first.astype(np.int64) << 32 | second


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices for non-negative keys. Sorting packed key-index pairs is faster than ``argsort``."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        2**index_bits - 1
    )


def expand_seeds(
    owners: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    neighbors: np.ndarray,
    keep: Callable | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Expand each seed into entries ``[start, start + count)``, batching by owner. Seeds must be sorted by owner.

    Yields seed indices and entry indices, sorted by owner and neighbour, and the start offset of each such pair.
    """
    is_owner_start = is_run_start(owners)
    key_offsets = is_owner_start.cumsum() * (int(neighbors.max(initial=0)) + 1)
    for batch in get_batch_slices(counts, is_owner_start):
        seeds = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
        entries = concat_ranges(starts[batch], counts[batch])
        if keep is not None:
            mask = keep(owners[seeds], neighbors[entries])
            seeds, entries = seeds[mask], entries[mask]
        if len(seeds):
            keys = key_offsets[seeds] - key_offsets[batch.start] + neighbors[entries]
            order = stable_argsort(keys)
            yield seeds[order], entries[order], np.flatnonzero(
                is_run_start(keys[order])
            )


def round_like_spark(values: np.ndarray, digits: int = 9) -> np.ndarray:
    """Round with the same arithmetic as ``numbers.round_half_up``, so that NumPy and Spark rank rows identically."""
    scale = 10.0**digits
    scaled = np.abs(values) * scale
    return np.where(
        scaled < 2.0**52, np.sign(values) * np.floor(scaled + 0.5) / scale + 0.0, values
    )


def top_k_indices(
    owners: np.ndarray,
    eligible: np.ndarray,
    limit: int | np.ndarray,
    *scores: np.ndarray,
) -> np.ndarray:
    """Return the indices of each owner's top ``limit`` eligible rows by score. Ties go to the earlier row."""
    indices = np.flatnonzero(eligible)
    indices = indices[
        np.lexsort([*(-score[indices] for score in reversed(scores)), owners[indices]])
    ]
    positions = np.arange(len(indices))
    ranks = positions - np.maximum.accumulate(
        np.where(is_run_start(owners[indices]), positions, 0)
    )
    return indices[ranks < np.broadcast_to(limit, owners.shape)[indices]]


def highest(
    owners: np.ndarray, eligible: np.ndarray, limit: int, scores: np.ndarray
) -> np.ndarray:
    """Compute ``top_k_indices`` for ascending owners and one score. A fast float32 sort prunes most rows first."""
    is_owner_start = is_run_start(owners)
    starts = np.flatnonzero(is_owner_start)
    sizes = np.diff(starts, append=len(owners))
    with np.errstate(over="ignore"):
        keys = encode_pair_keys(
            is_owner_start.cumsum(),
            np.where(eligible & (scores > 0), scores, 0)
            .astype(np.float32)
            .view(np.int32),
        )
    thresholds = np.sort(keys)[starts + np.maximum(sizes - limit, 0)]
    return top_k_indices(
        owners, eligible & (keys >= np.repeat(thresholds, sizes)), limit, scores
    )
