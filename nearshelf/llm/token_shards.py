"""Training shards: token ids packed by best-fit decreasing (Ding et al., 2024) and stored as binary matrices.

Each shard is one Parquet row, so Spark's output committer writes it exactly once on any file system. Three of its
columns hold arrays in NumPy's ``.npy`` format:

``input_ids``     token ids of shape (sequences, capacity), right-padded
``position_ids``  positions of the same shape, restarting at 0 in each segment
``cu_seqlens``    cumulative segment lengths in the flattened matrix, starting at 0

A segment is either a contiguous slice of one document or a sequence's padding. ``doc_ids`` and ``starts`` record each
segment's source document and token offset; padding has a start of -1.
"""

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nearshelf.functions.numbers import require_positive
from nearshelf.llm.pieces import (
    POOL_SIZE,
    SEQUENCE_BITS,
    Encoder,
    Pieces,
    checksums,
    plan_sequences,
    map_token_pools,
)
from nearshelf.llm.ragged import list_array, lengths_to_offsets, concat_ranges

SHARDS_SCHEMA = (
    "first_sequence_id long, input_ids binary, position_ids binary, cu_seqlens binary, "
    "doc_ids array<long>, starts array<long>"
)
SEGMENTS_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, sequence_id long, offset long"

PADDING = -1

# Readers load a whole row group at a time, and its position ids decompress to as many bytes as its token ids.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.enable.dictionary": False,
}


def write_shards(
    docs: DataFrame,
    path: str,
    vocabulary_size: int,
    encoder: Encoder | None = None,
    capacity: int = 2048,
    pad_id: int = 0,
    shard_sequences: int = 32,
    pool_size: int = POOL_SIZE,
) -> None:
    """Pack ``ids`` (or ``text``, if an encoder is given) into sequences and write them to a new directory.

    Only documents longer than ``capacity`` are split, and no tokens are dropped. Ids are stored in the narrowest
    unsigned type for ``vocabulary_size``; an out-of-vocabulary id fails the job. Pools of about ``pool_size``
    are packed within their input partition, which avoids a shuffle.

    Null text is treated as empty, null token ids are skipped, and a null or empty list produces no segment. Duplicate
    rows and rows with a null ``doc_id`` are packed like any other. Segments of equal length are placed in ascending
    ``doc_id`` order. Other columns are ignored.
    """
    require_positive(capacity=capacity, shard_sequences=shard_sequences)
    id_dtype = np.min_scalar_type(max(vocabulary_size - 1, pad_id)).newbyteorder("<")

    def pack_pool(
        pool_id: int, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= vocabulary_size:
            raise ValueError(
                f"a token id lies outside the vocabulary of {vocabulary_size}"
            )
        layout = plan_sequences(np.diff(offsets), capacity, place_best_fit)
        for first_sequence in range(
            0, layout.sequence.max(initial=-1) + 1, shard_sequences
        ):
            low, high = np.searchsorted(
                layout.sequence, [first_sequence, first_sequence + shard_sequences]
            )
            pieces = Pieces(*(column[low:high] for column in layout))
            matrix = np.full(
                (pieces.sequence[-1] - first_sequence + 1, capacity), pad_id, id_dtype
            )
            flat_offsets = (pieces.sequence - first_sequence) * capacity + pieces.offset
            src_offsets = offsets[pieces.document] + pieces.start
            matrix.ravel()[concat_ranges(flat_offsets, pieces.length)] = ids[
                concat_ranges(src_offsets, pieces.length)
            ]
            yield _build_shard_batch(
                (pool_id << SEQUENCE_BITS) + first_sequence,
                matrix,
                flat_offsets,
                pieces,
                doc_ids,
            )

    map_token_pools(docs, encoder, pack_pool, SHARDS_SCHEMA, pool_size).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_segments(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read the stored document segments with token id checksums. Ordering by ``start`` reconstructs each document."""

    def unpack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _decode_segments(with_ids, **batch[row : row + 1].to_pylist()[0])

    shards = spark.read.schema(SHARDS_SCHEMA).parquet(path).drop("position_ids")
    return shards.mapInArrow(
        unpack_shards,
        f"{SEGMENTS_SCHEMA}, ids array<int>" if with_ids else SEGMENTS_SCHEMA,
    )


def load_array(data: bytes) -> np.ndarray:
    """Deserialize a shard array from ``.npy`` bytes."""
    return np.load(io.BytesIO(data))


class FreeCapacityTree:
    """Segment tree of open sequences by free capacity. Leaf r tracks whether any sequence has exactly r slots free."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._widest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = {}

    def add(self, sequence: int, free_capacity: int) -> None:
        """Register a sequence with the given free capacity."""
        self._sequences.setdefault(free_capacity, []).append(sequence)
        self._set(free_capacity, free_capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit sequence for ``size`` and return it with its free capacity, or None if none fits."""
        if self._widest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._widest[2 * node] < size)
        free_capacity = node - self._leaves
        sequence = self._sequences[free_capacity].pop()
        if not self._sequences[free_capacity]:
            self._set(free_capacity, 0)
        return sequence, free_capacity

    def _set(self, free_capacity: int, value: int) -> None:
        node = self._leaves + free_capacity
        while node and self._widest[node] != value:
            self._widest[node] = value
            node, value = node // 2, max(value, self._widest[node ^ 1])


def place_best_fit(sizes: list[int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Assign items to sequences using best-fit decreasing bin packing, without splitting any item."""
    tree = FreeCapacityTree(capacity)
    num_sequences = 0
    placements = []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        sequence, free_capacity = tree.take_tightest(sizes[item]) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence + 1)
        tree.add(sequence, free_capacity - sizes[item])
        placements.append((item, 0, sizes[item], sequence))
    return placements


def _serialize_array(array: np.ndarray) -> list[bytes]:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return [buffer.getvalue()]


def _build_shard_batch(
    first_sequence_id: int,
    matrix: np.ndarray,
    flat_offsets: np.ndarray,
    pieces: Pieces,
    doc_ids: pa.Array,
) -> pa.RecordBatch:
    bounds = np.union1d(
        flat_offsets, np.append(flat_offsets + pieces.length, matrix.size)
    )
    piece_indices = np.searchsorted(flat_offsets, bounds[:-1], side="right") - 1
    is_padding = flat_offsets[piece_indices] != bounds[:-1]
    positions = concat_ranges(0, np.diff(bounds)).astype(
        np.min_scalar_type(matrix.shape[1] - 1)
    )
    list_offsets = np.array([0, len(piece_indices)])
    columns = {
        "first_sequence_id": [first_sequence_id],
        "input_ids": _serialize_array(matrix),
        "position_ids": _serialize_array(positions.reshape(matrix.shape)),
        "cu_seqlens": _serialize_array(bounds.astype("<i4")),
        "doc_ids": list_array(
            doc_ids.take(pa.array(pieces.document[piece_indices], mask=is_padding)),
            list_offsets,
        ),
        "starts": list_array(
            np.where(is_padding, PADDING, pieces.start[piece_indices]), list_offsets
        ),
    }
    return pa.record_batch(columns)


def _decode_segments(
    with_ids: bool,
    first_sequence_id: int,
    input_ids: bytes,
    cu_seqlens: bytes,
    doc_ids: list,
    starts: list,
):
    matrix = load_array(input_ids)
    bounds = load_array(cu_seqlens).astype(np.int64)
    non_padding_indices = np.flatnonzero(np.array(starts) != PADDING)
    flat_offsets = bounds[non_padding_indices]
    lengths = np.diff(bounds)[non_padding_indices]
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()).take(non_padding_indices),
        "start": np.take(starts, non_padding_indices),
        "length": lengths,
        "ids_crc32": checksums(matrix.ravel(), flat_offsets, lengths),
        "sequence_id": first_sequence_id + flat_offsets // matrix.shape[1],
        "offset": flat_offsets % matrix.shape[1],
    }
    if with_ids:
        columns["ids"] = list_array(
            matrix.take(concat_ranges(flat_offsets, lengths)).astype(np.int32),
            lengths_to_offsets(lengths),
        )
    return pa.record_batch(columns)
