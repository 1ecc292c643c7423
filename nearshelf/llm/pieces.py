"""Helpers shared by both packing strategies for splitting documents into pieces and assigning them to sequences."""

import zlib
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.llm.batches import map_pools, sanitize_text
from nearshelf.llm.ragged import (
    value_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

# Amount of data packed together, in tokens or, for unencoded text, in bytes.
POOL_SIZE = 10 * 2**20

# Number of low bits in a sequence id that hold its index within the pool. The high bits hold the pool id.
SEQUENCE_BITS = 24

# Takes item sizes and a capacity, and returns (item, offset within the item, length, zero-based sequence) tuples.
Placer = Callable[[list[int], int], list[tuple[int, int, int, int]]]

# Maps an array of texts to an array of token id lists.
Encoder = Callable[[pa.Array], pa.Array]


class Pieces(NamedTuple):
    """Token spans of a pool's documents, sorted by sequence and offset."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def map_token_pools(
    docs: DataFrame,
    encoder: Encoder | None,
    pack: Callable[[int, pa.Array, np.ndarray, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    pool_size: int,
) -> DataFrame:
    """Apply ``pack(pool_id, doc_ids, token_ids, offsets)`` to pools of ``ids``, or of ``text`` if an encoder is given.

    Encoding in the same step keeps the token ids in one Python process and avoids a round trip through Spark.
    """

    def process_pool(pool_id: int, pool: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
        return pack(
            pool_id,
            pool["doc_id"],
            *flatten_tokens(encoder(pool["content"]) if encoder else pool["content"])
        )

    content = sanitize_text() if encoder else F.coalesce("ids", F.array())
    return map_pools(
        docs.select("doc_id", content.alias("content")),
        "content",
        process_pool,
        schema,
        pool_size,
    )


def flatten_tokens(token_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened non-null token ids and the offsets of each list."""
    token_ids = token_lists.flatten()
    offsets = lengths_to_offsets(value_lengths(token_lists))
    if token_ids.null_count:
        token_ids, offsets = (
            token_ids.drop_null(),
            lengths_to_offsets(token_ids.is_valid().to_numpy(zero_copy_only=False))[
                offsets
            ],
        )
    return token_ids.to_numpy(), offsets


def plan_sequences(lengths: np.ndarray, capacity: int, placer: Placer) -> Pieces:
    """Assign each full chunk of ``capacity`` tokens its own sequence, and pack the remainders with ``placer``."""
    n_chunks, remainders = np.divmod(lengths, capacity)
    chunk_docs = parent_indices(n_chunks)
    remainder_docs = np.flatnonzero(remainders)
    item, item_offset, length, sequence = (
        np.array(placer(remainders[remainder_docs].tolist(), capacity), np.int64)
        .reshape(-1, 4)
        .T
    )
    columns = np.concatenate(
        [
            [
                chunk_docs,
                concat_ranges(0, n_chunks) * capacity,
                np.full(len(chunk_docs), capacity),
                np.arange(len(chunk_docs)),
            ],
            [
                remainder_docs[item],
                n_chunks[remainder_docs[item]] * capacity + item_offset,
                length,
                sequence + len(chunk_docs),
            ],
        ],
        axis=1,
    )
    document, start, length, sequence = columns[
        :, np.argsort(columns[3], kind="stable")
    ]
    token_offsets = lengths_to_offsets(length)[:-1]
    seq_starts = run_offsets(sequence)[:-1]
    return Pieces(
        document,
        start,
        length,
        sequence,
        token_offsets - token_offsets[seq_starts][sequence],
    )


def checksums(
    token_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the CRC-32 of each span of token ids, encoded as little-endian uint32."""
    spans = (
        token_ids[start : start + length].astype("<u4")
        for start, length in zip(starts, lengths)
    )
    return np.fromiter(map(zlib.crc32, spans), np.int64)
