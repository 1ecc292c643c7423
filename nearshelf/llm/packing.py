"""Cost-balanced sequence packing: build nearly full sequences with roughly equal training cost.

With per-document attention masking, a piece of n tokens costs n for the dense layers plus a multiple of n^2 for
attention. Pieces are assigned greedily, longest first, to the lowest-cost sequence with enough free capacity.
"""

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearshelf.functions.numbers import require_positive
from nearshelf.llm.pieces import (
    POOL_SIZE,
    SEQUENCE_BITS,
    Encoder,
    checksums,
    plan_sequences,
    map_token_pools,
)

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "padded_length long, sequence_cost double"
)


def pack_balanced(
    docs: DataFrame,
    capacity: int,
    encoder: Encoder | None = None,
    model_width: int = 768,
    min_cut: int = 8,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Plan sequences of at most ``capacity`` tokens from ``ids``, or from ``text`` if an encoder is given.

    Each output row is a piece: ``length`` tokens of a document beginning at ``start``, placed at ``offset`` in
    ``sequence_id``. Every token belongs to exactly one piece. A sequence is padded to ``capacity`` unless its length
    is a power of two.

    Pools of about ``pool_size`` are packed within their input partition, so there is no shuffle or key skew.
    Sequence ids are unique but not consecutive, and depend on the partitioning.

    Null text is treated as empty, null token ids are skipped, and a null or empty list produces no pieces. Duplicate
    rows and rows with a null ``doc_id`` are packed normally. Ties in piece length are broken by ascending ``doc_id``.
    Other columns are ignored.
    """
    require_positive(capacity=capacity, model_width=model_width, min_cut=min_cut)
    placer = partial(place_by_cost, model_width=model_width, min_cut=min_cut)

    def pack_pool(
        pool_id: int, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        doc_lengths = np.diff(offsets)
        pieces = plan_sequences(doc_lengths, capacity, placer)
        seq_lengths = np.bincount(pieces.sequence, pieces.length).astype(np.int64)
        seq_costs = np.bincount(
            pieces.sequence, training_cost(pieces.length, model_width)
        ).astype(float)
        columns = {
            "doc_id": doc_ids.take(pieces.document),
            "start": pieces.start,
            "length": pieces.length,
            "ids_crc32": checksums(
                token_ids, offsets[pieces.document] + pieces.start, pieces.length
            ),
            "doc_tokens": doc_lengths[pieces.document],
            "sequence_id": pieces.sequence + (pool_id << SEQUENCE_BITS),
            "offset": pieces.offset,
            "padded_length": np.where(
                seq_lengths & (seq_lengths - 1), capacity, seq_lengths
            )[pieces.sequence],
            "sequence_cost": seq_costs[pieces.sequence],
        }
        yield pa.record_batch(columns)

    return map_token_pools(docs, encoder, pack_pool, PIECES_SCHEMA, pool_size)


def training_cost(n_tokens, model_width: int):
    """Estimate a piece's cost in token equivalents.

    A layer of width d takes 24 n d^2 FLOPs, plus 4 n^2 d for attention.
    """
    return n_tokens + n_tokens * n_tokens / (6 * model_width)


def place_by_cost(
    sizes: list[int], capacity: int, model_width: int, min_cut: int
) -> list[tuple[int, int, int, int]]:
    """Assign items, longest first, to the lowest-cost sequence with enough free capacity.

    Starts with the minimum number of sequences that could hold all items. An item that fits nowhere is split to fill
    the largest gap if that gap is at least ``min_cut`` tokens; otherwise it starts a new sequence. Item sizes never
    increase, so an available sequence stays available until it is assigned an item.
    """
    item_heap = [(-size, item, 0) for item, size in enumerate(sizes)]
    heapq.heapify(item_heap)
    n_sequences = -(-sum(sizes) // capacity)
    available = [(0.0, sequence, capacity) for sequence in range(n_sequences)]
    deferred: list[tuple[int, float, int]] = []
    placements = []
    while item_heap:
        neg_size, item, item_offset = heapq.heappop(item_heap)
        size = -neg_size
        while deferred and -deferred[0][0] >= (
            size if available else min(size, min_cut)
        ):
            neg_free_space, cost, sequence = heapq.heappop(deferred)
            heapq.heappush(available, (cost, sequence, -neg_free_space))
        if not available:
            available.append((0.0, n_sequences, capacity))
            n_sequences += 1
        cost, sequence, free_space = heapq.heappop(available)
        length = min(size, free_space)
        placements.append((item, item_offset, length, sequence))
        heapq.heappush(
            deferred,
            (length - free_space, cost + training_cost(length, model_width), sequence),
        )
        if length < size:
            heapq.heappush(item_heap, (length - size, item, item_offset + length))
    return placements
