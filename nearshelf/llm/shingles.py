"""Find the shingles each document shares with others, rarest first, using exact corpus-wide document frequencies.

Shingles are 56-bit hashes, shuffled in packed arrays at 8 bytes each. Each pool of documents emits every distinct
shingle once to the shuffle bucket (the ``lane`` column) selected by its high bits, so even a hot shingle costs only
one entry per pool. Each bucket returns the shingles with a document frequency above one. The rest count towards their
document's size but cannot appear in any intersection, so they are dropped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.llm.batches import map_pools, sanitize_text
from nearshelf.llm.ragged import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from nearshelf.llm.words import split_on_whitespace

HASH_BITS = 56
_HASH_MASK = (1 << HASH_BITS) - 1

# Target bytes of input text per shuffle bucket, and the minimum number of bits in a bucket id.
_SHUFFLE_BUCKET_BYTES = 8 * 2**20
_MIN_SHUFFLE_BUCKET_BITS = 10

# An entry packs the low bits of a hash with a 16-bit tag. The tag is the document index if only one document in the
# pool contains the shingle, and otherwise this flag combined with the document count.
_TAG_BITS = 16
_MULTI_DOC_FLAG = 1 << 15

# A message carries entries from a pool to a bucket, or responses back. Each pool also emits a metadata message with a
# negative ``lane``: (hash, document index) pairs for its multi-document shingles, and every document's id and size.
_MESSAGE_SCHEMA = "lane long, pool long, entries binary, tags binary, doc_ids array<long>, sizes array<long>"
_OPTIONAL_FIELDS = {
    "tags": pa.binary(),
    "doc_ids": pa.list_(pa.int64()),
    "sizes": pa.list_(pa.int64()),
}


def shared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, distinct shingle count ``n_shingles``, and ``shared`` shingles as tokens.

    A token is a hash prefixed with its log document frequency, so ascending order puts the rarest shingles first.
    """
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    text_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = max(
        (text_bytes // _SHUFFLE_BUCKET_BYTES).bit_length(), _MIN_SHUFFLE_BUCKET_BITS
    )
    messages_df = map_pools(
        texts_df,
        "text",
        partial(_emit_shingle_hashes, width, bucket_bits),
        _MESSAGE_SCHEMA,
    )
    responses_df = messages_df.groupBy("lane").applyInArrow(
        lambda messages: _count_document_frequencies(bucket_bits, messages),
        _MESSAGE_SCHEMA,
    )
    return responses_df.groupBy("pool").applyInArrow(
        _collect_shared_shingles, "doc_id long, n_shingles long, shared array<long>"
    )


def _build_message_batch(
    bucket: np.ndarray,
    pool: np.ndarray,
    entries: pa.Array,
    **optional_columns: pa.Array
) -> pa.RecordBatch:
    null_columns = {
        name: pa.nulls(len(bucket), dtype) for name, dtype in _OPTIONAL_FIELDS.items()
    }
    return pa.record_batch(
        {"lane": bucket, "pool": pool, "entries": entries}
        | null_columns
        | optional_columns
    )


def _unpack_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(column.combine_chunks())
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def _emit_shingle_hashes(
    width: int, bucket_bits: int, pool_id: int, pool: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    hashes, counts = split_on_whitespace(pool["text"]).ngrams(width, keep_short=True)
    hashes = hashes.view(np.int64) & _HASH_MASK
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_indices = parent_indices(counts)[order]
    unique_indices = run_offsets(hashes, doc_indices)[:-1]
    hashes = hashes[unique_indices]
    doc_indices = doc_indices[unique_indices]

    hash_offsets = run_offsets(hashes)
    run_starts = hash_offsets[:-1]
    doc_counts = np.diff(hash_offsets)
    entries = hashes[run_starts] << _TAG_BITS | np.where(
        doc_counts > 1, _MULTI_DOC_FLAG | doc_counts, doc_indices[run_starts]
    )
    buckets = hashes[run_starts] >> HASH_BITS - bucket_bits
    bounds = run_offsets(buckets)
    yield _build_message_batch(
        buckets[bounds[:-1]],
        np.full(len(bounds) - 1, pool_id),
        binary_array(entries, bounds),
    )

    is_multi_doc = np.repeat(doc_counts > 1, doc_counts)
    multi_doc_offsets = np.array([0, is_multi_doc.sum()])
    doc_offsets = np.array([0, len(pool)])
    yield _build_message_batch(
        np.array([~pool_id]),
        np.array([pool_id]),
        binary_array(hashes[is_multi_doc], multi_doc_offsets),
        tags=binary_array(
            doc_indices[is_multi_doc].astype(np.uint16), multi_doc_offsets
        ),
        doc_ids=list_array(pool["doc_id"], doc_offsets),
        sizes=list_array(np.bincount(doc_indices, minlength=len(pool)), doc_offsets),
    )


def _count_document_frequencies(bucket_bits: int, messages: pa.Table) -> pa.Table:
    bucket = messages["lane"][0].as_py()
    if bucket < 0:
        return messages
    entries, lengths = _unpack_column(messages["entries"], np.uint64)
    tags = entries.astype(np.uint16)
    hashes = (entries >> _TAG_BITS).view(np.int64) | bucket << HASH_BITS - bucket_bits
    _, shingle_indices = np.unique(hashes, return_inverse=True)
    frequencies = np.bincount(
        shingle_indices, np.where(tags & _MULTI_DOC_FLAG, tags ^ _MULTI_DOC_FLAG, 1)
    )[shingle_indices]

    is_shared = frequencies > 1
    tokens = (3 * np.log2(frequencies[is_shared])).astype(
        np.int64
    ) << HASH_BITS | hashes[is_shared]
    pool_ids = np.repeat(messages["pool"].to_numpy(), lengths)[is_shared]
    bounds = run_offsets(pool_ids)
    packed_tokens = binary_array(tokens, bounds)
    packed_tags = binary_array(tags[is_shared], bounds)
    return pa.table(
        _build_message_batch(
            np.full(len(packed_tokens), bucket),
            pool_ids[bounds[:-1]],
            packed_tokens,
            tags=packed_tags,
        )
    )


def _collect_shared_shingles(messages: pa.Table) -> pa.Table:
    is_metadata = messages["lane"].to_numpy() < 0
    metadata = messages.filter(is_metadata)
    responses = messages.filter(~is_metadata)
    tokens = _unpack_column(responses["entries"], np.int64)[0]
    tags = _unpack_column(responses["tags"], np.uint16)[0]
    is_single_doc = tags < _MULTI_DOC_FLAG
    token_lookup = tokens[~is_single_doc][
        np.argsort(tokens[~is_single_doc] & _HASH_MASK)
    ]
    multi_doc_tokens = token_lookup[
        np.searchsorted(
            token_lookup & _HASH_MASK, _unpack_column(metadata["entries"], np.int64)[0]
        )
    ]

    tokens = np.concatenate([tokens[is_single_doc], multi_doc_tokens])
    doc_indices = np.concatenate(
        [tags[is_single_doc], _unpack_column(metadata["tags"], np.uint16)[0]]
    )
    order = np.argsort(tokens)
    order = order[np.argsort(doc_indices[order], kind="stable")]
    sizes = metadata["sizes"][0].values
    shared = list_array(
        tokens[order],
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(sizes))),
    )
    return pa.table(
        {"doc_id": metadata["doc_ids"][0].values, "n_shingles": sizes, "shared": shared}
    )
