"""Byte-pair encoding (BPE) using a pair occurrence index, and decoding.

Instead of merging word by word, a task indexes every adjacent symbol pair in its part of the corpus and applies each
merge to all its occurrences at once. Words are deduplicated before indexing. No shuffle is required.
"""

import heapq
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.llm.batches import apply_in_chunks, sanitize_text
from nearshelf.llm.ragged import (
    binary_array,
    distinct,
    flat_bytes,
    value_lengths,
    list_array,
    lengths_to_offsets,
    run_offsets,
)
from nearshelf.llm.vocabulary import Vocabulary

# Maximum bytes of a partition's text per index. More text per index means fewer passes over the merge ranks.
INDEX_BYTES = 16 * 2**20

# Number of tokens decoded per batch.
DECODE_BATCH_SIZE = 2**20

# Number of positions added to a new index per batch, which bounds the size of temporary arrays.
_INDEX_BATCH_SIZE = 2**18

# Symbol that marks positions removed by a merge, and the position beyond every word's boundaries.
_SENTINEL = 2**31 - 1


def encode(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int | None = None
) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, followed by ``end_id`` if given.

    Null or empty text produces no tokens. A special token's literal text is encoded as that token. Rows are encoded
    independently and all other columns are preserved; an existing ``ids`` column is overwritten.
    """
    ids = apply_in_chunks(
        docs, sanitize_text(), encoder(vocabulary, end_id), "array<int>", INDEX_BYTES
    )
    return docs.withColumn("ids", ids)


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    A null list decodes to the empty string. Null and unknown ids are skipped, and an incomplete UTF-8 sequence
    becomes U+FFFD. An existing ``decoded`` column is overwritten.
    """
    text = apply_in_chunks(
        docs,
        F.coalesce("ids", F.array()),
        partial(decode_ids, vocabulary),
        "string",
        DECODE_BATCH_SIZE,
    )
    return docs.withColumn("decoded", text)


def encoder(
    vocabulary: Vocabulary, end_id: int | None = None
) -> Callable[[pa.Array], pa.Array]:
    """Bind ``encode_texts`` to a vocabulary and ``end_id``, for operators that encode within their own tasks."""
    return partial(encode_texts, vocabulary, end_id=end_id)


def encode_texts(
    vocabulary: Vocabulary, texts: pa.Array, end_id: int | None = None
) -> pa.Array:
    """Encode each text as a list of token ids."""
    words, text_offsets = _pretokenize(vocabulary, texts)
    word_tokens = _merge_words(vocabulary, words.dictionary).take(words.indices)
    ids = word_tokens.values.to_numpy()
    bounds = word_tokens.offsets.to_numpy()[text_offsets]
    if end_id is not None:
        ids = np.insert(ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
    return list_array(ids, bounds)


def decode_ids(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to text."""
    ids = lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(vocabulary.spellings)
    token_bytes = pa.concat_arrays([vocabulary.spellings, pa.array([b""])])
    data, offsets = flat_bytes(
        token_bytes.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    )
    bounds = offsets[lengths_to_offsets(value_lengths(lists))]
    return pa.array(
        [str(data[start:end], "utf-8", "replace") for start, end in pairwise(bounds)],
        pa.string(),
    )


def _pretokenize(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts, and each text's offset into those words."""
    data, offsets = flat_bytes(texts)
    word_offsets = vocabulary.word_offsets(data, offsets)
    return binary_array(data, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, offsets
    )


class _PairIndex:
    """Maps each merge rank to the positions where its pair was seen. Later merges can leave stale entries."""

    def __init__(self, merges: np.ndarray):
        keys = self._keys_of(merges[:, 0], merges[:, 1])
        self._ranks = np.argsort(keys)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    @staticmethod
    def _keys_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def add(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Index the pairs at these positions, skipping those without a merge rule."""
        keys = self._keys_of(left, right)
        slots = self._keys.searchsorted(keys)
        is_mergeable = self._keys[slots] == keys
        entries = self._ranks[slots[is_mergeable]] << 32 | positions[is_mergeable]
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        bounds = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest active rank with its positions until the index is empty."""
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.concatenate(self._positions.pop(rank), dtype=np.intp)


def _drop_overlaps(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical symbols, starting with the first, since adjacent pairs overlap."""
    positions = distinct(positions)
    indices = np.arange(len(positions))
    overlaps_prev = np.concatenate([[False], next_pos[positions[:-1]] == positions[1:]])
    return positions[
        (indices - np.maximum.accumulate(np.where(overlaps_prev, 0, indices))) % 2 == 0
    ]


def _merge_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Return each word's token ids. A word's symbols form a doubly linked list whose ends point to a sentinel."""
    data, offsets = flat_bytes(words)
    sentinel_pos = len(data)
    symbols = np.append(vocabulary.byte_ids[data], np.int32(_SENTINEL))
    all_positions = np.arange(sentinel_pos + 1, dtype=np.int32)
    prev_pos = all_positions - 1
    next_pos = all_positions + 1
    prev_pos[offsets] = next_pos[offsets - 1] = sentinel_pos
    for token_bytes, special_id in vocabulary.specials.items():
        if (word_idx := words.index(token_bytes).as_py()) >= 0:
            symbols[offsets[word_idx] : offsets[word_idx + 1]] = _SENTINEL
            symbols[offsets[word_idx]] = special_id

    index = _PairIndex(vocabulary.merges)
    for chunk in np.array_split(all_positions, sentinel_pos // _INDEX_BATCH_SIZE + 1):
        index.add(chunk, symbols[chunk], symbols[next_pos[chunk]])
    for rank, positions in index.drain():
        left, right, merged = vocabulary.merges[rank].tolist()
        positions = positions[
            (symbols[positions] == left) & (symbols.take(next_pos[positions]) == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _drop_overlaps(positions, next_pos)
        right_positions = next_pos[positions]
        successors = next_pos.take(right_positions)
        symbols[positions], next_pos[positions] = merged, successors
        symbols.put(right_positions, _SENTINEL)
        prev_pos.put(successors, positions)
        changed = np.concatenate([prev_pos[positions], positions])
        index.add(changed, symbols[changed], symbols.take(next_pos[changed]))
    token_positions = np.flatnonzero(symbols != _SENTINEL)
    return list_array(
        symbols[token_positions], np.searchsorted(token_positions, offsets)
    )
