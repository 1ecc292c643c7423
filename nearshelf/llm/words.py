"""Vectorized word tokenization, and 64-bit hashing of words, stems and n-grams."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearshelf.llm.ragged import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_GAP, _WORD, _SIGN = range(3)


class Words(NamedTuple):
    """Dictionary-encoded words: the distinct ``spellings``, each word's index into them, and word counts per text."""

    spellings: pa.Array
    numbers: np.ndarray
    counts: np.ndarray

    def hashes(self, stem_bytes: Sequence[int] = ()) -> np.ndarray:
        """Hash each distinct word and its stems (prefixes) of the given byte lengths; 0 where the word is too short."""
        data, offsets = flat_bytes(self.spellings)
        starts, ends = offsets[:-1], offsets[1:]
        sums = np.append(
            np.uint64(0),
            np.cumsum(mix_hash(concat_ranges(0, ends - starts) << 8 | data)),
        )
        stems = [
            (sums[np.minimum(starts + n, ends)] - sums[starts]) * (starts + n <= ends)
            for n in stem_bytes
        ]
        return np.column_stack([mix_hash(sums[ends] - sums[starts]), *stems])

    def ngrams(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every n-gram of ``width`` words, and the n-gram count per text.

        With ``keep_short``, a text with fewer words, but at least one, yields a single hash of all its words.
        """
        counts = np.maximum(self.counts - width + 1, keep_short & (self.counts > 0))
        starts = concat_ranges(lengths_to_offsets(self.counts)[:-1], counts)
        text_lengths = np.repeat(self.counts, counts)
        word_hashes = self.hashes()[self.numbers, 0]
        ngram_hashes = np.zeros(len(starts), np.uint64)
        for step in range(width):
            ngram_hashes = mix_hash(
                ngram_hashes
                + word_hashes.take(starts + step, mode="clip") * (step < text_lengths)
            )
        return ngram_hashes, counts


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + _GOLDEN
    for shift, factor in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ mixed >> 31


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace."""
    return _split(
        pc.ascii_lower(texts), lambda c: _GAP if c in " \t\n\v\f\r" else _WORD
    )


def split_words_and_punctuation(texts: pa.Array) -> Words:
    """Lowercase and split into alphanumeric runs and runs of other non-whitespace characters."""
    return _split(
        pc.utf8_lower(texts),
        lambda c: _WORD if c.isalnum() else _GAP if c.isspace() else _SIGN,
    )


def byte_classes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the character class of each byte of valid UTF-8. ``classify`` is called once per distinct character."""

    def classify_code_points(code_points: np.ndarray) -> np.ndarray:
        distinct_points = np.flatnonzero(np.bincount(code_points))
        table = np.zeros(distinct_points.max(initial=0) + 1, np.uint8)
        table[distinct_points] = [classify(chr(point)) for point in distinct_points]
        return table[code_points]

    classes = np.frombuffer(
        bytearray(data).translate(
            classify_code_points(np.arange(128)).tobytes().ljust(256)
        ),
        np.uint8,
    )
    is_multibyte = data >= 0x80
    points = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), np.int32
    )
    classes[is_multibyte] = np.repeat(
        classify_code_points(points), 2 + (points >= 0x800) + (points >= 0x10000)
    )
    return classes


def _split(texts: pa.Array, classify: Callable[[str], int]) -> Words:
    data, offsets = flat_bytes(texts)
    classes = byte_classes(data, classify)
    in_word = classes != _GAP
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = classes[1:] != classes[:-1]
    starts[offsets] = True
    starts = starts[:-1] & in_word
    words = binary_array(
        data[in_word], np.flatnonzero(np.append(starts[in_word], True))
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(np.searchsorted(np.flatnonzero(starts), offsets)),
    )
