"""A byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file, and its pre-tokenization rules."""

import json
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from nearshelf.llm.words import byte_classes

# Bytes that the file format maps to their own code points; the rest map to U+0100 and up, in order.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Contraction suffixes, which form one word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One example per character class: letter, digit and punctuation. A character that groups with none is whitespace.
_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_EXAMPLES)


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of every token, and the merges as ``(left, right, merged)`` ids in rank order."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a file on the submitting machine. Raises ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        remapped = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        byte_to_char = {byte: chr(byte) for byte in _VISIBLE_BYTES} | {
            b: chr(256 + n) for n, b in enumerate(remapped)
        }
        byte_decoder = {ord(char): byte for byte, char in byte_to_char.items()}

        ids = config["model"]["vocab"]
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {token_id: text for text, token_id in special_tokens.items()}
        id_to_bytes |= {
            n: token.translate(byte_decoder).encode("latin-1")
            for token, n in ids.items()
            if n not in id_to_bytes
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            spellings=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.binary(),
            ),
            byte_ids=np.array(
                [ids[byte_to_char[byte]] for byte in range(256)], np.int32
            ),
            merges=np.array(
                [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
            ).reshape(-1, 3),
            specials=special_tokens,
        )

    def word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pre-tokenize UTF-8 texts, given as bytes and offsets, and return the word boundaries that merges never cross.

        A word is a special token, a contraction, a run of letters, digits or punctuation with at most one leading
        space, or a run of whitespace. A whitespace run excludes its last character when a word follows.
        """
        special_spans = self._special_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[special_spans.ravel()] = True

        classes = byte_classes(data, _character_class)
        starts = is_boundary.copy()
        starts[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
        last_space = np.flatnonzero(
            (classes[:-1] == _WHITESPACE_CLASS)
            & (classes[1:] != _WHITESPACE_CLASS)
            & ~is_boundary[1:-1]
        )
        while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation_byte
        starts[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(data)]
            for step, byte in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + step] == byte) & ~is_boundary[matches + step]
                ]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            starts[start + 1 : end] = False
        return np.flatnonzero(starts)

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self.specials:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            )
            view = memoryview(data)
            spans = [
                match.span()
                for bounds in pairwise(offsets.tolist())
                for match in pattern.finditer(view, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


def _character_class(char: str) -> int:
    """Classify a character with the ``ByteLevel`` pre-tokenizer, since its Unicode version differs from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            n
            for n, example in enumerate(_CLASS_EXAMPLES)
            if len(split(example + char)) == 1
        ),
        _WHITESPACE_CLASS,
    )
