"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearshelf.llm import bpe, queries
from nearshelf.llm.vocabulary import Vocabulary
from tests.llm.samples import EDGE_CASE_DOCUMENTS, sort_nulls_last, read_columns
from tests.rows import make_df, collect_sorted

FRAGMENTS = [
    *" \n\t'stmdrevlS1!=é字😀",
    "  ",
    "\xa0",
    "\u3000",
    "\x85",
    "\x1c",
    "\u0301",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=10
)


def encode_with_reference(tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=100, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=30))
def test_encode_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    assert bpe.encode_texts(
        vocabulary, pa.array(texts)
    ).to_pylist() == encode_with_reference(tokenizer, texts)


def test_long_runs_merge_left_to_right(vocabulary, tokenizer):
    texts = [
        unit * count
        for unit in ("=", "a", "0", " ", "\n", "ab", "ha", "…")
        for count in (2, 3, 5, 77, 3001)
    ]
    assert bpe.encode_texts(
        vocabulary, pa.array(texts)
    ).to_pylist() == encode_with_reference(tokenizer, texts)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_reference_tokenizer(vocabulary, tokenizer, ids):
    decoded = bpe.decode_ids(vocabulary, pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_edge_case_documents_round_trip(odd_docs, vocabulary, tokenizer):
    result = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary)
    expected = [
        (key, *encode_with_reference(tokenizer, [text]), text or "")
        for key, text in EDGE_CASE_DOCUMENTS
    ]
    assert result.columns == odd_docs.columns
    assert collect_sorted(result, "doc_id", "ids", "decoded") == sort_nulls_last(
        expected
    )


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    df = make_df(
        spark,
        [(1, None), (2, [64, None, -5, 99_999, 65])],
        "doc_id long, ids array<int>",
    )
    assert collect_sorted(bpe.decode(df, vocabulary), "doc_id", "decoded") == [
        (1, ""),
        (2, "ab"),
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_query_hashes_ids_and_text(spark, small_dir, tokenizer):
    keys, texts = zip(*read_columns(small_dir, "documents", "doc_id", "text"))
    expected = [
        (
            key,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for key, text, ids in zip(keys, texts, encode_with_reference(tokenizer, texts))
    ]
    assert collect_sorted(queries.token_round_trip(spark, small_dir)) == sorted(
        expected
    )
