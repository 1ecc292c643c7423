"""Test cost-balanced and best-fit packing against naive implementations, and check that documents round-trip."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from nearshelf.llm import queries
from nearshelf.llm.packing import pack_balanced, place_by_cost, training_cost
from nearshelf.llm.token_shards import (
    load_array,
    place_best_fit,
    read_segments,
    write_shards,
)
from tests.llm.samples import read_columns, with_conflicting_columns
from tests.rows import make_df, collect_sorted

SIZES = st.lists(st.integers(1, 37), max_size=40)

EDGE_CASE_TOKEN_LISTS = [
    (1, None),
    (2, []),
    (3, [5, None, 6]),
    (4, [1] * 7),
    (4, [1] * 7),
    (None, [9, 8]),
    (5, [*range(16)]),
]
EDGE_CASE_TOKEN_LISTS += [
    (6, [*range(1003)]),
    *((doc_id, [doc_id] * (doc_id % 23)) for doc_id in range(10, 70)),
]


@pytest.fixture
def odd_lists(choppy):
    return (
        with_conflicting_columns(
            make_df(choppy, EDGE_CASE_TOKEN_LISTS, "doc_id long, tokens array<int>")
        )
        .drop("ids")
        .withColumnRenamed("tokens", "ids")
    )


def assert_valid_packing(segments, documents: list[tuple], capacity: int) -> Counter:
    """Assert each token is in one segment and sequences are contiguous from 0. Return token counts per sequence."""
    tokens_by_doc = {
        doc_id: [token_id for token_id in ids or [] if token_id is not None]
        for doc_id, ids in documents
    }
    coverage, sequence_lengths = Counter(), Counter()
    for sequence_id, offset, doc_id, start, length, crc in collect_sorted(
        segments, "sequence_id", "offset", "doc_id", "start", "length", "ids_crc32"
    ):
        assert (
            length > 0
            and offset == sequence_lengths[sequence_id]
            and offset + length <= capacity
        )
        assert crc == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        sequence_lengths[sequence_id] += length
        coverage.update((doc_id, position) for position in range(start, start + length))
    assert coverage == Counter(
        (doc_id, position)
        for doc_id, _ in documents
        for position in range(len(tokens_by_doc[doc_id]))
    )
    return sequence_lengths


@given(SIZES)
def test_assigns_segment_to_lowest_cost_sequence_with_capacity(sizes):
    sequences, expected = [[] for _ in range(-(-sum(sizes) // 37))], []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        costs = [
            (sum(training_cost(size, 1 / 6) for size in segment_sizes), n)
            for n, segment_sizes in enumerate(sequences)
        ]
        candidates = [
            (cost, n) for cost, n in costs if sum(sequences[n]) + sizes[item] <= 37
        ]
        _, sequence_id = min(candidates, default=(0, len(sequences)))
        sequences += [[]] * (sequence_id == len(sequences))
        sequences[sequence_id].append(sizes[item])
        expected.append((item, 0, sizes[item], sequence_id))
    assert place_by_cost(sizes, 37, model_width=1 / 6, min_cut=38) == expected


def test_placement_uses_attention_cost_not_length():
    placements = place_by_cost([10, 6, 5, 3], 16, model_width=1, min_cut=8)
    assert [sequence_id for *_, sequence_id in placements] == [0, 1, 1, 1]


def test_splits_segment_when_no_sequence_has_capacity():
    assert place_by_cost([6, 6, 6], 10, 768, min_cut=2) == [
        (0, 0, 6, 0),
        (1, 0, 6, 1),
        (2, 0, 4, 0),
        (2, 4, 2, 1),
    ]


@given(SIZES)
def test_best_fit_minimizes_remaining_capacity(sizes):
    remaining_capacity = {}
    placements = place_best_fit(sizes, 37)
    assert [length for _, _, length, _ in placements] == sorted(sizes, reverse=True)
    for item, _, _, sequence_id in placements:
        assert remaining_capacity.get(sequence_id, 37) == min(
            (free for free in remaining_capacity.values() if free >= sizes[item]),
            default=37,
        )
        remaining_capacity[sequence_id] = (
            remaining_capacity.get(sequence_id, 37) - sizes[item]
        )


def test_packing_edge_case_rows_is_lossless_and_order_independent(odd_lists):
    segments = pack_balanced(odd_lists, 16, pool_size=3000)
    sequence_lengths = assert_valid_packing(segments, EDGE_CASE_TOKEN_LISTS, 16)
    expected = {
        (sequence_id, length if length in (1, 2, 4, 8) else 16)
        for sequence_id, length in sequence_lengths.items()
    }
    assert set(collect_sorted(segments, "sequence_id", "padded_length")) == expected

    orderings = EDGE_CASE_TOKEN_LISTS, random.Random(1).sample(
        EDGE_CASE_TOKEN_LISTS, len(EDGE_CASE_TOKEN_LISTS)
    )
    input_dfs = (
        make_df(odd_lists.sparkSession, rows, "doc_id long, ids array<int>").coalesce(1)
        for rows in orderings
    )
    first, second = (
        collect_sorted(pack_balanced(df, 16, pool_size=3000)) for df in input_dfs
    )
    assert first == second


def test_edge_case_rows_round_trip_through_shards(odd_lists, tmp_path):
    write_shards(
        odd_lists,
        f"{tmp_path}/shards",
        70_000,
        capacity=16,
        shard_sequences=5,
        pool_size=3000,
    )
    segments = read_segments(odd_lists.sparkSession, f"{tmp_path}/shards")
    assert_valid_packing(segments, EDGE_CASE_TOKEN_LISTS, 16)
    assert all(start % 16 == 0 for (start,) in collect_sorted(segments, "start"))
    assert [
        token_id
        for _, ids in collect_sorted(segments.filter("doc_id = 6"), "start", "ids")
        for token_id in ids
    ] == [*range(1003)]


def test_shard_layout(spark, tmp_path):
    docs = make_df(
        spark,
        [(1, [1, 2, 3, 4, 5]), (2, [6, 7]), (3, [8, 8, 8])],
        "doc_id long, ids array<int>",
    ).coalesce(1)
    write_shards(docs, f"{tmp_path}/shards", 1000, capacity=4, pad_id=99)
    (shard,) = pq.read_table(tmp_path / "shards").to_pylist()
    assert load_array(shard["input_ids"]).dtype == np.uint16
    assert load_array(shard["input_ids"]).tolist() == [
        [1, 2, 3, 4],
        [8, 8, 8, 5],
        [6, 7, 99, 99],
    ]
    assert load_array(shard["position_ids"]).tolist() == [
        [0, 1, 2, 3],
        [0, 1, 2, 0],
        [0, 1, 0, 1],
    ]
    assert load_array(shard["cu_seqlens"]).tolist() == [0, 4, 7, 8, 10, 12]
    assert (shard["doc_ids"], shard["starts"]) == ([1, 3, 1, 2, None], [0, 0, 4, 0, -1])
    with pytest.raises(PythonException, match="outside the vocabulary"):
        write_shards(docs, f"{tmp_path}/narrow", 8)


@pytest.mark.parametrize(
    ("query", "end_id", "capacity"),
    [
        (queries.balanced_sequences, 0, 1024),
        (queries.stored_token_segments, 50256, 2048),
    ],
)
def test_packs_corpus_with_low_padding_overhead(
    spark, medium_dir, tokenizer, query, end_id, capacity
):
    doc_ids, texts = zip(*read_columns(medium_dir, "documents", "doc_id", "text"))
    token_lists = [
        [*encoding.ids, end_id]
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]
    sequence_lengths = assert_valid_packing(
        query(spark, medium_dir), list(zip(doc_ids, token_lists)), capacity
    )
    assert sequence_lengths.total() > 0.99 * capacity * len(sequence_lengths)
