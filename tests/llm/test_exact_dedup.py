"""Test the quotient filter against a Counter and exact deduplication against a plain group-by."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearshelf.llm import queries
from nearshelf.llm.exact_dedup import (
    drop_duplicates,
    mark_duplicates,
    find_duplicate_fingerprints,
)
from nearshelf.llm.quotient_filter import QuotientFilter
from tests.comparison import assert_same_table
from tests.llm.samples import EDGE_CASE_DOCUMENTS, run_documents_sql, sort_nulls_last
from tests.rows import collect_sorted

FINGERPRINTS = (
    st.integers(0, 40) | st.integers(2**40 - 40, 2**40 - 1) | st.integers(0, 2**40 - 1)
)
COUNTS = st.dictionaries(
    FINGERPRINTS, st.sampled_from([1, 1, 1, 2, 300, 2**50]), min_size=1
)


def as_filter(counts: dict[int, int], bits: int = 40) -> QuotientFilter:
    return QuotientFilter.of_sorted(*np.array(sorted(counts.items())).T, bits)


def max_id_for_text(text: str | None):
    return max(
        (
            doc_id
            for doc_id, doc_text in EDGE_CASE_DOCUMENTS
            if (doc_text or "") == (text or "") and doc_id is not None
        ),
        default=None,
    )


@given(st.lists(COUNTS, min_size=1, max_size=4))
def test_filters_of_any_size_merge_losslessly(partial_counts):
    fingerprints, counts = QuotientFilter.merged(map(as_filter, partial_counts)).items()
    assert list(zip(fingerprints, counts)) == sorted(
        sum(map(Counter, partial_counts), Counter()).items()
    )


def test_filter_is_smaller_than_raw_fingerprints():
    quotient_filter = as_filter(
        dict.fromkeys(np.random.default_rng(0).integers(2**40, size=60_000).tolist(), 1)
    )
    assert sum(map(len, quotient_filter[3:])) < 4 * 60_000


@pytest.mark.parametrize("fingerprint_bits", [2, 56])
def test_dedup_handles_edge_cases_and_fingerprint_collisions(
    odd_docs, fingerprint_bits
):
    text_counts = Counter(text or "" for _, text in EDGE_CASE_DOCUMENTS)
    expected = [
        (
            doc_id,
            max_id_for_text(text),
            text_counts[text],
            doc_id == max_id_for_text(text),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in (
            (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS
        )
    ]
    assert collect_sorted(
        mark_duplicates(odd_docs, fingerprint_bits)
    ) == sort_nulls_last(expected)

    deduplicated_df = drop_duplicates(odd_docs, fingerprint_bits)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted(
        deduplicated_df, "doc_id", "text", "repeated"
    ) == sort_nulls_last((max_id_for_text(text), text, "extra") for text in text_counts)


def test_only_duplicate_fingerprints_are_verified(odd_docs):
    assert find_duplicate_fingerprints(odd_docs).count() == 3


def test_query_matches_reference_sql(spark, medium_dir):
    actual = queries.exact_copies(spark, medium_dir).toArrow()
    assert_same_table(actual, run_documents_sql(queries.EXACT_COPIES_SQL, medium_dir))
