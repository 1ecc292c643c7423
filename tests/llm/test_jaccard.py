"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from unittest import mock

import pytest

from nearshelf.llm import jaccard, queries
from nearshelf.llm.jaccard import drop_near_duplicates, near_copies
from nearshelf.llm.shingles import shared_shingles
from tests.comparison import assert_same_table
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    run_documents_sql,
    sort_nulls_last,
    brute_force_components,
    random_text,
)
from tests.rows import collect_sorted


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["changed"], [random_text(1, rng.random())]]
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build edge-case rows, a large cluster, a chain, sets at and just below the threshold, and shared-prefix texts."""
    rng = random.Random(5)
    words = random_text(200, 11).split()
    texts = [
        apply_random_edits(random_text(90, 10), rng.randint(0, 3), rng)
        for _ in range(70)
    ]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 120, 4)]
    texts += [" ".join(random_text(104, 12).split()[:count]) for count in (104, 84, 67)]
    texts += [
        f"{random_text(50, 13)} {random_text(suffix_length, seed)}"
        for seed, suffix_length in enumerate([2, 9, 9, 9, 30, 30], 20)
    ]
    texts += [f"{random_text(50, 14)} {random_text(9, seed)}" for seed in (30, 31)]
    texts += [
        "É a b",
        "é a b",
        "é A\x0bb",
        "é a\xa0b",
        apply_random_edits(EDGE_CASE_DOCUMENTS[-1][1], 50, rng),
    ]
    return EDGE_CASE_DOCUMENTS + list(
        zip(rng.sample(range(100, 1000), len(texts)), texts)
    )


def brute_force_clusters(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]

    def is_linked(i: int, j: int) -> bool:
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and overlap >= Fraction(threshold) * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    components = brute_force_components([doc_id for doc_id, _ in rows], is_linked)
    return [
        (doc_id, len(shingles), component_id, num_links)
        for shingles, (doc_id, num_links, component_id) in zip(shingle_sets, components)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_rows"), [(5, "0.8", 4), (2, "0.5", 256)]
)
def test_counts_each_link_exactly_once(choppy, width, threshold, tile_rows):
    actual = near_copies(
        make_documents_df(choppy, make_edge_case_documents()),
        width,
        float(threshold),
        True,
        tile_rows,
    )
    assert collect_sorted(actual) == sort_nulls_last(
        brute_force_clusters(make_edge_case_documents(), width, threshold)
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (4, "0.85")])
def test_skipping_connected_pairs_preserves_components(choppy, width, threshold):
    actual = near_copies(
        make_documents_df(choppy, make_edge_case_documents()),
        width,
        float(threshold),
        tile_rows=4,
    )
    assert collect_sorted(actual) == sort_nulls_last(
        (*row, num_links > 0)
        for *row, num_links in brute_force_clusters(
            make_edge_case_documents(), width, threshold
        )
    )


@pytest.fixture
def compared(spark):
    """Yield an accumulator that counts the pairs the join prefilters or verifies during a test."""
    pair_count = spark.sparkContext.accumulator(0)

    def with_pair_count(compare):
        def count_and_compare(threshold, left, right):
            pair_count.add(len(left["unit"]) * len(right["unit"]))
            return compare(threshold, left, right)

        return count_and_compare

    with mock.patch.multiple(
        jaccard,
        _links=with_pair_count(jaccard._links),
        _may_link=with_pair_count(jaccard._may_link),
    ):
        yield pair_count


def test_large_cluster_avoids_all_pairs_comparison(spark, compared):
    rng = random.Random(0)
    docs = make_documents_df(
        spark,
        [
            (doc_id, apply_random_edits(random_text(200, 1), 2, rng))
            for doc_id in range(6000)
        ],
    )
    assert set(collect_sorted(near_copies(docs, tile_rows=32), "component_id")) == {
        (0,)
    }
    assert compared.value < 0.03 * 6000**2


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, compared):
    rng = random.Random(0)
    original = random_text(240, 1)
    docs = make_documents_df(
        spark,
        [(doc_id, apply_random_edits(original, 2, rng)) for doc_id in range(6000)],
    )
    assert set(
        collect_sorted(
            near_copies(docs, count_links=True, tile_rows=32), "component_id", "n_links"
        )
    ) == {(0, 5999)}
    assert compared.value < 6000


def test_link_counts_are_exact_with_outliers_and_duplicates(spark):
    rng = random.Random(1)
    original = random_text(150, 2)
    texts = [apply_random_edits(original, rng.randint(1, 5), rng) for _ in range(250)]
    rows = list(enumerate(texts + rng.choices(texts, k=50)))
    actual = near_copies(
        make_documents_df(spark, rows), 4, 0.85, count_links=True, tile_rows=16
    )
    assert collect_sorted(actual) == brute_force_clusters(rows, 4, "0.85")


def test_keeps_one_document_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_nulls_last(
        {row for row in EDGE_CASE_DOCUMENTS if row[0] not in (5, 7)}
    )


def test_shared_shingles_are_sorted_by_ascending_frequency(spark):
    rows = [
        (doc_id, "everywhere " + "rare " * (doc_id < 2) + f"own{doc_id}")
        for doc_id in range(9)
    ]
    actual = collect_sorted(shared_shingles(make_documents_df(spark, rows), width=1))
    rare_shingle, common_shingle = actual[0][2]
    assert actual == [
        (
            (doc_id, 3, [rare_shingle, common_shingle])
            if doc_id < 2
            else (doc_id, 2, [common_shingle])
        )
        for doc_id in range(9)
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    actual = queries.shingle_components(spark, medium_dir).toArrow()
    assert_same_table(
        actual, run_documents_sql(queries.SHINGLE_COMPONENTS_SQL, medium_dir)
    )
