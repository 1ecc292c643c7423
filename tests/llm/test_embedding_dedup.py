"""Test binary-code estimates against exact cosine similarity, and deduplication against a brute-force reference."""

import math
from unittest import mock

import numpy as np

from nearshelf.llm import linking, queries
from nearshelf.llm.binary_codes import (
    Quantizer,
    estimate_cosines,
    may_reach,
    normalize_rows,
)
from nearshelf.llm.embedding_dedup import band_count, mark_near_duplicates
from tests.llm.samples import (
    sort_nulls_last,
    brute_force_components,
    read_columns,
    with_conflicting_columns,
)
from tests.rows import make_df, collect_sorted


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize_if_valid(vector, label):
        if (
            label is None
            or not vector
            or None in vector
            or not all(map(math.isfinite, vector))
            or not any(vector)
        ):
            return None
        return np.array(vector) / math.hypot(*vector)

    unit_vectors = [normalize_if_valid(vector, label) for _, vector, label in rows]

    def is_linked(i: int, j: int) -> bool:
        a, b = unit_vectors[i], unit_vectors[j]
        return (
            rows[i][2] == rows[j][2]
            and a is not None
            and b is not None
            and len(a) == len(b)
            and a @ b >= 0.98
        )

    return [
        (key, links, root, key == root)
        for key, links, root in brute_force_components(
            [row[0] for row in rows], is_linked
        )
    ]


def test_cosine_estimate_is_unbiased_over_rotations():
    rng = np.random.default_rng(0)
    anchor = normalize_rows(rng.standard_normal((1, 48)))
    targets = make_vectors_at_cosine(
        np.repeat(anchor, 3, axis=0), np.array([[0.98], [0.5], [-0.2]]), rng
    )
    quantizers = (Quantizer(48, seed) for seed in range(400))
    estimates = [
        estimate_cosines(quantizer.sketch(anchor), quantizer.sketch(targets))[0]
        for quantizer in quantizers
    ]
    assert np.allclose(np.mean(estimates, axis=0), [0.98, 0.5, -0.2], atol=0.015)


def test_cosine_bound_keeps_similar_pairs_and_prunes_others():
    rng = np.random.default_rng(1)
    quantizer = Quantizer(64, 0)
    vectors = normalize_rows(rng.standard_normal((1000, 64)))
    is_candidate = may_reach(
        0.98,
        1e-6,
        quantizer.sketch(vectors),
        quantizer.sketch(make_vectors_at_cosine(vectors, 0.98, rng)),
    )
    assert is_candidate.diagonal().all() and is_candidate.sum() < 1010


def test_band_count_bounds_false_negative_rate():
    bit_match_prob = 1 - math.acos(0.98) / math.pi
    assert all(
        (1 - bit_match_prob**bits) ** band_count(bits, 0.98, 1e-6) <= 1e-6
        for bits in range(40)
    )


def test_finds_each_near_duplicate_pair_exactly_once(choppy):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.standard_normal((60, 20)))
    chain = [unit_vectors[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.985, rng))
    cluster = make_vectors_at_cosine(
        np.repeat(unit_vectors[1:2], 80, axis=0),
        rng.uniform(0.985, 0.9999, (80, 1)),
        rng,
    )
    borderline = make_vectors_at_cosine(
        unit_vectors, rng.uniform(0.979, 0.981, (60, 1)), rng
    )
    vectors = np.vstack([unit_vectors, 3 * borderline, cluster, *chain]).tolist()
    rows = [
        (int(key), vector, 1 if key % 9 else 2)
        for key, vector in zip(rng.permutation(900) + 100, vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows += [(key, vector, 1) for key, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    rows += [
        (23, [1.0, 2.0], 1),
        (23, [1.0, 2.0], 1),
        (24, [1e300, 2e300], 1),
        (-(2**63), [1e-300, 2e-300], 1),
    ]
    df = with_conflicting_columns(
        make_df(choppy, rows, "vec_id long, embedding array<double>, label int")
    )
    assert collect_sorted(mark_near_duplicates(df, tile_rows=12)) == sort_nulls_last(
        brute_force_dedup(rows)
    )


def test_large_dense_cluster_skips_pairwise_verification(spark):
    rng = np.random.default_rng(3)
    cluster = make_vectors_at_cosine(
        np.repeat(normalize_rows(rng.standard_normal((1, 20))), 5000, axis=0),
        0.999,
        rng,
    )
    rows = [(key, vector, 1) for key, vector in enumerate(cluster.tolist())]
    with mock.patch.object(linking, "verify", wraps=linking.verify) as verify:
        result = mark_near_duplicates(
            make_df(spark, rows, "vec_id long, embedding array<float>, label int")
        )
    assert collect_sorted(result) == [(key, 4999, 0, key == 0) for key in range(5000)]
    assert verify.call_args.args[1].isEmpty()


def test_embedding_components_query_matches_brute_force(spark, small_dir):
    expected = brute_force_dedup(
        read_columns(small_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert collect_sorted(queries.embedding_components(spark, small_dir)) == sorted(
        expected
    )
