"""Test that importance weights match n-gram counts and that resampling follows the weights."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from nearshelf.llm import quality, queries
from nearshelf.llm.corpus import read_table
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.rows import collect_sorted


def ngrams(*texts: str) -> list:
    word_lists = [re.findall(r"[^\W_]+|(?:[^\w\s]|_)+", text.lower()) for text in texts]
    return [ngram for words in word_lists for ngram in [*words, *pairwise(words)]]


def test_weights_are_log_likelihood_ratios(spark):
    texts = [
        "The cat sat.",
        "the cat ran, the dog sat",
        "buy $$$ now $$$",
        "Éclair — éclair",
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    num_buckets = 99_991
    raw_counts = Counter(ngrams(*texts))
    target_counts = Counter(ngrams(*texts[:2]))

    def log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    weighted_df = quality.with_importance_weights(
        docs,
        quality.fit_log_ratios(
            docs.where("doc_id < 2"), docs, num_buckets, raw_share=0
        ),
    )
    expected = [sum(map(log_ratio, ngrams(text))) for text in texts]
    assert [
        weight for _, weight in collect_sorted(weighted_df, "doc_id", "log_weight")
    ] == pytest.approx(expected)


def test_samples_documents_in_proportion_to_weight(spark):
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    sampled_ids = collect_sorted(
        quality.resample(weighted_df, 0.02).where("selected"), "doc_id"
    )
    assert len(sampled_ids) == 1200 and np.mean(
        np.array(sampled_ids) % 2
    ) == pytest.approx(0.75, abs=0.04)
    assert (
        collect_sorted(
            quality.resample(weighted_df.repartition(3), 0.02).where("selected"),
            "doc_id",
        )
        == sampled_ids
    )


def test_handles_edge_case_rows_and_empty_target(odd_docs, no_docs):
    sample = quality.resample(
        quality.with_importance_weights(
            odd_docs, quality.fit_log_ratios(no_docs, odd_docs)
        ),
        0.3,
    ).toPandas()
    assert (
        sorted(sample.draw) == [*range(1, len(EDGE_CASE_DOCUMENTS) + 1)]
        and sample.selected.sum() == 5
    )
    assert np.allclose(sample.log_weight, 0)


def test_weights_rank_held_out_documents_by_quality(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    target_df = docs.join(labels.where("quality = 1 AND doc_id % 2 = 0"), "doc_id")
    weighted_df = quality.with_importance_weights(
        docs, quality.fit_log_ratios(target_df, docs)
    )
    held_out = (
        weighted_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
        .select("quality", "log_weight")
        .toPandas()
    )
    high_quality_weights, low_quality_weights = (
        held_out.log_weight[held_out.quality == label].to_numpy() for label in (1, 0)
    )
    assert np.greater.outer(high_quality_weights, low_quality_weights).mean() > 0.8


def test_query_sample_fraction_matches_high_quality_label_rate(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels").toPandas()
    sample = queries.quality_sample(spark, medium_dir).toPandas()
    assert sample.selected.sum() == math.ceil(labels.quality.mean() * len(sample))
    false_positive_rate, recall = (
        sample.merge(labels).groupby("quality").selected.mean()
    )
    assert recall > 0.95 and false_positive_rate < 0.4
