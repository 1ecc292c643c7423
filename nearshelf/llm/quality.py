"""Data selection by importance resampling (Xie et al., 2023).

Target text and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight is
the ratio of its likelihoods under the two models. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement, in proportion to their weights.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.llm.batches import (
    apply_in_chunks,
    map_batches,
    iter_chunks,
    sanitize_text,
)
from nearshelf.llm.ragged import parent_indices
from nearshelf.llm.words import split_words_and_punctuation
from nearshelf.operators.ordering import with_row_number
from nearshelf.sources.scratch import materialize

_NGRAM_WIDTHS = (1, 2)


def fit_log_ratios(
    target_df: DataFrame,
    raw_df: DataFrame,
    num_buckets: int = 10_000,
    raw_share: float = 0.01,
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each hash bucket.

    Both models count every n-gram of every text. The target model is smoothed towards the raw one with a prior of
    ``num_buckets`` pseudocounts and a mixture weight of ``raw_share``, so an empty target gives all documents the
    same weight.
    """
    raw_counts = bucket_counts(raw_df, num_buckets)
    target_counts = bucket_counts(target_df, num_buckets)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_model = (target_counts + num_buckets * raw_model) / (
        target_counts.sum() + num_buckets
    )
    return np.log((1 - raw_share) * target_model / raw_model + raw_share)


def bucket_counts(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts. Each task emits one batch of partial counts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for texts in iter_chunks(batch[0]):
                for features, _ in _features(texts, num_buckets):
                    counts += np.bincount(features, minlength=num_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(
        docs.select(sanitize_text().alias("text")),
        count_partition,
        "bucket long, count long",
    )
    bucket_ids, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    return np.bincount(bucket_ids.to_numpy(), totals.to_numpy(), num_buckets)


def with_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``, the log importance weight of ``text`` (0 for null or empty text)."""

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        log_weights = np.zeros(len(texts))
        for features, counts in _features(texts, len(log_ratios)):
            log_weights += np.bincount(
                parent_indices(counts), log_ratios[features], len(texts)
            )
        return pa.array(log_weights)

    return docs.withColumn(
        "log_weight",
        apply_in_chunks(docs, sanitize_text(), compute_log_weights, "double"),
    )


def resample(weighted_df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, the 1-based sampling rank ``draw`` and a ``selected`` flag for each row.

    Exactly ``fraction`` of the rows, rounded up, are selected. The noise depends only on the seed and the id, so the
    sample is deterministic. Ties are broken by ascending id, nulls first; duplicate rows get consecutive ranks.
    Other columns are ignored.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must lie between 0 and 1")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2**52
    keyed_df = materialize(
        weighted_df.select(
            "doc_id", "log_weight", F.monotonically_increasing_id().alias("row")
        )
    )
    sample_size = math.ceil(round(fraction * keyed_df.count(), 6))
    ranked_df = with_row_number(
        keyed_df,
        [],
        [F.desc(F.col("log_weight") - F.log(-F.log(uniform))), "doc_id", "row"],
        "draw",
    )
    return ranked_df.select(
        "doc_id", "log_weight", "draw", (F.col("draw") <= sample_size).alias("selected")
    )


def _features(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = split_words_and_punctuation(texts)
    for width in _NGRAM_WIDTHS:
        hashes, counts = words.ngrams(width)
        yield (hashes % np.uint64(num_buckets)).view(np.int64), counts
