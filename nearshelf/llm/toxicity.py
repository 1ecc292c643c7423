"""Toxicity scoring with a factorization machine over hashed terms.

The terms of a text are its words and their stems, which let the model generalize to other forms of a word. Features
are binary, so an insult has the same weight in a long text as in a short one. Two additional terms indicate that a stem
occurs in several forms, and that it is also frequent in the text. Besides a weight for each term, the model learns
pairwise interactions, such as between an offensive word and the name of a group.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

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
from nearshelf.llm.factorization_machine import FactorizationMachine, TrainingConfig
from nearshelf.llm.ragged import (
    binary_array,
    distinct,
    flat_bytes,
    parent_indices,
    run_offsets,
)
from nearshelf.llm.words import split_words_and_punctuation
from nearshelf.operators.skew import NARROW_ROW_BYTES, lookup
from nearshelf.sources.scratch import materialize

STEM_BYTES = (4, 5, 6, 7)

# A stem is frequent in a text if it occurs at least once per this many words.
FREQUENT_WITHIN = 500

# The low two bits of a term's hash encode its grade: present, varied or frequent.
_PRESENT, _VARIED, _FREQUENT = range(3)
_GRADE_CLEAR_MASK = ~3

# Bit widths of a word's occurrence count and a term's index, which are packed with the text index into one sort key.
_USES_BITS, _TERM_BITS = 20, 28


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes, in ascending order, and a factorization machine with one feature per term."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            self.machine.probabilities(*_features(texts, self.terms), len(texts))
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 2048,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` ids are sampled by hash, and identical texts are deduplicated. Spark selects the
    ``max_terms`` most informative terms; the factorization machine is then fitted on one bit per example and term.
    Other labels and null ids are ignored, a duplicate id uses its maximum text, and conflicting labels resolve to
    toxic. Without training examples, every text scores 0.1.
    """
    examples = materialize(_build_training_examples(docs, labels, max_examples))
    terms, scales = _select_top_terms(examples, max_terms)

    def pack_features(texts: pa.Array) -> pa.Array:
        present = np.zeros((len(texts), len(terms)), bool)
        present[_features(texts, terms)] = True
        bits = np.packbits(present, axis=1)
        return binary_array(bits.ravel(), np.arange(len(texts) + 1) * bits.shape[1])

    table = examples.select(
        "toxic",
        apply_in_chunks(examples, F.col("text"), pack_features, "binary").alias("bits"),
    ).toArrow()
    table = table.sort_by([("bits", "ascending"), ("toxic", "ascending")])
    bits = flat_bytes(table["bits"].combine_chunks())[0].reshape(
        len(table), -(-len(terms) // 8)
    )
    return ToxicityModel(
        terms,
        FactorizationMachine.fit(bits, table["toxic"].to_numpy(), scales, training),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, computed from ``text`` alone. An existing ``score`` is replaced.

    A null or empty text scores the same as a text with no known terms. Duplicate rows get the same score.
    """
    return docs.withColumn(
        "score", apply_in_chunks(docs, sanitize_text(), model.scores, "double")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(
        apply_in_chunks(docs, sanitize_text(), model.scores, "double") < threshold
    )


def _extract_terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term hash) pairs; with ``vocabulary``, only its terms, in any grade."""
    words = split_words_and_punctuation(texts)
    hashes = words.hashes(STEM_BYTES).view(np.int64) & _GRADE_CLEAR_MASK
    base_terms = distinct(
        hashes.ravel() if vocabulary is None else vocabulary & _GRADE_CLEAR_MASK
    )
    term_ids = np.searchsorted(base_terms, hashes)
    is_known = (np.append(base_terms, 0)[term_ids] == hashes) & (hashes != 0)

    has_term = is_known.any(axis=1)[words.numbers]
    pairs, counts = np.unique(
        parent_indices(words.counts)[has_term] << 32 | words.numbers[has_term],
        return_counts=True,
    )
    text_idx, word_idx = np.divmod(pairs, 2**32)
    sort_keys = (
        text_idx[:, None] << _TERM_BITS | term_ids[word_idx]
    ) << _USES_BITS | counts.clip(0, 2**_USES_BITS - 1)[:, None]
    pairs, counts = np.divmod(np.sort(sort_keys[is_known[word_idx]]), 2**_USES_BITS)

    runs = run_offsets(pairs)
    text_idx, term_idx = np.divmod(pairs[runs[:-1]], 2**_TERM_BITS)
    is_varied = np.diff(runs) > 1
    is_frequent = is_varied & (
        np.add.reduceat(counts, runs[:-1]) * FREQUENT_WITHIN >= words.counts[text_idx]
    )
    grade_masks = {_PRESENT: slice(None), _VARIED: is_varied, _FREQUENT: is_frequent}
    graded_pairs = [
        (text_idx[mask], base_terms[term_idx[mask]] | grade)
        for grade, mask in grade_masks.items()
    ]
    return tuple(np.concatenate(graded_pairs, axis=1))


def _features(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, feature index) pairs, where a feature index is a position in the sorted ``terms``."""
    text_idx, hashes = _extract_terms(texts, terms)
    feature_idx = np.searchsorted(terms, hashes)
    is_known = np.append(terms, 0)[feature_idx] == hashes
    return text_idx[is_known], feature_idx[is_known]


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = lookup(
        docs.select("doc_id", "text"),
        sample,
        "doc_id",
        other_bytes=limit * NARROW_ROW_BYTES,
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(
        F.max(sanitize_text()).alias("text")
    )
    return deduplicated.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _select_top_terms(examples: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms by chi-squared against the label, and scales that grow with their log odds ratios."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_chunks(
                    batch["text"].filter(batch["toxic"].to_numpy() == label)
                ):
                    terms, counts = np.unique(
                        _extract_terms(texts)[1], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "term": terms,
                            "toxic": counts * label,
                            "clean": counts * (1 - label),
                        }
                    )

    class_counts = dict(examples.groupBy("toxic").count().collect())
    n_toxic = class_counts.get(1, 0) + 1
    n_clean = class_counts.get(0, 0) + 1
    by_term = map_batches(
        examples, count_terms, "term long, toxic long, clean long"
    ).groupBy("term")
    totals = by_term.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).filter("toxic + clean > 1")
    toxic, clean = F.col("toxic"), F.col("clean")
    denominator = (toxic + clean) * (n_toxic + n_clean - toxic - clean)
    top_terms = totals.orderBy(
        F.desc((toxic * n_clean - clean * n_toxic) ** 2 / denominator), "term"
    ).limit(limit)
    terms, toxic_counts, clean_counts = (
        column.to_numpy() for column in top_terms.toArrow().sort_by("term").columns
    )
    return terms, _naive_bayes_scales(
        toxic_counts, clean_counts, n_toxic / (n_toxic + n_clean)
    )


def _naive_bayes_scales(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute Naive Bayes feature scales (Wang and Manning, 2012), smoothed with pseudocounts at the base rate."""
    log_ratios = np.log(
        (toxic_counts / base_rate + 4) / (clean_counts / (1 - base_rate) + 4)
    )
    return np.maximum((log_ratios / 3) ** 2, 0.05)
