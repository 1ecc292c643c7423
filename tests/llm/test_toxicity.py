"""Test the factorization machine against its formula, and scoring on held-out documents. Insults are synthetic."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearshelf.llm import corpus, queries, toxicity
from nearshelf.llm.factorization_machine import FactorizationMachine, TrainingConfig
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sort_nulls_last,
    random_text,
)
from tests.rows import make_df, collect_sorted

LABELS_SCHEMA = "doc_id long, toxic int"


def test_score_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=5), rng.normal(size=(3, 5)))
    active_features = [0, 2, 3]
    log_odds = 0.3 + model.weights[active_features].sum()
    log_odds += sum(
        model.factors[:, i] @ model.factors[:, j]
        for i, j in combinations(active_features, 2)
    )
    actual = model.probabilities(np.array([1, 1, 1]), np.array(active_features), 2)
    assert actual == pytest.approx(1 / (1 + np.exp(-np.array([0.3, log_odds]))))


def test_learns_term_interactions_that_linear_model_misses(spark):
    """Each adjective is toxic for only one group, so no single term predicts the label."""
    rng = random.Random(0)
    pairs = [
        (rng.choice(["muddy", "rusty"]), rng.choice(["gnomes", "robots"]))
        for _ in range(400)
    ]
    rows = [
        (
            doc_id,
            f"{random_text(3, doc_id % 5)} {adjective} {random_text(2, doc_id % 7)} {group}",
        )
        for doc_id, (adjective, group) in enumerate(pairs)
    ]
    y_true = np.array(
        [pair in (("muddy", "gnomes"), ("rusty", "robots")) for pair in pairs]
    )
    docs = make_documents_df(spark, rows)
    labels = make_df(spark, enumerate(y_true[:300].astype(int).tolist()), LABELS_SCHEMA)

    def held_out_accuracy(rank: int) -> float:
        scored_df = toxicity.score(
            docs, toxicity.fit(docs, labels, training=TrainingConfig(rank=rank))
        )
        return (
            (np.array(collect_sorted(scored_df, "doc_id", "score"))[:, 1] > 0.5)
            == y_true
        )[300:].mean()

    assert held_out_accuracy(rank=8) > 0.95 and held_out_accuracy(rank=0) < 0.8


def test_handles_edge_case_rows_and_labels(choppy):
    rows = [
        (doc_id, f"{random_text(20, doc_id)} {'Blockhead!' * (doc_id % 4 == 0)}")
        for doc_id in range(100, 180)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (2, 7),
        (100, 0),
        (6, 0),
        (999, 1),
    ]
    docs = make_documents_df(
        choppy,
        [
            *EDGE_CASE_DOCUMENTS,
            *rows,
            (99, f"{EDGE_CASE_DOCUMENTS[-1][1]} “blockhead”"),
        ],
    )
    model = toxicity.fit(docs, make_df(choppy, labels, LABELS_SCHEMA))
    filtered_df = toxicity.drop_toxic(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id", "text") == sort_nulls_last(
        [*EDGE_CASE_DOCUMENTS, *(row for row in rows if row[0] % 4)]
    )


def test_empty_labels_give_constant_low_score(odd_docs):
    model = toxicity.fit(odd_docs, make_df(odd_docs.sparkSession, [], LABELS_SCHEMA))
    assert collect_sorted(toxicity.score(odd_docs, model), "score") == [
        (pytest.approx(0.1),)
    ] * len(EDGE_CASE_DOCUMENTS)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs, labels = (
        corpus.read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic",
        F.when(corpus.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    first = corpus.toxicity_model(docs, labels)
    second = corpus.toxicity_model(docs.repartition(3), flipped_labels)
    assert np.array_equal(first.terms, second.terms) and np.array_equal(
        first.machine.factors, second.machine.factors
    )


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    held_out = scores[scores.held_out].merge(
        corpus.read_table(spark, large_dir, "labels").toPandas()
    )
    false_positive_rate, recall = held_out.groupby("toxic").predicted.mean()
    assert recall > 0.85 and false_positive_rate < 0.01
