"""Shared vocabulary and sample data fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from nearshelf.llm.corpus import VOCABULARY_FILE, default_vocabulary
from tests.llm import samples


@pytest.fixture(scope="session")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


@pytest.fixture(scope="session")
def choppy(cramped):
    """A session with broadcast joins disabled and very small Arrow batches."""
    session = cramped.newSession()
    limits = {
        key: value
        for key, value in cramped.conf.getAll.items()
        if key.startswith("spark.nearshelf.")
    }
    limits |= {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    for key, value in limits.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def odd_docs(choppy):
    return samples.make_documents_df(choppy, samples.EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return samples.make_documents_df(spark, [])


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
