"""Corpus loading and the settings shared by the corpus queries and pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.llm import bpe, packing, toxicity
from nearshelf.llm.vocabulary import Vocabulary

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_TEXT = b"<|endoftext|>"

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0

# Minimum score at which a document is classified as toxic.
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize the documents, append the separator to each, and pack them into cost-balanced sequences."""
    return packing.pack_balanced(
        docs, SEQUENCE_TOKENS, bpe.encoder(default_vocabulary(), SEPARATOR_ID)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split reserved for evaluation. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels outside the holdout split."""
    return toxicity.fit(docs, labels.filter(~is_held_out()))
