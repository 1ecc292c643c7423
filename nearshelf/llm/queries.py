"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding, label), each stored as ``<name>.parquet``.
"""

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    html_text,
    jaccard,
    pii,
    quality,
    token_shards,
    toxicity,
)
from nearshelf.llm.batches import apply_in_chunks
from nearshelf.llm.corpus import (
    END_OF_TEXT,
    TOXICITY_THRESHOLD,
    default_vocabulary,
    is_held_out,
    read_table,
    toxicity_model,
    training_sequences,
)
from nearshelf.llm.pieces import flatten_tokens
from nearshelf.llm.ragged import flat_bytes
from nearshelf.operators.skew import matching
from nearshelf.sources.scratch import create_scratch_folder


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to those labelled high quality, and flag whether it is sampled.

    The sampling fraction is the fraction of labelled documents that are high quality, or 1 if there are no labels.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    fraction = (
        labels.filter("quality IN (0, 1)")
        .select(F.coalesce(F.avg("quality"), F.lit(1.0)))
        .first()[0]
    )
    target_df = matching(docs, labels.filter("quality = 1"), ["doc_id"])
    return quality.resample(
        quality.with_importance_weights(docs, quality.fit_log_ratios(target_df, docs)),
        fraction,
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts of the base PII kinds, a SHA-256 digest of their spans, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text.

    A single UDF consumes the ids, so Spark chains it with the encoder and the ids never leave the Python worker.
    """
    vocabulary = default_vocabulary()
    decode = partial(bpe.decode_ids, vocabulary)

    def summarize(token_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_tokens(token_lists)
        fields = {
            "n_tokens": np.diff(offsets),
            "ids_sha256": _digests(ids.astype("<u4"), offsets),
            "decoded_sha256": _digests(*flat_bytes(decode(token_lists))),
        }
        return pa.record_batch(fields).to_struct_array()

    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    summary = apply_in_chunks(
        encoded_df, F.col("ids"), summarize, schema, bpe.DECODE_BATCH_SIZE
    )
    return encoded_df.select("doc_id", summary.alias("summary")).select(
        "doc_id", "summary.*"
    )


def _digests(values: np.ndarray, offsets: np.ndarray) -> list[str]:
    return [
        hashlib.sha256(values[start:end]).hexdigest()
        for start, end in pairwise(offsets)
    ]


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and edge count at four-word shingle Jaccard similarity >= 0.85."""
    return jaccard.near_copies(
        read_table(spark, data_dir, "documents"),
        width=4,
        threshold=0.85,
        count_links=True,
    )


SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(total - 3, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached r WHERE r.doc_id = d.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = d.doc_id) AS n_links
FROM documents d
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = html_text.extract_text(pages, html_text.fit_classifier(pages))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = toxicity.score(
        docs, toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def balanced_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in cost-balanced training sequences."""
    return training_sequences(read_table(spark, data_dir, "documents"))


def stored_token_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token shards, then read back and return their segments."""
    vocabulary = default_vocabulary()
    path = f"{create_scratch_folder(spark, 'tokens')}/shards"
    eos_id = vocabulary.specials[END_OF_TEXT]
    docs = read_table(spark, data_dir, "documents")
    token_shards.write_shards(
        docs,
        path,
        len(vocabulary.spellings),
        bpe.encoder(vocabulary, eos_id),
        pad_id=eos_id,
    )
    return token_shards.read_segments(spark, path, with_ids=False)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication on text."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and edge count within its label at cosine similarity >= 0.98."""
    return embedding_dedup.mark_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )
