"""Exact deduplication using counting quotient filters, with byte-level verification.

Each partition counts its text fingerprints in one filter per shard (fingerprint range), and the filters for a shard
are merged in a single task. A text with a million duplicates adds only one entry per partition. Only texts whose
fingerprint occurs more than once are compared, so a hash collision adds work but never merges different texts.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.llm.batches import unique_column_name
from nearshelf.llm.quotient_filter import QuotientFilter
from nearshelf.llm.ragged import run_offsets
from nearshelf.operators.skew import NARROW_ROW_BYTES, lookup
from nearshelf.settings import SHUFFLE_PARTITIONS
from nearshelf.sources.scratch import materialize, materialize_as_table

FINGERPRINT_BITS = 56

# Number of fingerprints a task counts before emitting its filters, and number of filters it merges at a time.
_BUILD_ROWS = 2**20
_MERGE_WIDTH = 1024

# Maximum rows per shard. Bounds the size of a merged filter regardless of the session's shuffle partition count.
_SHARD_ROWS = 2**22

_FILTER_SCHEMA = (
    "shard long, bits long, remainder_bits long, slot_bytes long, "
    "occupieds binary, run_ends binary, counters binary, slots binary"
)


def mark_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Among byte-identical texts, the row with the largest id is kept. Null text is treated as empty, and null ids sort
    lowest. Identical rows all count towards ``group_size`` and get the same result. Other columns are ignored.
    """
    flagged = _with_duplicate_flag(
        docs.select("doc_id", "text"), "repeated", fingerprint_bits
    )
    digest = F.sha2(_text_bytes(), 256).alias("text_sha256")
    key_exprs = {"fingerprint": _fingerprint(fingerprint_bits), "bytes": _text_bytes()}
    key_cols = (
        F.when(F.col("repeated"), value).alias(name)
        for name, value in key_exprs.items()
    )
    flagged = materialize_as_table(flagged.select("doc_id", digest, *key_cols))

    unique = flagged.filter(F.isnull("fingerprint")).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    marked = _verify_duplicates(flagged.filter(F.isnotnull("fingerprint"))).unionByName(
        unique
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return marked.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return exactly one full row per distinct text: the one ``mark_duplicates`` keeps, breaking ties arbitrarily."""
    flag_col = unique_column_name(docs, "repeated")
    flagged = _with_duplicate_flag(docs, flag_col, fingerprint_bits)
    candidates = flagged.filter(F.col(flag_col)).drop(flag_col)
    deduped = candidates.groupBy(_text_bytes()).agg(
        F.max_by(F.struct("*"), F.struct("doc_id")).alias("winner")
    )
    return (
        flagged.filter(F.isnull(flag_col))
        .drop(flag_col)
        .union(deduped.select("winner.*"))
    )


def find_duplicate_fingerprints(
    docs: DataFrame, bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return each ``fingerprint`` that occurs in more than one row."""
    if not 1 <= bits <= 63:
        raise ValueError("a fingerprint has 1 to 63 bits")
    shard_count = max(
        SHUFFLE_PARTITIONS.of(docs.sparkSession), docs.count() // _SHARD_ROWS
    )
    stored_bits = max(bits - shard_count.bit_length(), 0)

    def build_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            chain.from_iterable(batch[0].to_numpy().tolist() for batch in batches),
            _BUILD_ROWS,
        ):
            fingerprints, counts = np.unique(chunk, return_counts=True)
            shards, low_bits = fingerprints >> stored_bits, fingerprints & (
                (1 << stored_bits) - 1
            )
            rows = [
                {"shard": shards[lo]}
                | QuotientFilter.of_sorted(
                    low_bits[lo:hi], counts[lo:hi], stored_bits
                )._asdict()
                for lo, hi in pairwise(run_offsets(shards))
            ]
            yield pa.RecordBatch.from_pylist(rows)

    def merge_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            merged: list[QuotientFilter] = []
            for chunk in batched(shard_rows, _MERGE_WIDTH):
                merged = [
                    QuotientFilter.merged(
                        merged + [QuotientFilter(*row[1:]) for row in chunk]
                    )
                ]
            fingerprints, counts = merged[0].items()
            yield pa.record_batch(
                {"fingerprint": shard << stored_bits | fingerprints[counts > 1]}
            )

    filters = docs.select(_fingerprint(bits).alias("fingerprint")).mapInArrow(
        build_filters, _FILTER_SCHEMA
    )
    return (
        filters.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(merge_filters, "fingerprint long")
    )


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    """Add ``keep_id`` and ``group_size``, computed over rows with identical ``bytes``.

    Each task shuffles a text only once, however many duplicates it holds. Fingerprints that map to a single text are
    then used as the join key, so only rows with colliding fingerprints need to join on the full bytes.
    """
    aggs = F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    texts = materialize_as_table(candidates.groupBy("fingerprint", "bytes").agg(*aggs))
    collisions = materialize_as_table(
        texts.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    size = collisions.count() * NARROW_ROW_BYTES
    marked = lookup(
        candidates,
        lookup(texts.drop("bytes"), collisions, "fingerprint", "left_anti", size),
        "fingerprint",
    )
    if not size:
        return marked
    colliding = (
        lookup(df, collisions, "fingerprint", "left_semi", size)
        for df in (candidates, texts)
    )
    return marked.unionByName(lookup(*colliding, ["fingerprint", "bytes"]))


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _fingerprint(bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(_text_bytes()), 64 - bits)


def _with_duplicate_flag(docs: DataFrame, flag_col: str, bits: int) -> DataFrame:
    """Add ``flag_col``, which is true for rows with a duplicate fingerprint and null otherwise."""
    key = unique_column_name(docs, "fingerprint")
    duplicates = materialize(
        find_duplicate_fingerprints(docs, bits).toDF(key)
    ).withColumn(flag_col, F.lit(True))
    size = duplicates.count() * NARROW_ROW_BYTES
    return lookup(
        docs.withColumn(key, _fingerprint(bits)),
        duplicates,
        key,
        "left",
        other_bytes=size,
    ).drop(key)
