"""Pass whole documents to Python workers in size-bounded chunks, regardless of partition size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearshelf.functions.numbers import as_column
from nearshelf.llm.ragged import value_lengths, lengths_to_offsets, run_offsets

# Chunk size limit, in bytes of text or in tokens. A chunk may exceed it by less than one document.
MAX_CHUNK_BYTES = 4 * 2**20

# Each task holds several copies of a batch, all off-heap, so use less than Spark's default of 64 MB.
_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", 7 * 2**20)

# Added to each row's content size, so that a chunk of empty documents has at most 16,384 rows.
ROW_OVERHEAD_BYTES = 256

# A pool id is the partition id followed by this many bits for the pool's index within the partition.
_POOL_BITS = 16


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with the empty string and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(as_column(text), F.lit("")))


def iter_chunks(values: pa.Array, limit: int = MAX_CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly equal size within the limit."""
    offsets = lengths_to_offsets(value_lengths(values) + ROW_OVERHEAD_BYTES)
    num_chunks = offsets[-1] // limit + 1
    for start, stop in pairwise(
        run_offsets(offsets[:-1] * num_chunks // max(offsets[-1], 1))
    ):
        yield values[start:stop]


def _set_default_batch_limit(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES[0], None) is None:
        spark.conf.set(*_BATCH_BYTES)


def apply_in_chunks(
    df: DataFrame,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = MAX_CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a null-free column of ``df``, one chunk at a time, and return the resulting column."""

    def process_batch(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(chunk) for chunk in iter_chunks(batch, limit)])
        pa.default_memory_pool().release_unused()
        return results

    _set_default_batch_limit(df.sparkSession)
    return F.arrow_udf(process_batch, return_type)(column)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with a reduced batch size."""
    _set_default_batch_limit(df.sparkSession)
    return df.mapInArrow(func, schema)


def _numbered_slices(
    batches: Iterable[pa.RecordBatch], content_column: str, limit: int
):
    base_offset = 0
    for batch in batches:
        offsets = base_offset + lengths_to_offsets(
            value_lengths(batch[content_column]) + ROW_OVERHEAD_BYTES
        )
        pool_keys = offsets[:-1] // limit
        base_offset = offsets[-1]
        for start, stop in pairwise(run_offsets(pool_keys)):
            yield pool_keys[start], batch[start:stop]


def map_pools(
    docs: DataFrame,
    content_column: str,
    func: Callable[[int, pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    limit: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Split each partition into pools of ``doc_id`` and ``content_column``, and apply ``func(pool_id, pool)`` to each.

    Does not shuffle. Rows are sorted first, so a retried task produces the same pools with the same ids.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pool_idx, (_, parts) in enumerate(
            groupby(_numbered_slices(batches, content_column, limit), itemgetter(0))
        ):
            pool = pa.concat_batches([part for _, part in parts])
            yield from func(pool["partition"][0].as_py() << _POOL_BITS | pool_idx, pool)
            pa.default_memory_pool().release_unused()

    sorted_docs = docs.select(
        F.col("doc_id").cast("long"), content_column
    ).sortWithinPartitions("doc_id", content_column)
    return map_batches(
        sorted_docs.withColumn("partition", F.spark_partition_id()),
        process_partition,
        schema,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
