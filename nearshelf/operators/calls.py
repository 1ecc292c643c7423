"""Argument parsing for scorer and recommender calls: ``user:item,user:item`` and ``item,item``.

The calls table has columns ``call_id, job, argument, k``. Trailing commas are ignored. Any other malformed
token fails its own call without affecting the others.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.text import as_integer
from nearshelf.operators.skew import lookup
from nearshelf.sources.scratch import materialize


@dataclass(frozen=True)
class ParsedCalls:
    """The distinct tokens of the valid calls, and the failed calls with a reason and an offending token."""

    accepted: DataFrame
    failed: DataFrame


def _parse_calls(
    calls: DataFrame,
    fields: list[str],
    passthrough_cols: list[str],
    extra_error: Column,
) -> ParsedCalls:
    tokens = F.split(F.rtrim("argument", F.lit(",")), ",")
    exploded = calls.select("*", F.explode_outer(tokens).alias("token")).withColumn(
        "parts", F.split("token", ":", len(fields))
    )
    parsed = exploded.withColumns(
        {name: as_integer(F.get("parts", index)) for index, name in enumerate(fields)}
    )
    is_malformed = F.array_contains(F.array(*(F.isnull(name) for name in fields)), True)
    reason = (
        F.when(F.col("token").isNull(), "no_argument")
        .when(is_malformed, "bad_argument")
        .otherwise(extra_error)
    )
    validated = materialize(
        parsed.select(
            "call_id", *passthrough_cols, *fields, "token", reason.alias("reason")
        )
    )

    invalid_tokens = validated.filter(F.col("reason").isNotNull())
    error = F.struct(
        "reason",
        F.when(F.col("reason") == "bad_argument", F.col("token")).alias("token"),
    )
    failed = (
        invalid_tokens.groupBy("call_id")
        .agg(F.min(error).alias("culprit"))
        .select("call_id", "culprit.*")
    )
    accepted = lookup(validated, failed.select("call_id"), "call_id", "left_anti")
    return ParsedCalls(
        materialize(accepted.select("call_id", *passthrough_cols, *fields).distinct()),
        failed,
    )


def parse_score_calls(calls: DataFrame) -> ParsedCalls:
    """Parse the ``score`` calls into ``call_id, k, user_id, item_id``. ``k`` must be at least 1."""
    k_error = F.when(F.col("k").isNull() | (F.col("k") < 1), "bad_k")
    return _parse_calls(
        calls.filter(F.col("job") == "score"), ["user_id", "item_id"], ["k"], k_error
    )


def parse_recommend_calls(calls: DataFrame) -> ParsedCalls:
    """Parse the ``recommend`` calls into ``call_id, item_id``."""
    return _parse_calls(
        calls.filter(F.col("job") == "recommend"), ["item_id"], [], F.lit(None)
    )


def find_invalid_calls(calls: DataFrame) -> DataFrame:
    """Return the calls that fail validation or name an unknown job, with the reason and an offending token."""
    is_known_job = F.coalesce(F.col("job").isin("score", "recommend"), F.lit(False))
    unknown_job_calls = calls.filter(~is_known_job).select(
        "call_id", F.lit("unknown_job").alias("reason")
    )
    failed = parse_score_calls(calls).failed.union(parse_recommend_calls(calls).failed)
    return failed.unionByName(unknown_job_calls, allowMissingColumns=True)
