"""Numeric validation, rounding and score formatting."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_long(value: Column | int) -> Column:
    """Cast an integer literal or a column to a 64-bit integer column."""
    return F.lit(value).cast("long")


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def round_half_up(value: Column | str, digits: int = 9) -> Column:
    """Round to ``digits`` decimal places, with ties away from zero.

    Sums are rounded before they are compared or ranked, so that summation order cannot break a tie.
    Plain arithmetic is used because ``round`` converts each double to a string and back, which would
    cost more than computing the similarities.
    """
    value = as_column(value)
    scale = 10.0**digits
    scaled = F.abs(value) * scale
    has_fraction = scaled < 2.0**52
    # Adding 0.0 normalizes -0.0 to 0.0.
    return F.when(
        has_fraction, F.signum(value) * F.floor(scaled + 0.5) / scale + 0.0
    ).otherwise(value)


def format_score(score: Column | str) -> Column:
    """Format a score with exactly four decimal places, rounding ties away from zero."""
    score = as_column(score)
    decimal_str = score.try_cast("decimal(18,4)").cast("string")
    return F.coalesce(
        decimal_str, F.when(score.isNotNull(), F.format_string("%.4f", score))
    )


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more expressions."""
    return reduce(operator.add, terms)


def require_fraction(**parameters: float) -> None:
    """Raise ``ValueError`` if any parameter is outside (0, 1]."""
    for name, value in parameters.items():
        if not 0 < value <= 1:
            raise ValueError(f"{name} must be above 0 and at most 1, not {value}")


def require_positive(**parameters: int) -> None:
    """Raise ``ValueError`` if any parameter is less than 1."""
    for name, value in parameters.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
