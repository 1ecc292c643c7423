"""Column expressions for neighbour lists and short vectors."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row. Use only as a top-level column of a ``select``.

    Predicate pushdown inlines a projected expression into every pushed filter, but the optimizer never
    pushes a filter below the generator that produces its input.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def neighbor_entry(neighbor_id: Column, similarity: Column) -> Column:
    """Build the struct for one neighbour list entry."""
    return F.struct(neighbor_id.alias("neighbor_id"), similarity.alias("similarity"))


def collect_ranked_list(*columns: str) -> Column:
    """Aggregate a top-N group into an array of ``(rank, *columns)`` structs, sorted by rank."""
    return F.sort_array(F.collect_list(F.struct("rank", *columns)))


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def build_vector(expr_template: str, size: int) -> Column:
    """Build a vector from a SQL template over ``{axis}``. The unrolled form supports codegen, unlike a lambda."""
    return F.expr(
        f"array({', '.join(expr_template.format(axis=axis) for axis in range(size))})"
    )


def dot(left: str, right: str, size: int) -> Column:
    """Compute the dot product of two vector columns of a known size."""
    return F.expr(
        " + ".join(f"{left}[{axis}] * {right}[{axis}]" for axis in range(size))
    )
