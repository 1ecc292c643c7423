"""The little linear algebra that SQL cannot express, applied by NumPy to Arrow batches inside tasks."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# These functions travel with the tasks, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix with one row each."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The inverse of ``as_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _solve(grams: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve one system or a stack of them. An absurdly large rating can swamp the penalty and make one singular."""
    try:
        return np.linalg.solve(grams, moments[..., None])[..., 0]
    except np.linalg.LinAlgError:
        return (
            np.linalg.pinv(np.nan_to_num(grams, posinf=0, neginf=0), hermitian=True)
            @ moments[..., None]
        )[..., 0]


def times_matrix(vector: Column | str, matrix: np.ndarray) -> Column:
    """Each vector multiplied by a small matrix."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return as_lists(as_matrix(vectors, len(matrix)) @ matrix)

    return multiply(vector)


def ridge_solutions(
    triangles: np.ndarray, moments: np.ndarray, penalties: list[float]
) -> np.ndarray:
    """Per row, solve ``(G + diag(penalties)) x = moments``, given the upper triangle of G row by row."""
    size = len(penalties)
    rows, columns = np.triu_indices(size)
    grams = np.empty((len(moments), size, size))
    grams[:, rows, columns] = grams[:, columns, rows] = triangles
    return _solve(grams + np.diag(penalties), moments)


def solve_ridge(
    upper_triangle: Column, moments: Column, penalties: list[float]
) -> Column:
    """``ridge_solutions`` for columns."""
    size = len(penalties)

    @F.arrow_udf("array<double>")
    def solve(triangles: pa.Array, targets: pa.Array) -> pa.Array:
        cells = as_matrix(triangles, size * (size + 1) // 2)
        return as_lists(ridge_solutions(cells, as_matrix(targets, size), penalties))

    return solve(upper_triangle, moments)


def ridge_weights_from_gram(products: np.ndarray, penalty: float) -> np.ndarray:
    """The ridge weights of variables 1, 2, ... for variable 0, given the summed products of all of them."""
    return _solve(
        products[1:, 1:] + penalty * np.eye(len(products) - 1), products[0, 1:]
    )


def solve_sparse_ridge(cells: Column, penalty: float) -> Column:
    """Per row, regress variable 0 on variables 1, 2, ..., given ``(row, column, total)`` cells of their products.

    Returns the weights in variable order, up to the last variable that has a cell.
    """

    @F.arrow_udf("array<double>")
    def solve(systems: pa.Array) -> pa.Array:
        rows, columns, totals = (
            field.to_numpy() for field in systems.flatten().flatten()
        )
        ends = np.cumsum(systems.value_lengths().to_numpy())
        weights = []
        for part in map(slice, np.r_[0, ends[:-1]], ends):
            size = columns[part].max()
            gram = np.zeros((size + 1, size + 1))
            gram[rows[part], columns[part]] = gram[columns[part], rows[part]] = totals[
                part
            ]
            weights.append(ridge_weights_from_gram(gram, penalty))
        return pa.array(weights, pa.list_(pa.float64()))

    return solve(cells)
