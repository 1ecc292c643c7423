"""Binary quantization of randomly rotated unit vectors, with error bounds (RaBitQ; Gao and Long, 2024).

A code holds the signs of the rotated vector x, interpreted as the unit vector c. With the stored correction factor
<c, x>, <c, q> / <c, x> is an unbiased estimate of the cosine <x, q>. The query vector q is quantized to four bits per
coordinate, using stochastic rounding to keep the estimate unbiased.
"""

import math

import numpy as np

from nearshelf.llm.linking import Rows

# Four-bit coordinates range from -_LEVELS to +_LEVELS quantization steps.
_LEVELS = 7


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Stack finite, non-zero vectors of equal dimension as unit rows. Prescaling by a power of two avoids overflow."""
    matrix = np.stack(vectors).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class Quantizer:
    """Quantizes vectors after a uniformly random rotation into the next multiple of 64 dimensions, fixed by the seed."""

    def __init__(self, dimension: int, seed: int):
        rng = np.random.default_rng([seed, dimension])
        basis, upper_triangular = np.linalg.qr(
            rng.standard_normal((-(-dimension // 64) * 64, dimension))
        )
        self._rotation = (basis * np.sign(np.diag(upper_triangular))).T
        self._dither = rng.random(len(basis))

    def sketch(self, unit_vectors: np.ndarray) -> Rows:
        """Return each vector's packed ``code``, correction ``factor``, packed four-bit ``levels`` and ``step`` size."""
        rotated = unit_vectors @ self._rotation
        step = np.abs(rotated).max(axis=1) / _LEVELS
        levels = (rotated / step[:, None] + _LEVELS + self._dither).astype(np.uint8)
        high, low = np.hsplit(levels, 2)
        return {
            "code": np.packbits(rotated > 0, axis=1),
            "factor": (
                np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
            ).astype(np.float32),
            "levels": high << 4 | low,
            "step": step.astype(np.float32),
        }


def estimate_cosines(left: Rows, right: Rows) -> np.ndarray:
    """Estimate the cosine similarity between every left code and every right vector."""
    signs = np.unpackbits(_byte_rows(left["code"]), axis=1).astype(np.float32) * 2 - 1
    packed = _byte_rows(right["levels"])
    dequantized = (
        np.hstack([packed >> 4, packed & 15]).astype(np.float32) - _LEVELS
    ) * right["step"][:, None]
    return signs / (left["factor"][:, None] * math.sqrt(signs.shape[1])) @ dequantized.T


def may_reach(
    threshold: float, miss_rate: float, left: Rows, right: Rows
) -> np.ndarray:
    """Return whether the upper confidence bound of each pair's cosine reaches the threshold.

    The error has two sub-Gaussian components: the binary code error, which shrinks with the sine of the pair's angle,
    and the rounding error. A pair at or above the threshold is rejected with probability at most ``miss_rate``.
    """
    num_bits = 8 * len(left["code"][0])
    squared_factor = left["factor"][:, None] ** 2
    variance = (
        (1 - threshold**2) * (1 - squared_factor) / (num_bits - 1)
        + right["step"] ** 2 / 4
    ) / squared_factor
    return (
        estimate_cosines(left, right) + np.sqrt(-2 * math.log(miss_rate) * variance)
        >= threshold
    )


def _byte_rows(rows: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)
