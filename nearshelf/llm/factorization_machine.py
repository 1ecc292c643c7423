"""A factorization machine (Rendle, 2010) for binary classification over sparse binary features."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TrainingConfig:
    """Proximal AdaGrad hyperparameters. Regularization strengths are relative to the loss summed over all examples."""

    rank: int = 8
    steps: int = 600
    batch_rows: int = 512
    linear_rate: float = 1.0
    factor_rate: float = 0.1
    linear_l1: float = 0.1
    factor_l2: float = 8.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier whose log odds are the sum of a bias, linear weights and pairwise factor dot products.

    ``factors`` has one column per feature.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Predict the positive-class probability for ``num_rows`` rows, given distinct (row, feature) index pairs."""
        return self._forward(rows, features, num_rows)[0]

    def _forward(
        self, rows: np.ndarray, features: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probabilities and per-row factor sums. The interaction term is ``(sum(v)**2 - sum(v**2)) / 2``."""
        sums = _scatter_add(self.factors, features, rows, num_rows)
        unary_terms = np.bincount(
            rows, (self.weights - (self.factors**2).sum(axis=0) / 2)[features], num_rows
        )
        return (
            np.exp(
                -np.logaddexp(0, -(self.bias + unary_terms + (sums**2).sum(axis=0) / 2))
            ),
            sums,
        )

    @classmethod
    def fit(
        cls,
        packed: np.ndarray,
        labels: np.ndarray,
        scales: np.ndarray,
        training: TrainingConfig = TrainingConfig(),
    ) -> "FactorizationMachine":
        """Fit the model to bit-packed feature rows by minimizing the logistic loss.

        Features with a larger scale get a higher learning rate and weaker regularization. Factors use only the square
        root of the scale, since a feature may matter solely through interactions. If the labels contain fewer than
        two classes, the model predicts the smoothed base rate.
        """
        num_rows, num_features = len(labels), len(scales)
        bias = float(np.log((labels.sum() + 0.1) / (num_rows - labels.sum() + 0.9)))
        if labels.sum() in (0, num_rows):
            return cls(
                bias, np.zeros(num_features), np.zeros((training.rank, num_features))
            )

        rng = np.random.default_rng(training.seed)
        factor_scales = np.sqrt(scales)
        weights, factors = np.zeros(num_features), rng.normal(
            0, 0.01, (training.rank, num_features)
        )
        grad_sq_sums = [
            np.full(shape, 1e-8) for shape in ((), weights.shape, factors.shape)
        ]
        for _ in range(training.steps):
            batch_indices = rng.choice(
                num_rows, min(training.batch_rows, num_rows), replace=False
            )
            feature_mask = np.unpackbits(
                packed[batch_indices], axis=1, count=num_features
            ).view(bool)
            rows, features = np.divmod(
                np.flatnonzero(feature_mask), max(num_features, 1)
            )
            probs, sums = cls(bias, weights, factors)._forward(
                rows, features, len(batch_indices)
            )
            errors = (probs - labels[batch_indices]) / len(batch_indices)
            grad_w = np.bincount(features, errors[rows], num_features)
            grads = [
                errors.sum(),
                grad_w,
                _scatter_add(errors * sums, rows, features, num_features)
                - grad_w * factors,
            ]
            for grad_sq_sum, grad in zip(grad_sq_sums, grads):
                grad_sq_sum += grad**2

            bias -= float(training.linear_rate * grads[0] / np.sqrt(grad_sq_sums[0]))
            rates = training.linear_rate / np.sqrt(grad_sq_sums[1])
            weights -= rates * scales * grads[1]
            weights = np.sign(weights) * np.maximum(
                np.abs(weights) - rates * training.linear_l1 / num_rows, 0
            )
            rates = training.factor_rate / np.sqrt(grad_sq_sums[2])
            factors = (factors - rates * factor_scales * grads[2]) / (
                1 + rates * training.factor_l2 / num_rows
            )
        return cls(bias, weights, factors)


def _scatter_add(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Add each source column of ``matrix`` to its target output column, as in a product with a sparse 0/1 matrix."""
    return np.array(
        [np.bincount(targets, row[sources], size) for row in matrix]
    ).reshape(len(matrix), size)
