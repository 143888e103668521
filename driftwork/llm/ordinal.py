"""Cumulative-link ordinal regression on sparse features (McCullagh 1980).

A single weight vector gives each example a latent score, and
P(grade > k) = sigmoid(score - thresholds[k]) for ascending thresholds. All grades therefore share
the same weights, and their cumulative probabilities are always consistent.
"""

from dataclasses import dataclass

import numpy as np

# Rprop: steps grow while a gradient keeps its sign and shrink when it flips
# (Riedmiller and Braun 1993).
FIRST_STEP = 0.1
LARGEST_STEP = 1.0
GROWTH = 1.2
SHRINKAGE = 0.5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one entry per row of this matrix."""
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each k. The sum over k is the expected grade."""
    return sigmoid(scores[:, None] - thresholds)


def gradient(
    features: SparseRows,
    grades: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the weights and thresholds."""
    scores = features.times(weights)
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[grades], edges[grades + 1]
    prob_below = sigmoid(lower - scores)
    prob_above = sigmoid(scores - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    edge_grad = np.bincount(grades, prob_below + gap_term, len(edges))
    edge_grad -= np.bincount(grades + 1, prob_above + gap_term, len(edges))
    return features.transposed_times(prob_above - prob_below), edge_grad[1:-1]


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, *, lasso: float, ridge: float, epochs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds. Every grade 0, 1, ... must be present.

    Each threshold is parameterised as its gap from the previous one, so the ordering constraint
    becomes a simple lower bound.
    """
    n_features = features.shape[1]
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(grades.max() - 1, 1e-3)]
    )
    params = np.concatenate([np.zeros(n_features + 1), np.ones(grades.max() - 1)])
    step_size = np.full(len(params), FIRST_STEP)
    step_sign = np.zeros(len(params))
    for _ in range(epochs):
        weights = params[:n_features]
        weight_grad, threshold_grad = gradient(
            features, grades, weights, np.cumsum(params[n_features:])
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        grad_sign = np.sign(
            np.concatenate([weight_grad + lasso + ridge * weights, gap_grad])
        )
        grad_sign[(params <= lower_bounds) & (grad_sign > 0)] = 0
        sign_agreement = grad_sign * step_sign
        step_factor = np.select(
            [sign_agreement > 0, sign_agreement < 0], [GROWTH, SHRINKAGE], 1
        )
        step_size = np.minimum(step_size * step_factor, LARGEST_STEP)
        step_sign = np.where(sign_agreement < 0, 0, grad_sign)
        params = np.maximum(params - step_size * step_sign, lower_bounds)
    return params[:n_features], np.cumsum(params[n_features:])
