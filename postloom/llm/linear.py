"""Linear scorers over hashed features, trained with logistic regression on soft labels."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_NEWTON_STEPS = 25
MAX_CONJUGATE_STEPS = 20
GRADIENT_TOLERANCE = 1e-4


class LinearScorer(NamedTuple):
    """Linear model whose positive-class log odds are the dot product of the features and ``weights``, plus ``bias``."""

    weights: np.ndarray
    bias: float


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    examples: pa.Table, num_features: int, l2_penalty: float
) -> LinearScorer:
    """Fit ridge logistic regression on a bounded table of feature ``indices``, ``values`` and ``probability`` labels.

    Relative word frequencies vary by orders of magnitude. Newton's method still converges in a few iterations,
    whereas MLlib's solver, which rescales the features but not their penalty, barely moves from its initial weights.
    """
    indices = examples["indices"].combine_chunks()
    feature_indices = indices.flatten().to_numpy().astype(np.intp)
    row_indices = indices.value_parent_indices().to_numpy()
    values = examples["values"].combine_chunks().flatten().to_numpy()
    labels = examples["probability"].to_numpy()

    def compute_log_odds(params: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_indices, params[feature_indices] * values, len(labels))
            + params[-1]
        )

    def compute_gradient(params: np.ndarray, errors: np.ndarray) -> np.ndarray:
        gradient_sum = np.append(
            np.bincount(feature_indices, errors[row_indices] * values, num_features),
            errors.sum(),
        )
        return gradient_sum / max(len(labels), 1) + l2_penalty * params

    params = np.zeros(num_features + 1)
    for _ in range(MAX_NEWTON_STEPS):
        predictions = sigmoid(compute_log_odds(params))
        gradient, curvature = compute_gradient(
            params, predictions - labels
        ), predictions * (1 - predictions)
        if np.linalg.norm(gradient) < GRADIENT_TOLERANCE:
            break
        params -= _solve_conjugate_gradient(
            lambda step: compute_gradient(step, curvature * compute_log_odds(step)),
            gradient,
        )
    return LinearScorer(params[:-1], float(params[-1]))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` by conjugate gradient, stopping early at a relative residual of 0.1."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(MAX_CONJUGATE_STEPS):
        residual_norm_sq = residual @ residual
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if np.linalg.norm(residual) <= np.linalg.norm(rhs) / 10:
            break
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
