"""Logistic regression with soft targets, for small models fitted on a bounded sample."""

from collections import deque
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with only the operations needed for fitting."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transpose(self) -> "SparseMatrix":
        """Return the transposed matrix."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    penalty: float,
    sample_weights: np.ndarray | float = 1.0,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a logistic regression with L-BFGS and return the weights followed by the bias.

    ``penalty`` is the strength of L2 regularization towards ``prior``, which defaults to zero. ``targets`` are
    probabilities, and ``sample_weights`` gives the number of examples each row represents. Empty input returns the
    prior.
    """
    prior = np.zeros(features.shape[1] + 1) if prior is None else prior

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params[:-1] + params[-1]
        deviation = params - prior
        errors = sample_weights * (sigmoid(logits) - targets)
        loss = (
            np.sum(sample_weights * (np.logaddexp(0, logits) - targets * logits))
            + penalty * (deviation @ deviation) / 2
        )
        return (
            loss,
            np.append(features.transpose() @ errors, errors.sum())
            + penalty * deviation,
        )

    params, history = prior, deque(maxlen=_HISTORY_SIZE)
    loss, grad = compute_loss_and_grad(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        while (trial := compute_loss_and_grad(params + step))[0] > loss:
            step = step / 2
        if loss - trial[0] <= 1e-7 * loss:
            break
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
