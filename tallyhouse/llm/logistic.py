"""Matrix-free L2-regularised logistic regression; the design matrix is never materialised."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-5


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_logistic(
    matvec: Callable[[np.ndarray], np.ndarray],
    rmatvec: Callable[[np.ndarray], np.ndarray],
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Minimise weighted mean log loss plus ``l2_penalty / 2 * sum(coefficients**2)`` with L-BFGS.

    ``matvec`` and ``rmatvec`` multiply a vector by the design matrix and its transpose. Iteration
    stops once a step improves the loss by a relative 1e-5 or less.
    """
    normalised_weights = sample_weights / sample_weights.sum()

    def compute_loss(coefficients: np.ndarray, margins: np.ndarray) -> float:
        losses = np.logaddexp(0, margins) - targets * margins
        return np.sum(normalised_weights * losses) + l2_penalty / 2 * np.sum(
            coefficients**2
        )

    margins = np.zeros(len(targets))
    gradient = rmatvec(normalised_weights * (0.5 - targets))
    coefficients, history = np.zeros_like(gradient), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss = compute_loss(coefficients, margins)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        margin_delta = matvec(step)
        while (
            new_loss := compute_loss(coefficients + step, margins + margin_delta)
        ) > loss:
            step, margin_delta = step / 2, margin_delta / 2
        coefficients, margins = coefficients + step, margins + margin_delta
        if loss - new_loss <= _TOLERANCE * loss and (history or new_loss == loss):
            return coefficients
        new_gradient = (
            rmatvec(normalised_weights * (sigmoid(margins) - targets))
            + l2_penalty * coefficients
        )
        gradient_delta = new_gradient - gradient
        history.append((step, gradient_delta, _dot(step, gradient_delta)))
        loss, gradient = new_loss, new_gradient


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose rounding depends on the thread count."""
    return np.einsum("i,i", a, b)


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, vector) / curvature)
        vector = vector - alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        vector = vector * (curvature / _dot(gradient_delta, gradient_delta))
    for step, gradient_delta, curvature in history:
        vector = (
            vector + (alphas.pop() - _dot(gradient_delta, vector) / curvature) * step
        )
    return vector
