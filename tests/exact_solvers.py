"""Single-machine reference solvers used to validate the distributed model fits."""

import numpy as np


def z_scores(values: np.ndarray, train: np.ndarray) -> np.ndarray:
    std = train.std(axis=0)
    return (values - train.mean(axis=0)) / np.where(std > 0, std, np.inf)


def r_squared(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def min_squared_error(features: np.ndarray, labels: np.ndarray) -> float:
    centered = features - features.mean(axis=0)
    target = labels - labels.mean()
    weights = np.linalg.lstsq(centered, target)[0]
    return float(np.sum((centered @ weights - target) ** 2))


def lasso(
    features: np.ndarray, labels: np.ndarray, alpha: float = 1
) -> tuple[np.ndarray, float]:
    """Fit a lasso model by coordinate descent and return its weights and intercept."""
    centered = features - features.mean(axis=0)
    gram = centered.T @ centered / len(labels)
    xty = centered.T @ labels / len(labels)
    weights = np.zeros(features.shape[1])
    for _ in range(200_000):
        prev_weights = weights.copy()
        for j in np.flatnonzero(np.diag(gram)):
            rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / gram[j, j]
        if np.abs(weights - prev_weights).max() < 1e-10:
            break
    return weights, labels.mean() - features.mean(axis=0) @ weights


def logistic_probabilities(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return probabilities for ``test``.

    Uses damped Newton steps to minimize the summed log loss plus half the squared weights.
    """

    def with_intercept(features: np.ndarray) -> np.ndarray:
        return np.column_stack([features, np.ones(len(features))])

    def sigmoid(margins: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(margins / 2)) / 2

    design = with_intercept(train)
    penalty = np.diag([1.0] * train.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + penalty
        weights -= (
            np.linalg.solve(hessian, design.T @ (probs - labels) + penalty @ weights)
            / 2
        )
    return sigmoid(with_intercept(test) @ weights)


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)[:, np.newaxis] + (centers**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * points @ centers.T, 0)


def min_kmeans_cost(points: np.ndarray, k: int, restarts: int = 30) -> float:
    """Return the lowest cost over restarts of Lloyd's algorithm with greedy k-means++ seeding."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            sq_dists = squared_distances(points, centers).min(axis=1)
            candidates = points[rng.choice(len(points), 5, p=sq_dists / sq_dists.sum())]
            candidate_costs = np.minimum(
                squared_distances(points, candidates), sq_dists[:, np.newaxis]
            ).sum(axis=0)
            centers = np.vstack([centers, candidates[candidate_costs.argmin()]])
        for _ in range(30):
            membership = np.eye(k)[squared_distances(points, centers).argmin(axis=1)]
            centers = (
                membership.T
                @ points
                / np.maximum(membership.sum(axis=0), 1)[:, np.newaxis]
            )
        costs.append(squared_distances(points, centers).min(axis=1).sum())
    return min(costs)


def predict_kernel_svm(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray, gamma: float
) -> np.ndarray:
    """Fit an exact RBF-kernel SVM with C = 1 and return predictions for ``test``.

    Solves the dual by sequential minimal optimization (SMO), one violating pair at a time.
    """
    kernel = np.exp(-gamma * squared_distances(train, train))
    signs = 2.0 * labels - 1
    lower_bounds = np.minimum(signs, 0)
    upper_bounds = np.maximum(signs, 0)
    dual_coefs = np.zeros(len(train))
    errors = signs.copy()
    while True:
        i = np.where(dual_coefs < upper_bounds, errors, -np.inf).argmax()
        j = np.where(dual_coefs > lower_bounds, errors, np.inf).argmin()
        if errors[i] - errors[j] < 1e-4:
            break
        step = (errors[i] - errors[j]) / max(2 - 2 * kernel[i, j], 1e-12)
        step = min(
            step, upper_bounds[i] - dual_coefs[i], dual_coefs[j] - lower_bounds[j]
        )
        dual_coefs[[i, j]] += step, -step
        errors -= step * (kernel[i] - kernel[j])
    intercept = (errors[i] + errors[j]) / 2
    return np.exp(-gamma * squared_distances(test, train)) @ dual_coefs + intercept > 0
