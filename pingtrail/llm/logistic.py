"""Logistic regression and probability calibration for samples that fit in memory."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 60
_HISTORY = 10


@dataclass(frozen=True)
class LinearModel:
    """One or more linear classifiers over the same features, one per column of ``weights``."""

    weights: np.ndarray
    intercepts: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each classifier's log-odds for each row."""
        return features @ self.weights.astype(features.dtype) + self.intercepts


@dataclass(frozen=True)
class Calibration:
    """Platt scaling parameters that map a classifier's margins to probabilities."""

    slope: float = 1.0
    intercept: float = 0.0

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> LinearModel:
    """Fit one classifier per column of ``targets`` (values in [0, 1]), minimising summed log loss plus an L2 penalty."""
    shape = features.shape[1] + 1, targets.shape[1]

    def unpack(params: np.ndarray) -> LinearModel:
        return LinearModel(params.reshape(shape)[:-1], params.reshape(shape)[-1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(params)
        margins = model.margins(features)
        errors = (sigmoid(margins) - targets).astype(features.dtype)
        loss = (np.logaddexp(0, margins) - targets * margins).sum() + penalty / 2 * (
            model.weights**2
        ).sum()
        return (
            loss,
            np.vstack(
                [(errors.T @ features).T + penalty * model.weights, errors.sum(axis=0)]
            ).ravel(),
        )

    return unpack(_minimize(objective, np.zeros(shape).ravel()))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling on held-out rows. If either class is missing, the margins are left unscaled.

    Targets are smoothed following Platt (1999), so separable data does not produce probabilities of 0 or 1.
    """
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(~labels)
    if not n_positive or not n_negative:
        return Calibration()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    model = fit_logistic(margins[:, None], targets[:, None], penalty=1e-3)
    return Calibration(model.weights.item(), model.intercepts.item())


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex objective that returns (loss, gradient), using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY)
    for _ in range(_MAX_STEPS):
        step = -_inverse_hessian_times(gradient, history)
        while (expected_decrease := -(gradient @ step)) > 1e-5 * max(loss, 1):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _inverse_hessian_times(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
