"""Fit small models to bounded-size statistics collected from Spark."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 40


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A sparse binary matrix in coordinate (COO) format: ``rows`` and ``columns`` index the non-zero entries."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def row_sums(self, column_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, column_values[self.columns], self.shape[0])

    def column_sums(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, row_values[self.rows], self.shape[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: SparseBinaryMatrix,
    positives: np.ndarray,
    totals: np.ndarray,
    l1: float | np.ndarray = 0.0,
    l2: float = 0.0,
) -> tuple[float, np.ndarray]:
    """Fit a regularised logistic regression and return its intercept and weights.

    Each row aggregates ``totals`` examples, of which ``positives`` (possibly fractional) have label 1.
    A featureless pseudo-count of 0.5 per label keeps the intercept finite if a label never occurs.
    """
    num_features = features.shape[1]
    positives, totals = np.append(positives, 0.5), np.append(totals, 1.0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[1:]
        log_odds = params[0] + np.append(features.row_sums(weights), 0.0)
        loss = (
            totals @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + l2 / 2 * weights @ weights
        )
        residuals = totals * sigmoid(log_odds) - positives
        return loss, np.append(
            residuals.sum(), features.column_sums(residuals) + l2 * weights
        )

    solution = minimize(
        objective,
        np.zeros(1 + num_features),
        np.append(0.0, np.broadcast_to(l1, num_features)),
        steps=500,
    )
    return float(solution[0]), solution[1:]


def minimize(
    objective: Objective, x0: np.ndarray, l1: float | np.ndarray = 0.0, steps: int = 200
) -> np.ndarray:
    """Minimise a smooth loss plus an ``l1``-weighted L1 penalty with orthant-wise L-BFGS (Andrew and Gao, 2007).

    ``objective`` returns the loss and its gradient. Penalised coordinates that don't reduce the loss enough
    to offset their penalty end at exactly zero.
    """
    penalty = np.broadcast_to(l1, x0.shape)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)

    def evaluate(x: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(x)
        return loss + penalty @ np.abs(x), gradient

    x, (loss, gradient) = x0, evaluate(x0)
    for _ in range(steps):
        subgradient_at_zero = np.sign(gradient) * np.maximum(
            np.abs(gradient) - penalty, 0
        )
        pseudo_gradient = np.where(
            x == 0, subgradient_at_zero, gradient + penalty * np.sign(x)
        )
        if np.abs(pseudo_gradient).max(initial=0) < 1e-6:
            break
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        direction[(penalty > 0) & (x == 0) & (direction * pseudo_gradient >= 0)] = 0
        orthant = np.where(x == 0, -np.sign(pseudo_gradient), np.sign(x))
        for backtracks in range(_MAX_LINE_SEARCH_STEPS):
            trial = x + direction / 2**backtracks
            trial[(penalty > 0) & (np.sign(trial) != orthant)] = 0
            trial_loss, trial_gradient = evaluate(trial)
            if trial_loss < loss + 1e-4 * min(pseudo_gradient @ (trial - x), 0):
                break
        else:
            break
        if loss - trial_loss < 1e-9 * max(abs(loss), 1):
            return trial
        if (trial - x) @ (trial_gradient - gradient) > 1e-12:
            history.append((trial - x, trial_gradient - gradient))
        x, loss, gradient = trial, trial_loss, trial_gradient
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over recent (step, gradient difference) pairs."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ result / (step @ gradient_diff))
        result -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    result *= step @ gradient_diff / (gradient_diff @ gradient_diff)
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - gradient_diff @ result / (step @ gradient_diff)) * step
    return result
