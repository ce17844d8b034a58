"""Linear SVM training and probability calibration with Platt scaling."""

import logging
from collections.abc import Sequence

import numpy as np

log = logging.getLogger(__name__)


def fit_hinge(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.1,
    max_epochs: int = 1000,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ||w||^2 / 2 + cost * hinge loss.

    Each row is a sparse vector of unique feature indices and their values. The bias is treated as
    an extra feature. Uses dual coordinate descent (Hsieh et al., 2008), solving for one dual
    variable per step, with shrinking: rows that stay at a bound are skipped until the active set
    converges. Stops when no projected gradient exceeds `tolerance`, and logs a warning if
    `max_epochs` is reached first.
    """
    weights, bias = np.zeros(num_features), 0.0
    signs = np.where(labels, 1.0, -1.0).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    alphas = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    active = range(len(rows))
    for _ in range(max_epochs):
        max_grad, updated_rows = 0.0, []
        for i in rng.permutation(active).tolist():
            (indices, values), sign, old_alpha = rows[i], signs[i], alphas[i]
            row_weights = weights.take(indices)
            gradient = sign * (float(row_weights @ values) + bias) - 1
            new_alpha = min(max(old_alpha - gradient / hessian_diag[i], 0.0), cost)
            if new_alpha != old_alpha:
                step = (new_alpha - old_alpha) * sign
                weights.put(indices, row_weights + step * values)
                bias, alphas[i], max_grad = (
                    bias + step,
                    new_alpha,
                    max(max_grad, abs(gradient)),
                )
                updated_rows.append(i)
        if max_grad <= tolerance and len(active) == len(rows):
            return weights, bias
        active = range(len(rows)) if max_grad <= tolerance else updated_rows
    log.warning(
        "The support vector machine had not settled after %d epochs.", max_epochs
    )
    return weights, bias


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(values / 2)) / 2


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method with backtracking line search.

    Targets are smoothed so both parameters stay finite if the classes are separable or one class
    is missing.
    """
    num_positives = labels.sum()
    smoothed = (num_positives + 1) / (num_positives + 2), 1 / (
        len(labels) - num_positives + 2
    )
    targets = np.where(labels, *smoothed)
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        logits = design @ params
        return np.logaddexp(0, logits).sum() - targets @ logits

    params, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-7:
        probs = sigmoid(design @ params)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probs))
        while log_loss(params + step) >= log_loss(params) and np.abs(step).max() > 1e-9:
            step /= 2
        params += step
    return float(params[0]), float(params[1])
