"""Linear support vector machines on sparse rows, small enough to train within a single task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_EPOCHS = 40
_TOLERANCE = 0.1
_NEWTON_STEPS = 50


class SparseRow(NamedTuple):
    """A sparse feature vector: the unique indices (`slots`) and `values` of its nonzero entries."""

    slots: np.ndarray
    values: np.ndarray


def normalize_row(indices: np.ndarray, values: np.ndarray) -> SparseRow:
    """L2-normalize a row so long and short texts are comparable. Zero vectors are unchanged."""
    return SparseRow(indices, values / (np.sqrt(values @ values) or 1))


def fit_linear_svm(
    rows: Sequence[SparseRow], labels: Sequence[int], n_features: int, cost: float
) -> np.ndarray:
    """Fit a linear SVM on `labels` of +1 or -1 and return the weights followed by the bias.

    Minimises ``|w|^2 / 2 + cost * hinge loss`` following Hsieh et al., "A dual coordinate descent
    method for large-scale linear SVM" (2008): each step solves exactly for one row's dual variable
    and updates the weights along that row.
    """
    weights, bias = np.zeros(n_features), 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(row.values @ row.values) + 1 for row in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            row, label = rows[i], labels[i]
            gradient = label * (float(weights.take(row.slots) @ row.values) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := label * (dual - duals[i]):
                weights[row.slots] += step * row.values
                bias += step
                duals[i], max_violation = dual, max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return np.append(weights, bias)


def sigmoid(logit):
    return 0.5 + 0.5 * np.tanh(logit / 2)


def platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray, times: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out `margins` to log odds (Platt, 1999).

    `times` holds the sample weight of each margin.
    """
    n_positive = times[is_positive].sum()
    n_negative = times[~is_positive].sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(coef: np.ndarray) -> float:
        return times @ (np.logaddexp(0, design @ coef) - targets * (design @ coef))

    coef = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coef)
        hessian = (design.T * times * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (times * (targets - probs)))
        coef = min((coef + step / 2**halvings for halvings in range(6)), key=loss)
    return float(coef[0]), float(coef[1])
