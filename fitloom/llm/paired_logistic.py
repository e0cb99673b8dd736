"""Sparse logistic regression with a penalty on score differences between paired texts.

The objective is minimised over an unconstrained intercept and non-negative weights:

    sum of log losses + l1 * sum of weights + pair penalty * sum of (logit difference in a pair)^2
"""

from dataclasses import dataclass

import numpy as np

MAX_ROUNDS = 5000
_SWEEPS_PER_ROUND = 5
_NEW_COLUMNS_PER_ROUND = 32
_TOLERANCE = 0.02
# One pseudo-observation with this label keeps the intercept finite if a class is absent.
_PRIOR = 0.1


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def fit_paired_logistic(
    features: SparseMatrix,
    n_columns: int,
    labels: np.ndarray,
    pair_penalties: np.ndarray,
    l1: float,
    max_rounds: int = MAX_ROUNDS,
) -> tuple[np.ndarray, float]:
    """Return the fitted weights and intercept, or raise if not converged within `max_rounds`.

    The first rows of `features` correspond to `labels`. Each remaining row is the feature
    difference of a pair, weighted by its entry in `pair_penalties`. Coordinate descent runs on a
    small active set of columns with a non-zero weight or a steep gradient, which is reselected
    from the full gradient after each round.
    """
    order = np.argsort(features.columns, kind="stable")
    rows = features.rows[order]
    values = features.values[order]
    indptr = features.columns[order].searchsorted(np.arange(n_columns + 1))
    n_examples = len(labels)
    targets = np.concatenate([labels, np.zeros(len(pair_penalties))])
    penalty_hess = np.concatenate([np.zeros(n_examples), 2 * pair_penalties])
    weights = np.zeros(n_columns)
    intercept = 0.0
    logits = np.zeros(len(targets))

    def compute_derivatives(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prob = sigmoid(logits[indices])
        is_example = indices < n_examples
        row_grad = np.where(
            is_example, prob - targets[indices], penalty_hess[indices] * logits[indices]
        )
        return row_grad, np.where(is_example, prob * (1 - prob), penalty_hess[indices])

    active_set = np.empty(0, int)
    for _ in range(max_rounds):
        for _ in range(_SWEEPS_PER_ROUND):
            for column in active_set:
                col_slice = slice(indptr[column], indptr[column + 1])
                row_grad, row_hess = compute_derivatives(rows[col_slice])
                step = _newton_step(
                    values[col_slice] @ row_grad + l1, values[col_slice] ** 2 @ row_hess
                )
                step = max(step, -weights[column])
                weights[column] += step
                logits[rows[col_slice]] += step * values[col_slice]
            probs = sigmoid(np.append(logits[:n_examples], intercept))
            intercept_step = _newton_step(
                probs.sum() - labels.sum() - _PRIOR, probs @ (1 - probs)
            )
            intercept += intercept_step
            logits[:n_examples] += intercept_step

        row_grad, _ = compute_derivatives(np.arange(len(logits)))
        grad_terms = features.values * row_grad[features.rows]
        gradient = np.bincount(features.columns, grad_terms, n_columns) + l1
        kkt_violations = np.where(weights > 0, np.abs(gradient), -gradient)
        if max(kkt_violations.max(initial=0), abs(intercept_step)) < _TOLERANCE:
            return weights, float(intercept)
        steepest = np.argsort(gradient, kind="stable")[
            : _NEW_COLUMNS_PER_ROUND + np.count_nonzero(weights)
        ]
        active_set = np.concatenate(
            [np.flatnonzero(weights), steepest[weights[steepest] == 0]]
        )
    raise RuntimeError(f"the term weights did not converge in {max_rounds:,} rounds")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _newton_step(gradient: float, hessian: float) -> float:
    return min(max(-gradient / (hessian + 1e-9), -1), 1)
