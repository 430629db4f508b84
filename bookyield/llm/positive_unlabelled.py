"""A linear positive-unlabelled (PU) classifier trained with the non-negative risk estimator of Kiryo et al. (2017).

Unlabelled examples are a mixture of both classes. The negative-class risk is estimated as the risk of labelling
them negative, minus the class prior times the risk of labelling the positives negative. Overfitting the positives
drives this estimate below zero, in which case the optimizer takes a gradient ascent step on it instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Adam decay rates: the standard beta1, and a lower beta2 than usual because training runs for few steps.
_MOMENTUM, _MEMORY = 0.9, 0.99
_INITIAL_STEP_SIZE = 0.2


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's weighted sum. The last weight is the bias."""
        margins = (
            np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)
            + weights[-1]
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def risk_as_negatives(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient for negative labels. For positive labels, use 1 - loss."""
        scores = self.scores(weights)
        margin_grads = scores * (1 - scores) / self.n_rows
        gradient = np.bincount(
            self.columns, self.values * margin_grads[self.rows], len(weights) - 1
        )
        return scores.mean(), np.append(gradient, margin_grads.sum())


def fit(
    positive: SparseMatrix,
    unlabelled: SparseMatrix,
    n_features: int,
    prior: float,
    l2_penalty: float | np.ndarray = 0.0,
    n_steps: int = 400,
) -> np.ndarray:
    """Fit non-negative weights and return them with the bias last. If either input is empty, every score is `prior`.

    `l2_penalty` is a scalar or one value per feature. Each weight w costs as much as `l2_penalty * w**2 / 2`
    misclassified positives.
    """
    weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    if not positive.n_rows or not unlabelled.n_rows:
        return weights
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(1, n_steps + 1):
        positive_risk, positive_grad = positive.risk_as_negatives(weights)
        unlabelled_risk, unlabelled_grad = unlabelled.risk_as_negatives(weights)
        negative_risk = unlabelled_risk - prior * positive_risk
        negative_grad = unlabelled_grad - prior * positive_grad
        gradient = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        gradient[:-1] += l2_penalty * weights[:-1] * prior / positive.n_rows

        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-12)
        )
        weights -= _INITIAL_STEP_SIZE * (1 - (step - 1) / n_steps) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
