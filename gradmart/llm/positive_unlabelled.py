"""Train a linear positive-unlabelled (PU) classifier with the non-negative risk estimator of Kiryo et al. (2017).

Unlabelled examples are a mixture of both classes, where `prior` is the fraction of positives. The negative risk is
therefore estimated as the risk on unlabelled examples minus `prior` times the risk on positives. Overfitting the
positives drives this estimate below zero, which is impossible for a true risk; training then switches to gradient
ascent on the estimate until it is non-negative again.
"""

from dataclasses import dataclass

import numpy as np

STEPS = 200
LEARNING_RATE = 0.3
# Adam decay rates for the first and second moments of the gradient.
MOMENTUM = 0.9
SECOND_MOMENT_DECAY = 0.99


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format that supports left and right multiplication by a vector."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer `vector @ matrix` to `__rmatmul__`.
    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def __mul__(self, scales: np.ndarray) -> "SparseMatrix":
        return SparseMatrix(
            self.rows, self.columns, self.values * scales[self.columns], self.shape
        )


Examples = np.ndarray | SparseMatrix


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def estimate_risks(
    positive_scores: np.ndarray, unlabelled_scores: np.ndarray, prior: float
) -> tuple[float, float]:
    """Return the positive risk and the prior-corrected estimate of the negative risk under the sigmoid loss."""
    return (
        prior * (1 - positive_scores.mean()),
        unlabelled_scores.mean() - prior * positive_scores.mean(),
    )


def fit_non_negative(
    positives: Examples, unlabelled: Examples, prior: float, l1_penalty: float
) -> np.ndarray:
    """Minimise positive risk + max(0, negative risk) and return the feature weights followed by the bias.

    Every feature is treated as evidence for the positive class, so weights are constrained to be non-negative.
    `l1_penalty` is the L1 regularization strength.
    """
    weights, first_moment, second_moment = np.zeros((3, positives.shape[1] + 1))

    def compute_scores_and_gradient(
        examples: Examples,
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = sigmoid(examples @ weights[:-1] + weights[-1])
        margin_gradients = scores * (1 - scores) / len(scores)
        return scores, np.append(margin_gradients @ examples, margin_gradients.sum())

    for step in range(1, STEPS + 1):
        positive_scores, positive_gradient = compute_scores_and_gradient(positives)
        unlabelled_scores, unlabelled_gradient = compute_scores_and_gradient(unlabelled)
        _, negative_risk = estimate_risks(positive_scores, unlabelled_scores, prior)
        negative_gradient = unlabelled_gradient - prior * positive_gradient
        gradient = (
            negative_gradient - prior * positive_gradient
            if negative_risk >= 0
            else -negative_gradient
        )
        gradient[:-1] += l1_penalty

        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SECOND_MOMENT_DECAY) * (gradient**2 - second_moment)
        weights -= (
            LEARNING_RATE
            * first_moment
            / (1 - MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - SECOND_MOMENT_DECAY**step)) + 1e-12)
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights
