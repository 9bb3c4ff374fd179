"""Positive-unlabelled (PU) learning for a linear classifier.

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). A fraction
`prior` of the unlabelled examples is positive, so the negative-class risk is estimated as the risk
on unlabelled examples minus `prior` times the risk on positives. Overfitting drives this estimate
below zero, which is impossible for a true risk. When that happens, the gradient step is reversed.
"""

from dataclasses import dataclass

import numpy as np

from barlytics.llm.descent import minimize_adam

NUM_STEPS = 400
LEARNING_RATE = 0.3


@dataclass(frozen=True)
class SparseExamples:
    """Sparse binary features in COO format: example `rows[i]` has feature `columns[i]`."""

    rows: np.ndarray
    columns: np.ndarray
    is_positive: np.ndarray
    n_features: int

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the log-odds of each example."""
        return bias + np.bincount(
            self.rows, weights[self.columns], len(self.is_positive)
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def compute_risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient for each margin under the non-negative PU risk with sigmoid loss."""
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    loss_if_negative = sigmoid(margins)
    sigmoid_grad = loss_if_negative * (1 - loss_if_negative)
    if negative_weights @ loss_if_negative < 0:
        return -negative_weights * sigmoid_grad
    return (negative_weights - positive_weights) * sigmoid_grad


def fit_positive_unlabelled(
    examples: SparseExamples, prior: float, l1_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the classifier and return its non-negative, L1-regularised weights and its bias."""

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        margins = examples.margins(params[:-1], params[-1])
        margin_grads = compute_risk_gradients(margins, examples.is_positive, prior)
        weight_grads = np.bincount(
            examples.columns, margin_grads[examples.rows], examples.n_features
        )
        return np.r_[weight_grads + l1_penalty, margin_grads.sum()]

    zeros = np.zeros(examples.n_features)
    initial_params = np.r_[zeros, np.log(prior / (1 - prior))]
    params = minimize_adam(
        compute_gradient,
        initial_params,
        NUM_STEPS,
        LEARNING_RATE,
        lowest=np.r_[zeros, -np.inf],
    )
    return params[:-1], float(params[-1])
