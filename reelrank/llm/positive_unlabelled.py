"""Positive-unlabelled (PU) learning: train a linear classifier without labelled negatives."""

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4

# Probability that the estimated fraction of rows above a threshold is off by more than the error bound.
_CONFIDENCE_DELTA = 0.1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows using best bin estimation (Garg et al., 2021).

    A classifier is trained on half of the rows to separate the two sets. Only positives are expected to score high,
    so above a high threshold the held-out unlabelled fraction equals the prior times the positive fraction. The
    threshold with the lowest upper confidence bound on that ratio is used.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 1.0
    weights = _fit_logistic_regression(positives[::2], unlabelled[::2])
    thresholds = np.sort(positives[1::2] @ weights)
    unlabelled_scores = np.sort(unlabelled[1::2] @ weights)
    positive_fraction = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_fraction = 1 - np.searchsorted(unlabelled_scores, thresholds) / len(
        unlabelled_scores
    )
    error_bound = sum(
        np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / (2 * len(scores)))
        for scores in (thresholds, unlabelled_scores)
    )
    best_index = np.argmin((unlabelled_fraction + error_bound) / positive_fraction)
    return float(
        min(1.0, unlabelled_fraction[best_index] / positive_fraction[best_index])
    )


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights that minimise the non-negative PU risk estimate (Kiryo et al., 2017) under the sigmoid loss.

    The loss on negatives is estimated as the loss on the unlabelled rows minus the contribution of positives.
    A true loss can't be negative, so whenever the estimate falls below zero, the step does gradient ascent on it.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_probs = sigmoid(positives @ weights)
        unlabelled_probs = sigmoid(unlabelled @ weights)
        positive_grad = (
            (positive_probs * (1 - positive_probs)) @ positives / len(positives)
        )
        unlabelled_grad = (
            (unlabelled_probs * (1 - unlabelled_probs)) @ unlabelled / len(unlabelled)
        )
        negative_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_probs.mean() < prior * positive_probs.mean():
            return -negative_grad
        return negative_grad - prior * positive_grad

    return _optimise_with_adam(
        compute_gradient, _fit_logistic_regression(positives, unlabelled)
    )


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a positive vs. unlabelled logistic regression. It ranks rows correctly but has no calibrated threshold."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = sigmoid(-(positives @ weights)) @ positives / len(positives)
        return (
            sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled) - positive_term
        )

    return _optimise_with_adam(
        compute_gradient, np.zeros(positives.shape[1], positives.dtype)
    )


def _optimise_with_adam(gradient_fn, weights: np.ndarray) -> np.ndarray:
    """Run full-batch Adam with a learning rate that decays linearly to zero."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + _WEIGHT_DECAY * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights
