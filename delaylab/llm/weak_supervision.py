"""Train a classifier from the votes of noisy labeling functions, without ground-truth labels.

A vote is +1, -1, or 0 for an abstention. The label model and the classifier need only the count of each
distinct row, so their input stays small regardless of the number of candidates.
"""

import numpy as np

# Labeling functions are assumed to be mostly correct. The prior is weighted as PRIOR_VOTES pseudo-counts.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 10
# Clip reliabilities so that no labeling function gets a negative weight or dominates all the others.
RELIABILITY_RANGE = (0.55, 0.99)
RIDGE_PENALTY = 1.0
MAX_ITERATIONS = 500
TOLERANCE = 1e-7


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it does not abstain, using expectation-maximisation.

    Errors are assumed to be independent, so functions that agree with the others get higher estimates.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(MAX_ITERATIONS):
        soft_labels = compute_soft_labels(votes, reliabilities)
        n_correct = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        accuracies = (n_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(accuracies, *RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < TOLERANCE:
            break
    return reliabilities


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each row is positive, assuming a uniform class prior."""
    return _sigmoid(votes @ _log_odds(reliabilities))


def train_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to the soft labels by Newton's method. Return vote weights, then feature weights.

    The weights are regularised toward the prior weighted vote, which is also the result for empty input.
    """
    inputs = np.hstack([votes, features])
    labels = compute_soft_labels(votes, reliabilities)
    prior = np.append(
        np.full(votes.shape[1], _log_odds(PRIOR_RELIABILITY)),
        np.zeros(features.shape[1]),
    )
    weights = np.append(_log_odds(reliabilities), np.zeros(features.shape[1]))
    for _ in range(MAX_ITERATIONS):
        predicted = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (predicted - labels)) + RIDGE_PENALTY * (
            weights - prior
        )
        hessian = inputs.T * (
            counts * predicted * (1 - predicted)
        ) @ inputs + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
