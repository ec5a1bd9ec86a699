"""Weak supervision label model. Takes one weighted row per distinct pattern, regardless of corpus size."""

import numpy as np

# The pseudo-count of each labeler's prior, and the regularization strength towards the label model's weights.
_PRIOR_VOTES = 50.0
_L2_PENALTY = 0.05

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation.

    Assumes that labeler errors are independent and abstentions do not depend on the true label. The class prior
    is uniform, so estimates depend only on agreement and conflict, not on a labeler's positive rate.
    """
    reliabilities = prior
    for _ in range(_MAX_ITERATIONS):
        posterior = _sigmoid(votes @ _log_odds(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimates = (expected_correct + _PRIOR_VOTES * prior) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        # A labeler that seems worse than chance is ignored rather than inverted.
        reliabilities, previous = np.clip(estimates, 0.5, 0.999), reliabilities
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def train_classifier(
    votes: np.ndarray,
    extra_features: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights for ``votes`` followed by ``extra_features``, using Newton's method.

    The targets are the weighted majority votes, with samples weighted by confidence. Confident samples thus
    train the weights of the extra features, which help to classify samples on which the labelers disagree.
    """
    features = np.column_stack([votes, extra_features])
    init_weights = np.concatenate(
        [_log_odds(reliabilities), np.zeros(extra_features.shape[1])]
    )
    posterior = _sigmoid(features @ init_weights)
    sample_weights = (
        counts * np.abs(2 * posterior - 1) / max(counts.sum(), _PRIOR_VOTES)
    )
    weights = init_weights
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (
            sample_weights * (probs - (posterior > 0.5))
        ) + _L2_PENALTY * (weights - init_weights)
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(len(init_weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))
