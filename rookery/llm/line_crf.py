"""A linear-chain conditional random field (CRF) with labels bad (0) and good (1), vectorized over sequences.

The weight vector holds one emission weight per feature for the good label, followed by the bad-to-bad and
good-to-good transition scores. Sequences are concatenated and delimited by offsets.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from rookery.llm.arrays import offsets_to_segment_ids

_MAX_EVIDENCE = 100.0
_MAX_STEPS = 200
_LBFGS_HISTORY_SIZE = 20


def good_marginals(
    weights: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of the good label at each position, given its whole sequence."""
    emissions = features @ weights[:-2]
    forward, backward = _forward_backward(emissions, weights[-2:], offsets)
    return _logistic(forward + emissions + backward)


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit weights by maximum conditional likelihood, with L2 regularization toward `prior`."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(weights, features, labels, offsets)
        l2_gradient = penalty * (weights - prior)
        return loss + l2_gradient @ (weights - prior) / 2, gradient + l2_gradient

    return _minimize_lbfgs(objective, prior)


def negative_log_likelihood(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of labelled sequences and its gradient. Sequences must be non-empty."""
    emissions, (bad_to_bad, good_to_good) = features @ weights[:-2], weights[-2:]
    forward, backward = _forward_backward(emissions, weights[-2:], offsets)
    last = offsets[1:] - 1
    pair_starts = np.delete(np.arange(len(labels)), last)
    left = (forward + emissions)[pair_starts]
    right = (emissions + backward)[pair_starts + 1]

    log_partition = (
        np.logaddexp(bad_to_bad, left).sum()
        + np.logaddexp(0, (forward + emissions)[last]).sum()
    )
    pair_sums = labels[pair_starts] + labels[pair_starts + 1]
    transition_counts = np.array([np.sum(pair_sums == 0), np.sum(pair_sums == 2)])

    both_good = left + right + good_to_good
    pair_log_norm = np.logaddexp(
        np.logaddexp(bad_to_bad, both_good), np.logaddexp(left, right)
    )
    expected_counts = np.array(
        [
            np.exp(bad_to_bad - pair_log_norm).sum(),
            np.exp(both_good - pair_log_norm).sum(),
        ]
    )
    errors = _logistic(forward + emissions + backward) - labels
    loss = log_partition - emissions @ labels - transition_counts @ weights[-2:]
    return loss, np.concatenate(
        [errors @ features, expected_counts - transition_counts]
    )


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages at each position, as log odds of the good label."""
    sequence_ids = offsets_to_segment_ids(offsets)
    positions = np.arange(len(emissions))
    forward = _scan_messages(emissions, transitions, positions - offsets[sequence_ids])
    backward = _scan_messages(
        emissions[::-1], transitions, (offsets[sequence_ids + 1] - 1 - positions)[::-1]
    )[::-1]
    return forward, backward


def _scan_messages(
    emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute one direction of forward-backward as a prefix scan over the 2 x 2 transfer matrices.

    The stride doubles at every step, so a sequence of a million lines takes twenty steps.
    """
    odds = np.exp(np.clip(emissions, -_MAX_EVIDENCE, _MAX_EVIDENCE))
    bad_to_bad, good_to_good = np.exp(
        np.clip(transitions, -_MAX_EVIDENCE, _MAX_EVIDENCE)
    )
    products = np.array(
        [
            [np.full_like(odds, bad_to_bad), np.ones_like(odds)],
            [odds, odds * good_to_good],
        ]
    )
    stride, active = 1, np.flatnonzero(positions >= 1)
    while len(active):
        combined = np.einsum(
            "abn,bcn->acn",
            products.take(active - stride, axis=2),
            products.take(active, axis=2),
        )
        products[:, :, active] = combined / combined.sum(axis=(0, 1))
        stride *= 2
        active = active[positions[active] >= stride]
    to_bad, to_good = products.sum(axis=0)
    return np.where(positions > 0, np.roll(np.log(to_good / to_bad), 1), 0.0)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(point)
    for _ in range(_MAX_STEPS):
        step = -_newton_direction(gradient, history)
        while -(gradient @ step) > 1e-6 * max(loss, 1):
            new_loss, new_gradient = objective(point + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            return point
        history.append((step, new_gradient - gradient))
        point = point + step
        loss = new_loss
        gradient = new_gradient
    return point


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
