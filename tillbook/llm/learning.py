"""Numerical routines for the trained models: gradient descent and linear-chain sequence inference."""

from collections.abc import Callable

import numpy as np


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise an objective with Adam, given its gradient function. The learning rate decays linearly to zero."""
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (first_moment / (1 - 0.9**step)) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        )
        weights -= rate * (1 - (step - 1) / steps) * direction
    return weights


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each item's state on the highest-scoring path through its sequence.

    ``scores[i, s]`` and ``transitions[s, t]`` are in log space. Sequence ``c`` contains the items
    ``offsets[c]:offsets[c + 1]``, and each timestep is vectorised across all sequences.
    """
    best_scores = scores.astype(float)
    backpointers = np.zeros(scores.shape, np.intp)
    timesteps = _indices_by_timestep(offsets)
    for indices in timesteps:
        candidate_scores = best_scores[indices - 1, :, None] + transitions
        backpointers[indices] = candidate_scores.argmax(axis=1)
        best_scores[indices] += candidate_scores.max(axis=1)
    path = best_scores.argmax(axis=1)
    for indices in reversed(timesteps):
        path[indices - 1] = backpointers[indices, path[indices]]
    return path


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's state marginals and the expected transition counts. See ``viterbi`` for the arguments."""
    emission_weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_weights = np.exp(transitions)
    forward = _normalize_rows(emission_weights)
    backward = np.ones_like(emission_weights)
    timesteps = _indices_by_timestep(offsets)
    for indices in timesteps:
        forward[indices] = _normalize_rows(
            (forward[indices - 1] @ transition_weights) * emission_weights[indices]
        )
    expected_counts = np.zeros_like(transition_weights)
    for indices in reversed(timesteps):
        weighted_backward = _normalize_rows(
            emission_weights[indices] * backward[indices]
        )
        backward[indices - 1] = weighted_backward @ transition_weights.T
        normalizer = (forward[indices - 1] * backward[indices - 1]).sum(
            axis=1, keepdims=True
        )
        expected_counts += (
            (forward[indices - 1] / normalizer).T
            @ weighted_backward
            * transition_weights
        )
    return _normalize_rows(forward * backward), expected_counts


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the item indices of all sequences at each timestep, starting from the second."""
    timesteps = []
    indices = offsets[:-1] + 1
    ends = offsets[1:]
    while (in_bounds := indices < ends).any():
        indices = indices[in_bounds]
        ends = ends[in_bounds]
        timesteps.append(indices)
        indices = indices + 1
    return timesteps


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
