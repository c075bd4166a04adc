"""Linear-chain conditional random field: training gradient and Viterbi decoding."""

from __future__ import annotations

import numpy as np


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def gradient(emissions: np.ndarray, labels: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the mean negative log-likelihood by emissions (sequences x steps x tags) and transitions."""
    n, steps, tags = emissions.shape
    forward, backward = np.empty_like(emissions), np.zeros_like(emissions)
    forward[:, 0] = emissions[:, 0]
    for t in range(1, steps):
        forward[:, t] = _log_sum(forward[:, t - 1, :, None] + transitions, 1) + emissions[:, t]
    for t in range(steps - 2, -1, -1):
        backward[:, t] = _log_sum(transitions + (emissions[:, t + 1] + backward[:, t + 1])[:, None], 2)
    total = _log_sum(forward[:, -1], 1)[:, None, None]
    by_emission = np.exp(forward + backward - total) - np.eye(tags)[labels]
    after = (emissions + backward)[:, 1:, None, :]
    pairs = np.exp(forward[:, :-1, :, None] + transitions + after - total[..., None]).sum(axis=(0, 1))
    np.subtract.at(pairs, (labels[:, :-1], labels[:, 1:]), 1)
    return by_emission / n, pairs / n


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Most likely tags of one sequence (steps x tags)."""
    best, came = emissions[0], []
    for emission in emissions[1:]:
        scores = best[:, None] + transitions
        came.append(scores.argmax(axis=0))
        best = scores.max(axis=0) + emission
    path = [int(best.argmax())]
    for previous in reversed(came):
        path.append(int(previous[path[-1]]))
    return np.array(path[::-1])
