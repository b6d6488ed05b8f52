"""Single-machine reference implementations of the algorithms, written for clarity."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np


def trains(
    line_ids: Sequence[int], train_fraction: float = 0.6, seed: int = 11
) -> np.ndarray:
    """Return a boolean mask of the lines in the training split."""
    digests = (
        hashlib.md5(f"{seed}:{line_id}".encode()).hexdigest() for line_id in line_ids
    )
    return np.array(
        [int(digest[:8], 16) / 2**32 < train_fraction for digest in digests]
    )


def densify(
    indices: Sequence[Sequence[int]], entries: Sequence[Sequence[float]]
) -> np.ndarray:
    """Convert sparse rows to a dense matrix."""
    matrix = np.zeros((len(indices), max(max(row, default=0) for row in indices) + 1))
    for row, (columns, values) in enumerate(zip(indices, entries)):
        matrix[row, list(columns)] = values
    return matrix


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def gradient_descent(
    x: np.ndarray, y: np.ndarray, loss: str, penalty: float = 0.0, steps: int = 100
):
    """Fit weights by full-batch gradient descent with learning rate 1/sqrt(t)."""
    weights = np.zeros(x.shape[1])
    for step in range(1, steps + 1):
        margins, signed_labels = x @ weights, 2 * y - 1
        if loss == "hinge":
            margin_gradients = -signed_labels * (signed_labels * margins < 1)
        else:
            margin_gradients = (margins if loss == "squared" else sigmoid(margins)) - y
        update = (x.T @ margin_gradients / len(y) + penalty * weights) / np.sqrt(step)
        weights = weights - update
        if np.linalg.norm(update) < 0.001 * max(np.linalg.norm(weights), 1):
            break
    return weights


def isotonic(x: np.ndarray, y: np.ndarray, w: np.ndarray | None = None):
    """Return the distinct features and their isotonic fit, computed by minimum prefix means."""
    w = np.ones(len(x)) if w is None else w
    features, inverse = np.unique(x, return_inverse=True)
    totals = np.bincount(inverse, w * y)
    weights = np.bincount(inverse, w)
    fitted, start = np.empty(len(features)), 0
    while start < len(features):
        means = np.cumsum(totals[start:]) / np.cumsum(weights[start:])
        end = start + np.argmin(means) + 1
        fitted[start:end], start = means.min(), end
    return features, fitted


def tree_errors(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Count the training errors of a greedy Gini decision tree that tries every threshold."""
    n_rows, positives = len(y), y.sum()
    best_split = (1e-12, None)
    for column in x.T if depth and 0 < positives < n_rows else ():
        order = np.argsort(column)
        splits = np.flatnonzero(np.diff(column[order]))
        n_left = splits + 1
        left_positives = np.cumsum(y[order])[splits]
        rate_diff = left_positives / n_left - (positives - left_positives) / (
            n_rows - n_left
        )
        gains = n_left * (n_rows - n_left) * rate_diff**2
        if len(splits) and gains.max() > best_split[0]:
            best_split = (gains.max(), column <= column[order[splits[gains.argmax()]]])
    if best_split[1] is None:
        return min(positives, n_rows - positives)
    return sum(
        tree_errors(x[mask], y[mask], depth - 1)
        for mask in (best_split[1], ~best_split[1])
    )


def min_log_loss(x: np.ndarray, labels: np.ndarray, steps: int = 80) -> float:
    """Return the minimum mean log loss of softmax regression, found by damped Newton steps."""
    one_hot = np.eye(labels.max() + 1)[labels]

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = x @ weights.T
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        return -(log_probs * one_hot).sum() / len(x), np.exp(log_probs)

    weights, damping = np.zeros((one_hot.shape[1], x.shape[1])), 1.0
    for _ in range(steps):
        loss, probs = evaluate(weights)
        weighted_x = (probs[:, :, None] * x[:, None, :]).reshape(len(x), -1)
        block_mask = np.kron(np.eye(len(weights)), np.ones((x.shape[1],) * 2))
        hessian = (
            block_mask * (weighted_x.T @ np.tile(x, len(weights)))
            - weighted_x.T @ weighted_x
        )
        system = hessian + damping * np.eye(weights.size)
        update = np.linalg.solve(system, ((probs - one_hot).T @ x).ravel()).reshape(
            weights.shape
        )
        improved = evaluate(weights - update)[0] < loss
        weights, damping = (
            (weights - update, damping / 3) if improved else (weights, damping * 10)
        )
    return evaluate(weights)[0]


def normalize_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip row signs so that each row's largest-magnitude entry is positive."""
    return np.array([row * np.sign(row[np.argmax(np.abs(row))]) for row in vectors])


def principal_directions(x: np.ndarray, count: int) -> np.ndarray:
    return normalize_signs(np.linalg.eigh(np.cov(x.T))[1].T[::-1][:count])


def column_cosines(x: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(x, axis=0)
    norms[norms == 0] = np.nan
    return x.T @ x / np.outer(norms, norms)


def fit_topic_mixtures(counts: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """Estimate each document's maximum-likelihood topic mixture, holding the topics fixed."""
    mixtures = np.full((len(counts), len(topics)), 1 / len(topics))
    for _ in range(30):
        mixtures *= (counts / (mixtures @ topics + 1e-300)) @ topics.T
        mixtures /= mixtures.sum(axis=1, keepdims=True) + 1e-300
    return mixtures


def likelihood_gain(
    counts: np.ndarray, topics: np.ndarray, mixtures: np.ndarray
) -> float:
    """Return a topic model's log-likelihood gain over a unigram baseline, in nats per token."""
    unigram_probs = counts.sum(axis=0) / counts.sum()
    log_ratios = np.log((mixtures @ topics + 1e-300) / (unigram_probs + 1e-300))
    return (counts * log_ratios).sum() / counts.sum()
