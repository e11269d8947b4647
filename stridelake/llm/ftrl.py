"""Sparse logistic regression by follow-the-regularised-leader with an elastic-net penalty."""

from __future__ import annotations

import numpy as np


def softmax(values: np.ndarray) -> np.ndarray:
    spread = np.exp(values - values.max(axis=-1, keepdims=True))
    return spread / spread.sum(axis=-1, keepdims=True)


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]],
    classes: np.ndarray,
    size: int,
    n_classes: int,
    l1: float,
    l2: float,
    rate: float = 0.5,
    passes: int = 4,
    seed: int = 7,
) -> np.ndarray:
    """Weights (size, n_classes) of a multinomial model; each row holds distinct features and their values."""
    pull, squares = np.zeros((size, n_classes)), np.zeros((size, n_classes))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            z, n = pull[at], squares[at]
            weights = _weights(z, n, rate, l1, l2)
            error = softmax(values @ weights)
            error[classes[i]] -= 1
            gradient = values[:, None] * error
            grown = n + gradient * gradient
            pull[at] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * weights
            squares[at] = grown
    return _weights(pull, squares, rate, l1, l2)


def _weights(z: np.ndarray, n: np.ndarray, rate: float, l1: float, l2: float) -> np.ndarray:
    return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0.0)


def temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the logits that makes the probabilities of held-out rows most likely."""
    if not len(logits):
        return 1.0
    options = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(logits / t)[np.arange(len(classes)), classes] + 1e-300).mean() for t in options]
    return float(options[int(np.argmin(losses))])
