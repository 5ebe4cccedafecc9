"""Numerically stable NumPy implementations of sigmoid and softmax."""

import numpy as np

MAX_EXPONENT = 700.0


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-z, MAX_EXPONENT)))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    weights /= weights.sum(axis=-1, keepdims=True)
    return weights


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the log-softmax along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
