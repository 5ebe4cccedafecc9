"""Executor-side single-head scaled dot-product attention over batches of equal-length sequences."""

from collections.abc import Iterator

import numpy as np

from fitloom.functions.activations import softmax
from fitloom.functions.vectors import POSITIONAL_ENCODING_BASE

# Approximate number of attention weights held in memory at once, regardless of sequence length.
WEIGHTS_AT_ONCE = 2**21
TOKENS_PER_BATCH = 4_096


def positional_encodings(length: int, width: int) -> np.ndarray:
    angles = np.arange(length)[:, None] / POSITIONAL_ENCODING_BASE ** (
        np.arange(width) // 2 * 2 / width
    )
    return np.where(np.arange(width) % 2, np.cos(angles), np.sin(angles))


def batch_by_length(*lengths: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Yield batches of rows bucketed by list length.

    Each batch holds the row indices, followed by the indices into the flattened values of each list column.
    Rows with an empty list are skipped.
    """
    shapes, bucket_ids = np.unique(
        np.column_stack(lengths), axis=0, return_inverse=True
    )
    offsets = [np.cumsum(sizes) - sizes for sizes in lengths]
    buckets = np.split(
        np.argsort(bucket_ids, kind="stable"), np.cumsum(np.bincount(bucket_ids))[:-1]
    )
    for shape, bucket in zip(shapes, buckets):
        if shape.all():
            batch_size = max(1, TOKENS_PER_BATCH // shape.max())
            for rows in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                yield [
                    rows,
                    *(
                        starts[rows, None] + np.arange(size)
                        for starts, size in zip(offsets, shape, strict=True)
                    ),
                ]


def iter_attention_weights(
    queries: np.ndarray, keys: np.ndarray, causal: bool
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice and softmax weights, indexed by (sequence, query, key), for each chunk of queries."""
    batch_size, length, width = queries.shape
    chunk_size = max(1, WEIGHTS_AT_ONCE // (batch_size * keys.shape[1]))
    for start in range(0, length, chunk_size):
        chunk = slice(start, min(start + chunk_size, length))
        visible_keys = keys[:, : chunk.stop] if causal else keys
        scores = queries[:, chunk] @ visible_keys.mT / np.sqrt(width)
        if causal:
            future_mask = np.arange(chunk.stop) > np.arange(start, chunk.stop)[:, None]
            scores += np.where(future_mask, -np.inf, 0.0)
        yield chunk, softmax(scores)


def attend(
    queries: np.ndarray, keys: np.ndarray, values: np.ndarray, causal: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's attention output, plus its weight on itself if ``causal`` or its maximum weight otherwise."""
    output = np.empty_like(queries)
    summary_weights = np.empty(queries.shape[:2])
    for chunk, weights in iter_attention_weights(queries, keys, causal):
        output[:, chunk] = weights @ values[:, : weights.shape[2]]
        summary_weights[:, chunk] = (
            weights.diagonal(chunk.start, 1, 2) if causal else weights.max(axis=2)
        )
    return output, summary_weights


def causal_attention_gradients(
    queries: np.ndarray, keys: np.ndarray, values: np.ndarray, grad_output: np.ndarray
) -> np.ndarray:
    """Backpropagate ``grad_output`` through causal attention to get the query, key and value gradients."""
    grad_queries, grad_keys, grad_values = gradients = np.zeros((3, *queries.shape))
    for chunk, weights in iter_attention_weights(queries, keys, causal=True):
        visible = slice(chunk.stop)
        grad_weights = grad_output[:, chunk] @ values[:, visible].mT
        grad_scores = (
            weights
            * (grad_weights - (weights * grad_weights).sum(axis=2, keepdims=True))
            / np.sqrt(keys.shape[2])
        )
        grad_queries[:, chunk] = grad_scores @ keys[:, visible]
        grad_keys[:, visible] += grad_scores.mT @ queries[:, chunk]
        grad_values[:, visible] += weights.mT @ grad_output[:, chunk]
    return gradients
