"""Expressions for ``array<double>`` columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_repeat,
    concat,
    cos,
    exp,
    get,
    greatest,
    lit,
    log1p,
    sin,
    zip_with,
)

from fitloom.functions.columns import ColumnOrName, as_column

POSITIONAL_ENCODING_BASE = 10_000.0


def array_sum(values: ColumnOrName) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def all_finite(values: ColumnOrName) -> Column:
    """Return true for a non-empty array with no null, NaN or infinite elements, and false or null otherwise."""
    # array_contains returns null when there is no match and the array has a null element.
    return ~array_contains(values, -math.inf) & (array_max(values) < math.inf)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def log_sum_exp(logits: ColumnOrName) -> Column:
    """Compute the log of the softmax denominator without overflow."""

    def log_add_exp(acc: Column, logit: Column) -> Column:
        return greatest(acc, logit) + log1p(exp(-F.abs(acc - logit)))

    return aggregate(logits, lit(-math.inf), log_add_exp)


def cross_entropy(logits: ColumnOrName, target: ColumnOrName) -> Column:
    """Compute the negative log-softmax at the zero-based class index ``target``."""
    return log_sum_exp(logits) - get(logits, as_column(target))


def one_hot(target: ColumnOrName, num_classes: int, smoothing: float = 0.0) -> Column:
    """One-hot encode the zero-based class index ``target``, spreading ``smoothing`` evenly over all classes."""
    target, off_value = as_column(target), smoothing / num_classes
    prefix, suffix = (
        array_repeat(lit(off_value), count)
        for count in (target, num_classes - 1 - target)
    )
    return concat(prefix, array(lit(1 - smoothing + off_value)), suffix)


def soft_cross_entropy(logits: ColumnOrName, target_probs: ColumnOrName) -> Column:
    """Compute the cross-entropy against a one-hot vector or class probabilities that sum to 1."""
    return log_sum_exp(logits) - dot(logits, target_probs)


def add_positional_encoding(
    embedding: ColumnOrName, position: ColumnOrName, width: int
) -> Column:
    """Add the sine and cosine of position / 10000^(2i / width) to embedding dimensions 2i and 2i + 1."""
    embedding, position = as_column(embedding), as_column(position)
    sinusoids = [
        (sin, cos)[dim % 2](
            position / POSITIONAL_ENCODING_BASE ** (dim // 2 * 2 / width)
        )
        for dim in range(width)
    ]
    return array(*(embedding[dim] + sinusoid for dim, sinusoid in enumerate(sinusoids)))
