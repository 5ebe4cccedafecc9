"""Table definition and feature helpers for the high-dimensional samples."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import size

from fitloom.functions.vectors import all_finite
from fitloom.sources.tables import Table

SAMPLES = Table("wide_samples", "sample_id bigint, x array<double>, y double")
NUM_PREDICTORS = 200
# Multiplying each of the first 100 predictors by the next 48 (wrapping around) expands a sample to 5,000 features.
MULTIPLIED, PARTNERS = 100, 48


def has_all_predictors(num_predictors: int = NUM_PREDICTORS) -> Column:
    return (size("x") == num_predictors) & all_finite("x")


def add_interaction_terms(x: np.ndarray) -> np.ndarray:
    """Append interaction terms to complete samples. Runs inside a task because the output is 25 times the input size."""
    base_features = x[:, :MULTIPLIED]
    expanded = np.empty((len(x), NUM_PREDICTORS + PARTNERS * MULTIPLIED))
    shifted_features = sliding_window_view(
        np.hstack([base_features[:, 1:], base_features[:, :PARTNERS]]),
        MULTIPLIED,
        axis=1,
    )
    expanded[:, :NUM_PREDICTORS] = x
    np.multiply(
        base_features[:, None],
        shifted_features,
        out=expanded[:, NUM_PREDICTORS:].reshape(shifted_features.shape),
    )
    return expanded
