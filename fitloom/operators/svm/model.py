"""The fitted kernel classifier."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.moments import Moments
from fitloom.plans.arrays import numpy_udf
from fitloom.plans.bounded import collect_at_most, create_small_dataframe

CHUNK_ROWS = 512
MODEL_SCHEMA = (
    "rows bigint, mean array<double>, scale array<double>, centres array<array<double>>, "
    "gamma double, weights array<double>, bias double"
)

# RBF kernel coefficient: a number, a numeric string, or "scale" for 1 / (n_features * variance of standardised values).
Gamma = float | str


def resolve_gamma(gamma: Gamma, moments: Moments) -> float:
    return 1 / max(int(moments.varies.sum()), 1) if gamma == "scale" else float(gamma)


def standardize(
    expand: Callable, mean: np.ndarray, scale: np.ndarray, compact: np.ndarray
) -> np.ndarray:
    return (expand(compact) - mean) * scale


def squared_distances(
    rows: np.ndarray, centres: np.ndarray, dot_products: np.ndarray | None = None
) -> np.ndarray:
    dot_products = rows @ centres.T if dot_products is None else dot_products
    half_sq_distances = (rows**2).sum(axis=1)[:, None] / 2 + (centres**2).sum(
        axis=1
    ) / 2
    half_sq_distances -= dot_products
    return np.multiply(
        np.clip(half_sq_distances, 0.0, np.inf, out=half_sq_distances),
        2,
        out=half_sq_distances,
    )


@dataclass(frozen=True)
class KernelClassifier:
    """A weighted sum of RBF kernels around ``centres``, applied to features standardised with training statistics."""

    encoder: FeatureEncoder
    rows: int
    mean: np.ndarray
    scale: np.ndarray
    centres: np.ndarray
    gamma: float
    weights: np.ndarray
    bias: float

    @classmethod
    def of(
        cls,
        encoder: FeatureEncoder,
        moments: Moments,
        centres: np.ndarray,
        gamma: float,
        weights: np.ndarray,
        bias: float,
    ) -> Self:
        scale = moments.inverse_deviation()
        centres = centres.reshape(-1, len(moments.mean))
        return cls(
            encoder,
            moments.n,
            moments.mean,
            scale,
            centres,
            float(gamma),
            weights,
            float(bias),
        )

    @classmethod
    def from_tables(cls, model: DataFrame, levels: DataFrame) -> Self:
        """Load a classifier from the tables produced by ``to_tables``."""
        (row,) = collect_at_most(model, 1, "models in the table")
        arrays = {name: np.array(row[name]) for name in ("mean", "scale", "weights")}
        arrays["centres"] = np.reshape(row.centres, (-1, len(row.mean)))
        return cls(FeatureEncoder.from_table(levels), **row.asDict() | arrays)

    def to_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {
            "model": create_small_dataframe(spark, [vars(self)], MODEL_SCHEMA),
            "levels": self.encoder.to_table(spark),
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's signed ``margin`` and the ``predicted`` class, which is 1 for a positive margin, else 0."""
        scale_features = partial(
            standardize, self.encoder.expand, self.mean, self.scale
        )
        centres = self.centres
        gamma = self.gamma
        weights = self.weights
        bias = self.bias

        def score_chunk(rows: np.ndarray) -> np.ndarray:
            # Unlike matmul, einsum gives the same floating-point result regardless of a row's position in the batch.
            sq_distances = squared_distances(
                rows, centres, np.einsum("rf,cf->rc", rows, centres)
            )
            return np.einsum("rc,c->r", np.exp(-gamma * sq_distances), weights) + bias

        def score_batch(compact: np.ndarray) -> np.ndarray:
            chunks = np.split(compact, range(CHUNK_ROWS, len(compact), CHUNK_ROWS))
            return np.concatenate(
                [score_chunk(scale_features(chunk)) for chunk in chunks]
            )

        scored_df = df.withColumn(
            "margin", numpy_udf(score_batch, "double")(self.encoder.compact())
        )
        return scored_df.withColumn("predicted", (col("margin") > 0).cast("int"))
