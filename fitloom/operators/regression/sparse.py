"""Ridge and logistic regression on sparse rows, for any number of features.

The Gram matrix is never formed. Rows are cached as sparse blocks, so each pass is linear in the number of stored
entries. A block aggregates only the features it contains, and each task emits one vector for all its blocks.
The weights of a wide model stay partitioned across the executors and are returned as a DataFrame.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, count, forall, lit

from fitloom.functions.activations import sigmoid
from fitloom.functions.columns import ColumnOrName, as_column, is_finite
from fitloom.operators.errors import FitError
from fitloom.operators.regression.quasi_newton import conjugate_gradients, minimize
from fitloom.operators.sparse import SparseEncoder, to_coo_arrays
from fitloom.plans.arrays import Arrays, to_numpy
from fitloom.plans.blocks import BLOCK_ROWS
from fitloom.plans.bounded import require_at_most
from fitloom.plans.slices import SparseBlocks, Vectors

MAX_FEATURES = 2**22
INTERCEPT_POSITION = -1
INTERCEPT_NAME = "(Intercept)"
TOLERANCE = 1e-12
# A feature whose standard deviation is below this fraction of its mean is constant up to rounding error.
ROUNDOFF_TOLERANCE = 1e-15


class Family(NamedTuple):
    """A GLM family. ``mean`` is the inverse link; ``loss`` returns each row's loss and its first two derivatives."""

    mean: Callable[[np.ndarray], np.ndarray]
    loss: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _half_squared_error(margins: np.ndarray, targets: np.ndarray) -> tuple:
    return (margins - targets) ** 2 / 2, margins - targets, np.ones(len(targets))


def _log_loss(margins: np.ndarray, targets: np.ndarray) -> tuple:
    probabilities = sigmoid(margins)
    return (
        np.logaddexp(0, margins) - targets * margins,
        probabilities - targets,
        probabilities * (1 - probabilities),
    )


FAMILIES = {
    "gaussian": Family(np.asarray, _half_squared_error),
    "binomial": Family(sigmoid, _log_loss),
}


@dataclass(frozen=True)
class SparseModel:
    """A model with one weight per feature position, held in a single array that can be sent to executors."""

    family: str
    intercept: float
    weights: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model from the output of ``to_table``."""
        rows = table.limit(MAX_FEATURES + 2).toArrow().sort_by("position")
        require_at_most(len(rows) - 1, MAX_FEATURES, "features in a sparse model")
        coefficients = to_numpy(rows["coefficient"])
        return cls(rows["family"][0].as_py(), float(coefficients[0]), coefficients[1:])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``coefficient`` for each ``position``, with the intercept at position -1."""
        positions = np.arange(INTERCEPT_POSITION, len(self.weights))
        table = pa.table(
            {"position": positions, "coefficient": np.r_[self.intercept, self.weights]}
        )
        return spark.createDataFrame(table).withColumn("family", lit(self.family))

    def predict(self, features: ColumnOrName) -> Column:
        """Predict the expected target or the probability of label 1. Rows with a null or infinite value get null."""
        return arrow_udf(lambda rows: self.predict_batch(rows), "double")(features)

    def predict_batch(self, rows: pa.StructArray) -> pa.Array:
        """Compute the same predictions as ``predict`` for an Arrow batch inside a task."""
        row_indices, positions, values = to_coo_arrays(rows)
        margins = self.intercept + np.bincount(
            row_indices, values * self.weights[positions], len(rows)
        )
        return pa.array(FAMILIES[self.family].mean(margins), mask=~np.isfinite(margins))


@dataclass(frozen=True)
class SparseFit:
    """A fitted model with ``coefficients`` in a DataFrame. ``objectives`` holds the penalised loss at each pass."""

    family: str
    intercept: float
    coefficients: DataFrame
    objectives: Sequence[float] = ()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``coefficient`` for each ``position``, with the intercept at position -1."""
        return self.coefficients.withColumn("family", lit(self.family))

    def effects(self, encoder: SparseEncoder) -> DataFrame:
        """Join the encoder's feature table to the weights, as ``effect``, including a row for the intercept."""
        effects_df = self.coefficients.withColumnRenamed("coefficient", "effect")
        return encoder.features.join(effects_df, "position", "right").fillna(
            {"feature": INTERCEPT_NAME}
        )

    @cached_property
    def model(self) -> SparseModel:
        """The model collected to the driver. Limited to ``MAX_FEATURES`` weights."""
        return SparseModel.from_table(self.to_table(self.coefficients.sparkSession))

    @property
    def weights(self) -> np.ndarray:
        return self.model.weights

    def predict(self, features: ColumnOrName) -> Column:
        """Predict with the collected ``model``. Above ``MAX_FEATURES``, use ``SparseEncoder.with_weighted_sums``."""
        return self.model.predict(features)


def fit_sparse(
    df: DataFrame,
    features: ColumnOrName,
    target: ColumnOrName,
    width: int,
    family: str = "gaussian",
    penalty: float = 1.0,
    tolerance: float = TOLERANCE,
) -> SparseFit:
    """Minimise the summed loss plus ``penalty`` times half the squared weights. The intercept is not penalised.

    The loss is half the squared error, or the log loss of a 0/1 target for the ``binomial`` family. The penalty must
    be positive, because it makes the weights of rare levels and of a full one-hot encoding identifiable. Rows with a
    null or infinite target or feature value are dropped.
    """
    train_df = _training_rows(df, features, target, penalty)
    n, target_mean = train_df.agg(count("*"), avg("target")).first()
    if not n or (family == "binomial" and not 0 < target_mean < 1):
        raise FitError(
            "the training rows must have both labels"
            if n
            else "there are no training rows"
        )
    initial_intercept = (
        math.log(target_mean / (1 - target_mean))
        if family == "binomial"
        else target_mean
    )

    def add_l2_penalty(part: Arrays) -> Arrays:
        penalties = np.where(part["positions"] < width, penalty, 0.0)
        penalty_gradient, (gradient, hessian_diag) = (
            penalties * part["point"],
            part["sums"],
        )
        objective = part["loss"] + penalty_gradient @ part["point"] / 2
        return {
            "value": objective,
            "slope": gradient + penalty_gradient,
            "curvature": hessian_diag + penalties,
        }

    with _blocks(train_df, n, width) as blocks, blocks.vectors(width) as vectors:

        def evaluate_objective() -> None:
            vectors.sweep(partial(_derivatives, FAMILIES[family].loss), 2)
            vectors.update(add_l2_penalty)

        vectors.update(partial(_init_intercept_only, width, initial_intercept))
        return _build_sparse_fit(
            family, vectors, width, minimize(vectors, evaluate_objective, tolerance)
        )


def fit_standardized_ridge(
    df: DataFrame,
    features: ColumnOrName,
    target: ColumnOrName,
    width: int,
    penalty: float,
) -> SparseFit:
    """Minimise half the mean squared error plus ``penalty`` times half the squared standardised weights.

    Standardising the rows (with population variances) would make them dense, so centring and scaling are instead
    applied to the input and output vectors of each conjugate gradient pass. The eigenvalues of the correlation matrix
    of one-hot features are bounded by the number of categorical variables, so the number of passes does not grow with
    their cardinality. The model is returned on the original scale, and constant features get weight 0. Rows with a
    null or infinite target or feature value are dropped.
    """
    train_df = _training_rows(df, features, target, penalty)
    n, target_mean = train_df.agg(count("*"), avg("target")).first()
    if not n:
        raise FitError("there are no training rows")

    with _blocks(train_df, n, width) as blocks, blocks.vectors(width) as vectors:

        def unstandardize(input_key: str, output_key: str, offset: float = 0.0) -> None:
            shift = offset - vectors.total(
                lambda part: part[input_key] * part["scale"] @ part["means"]
            )
            vectors.update(
                lambda part: {
                    output_key: np.where(
                        part["positions"] < width,
                        part[input_key] * part["scale"],
                        shift,
                    )
                }
            )

        def compute_covariances(output_key: str, target_weight: float) -> None:
            vectors.sweep(partial(_feature_inner_products, target_weight), 1)
            combined_mean = (
                vectors.total(
                    lambda part: part["sums"][0, part["positions"] == width].sum()
                )
                / n
            )
            vectors.update(
                lambda part: {
                    output_key: (part["sums"][0] / n - part["means"] * combined_mean)
                    * part["scale"]
                }
            )

        def apply_hessian() -> None:
            unstandardize("direction", "point")
            compute_covariances("image", 0.0)
            vectors.update(
                lambda part: {"image": part["image"] + penalty * part["direction"]}
            )

        vectors.update(partial(_init_intercept_only, width, 0.0))
        vectors.sweep(_deviation_sums, 3)
        vectors.update(lambda part: {"point": part["sums"][1] / n})
        vectors.sweep(_deviation_sums, 3)
        vectors.update(partial(_scaling_factors, n))
        vectors.update(partial(_init_intercept_only, width, -target_mean))
        compute_covariances("residual", 1.0)
        conjugate_gradients(vectors, apply_hessian, TOLERANCE)
        unstandardize("solution", "weights", target_mean)
        return _build_sparse_fit("gaussian", vectors, width)


def _training_rows(
    df: DataFrame, features: ColumnOrName, target: ColumnOrName, penalty: float
) -> DataFrame:
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    selected_df = df.select(
        as_column(features).alias("features"),
        as_column(target).cast("double").alias("target"),
    )
    return selected_df.filter(
        is_finite("target") & forall("features.values", lambda value: is_finite(value))
    )


def _blocks(df: DataFrame, n: int, width: int) -> SparseBlocks:
    return SparseBlocks(df, partial(_sparse_block, width), math.ceil(n / BLOCK_ROWS))


def _init_intercept_only(width: int, intercept: float, part: Arrays) -> Arrays:
    return {"point": np.where(part["positions"] < width, 0.0, intercept)}


def _scaling_factors(n: int, part: Arrays) -> Arrays:
    """Compute the ``means`` and ``scale`` for standardisation from the stored entries' deviations from the mean."""
    means, (density, first_moment, second_moment) = part["point"], part["sums"] / n
    variances = (
        second_moment
        + (1 - density) * means**2
        - (first_moment - (1 - density) * means) ** 2
    )
    has_variance = variances > (ROUNDOFF_TOLERANCE * means) ** 2
    return {
        "means": means,
        "scale": has_variance / np.sqrt(np.where(has_variance, variances, 1)),
    }


def _build_sparse_fit(
    family: str, vectors: Vectors, width: int, objectives: Sequence[float] = ()
) -> SparseFit:
    def to_coefficient_batch(part: Arrays) -> pa.RecordBatch:
        positions = np.where(
            part["positions"] < width, part["positions"], INTERCEPT_POSITION
        )
        return pa.record_batch(
            {"position": positions, "coefficient": part["weights"] + 0.0}
        )

    intercept = float(
        vectors.total(lambda part: part["weights"][part["positions"] == width].sum())
    )
    coefficients_df = vectors.to_table(
        to_coefficient_batch, "position bigint, coefficient double"
    )
    return SparseFit(family, intercept, coefficients_df, objectives)


def _sparse_block(width: int, table: pa.Table) -> Arrays:
    """Build a COO block whose ``columns`` index into its own ``positions``. The intercept is feature ``width``."""
    row_indices, positions, values = to_coo_arrays(table["features"])
    positions, columns = np.unique(
        np.r_[positions, np.full(len(table), width)], return_inverse=True
    )
    return {
        "owners": np.r_[row_indices, np.arange(len(table))].astype(np.int32),
        "columns": columns.astype(np.int32),
        "values": np.r_[values, np.ones(len(table))],
        "positions": positions,
        "targets": to_numpy(table["target"]),
    }


def _derivatives(
    loss: Callable, weights: np.ndarray, block: Arrays
) -> tuple[float, np.ndarray]:
    row_indices, columns, values = (
        block[name] for name in ("owners", "columns", "values")
    )
    losses, gradients, hessians = loss(
        np.bincount(row_indices, values * weights[columns]), block["targets"]
    )
    sums = [
        np.bincount(columns, terms)
        for terms in (
            values * gradients[row_indices],
            values**2 * hessians[row_indices],
        )
    ]
    return losses.sum(), np.array(sums)


def _deviation_sums(centres: np.ndarray, block: Arrays) -> tuple[float, np.ndarray]:
    """Return each feature's entry count, sum of deviations from its centre, and sum of squared deviations."""
    deviations = block["values"] - centres[block["columns"]]
    return 0.0, np.array(
        [np.bincount(block["columns"], deviations**power) for power in range(3)]
    )


def _feature_inner_products(
    target_weight: float, weights: np.ndarray, block: Arrays
) -> tuple[float, np.ndarray]:
    """Return each feature's inner product with a linear combination of all features and the target."""
    row_indices, columns, values = (
        block[name] for name in ("owners", "columns", "values")
    )
    combined = (
        np.bincount(row_indices, values * weights[columns])
        + target_weight * block["targets"]
    )
    return 0.0, np.bincount(columns, values * combined[row_indices])[None]
