"""Principal component analysis (PCA) over a whole DataFrame or per group."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, ceil, col, pmod, xxhash64

from fitloom.functions.columns import ColumnOrName
from fitloom.functions.vectors import dot
from fitloom.operators.errors import FitError
from fitloom.operators.moments import Moments, vector_moments
from fitloom.operators.range_finder import MAX_BASIS_CELLS, compute_principal_axes
from fitloom.plans.arrays import (
    Expansion,
    expanding_udf,
    from_ragged,
    to_arrays,
    to_arrow,
    to_numpy,
    to_ragged,
)
from fitloom.plans.bounded import (
    collect_at_most,
    require_at_most,
    create_small_dataframe,
)
from fitloom.plans.joins import join_summary, with_group_size
from fitloom.plans.parallel import group_with_fixed_partitions

LOADING_TIE_TOLERANCE = 1e-12
COORDINATE_TIE_TOLERANCE = 1e-9
# Components below this explained variance ratio are treated as floating-point noise.
MIN_VARIANCE_RATIO = 1e-12
GROUP_SLICE_ROWS = 1_000_000
SPECTRUM_SCHEMA = "variances array<double>, unexplained double"


def argmax_with_tolerance(
    magnitudes: np.ndarray, tolerance: np.ndarray | float
) -> np.ndarray:
    """Return, for each column, the index of the first row within ``tolerance`` of the column maximum."""
    return np.argmax(magnitudes >= magnitudes.max(axis=0) - tolerance, axis=0)


def normalize_signs(axes: np.ndarray, tolerance: float) -> np.ndarray:
    """Flip the sign of each unit column as needed to make its largest-magnitude entry positive."""
    largest_entries = axes[
        argmax_with_tolerance(np.abs(axes), tolerance), np.arange(axes.shape[1])
    ]
    return axes * np.where(largest_entries < 0, -1.0, 1.0)


def project_to_2d(
    spectrum: np.ndarray, eigenvectors: np.ndarray, total_variance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute coordinates on the top two components from the eigenpairs of a Gram matrix.

    Also returns the percentage of ``total_variance`` that each component explains.
    """
    coordinates = np.zeros((len(eigenvectors), 2))
    percents = np.zeros(2)
    top_idx = np.argsort(-spectrum, kind="stable")[:2]
    top_idx = top_idx[
        (spectrum[top_idx] > MIN_VARIANCE_RATIO * total_variance) & (total_variance > 0)
    ]
    coordinates[:, : len(top_idx)] = normalize_signs(
        eigenvectors[:, top_idx], COORDINATE_TIE_TOLERANCE
    ) * np.sqrt(spectrum[top_idx])
    percents[: len(top_idx)] = np.round(100 * spectrum[top_idx] / total_variance, 1)
    return coordinates, percents


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model, limited to the components that can have non-zero variance.

    ``loadings`` holds one unit vector per column, in descending order of ``variances``. ``unexplained`` is the total
    variance of the components that were not requested.
    """

    mean: np.ndarray
    scale: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    unexplained: float = 0.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        values: ColumnOrName,
        standardize: bool = True,
        ddof: int = 1,
        k: int | None = None,
        slack: float = 0.0,
        expand: Expansion = np.asarray,
        identity: Sequence[str] = (),
    ) -> Self:
        """Fit all components from a single-pass covariance matrix, or the top ``k``, which do not require that matrix.

        ``ddof`` applies to standardisation. Empty input yields no components. ``slack`` is the relative error allowed
        in the top variances, trading accuracy for fewer passes. With ``k``, ``expand`` can derive the features from
        the values on the executors, and ``identity`` can name columns that uniquely identify rows to avoid a sort.
        """
        if k is not None:
            decomposition = compute_principal_axes(
                df, values, k, standardize, ddof, slack, expand, identity
            )
            mean, scale, axes, variances, total_variance = decomposition
            variances = np.where(
                variances > MIN_VARIANCE_RATIO * total_variance, variances, 0.0
            )
            loadings = (
                normalize_signs(axes, LOADING_TIE_TOLERANCE) if axes.size else axes
            )
            return cls(
                mean,
                scale,
                loadings,
                variances,
                max(total_variance - variances.sum(), 0.0),
            )
        if expand is not np.asarray:
            raise ValueError("expanded features need a number of components")
        try:
            return cls.from_moments(vector_moments(df, values), standardize, ddof)
        except FitError:
            return cls(np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0))

    @classmethod
    def from_moments(
        cls, moments: Moments, standardize: bool = True, ddof: int = 1
    ) -> Self:
        scale = (
            moments.inverse_deviation(ddof)
            if standardize
            else moments.varies.astype(float)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            moments.scatter * np.outer(scale, scale) / max(moments.n - 1, 1)
        )
        max_rank = min(int(moments.varies.sum()), moments.n - 1)
        variances = eigenvalues[::-1][:max_rank]
        variances = np.where(
            variances > MIN_VARIANCE_RATIO * variances.sum(), variances, 0.0
        )
        return cls(
            moments.mean,
            scale,
            normalize_signs(eigenvectors[:, ::-1][:, :max_rank], LOADING_TIE_TOLERANCE),
            variances,
        )

    @classmethod
    def from_tables(cls, features: DataFrame, spectrum: DataFrame) -> Self:
        """Load a model from the DataFrames produced by ``to_tables``."""
        (spectrum_row,) = collect_at_most(spectrum, 1, "spectra in the table")
        require_at_most(
            features.count() * len(spectrum_row.variances), MAX_BASIS_CELLS, "loadings"
        )
        columns = to_arrays(features.toArrow().sort_by("position"))
        return cls(
            columns["mean"],
            columns["scale"],
            columns["loadings"],
            np.array(spectrum_row.variances),
            spectrum_row.unexplained,
        )

    def to_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Export the model as DataFrames. ``features`` holds the mean, scale and loadings per 1-based ``position``."""
        columns = np.arange(len(self.mean)) + 1, self.mean, self.scale, self.loadings
        features = pa.table(
            [*map(to_arrow, columns)], ["position", "mean", "scale", "loadings"]
        )
        spectrum = create_small_dataframe(
            spark, [(self.variances, self.unexplained)], SPECTRUM_SCHEMA
        )
        return {"features": spark.createDataFrame(features), "spectrum": spectrum}

    def percent(self, component: int) -> float:
        """Return the percentage of total variance explained by a 1-based component, rounded to one decimal."""
        if component > len(self.variances):
            return 0.0
        return round(
            float(
                100
                * self.variances[component - 1]
                / (self.variances.sum() + self.unexplained)
            ),
            1,
        )

    def scores(
        self,
        values: ColumnOrName,
        num_components: int = 2,
        expand: Expansion = np.asarray,
    ) -> Column:
        """Project each row onto the top components, scoring 0 on those with zero variance.

        ``expand`` must match the one passed to ``fit``.
        """
        mean = self.mean
        projection = np.zeros((num_components, len(self.mean)))
        num_nonzero = min(num_components, int(np.count_nonzero(self.variances)))
        projection[:num_nonzero] = self.loadings[:, :num_nonzero].T * self.scale
        project_udf = expanding_udf(
            lambda rows: np.einsum("rf,cf->rc", rows - mean, projection),
            expand,
            "array<double>",
        )
        return project_udf(values)

    def scree(self, spark: SparkSession) -> DataFrame:
        """Return each component's standard deviation and its individual and cumulative percentage of variance."""
        cumulative = np.cumsum([*self.variances, self.unexplained])
        rows = [
            (
                idx + 1,
                np.sqrt(variance),
                self.percent(idx + 1),
                100 * (cumulative[idx] / cumulative[-1]),
            )
            for idx, variance in enumerate(self.variances)
        ]
        return create_small_dataframe(
            spark,
            rows,
            "component int, sdev double, percent double, cumulative_percent double",
        )

    def top_loadings(
        self,
        spark: SparkSession,
        feature_names: Sequence[str],
        component: int = 1,
        k: int = 10,
    ) -> DataFrame:
        """Return ``rank``, ``feature`` and signed ``loading`` for the top ``k`` non-constant features by magnitude."""
        remaining = (
            np.flatnonzero(self.scale).tolist()
            if component <= len(self.variances)
            else []
        )
        rows = []
        while remaining and len(rows) < k:
            idx = remaining.pop(
                argmax_with_tolerance(
                    np.abs(self.loadings[remaining, component - 1]),
                    LOADING_TIE_TOLERANCE,
                )
            )
            rows.append(
                (len(rows) + 1, feature_names[idx], self.loadings[idx, component - 1])
            )
        return create_small_dataframe(
            spark, rows, "rank int, feature string, loading double"
        )


def matrix_pca(matrix: ColumnOrName) -> Column:
    """Run PCA on a small samples-by-features matrix stored in each row, standardised with the population variance.

    Returns ``pc1``, ``pc2`` and both explained variance percentages for each sample. Signs are normalised so that
    the largest-magnitude coordinate on each component is positive.
    """

    def decompose(rows: np.ndarray) -> np.ndarray:
        rows = rows[:, rows.max(axis=0) > rows.min(axis=0)]
        z_scores = (rows - rows.mean(axis=0)) / rows.std(axis=0)
        coordinates, percents = project_to_2d(
            *np.linalg.eigh(z_scores @ z_scores.T), z_scores.size
        )
        return np.hstack([coordinates, np.broadcast_to(percents, coordinates.shape)])

    def decompose_batch(matrices: pa.Array) -> pa.Array:
        rows, sizes = to_ragged(matrices)
        results = np.vstack(
            [decompose(samples) for samples in np.split(rows, np.cumsum(sizes)[:-1])]
        )
        return from_ragged(
            dict(
                zip(
                    ("pc1", "pc2", "pc1_percent", "pc2_percent"), results.T, strict=True
                )
            ),
            sizes,
        )

    return arrow_udf(
        decompose_batch,
        "array<struct<pc1:double,pc2:double,pc1_percent:double,pc2_percent:double>>",
    )(matrix)


def with_group_scores(
    df: DataFrame, values: str, by: Sequence[str], slice_rows: int = GROUP_SLICE_ROWS
) -> DataFrame:
    """Add ``pc1`` and ``pc2`` from a separate PCA per group. The vectors must already be centred within each group.

    Groups of any size are handled by hashing their rows into slices. A streaming QR decomposition reduces each
    slice to its triangular R factor, which preserves the cross-products in at most one row per feature. The
    factors are then merged the same way.
    """
    group_keys = [*by, "_rows"]

    def streaming_qr(
        batches: Iterator[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        acc = []
        for batch in batches:
            acc = [np.linalg.qr(np.vstack([*acc, to_numpy(batch[values])]), mode="r")]
        return batch.select(group_keys), acc[0]

    def reduce_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_batch, r_factor = streaming_qr(batches)
        yield key_batch.take(np.zeros(len(r_factor), int)).append_column(
            values, to_arrow(r_factor)
        )

    def compute_top_axes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_batch, r_factor = streaming_qr(batches)
        _, singular_values, vt = np.linalg.svd(r_factor, full_matrices=False)
        num_nonzero = int(
            np.count_nonzero(
                singular_values[:2] ** 2
                > MIN_VARIANCE_RATIO * (singular_values**2).sum()
            )
        )
        axes = np.zeros((1, 2, r_factor.shape[1]))
        axes[0, :num_nonzero] = normalize_signs(
            vt[:num_nonzero].T, LOADING_TIE_TOLERANCE
        ).T
        yield key_batch.slice(0, 1).append_column("_axes", to_arrow(axes))

    vectors = with_group_size(df.select(*by, values), by, "_rows")
    sliced = vectors.withColumn(
        "_slice", pmod(xxhash64(values), ceil(col("_rows") / slice_rows))
    )
    key_schema = vectors.select(*group_keys).schema.toNullable().toDDL()
    r_factors = group_with_fixed_partitions(sliced, *group_keys, "_slice").applyInArrow(
        reduce_slice, f"{key_schema}, {values} array<double>"
    )
    axes = group_with_fixed_partitions(r_factors, *group_keys).applyInArrow(
        compute_top_axes, f"{key_schema}, _axes array<array<double>>"
    )
    scores = [dot(values, col("_axes")[idx]).alias(f"pc{idx + 1}") for idx in range(2)]
    return join_summary(df, axes, by, "_rows").select(*df.columns, *scores)
