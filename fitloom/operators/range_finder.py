"""Principal axes of a very wide table, computed with a randomised block Krylov method (Musco and Musco 2015).

Each pass multiplies the scatter matrix by the newest vectors of a low-dimensional basis, which is initialised at
random. This gives the Ritz vectors of the basis, whose residuals then extend it. A final pass projects the rows onto
the resulting axes and reduces them to the R factor of their QR decomposition, whose singular values stay accurate even
when they are tiny.

The products are computed from the rows in chunks, so the feature-by-feature matrix need not be materialised. However,
converging to full precision may take dozens of passes. In that case, if the scatter matrix is within the size limit
and much smaller than the data, it is aggregated once into row stripes that stay on the executors, and the passes read
those instead.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fitloom.functions.columns import ColumnOrName
from fitloom.functions.randomness import DEFAULT_SEED
from fitloom.operators.errors import FitError
from fitloom.plans.arrays import Arrays, Expansion, iter_expanded_chunks
from fitloom.plans.blocks import PACKED_CELLS, Blocks, PackedVectors
from fitloom.plans.bounded import require_at_most

OVERSAMPLING = 10
BASIS_BLOCKS = 6
RESTART_BLOCKS = 2
MAX_BASIS_CELLS = 2**25
MAX_PASSES = 300
TOLERANCE = 1e-8
MAX_SCATTER_CELLS = 2**25
TALL_ROWS_PER_FEATURE = 2
STRIPE_FEATURES = 256


class PrincipalAxes(NamedTuple):
    """Unit ``axes`` as columns, their ``variances`` and the ``total`` variance of ``(values - mean) * scale``."""

    mean: np.ndarray
    scale: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float


def compute_principal_axes(
    df: DataFrame,
    values: ColumnOrName,
    k: int,
    standardize: bool,
    ddof: int,
    rtol: float = 0.0,
    expand: Expansion = np.asarray,
    key_columns: Sequence[str] = (),
) -> PrincipalAxes:
    """Compute the top ``k`` principal axes of finite vectors, or fewer if fewer can have nonzero variance.

    The solver may stop once each variance is guaranteed to be within relative tolerance ``rtol`` of an exact
    component's. Whenever it stops, the axes are orthogonal and their projections uncorrelated. ``expand`` maps the
    vectors to features; only the vectors are cached, on disk. ``key_columns`` are used to partition the rows.
    """
    with PackedVectors(df, values, key_columns) as blocks:
        if (
            stats := blocks.expanded(expand, PACKED_CELLS).total(
                _Columns.of, _Columns.merged
            )
        ) is None:
            return PrincipalAxes(
                np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0), 0.0
            )
        if not np.isfinite(stats.squares).all():
            raise FitError("the vectors must be finite")
        varies = stats.low < stats.high
        dof = max(stats.n - 1, 1)
        scale = varies / np.sqrt(
            np.where(varies & standardize, stats.squares / max(stats.n - ddof, 1), 1)
        )
        centre = partial(_expand_and_center, expand, stats.mean)
        n_features = len(scale)
        k = min(k, int(varies.sum()), stats.n - 1)
        # A chunk smaller than its partial result would cost more to merge than to compute.
        centred = blocks.expanded(
            centre, max(PACKED_CELLS, n_features * (k + OVERSAMPLING))
        )
        if (
            rtol
            or n_features**2 > MAX_SCATTER_CELLS
            or stats.n < TALL_ROWS_PER_FEATURE * n_features
        ):
            axes = _search(centred, _scatter_matmul, scale, k, rtol)
        else:
            n_stripes = math.ceil(n_features / STRIPE_FEATURES)
            with blocks.summed(
                partial(_scatter_stripes, centre, n_features), n_stripes
            ) as stripes:
                axes = _search(stripes, _stripe_matmul, scale, k, rtol)
        axes, sum_squares = _decorrelate_axes(centred, scale, axes)
    return PrincipalAxes(
        stats.mean, scale, axes, sum_squares / dof, stats.squares @ scale**2 / dof
    )


def _expand_and_center(
    expand: Expansion, mean: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Expand the values and centre them in place, copying first if ``expand`` returns a view of the stored values."""
    centred = np.require(expand(values), float, ["OWNDATA", "WRITEABLE"])
    centred -= mean
    return centred


class _Columns(NamedTuple):
    """Per-feature mean, sum of squared deviations, minimum and maximum."""

    n: int
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def of(block: Arrays) -> "_Columns":
        rows = block["values"]
        return _Columns(
            len(rows),
            rows.mean(axis=0),
            len(rows) * rows.var(axis=0),
            rows.min(axis=0),
            rows.max(axis=0),
        )

    def merged(self, other: "_Columns") -> "_Columns":
        n = self.n + other.n
        delta = other.mean - self.mean
        sum_squares = self.squares + other.squares + delta**2 * (self.n * other.n / n)
        bounds = np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        return _Columns(n, self.mean + delta * (other.n / n), sum_squares, *bounds)


def _search(
    blocks: Blocks, matmul: Callable, scale: np.ndarray, k: int, rtol: float
) -> np.ndarray:
    """Find the top ``k`` eigenvectors of the scaled scatter matrix.

    ``matmul`` returns one block's contribution to a product with the unscaled matrix.
    """
    n_features = len(scale)
    width = k + OVERSAMPLING
    scale = scale[:, None]
    require_at_most(
        n_features * min(n_features, width * BASIS_BLOCKS),
        MAX_BASIS_CELLS,
        "cells in the basis; lower k",
    )
    basis = products = np.empty((n_features, 0))
    residuals = np.random.default_rng(DEFAULT_SEED).normal(size=(n_features, width)) * (
        scale != 0
    )
    for _ in range(MAX_PASSES):
        new_vectors = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack(
            [products, scale * blocks.total(partial(matmul, scale * new_vectors))]
        )
        eigvals, eigvecs = (
            np.flip(ascending, axis=-1)
            for ascending in np.linalg.eigh(basis.T @ products)
        )
        top_eigvecs = eigvecs[:, :width]
        residuals = products @ top_eigvecs - basis @ top_eigvecs * eigvals[:width]
        if (
            np.linalg.norm(residuals[:, :k], axis=0)
            <= np.maximum(TOLERANCE * eigvals[0], rtol * eigvals[:k])
        ).all():
            return basis @ top_eigvecs[:, :k]
        if basis.shape[1] >= width * BASIS_BLOCKS:
            basis, products = (
                matrix @ eigvecs[:, : width * RESTART_BLOCKS]
                for matrix in (basis, products)
            )
    raise FitError(f"the leading directions did not settle in {MAX_PASSES} passes")


def _scatter_matmul(directions: np.ndarray, block: Arrays) -> np.ndarray:
    return ((block["values"] @ directions).T @ block["values"]).T


def _scatter_stripes(
    centre: Expansion, features: int, blocks: Iterable[Arrays]
) -> list[np.ndarray]:
    """Compute the blocks' scatter matrix as row stripes, each spanning from the diagonal to the last column."""
    offsets = range(0, features, STRIPE_FEATURES)
    stripes = [
        np.zeros((min(STRIPE_FEATURES, features - start), features - start))
        for start in offsets
    ]
    buffer = np.empty(stripes[0].size)
    for rows in (
        chunk["values"]
        for block in blocks
        for chunk in iter_expanded_chunks(centre, block)
    ):
        for start, stripe in zip(offsets, stripes, strict=True):
            trailing = rows[:, start:]
            stripe += np.matmul(
                trailing[:, : len(stripe)].T,
                trailing,
                out=buffer[: stripe.size].reshape(stripe.shape),
            )
    return stripes


def _stripe_matmul(
    directions: np.ndarray, numbered: tuple[int, np.ndarray]
) -> np.ndarray:
    """Return the contribution of one stripe and its transpose to the scatter matrix times ``directions``."""
    index, stripe = numbered
    start = index * STRIPE_FEATURES
    product = np.zeros(directions.shape)
    end = start + len(stripe)
    product[start:end] = stripe @ directions[start:]
    product[end:] = stripe[:, len(stripe) :].T @ directions[start:end]
    return product


def _decorrelate_axes(
    blocks: Blocks, scale: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``axes`` rotated so that their projections are uncorrelated, and the projections' sums of squares."""
    _, singular_values, vt = np.linalg.svd(
        blocks.total(partial(_qr_r_factor, scale[:, None] * axes), _merge_r_factors)
    )
    return axes @ vt.T, singular_values**2


def _qr_r_factor(directions: np.ndarray, block: Arrays) -> np.ndarray:
    return np.linalg.qr(block["values"] @ directions, mode="r")


def _merge_r_factors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([left, right]), mode="r")
