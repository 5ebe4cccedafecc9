"""Evenly spaced grids for model scoring."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct


@dataclass(frozen=True)
class Axis:
    """A grid axis with the values ``start + index * step`` for ``index`` in ``range(points)``."""

    name: str
    start: float
    step: float
    points: int

    @classmethod
    def by_count(cls, name: str, start: float, end: float, n_points: int) -> Self:
        """Create an axis of ``n_points`` evenly spaced values, including both endpoints."""
        return cls(name, start, (end - start) / max(n_points - 1, 1), n_points)

    @classmethod
    def by_step(cls, name: str, start: float, end: float, step: float) -> Self:
        """Create an axis from ``start`` to ``end`` (exclusive) in increments of ``step``."""
        estimate = math.ceil((end - start) / step)
        n_points = next(
            count
            for count in range(max(estimate - 1, 0), estimate + 2)
            if start + count * step >= end
        )
        return cls(name, start, step, n_points)


def build_axes_by_step(
    df: DataFrame, columns: Sequence[str], step: float, pad: float
) -> list[Axis]:
    """Build one axis per column over ``[min - pad, max + pad)``. The axes are empty if ``df`` has no rows."""
    bounds = df.agg(
        *(struct(F.min(name) - pad, F.max(name) + pad) for name in columns)
    ).first()
    return [
        Axis.by_step(name, low or 0, high or 0, step)
        for name, (low, high) in zip(columns, bounds, strict=True)
    ]


def build_axes_by_count(
    df: DataFrame, columns: Sequence[str], n_points: int
) -> list[Axis]:
    """Build one axis per column with ``n_points`` values from its min to its max, so outliers do not add points."""
    n_rows, *bounds = df.agg(
        F.count("*"), *(struct(F.min(name), F.max(name)) for name in columns)
    ).first()
    ranges = zip(columns, bounds, strict=True)
    return [
        Axis.by_count(name, low or 0, high or 0, n_points if n_rows else 0)
        for name, (low, high) in ranges
    ]


def build_scoring_grid(spark: SparkSession, axes: Sequence[Axis]) -> DataFrame:
    """Generate the Cartesian product of the axes in parallel, with a value and ``<name>_index`` column per axis."""
    stride = math.prod(axis.points for axis in axes)
    grid_df = spark.range(stride)
    for axis in axes:
        stride //= max(axis.points, 1)
        index = expr(f"int(id div {stride} % {axis.points})")
        grid_df = grid_df.withColumns(
            {
                f"{axis.name}_index": index,
                axis.name: axis.start + index * float(axis.step),
            }
        )
    return grid_df.drop("id")
