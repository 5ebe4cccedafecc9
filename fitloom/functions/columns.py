"""Helpers for building column expressions."""

import json
import math
import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, when
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def is_finite(*columns: ColumnOrName) -> Column:
    """Return true where no column is null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return all_of(
        F.abs(as_column(column).cast("double")) < math.inf for column in columns
    )


def finite_or_null(column: ColumnOrName) -> Column:
    return when(is_finite(column), as_column(column))


def vector(columns: Iterable[ColumnOrName]) -> Column:
    """Combine the columns into a single ``array<double>`` column."""
    return F.array(*columns).cast("array<double>")


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Convert a nested list, dict or NumPy array to a single literal, avoiding one expression per element."""
    return from_json(
        lit(json.dumps(value, default=lambda array: array.tolist())), data_type
    )
