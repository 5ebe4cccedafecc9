"""Text helpers built from native Spark expressions. Each runs in time linear in the text length."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
    translate,
    xxhash64,
)

from fitloom.functions.columns import ColumnOrName

# In Spark regexes, whitespace means the space character and the ASCII range from tab to carriage return.
WORD_PATTERN = r"\S+"
SHINGLE_WORDS = 5


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of per element in higher-order functions."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``, by default words delimited by ASCII whitespace. Null gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def hash_elements(items: Column) -> Column:
    return transform(items, lambda item: xxhash64(item))


def map_sliding_windows(
    items: Column, width: int, combine: Callable[..., Column] = xxhash64
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` items, in order. Shorter input gives an empty array."""

    def map_windows(array: Column) -> Column:
        first_items = F.slice(array, 1, greatest(size(array) - width + 1, lit(0)))
        return transform(
            first_items,
            lambda first, idx: combine(
                first, *(array[idx + k] for k in range(1, width))
            ),
        )

    return bind_once(items, map_windows)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column with the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
