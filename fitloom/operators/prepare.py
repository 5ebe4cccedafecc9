"""Data cleaning and reshaping. Most operators are projections and filters, which Spark fuses into the scan stage."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    log2,
    nullif,
    raise_error,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from fitloom.functions.columns import (
    ColumnOrName,
    all_of,
    as_column,
    finite_or_null,
    vector,
)
from fitloom.functions.vectors import array_sum


def rename_columns(
    df: DataFrame, names: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Rename columns by position or by mapping. Unlike Spark, raise an error if a source column does not exist."""
    if not isinstance(names, Mapping):
        return df.toDF(*names)
    if unknown_columns := sorted(set(names) - set(df.columns)):
        raise KeyError(f"no such columns: {unknown_columns}")
    return df.toDF(*(names.get(name, name) for name in df.columns))


def select_features(
    df: DataFrame, keep: Sequence[str], drop: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns (e.g. id and label) and assemble the rest, except ``drop``, into ``features``."""
    feature_columns = [name for name in df.columns if name not in (*keep, *drop)]
    return df.select(*keep, vector(feature_columns).alias("features"))


def strictly_between(column: ColumnOrName, low: Any, high: Any) -> Column:
    """Return a range predicate that excludes both bounds."""
    return (as_column(column) > low) & (as_column(column) < high)


def sentinel_to_null(df: DataFrame, sentinels: Mapping[str, Any] | str) -> DataFrame:
    """Replace sentinel values with null, given one sentinel per column or a single string for all string columns."""
    if isinstance(sentinels, str):
        sentinels = dict.fromkeys(_string_columns(df), sentinels)
    return df.withColumns(
        {name: nullif(name, lit(value)) for name, value in sentinels.items()}
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def valid_code_or_null(value: Column, codes: Sequence[int]) -> Column:
    """Cast the value to ``int`` if it is in ``codes``, otherwise return null."""
    return when(value.isin(*codes), value.cast("int"))


def null_column_names(columns: Sequence[str]) -> Column:
    """Return an array with the names of the columns that are null in each row."""
    return array_compact(array(*(when(isnull(name), name) for name in columns)))


def filter_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, adding their names (``missing_fields``) and count (``n_missing``)."""
    missing_fields = col("missing_fields")
    incomplete_df = df.withColumn("missing_fields", null_column_names(columns)).filter(
        size(missing_fields) > 0
    )
    return incomplete_df.withColumns(
        {
            "missing_fields": array_join(missing_fields, ","),
            "n_missing": size(missing_fields),
        }
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.filter(all_of(map(isnotnull, columns)))


def fill_missing(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with a constant or an expression per column."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in values.items()}
    )


def to_numeric(
    df: DataFrame, columns: Sequence[str], coerce: bool = False
) -> DataFrame:
    """Parse string columns as doubles. Invalid values fail the job, or become null if ``coerce`` is set."""

    def parse_double(name: str) -> Column:
        number = col(name).try_cast("double")
        parse_error = raise_error(concat(lit(f"{name} is not a number: "), name))
        return (
            number if coerce else when(isnotnull(name), coalesce(number, parse_error))
        )

    return df.withColumns({name: parse_double(name) for name in columns})


def recode(
    column: ColumnOrName, mapping: Mapping[Any, Any], keep_unmapped: bool = False
) -> Column:
    """Replace values using a mapping.

    Unmapped values become null. With ``keep_unmapped`` they are kept, cast to string if any replacement is a string.
    """
    value = as_column(column)
    default = lit(None)
    if keep_unmapped:
        default = (
            value.cast("string")
            if any(isinstance(new, str) for new in mapping.values())
            else value
        )
    case_expr = when(lit(False), None)
    for old, new in mapping.items():
        case_expr = case_expr.when(value.eqNullSafe(old), new)
    return case_expr.otherwise(default)


def binarize(
    column: ColumnOrName, threshold: float = 0, labels: tuple[Any, Any] = (0, 1)
) -> Column:
    """Map values above the threshold to ``labels[1]`` and the rest to ``labels[0]``, preserving nulls."""
    value = as_column(column)
    return when(value > threshold, labels[1]).when(value <= threshold, labels[0])


def replace_text(
    df: DataFrame,
    old: str,
    new: str,
    columns: Sequence[str] | None = None,
    regex: bool = False,
) -> DataFrame:
    """Replace a substring or regex match in the given columns, defaulting to all string columns."""
    replace_fn = regexp_replace if regex else replace
    columns = _string_columns(df) if columns is None else columns
    return df.withColumns(
        {name: replace_fn(name, lit(old), lit(new)) for name in columns}
    )


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name: str,
    value: str,
    dtype: str,
) -> DataFrame:
    """Cast ``columns`` to ``dtype`` and unpivot them into (``ids``, ``name``, ``value``) rows, keeping nulls."""
    cast_df = df.select(*ids, *(col(column).cast(dtype) for column in columns))
    return cast_df.unpivot(list(ids), list(columns), name, value)


def log2_transform(values: ColumnOrName) -> Column:
    """Take the base-2 logarithm of each array element. Non-positive elements become null."""
    return transform(values, lambda value: log2(value))


def row_sum(values: ColumnOrName, start: int, length: int) -> Column:
    """Sum ``length`` array elements from the 1-based index ``start``, or return null if any is missing or non-finite."""
    elements = F.slice(values, start, length)
    return when(size(elements) == length, finite_or_null(array_sum(elements)))


def concat_rows(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def filter_by_ids(
    df: DataFrame, ids: DataFrame, key: str, complement: bool = False
) -> DataFrame:
    """Keep rows whose key is in ``ids`` (semi join) or, with ``complement``, is not in ``ids`` (anti join)."""
    return df.join(ids.select(key), key, "left_anti" if complement else "left_semi")


def left_join_columns(
    df: DataFrame, other: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``other`` on ``join_keys``, rejecting duplicate non-key columns. Unmatched rows get nulls."""
    if duplicate_columns := sorted(
        set(df.columns) & set(other.columns) - set(join_keys)
    ):
        raise ValueError(f"both tables have the columns {duplicate_columns}")
    return df.join(other, list(join_keys), "left")


def _string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]
