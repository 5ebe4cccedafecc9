"""Expressions for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, split, trim, when

from fitloom.functions.columns import ColumnOrName, as_column

DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
WHITESPACE_CHARS = r" \t\r\n"


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is empty or contains only spaces."""
    return trim(text) == ""


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal string, or return null. Stricter than a cast: rejects exponents, plus signs and NaN."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def tokenize(text: ColumnOrName) -> Column:
    """Split text into non-empty tokens on spaces, tabs and line breaks. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITESPACE_CHARS}]+"), "")


def has_tokens(text: ColumnOrName) -> Column:
    return as_column(text).rlike(f"[^{WHITESPACE_CHARS}]")
