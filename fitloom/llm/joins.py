"""Joins that avoid shuffling wide rows, such as full document texts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from fitloom.llm.text import temp_column_name
from fitloom.plans.joins import MAX_BROADCAST_BYTES, estimate_row_bytes
from fitloom.plans.lineage import checkpoint

MAX_BLOOM_FILTER_WORDS = 2**21
KEYS_PER_WORD = 4


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not.

    Uses a blocked Bloom filter sized for about ``num_keys`` keys, with four bits per key in a single 64-bit word.
    The filter is broadcast as a table of at most ``MAX_BLOOM_FILTER_WORDS`` words. Exceeding its capacity only
    increases the false positive rate.
    """
    num_words = min(num_keys // KEYS_PER_WORD + 1, MAX_BLOOM_FILTER_WORDS)
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_index = pmod(key_hash, lit(num_words))
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (_bit_mask(key_hash, offset) for offset in range(40, 64, 6)),
    )
    index_col = temp_column_name()
    bits_col = temp_column_name()
    bloom_filter = broadcast(
        checkpoint(
            keys.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(bits_col))
        )
    )
    might_contain = (col(index_col) == word_index) & (
        col(bits_col).bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def join_with_minimal_shuffle(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Run an inner, left, semi or anti join against a narrow ``right`` table, which should be cheap to rescan.

    ``right`` is broadcast if its estimated size fits in ``broadcast_bytes``. Otherwise ``left`` is prefiltered with
    a Bloom filter, so only the rows that may match are shuffled.
    """
    row_count, size_bytes = right.agg(count("*"), F.sum(estimate_row_bytes())).first()
    if (size_bytes or 0) <= broadcast_bytes:
        return left.join(broadcast(right), list(by), how)
    candidates, unmatched = split_by_bloom_filter(left, right.select(*by), row_count)
    joined = candidates.join(right, list(by), how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def _bit_mask(key_hash: Column, offset: int) -> Column:
    """Return a 64-bit mask with one bit set, selected by the six bits of ``key_hash`` starting at ``offset``."""
    position = shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)
