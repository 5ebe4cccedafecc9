"""Scaled sketches: every shingle hash below a fixed fraction of the hash range (Irber et al. 2022).

A sketch grows with its text, and every text keeps or drops a given shingle alike. So the sketch of a union is the
union of the sketches, and a short text can be found inside a very long one, which sketches of a fixed size
cannot do. Sketches are sorted arrays of ``bigint``. Everything here is built-in expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    col,
    conv,
    count,
    explode,
    explode_outer,
    lower,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fitloom.functions.columns import ColumnOrName
from fitloom.llm.text import (
    SHINGLE_WORDS,
    hash_elements,
    bind_once,
    null_to_empty,
    map_sliding_windows,
    words,
)
from fitloom.plans.joins import join_summary

DEFAULT_SCALE = 8


def sketch(
    text: ColumnOrName, scale: int = DEFAULT_SCALE, width: int = SHINGLE_WORDS
) -> Column:
    """The distinct hashes of lower-case word shingles that lie in the lowest ``1 / scale`` of the 63-bit range.

    A text of fewer than ``width`` words is one shingle. A null or empty text has the empty sketch, and a short
    one may too. Equal texts have equal sketches, and texts of any length are read whole.
    """

    def shingles(tokens: Column) -> Column:
        is_short = size(tokens).between(1, width - 1)
        return when(is_short, array(_hash_shingle(tokens))).otherwise(
            map_sliding_windows(tokens, width, _hash_shingle)
        )

    every = bind_once(hash_elements(words(lower(text))), shingles)
    return sort_array(
        array_distinct(F.filter(every, lambda digest: digest <= (2**63 - 1) // scale))
    )


def with_sketch(
    docs: DataFrame,
    text: str = "text",
    output: str = "sketch",
    scale: int = DEFAULT_SCALE,
) -> DataFrame:
    """Add every row's sketch, replacing a column of that name. Repeated rows stay, and no rows give no rows."""
    return docs.withColumn(output, sketch(text, scale))


def merge(left: ColumnOrName, right: ColumnOrName) -> Column:
    """The sketch of all shingles of two texts."""
    return sort_array(array_union(left, right))


def containment(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """The estimated share of ``part``'s shingles that ``whole`` has too. An empty ``part`` allows no estimate: null."""
    return try_divide(size(array_intersect(part, whole)), size(part))


def fingerprint(text: ColumnOrName, scale: int = DEFAULT_SCALE) -> Column:
    """The text's ``sketch`` or, if that is empty, one negative hash of the whole text, which no sketch holds.

    So every text has a ``containment``. For one too short for a sketch it is 1 in an equal text and 0 in all others.
    """
    whole = array(-1 - _hash_shingle(null_to_empty(text)))
    return bind_once(
        sketch(text, scale),
        lambda hashes: when(size(hashes) > 0, hashes).otherwise(whole),
    )


def serialize_sketch(hashes: ColumnOrName) -> Column:
    """A sketch or a fingerprint as comma-joined signed numbers in base 36."""
    return array_join(
        transform(hashes, lambda digest: conv(digest.cast("string"), 10, -36)), ","
    )


def merge_sketches_by_group(
    sketches: DataFrame, by: Sequence[str] = (), column: str = "sketch"
) -> DataFrame:
    """The merged sketch of each group, as a row per ``hash``, so that no group has to fit in a cell or a task.

    Null is a group like any other. Null, empty and repeated sketches add nothing, and no rows give no rows.
    """
    return sketches.select(*by, explode(column).alias("hash")).distinct()


def estimate_containment(
    sketches: DataFrame,
    merged: DataFrame,
    doc_id: str = "doc_id",
    column: str = "sketch",
) -> DataFrame:
    """Per id, the estimated share of its shingles in a collection that ``merge_groups`` merged.

    A null or empty sketch gives 0, and so does an empty collection. Rows that share an id, or that have none, are
    pooled. No rows give no rows.
    """
    hashes = sketches.select(
        col(doc_id).alias("id"), explode_outer(column).alias("hash")
    )
    known = hashes.groupBy("hash").count().join(merged, "hash", "left_semi")
    marked = join_summary(
        hashes.filter("hash is not null"), known, ["hash"], "count", "left"
    )
    every = marked.unionByName(hashes.filter("hash is null"), allowMissingColumns=True)
    return every.groupBy(col("id").alias(doc_id)).agg(
        (count("count") / count("*")).alias("containment")
    )


def _hash_shingle(*tokens: Column) -> Column:
    return shiftrightunsigned(xxhash64(*tokens), 1)
