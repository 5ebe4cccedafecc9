"""Vocabulary construction, token encoding and token lookups."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from fitloom.functions.columns import ColumnOrName, as_column, nested_literal
from fitloom.functions.text import tokenize
from fitloom.operators.frequent import frequent_counts
from fitloom.operators.prepare import recode
from fitloom.plans.arrays import from_ragged
from fitloom.plans.bounded import collect_at_most, create_small_dataframe
from fitloom.plans.joins import join_summary
from fitloom.plans.lineage import stage_table
from fitloom.plans.parallel import repartition_small_input
from fitloom.plans.ranges import RangePartitionedWindow

END, UNKNOWN = 0, 1
END_TOKEN = "<EOS>"
RESERVED = {END_TOKEN: END, "<UNK>": UNKNOWN}
# Spark scans map literals linearly; above this size a hash lookup in Arrow is faster.
MAP_LOOKUP_TOKENS = 256


@dataclass(frozen=True)
class Vocabulary:
    """A model's tokens in id order, starting with the reserved tokens."""

    tokens: Sequence[str]

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as an array of token ids, mapping out-of-vocabulary tokens to <UNK>."""
        if len(self.tokens) <= MAP_LOOKUP_TOKENS:
            id_map = nested_literal(
                {token: idx for idx, token in enumerate(self.tokens)}, "map<string,int>"
            )
            return transform(
                tokenize(text),
                lambda token: coalesce(try_element_at(id_map, token), lit(UNKNOWN)),
            )
        known_tokens = pa.array(self.tokens)

        def encode_batch(token_lists: pa.Array) -> pa.Array:
            token_ids = pc.index_in(token_lists.flatten(), known_tokens).fill_null(
                UNKNOWN
            )
            return from_ragged(token_ids, token_lists.value_lengths().to_numpy())

        return arrow_udf(encode_batch, "array<int>")(tokenize(text))

    def spell(self, token_id: ColumnOrName) -> Column:
        return get(
            nested_literal(list(self.tokens), "array<string>"), as_column(token_id)
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids into a space-separated string."""
        return array_join(transform(ids, lambda token_id: self.spell(token_id)), " ")


def concat_with_eos(*sequences: ColumnOrName) -> Column:
    """Concatenate token id arrays, appending <EOS> to each."""
    return concat(
        *(segment for sequence in sequences for segment in (sequence, array(lit(END))))
    )


def next_token_pairs(
    df: DataFrame, ids: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode each sequence into one (``position``, ``token_id``, ``next_id``) row per pair of adjacent tokens."""
    num_pairs = greatest(size(ids) - 1, lit(0))
    pairs = arrays_zip(
        F.slice(ids, 1, num_pairs).alias("token_id"),
        F.slice(ids, 2, num_pairs).alias("next_id"),
    )
    return df.select(
        *keep_columns, posexplode(pairs).alias("position", "_pair")
    ).select(*keep_columns, "position", "_pair.*")


def build_vocabulary(
    df: DataFrame, text: str, max_size: int | None = None
) -> DataFrame:
    """Count the ``occurrences`` of each ``token`` in a corpus and assign a ``token_id`` by descending frequency.

    Reserved tokens keep their ids, and ties are broken by code point order. With ``max_size``, exactly the ids below
    it are returned. The remaining tokens are counted towards <UNK> and are never shuffled.
    """
    tokens = repartition_small_input(df.select(text)).select(
        explode(tokenize(text)).alias("token")
    )
    if max_size is None:
        return _assign_token_ids(tokens.withColumn("occurrences", lit(1)))
    if max_size < len(RESERVED):
        raise ValueError(
            f"a vocabulary has at least the {len(RESERVED)} reserved tokens"
        )
    counts, total = frequent_counts(tokens, "token", max_size, also=list(RESERVED))
    vocabulary = stage_table(
        _assign_token_ids(counts).filter(col("token_id") < max_size)
    )
    oov_count = when(
        col("token_id") == UNKNOWN,
        total - vocabulary.agg(F.sum("occurrences")).first()[0],
    ).otherwise(0)
    return vocabulary.withColumn("occurrences", col("occurrences") + oov_count)


def look_up_tokens(
    df: DataFrame, lookup_df: DataFrame, key: str, frequency: str
) -> DataFrame:
    """Left join a materialised vocabulary or embedding table on ``key``, which is the token or its id.

    Unmatched keys get nulls. The lookup table can be of any size; its most frequent tokens are broadcast.
    """
    return join_summary(df, lookup_df, [key], frequency, how="left")


def count_text_pairs(
    df: DataFrame, text: str, vocabulary: DataFrame, count_first: bool = False
) -> DataFrame:
    """Count the ``occurrences`` of each (``token_id``, ``next_id``) bigram, using a vocabulary table of any size.

    <EOS> is appended to each text that has tokens, and out-of-vocabulary tokens map to <UNK>. ``count_first``
    aggregates the bigrams before the join so that each is looked up once, which suits a vocabulary that covers every
    token and is too large to broadcast.
    """
    sequences = repartition_small_input(df.select(text)).select(
        array_append(tokenize(text), END_TOKEN).alias("tokens")
    )
    pairs = next_token_pairs(sequences, "tokens").drop("position")
    pairs = (
        stage_table(pairs.groupBy(*pairs.columns).count())
        if count_first
        else pairs.withColumn("count", lit(1))
    )
    for join_key in ("token_id", "next_id"):
        lookup_df = vocabulary.select("token", "token_id", "occurrences").toDF(
            join_key, "_id", "_occurrences"
        )
        pairs = look_up_tokens(pairs, lookup_df, join_key, "_occurrences")
        pairs = pairs.withColumn(join_key, coalesce("_id", lit(UNKNOWN))).drop(
            "_id", "_occurrences"
        )
    return pairs.groupBy("token_id", "next_id").agg(F.sum("count").alias("occurrences"))


def embed_tokens(
    df: DataFrame, lookup_df: DataFrame, key: str, frequency: str
) -> DataFrame:
    """Join like ``look_up_tokens``, but fall back to the entire <UNK> row, key included, for unmatched keys."""
    (unk_row,) = collect_at_most(
        lookup_df.filter(col("token_id") == UNKNOWN), 1, "rows for <UNK>"
    )
    is_known = isnotnull(frequency)
    filled = {
        name: when(is_known, col(name)).otherwise(lit(unk_row[name]))
        for name in lookup_df.columns
    }
    return look_up_tokens(df, lookup_df, key, frequency).withColumns(filled)


def _assign_token_ids(token_counts: DataFrame) -> DataFrame:
    reserved = create_small_dataframe(
        token_counts.sparkSession,
        [(token, 0) for token in RESERVED],
        "token string, occurrences int",
    )
    counts = stage_table(
        token_counts.unionByName(reserved)
        .groupBy("token")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    is_reserved = col("token").isin(*RESERVED)
    window = RangePartitionedWindow(
        counts.filter(~is_reserved).withColumn("rarity", -col("occurrences")),
        ["rarity", "token"],
    )
    regular_tokens = window.with_columns(
        token_id=window.row_number() + len(RESERVED) - 1
    ).drop("rarity")
    reserved_tokens = counts.filter(is_reserved).withColumn(
        "token_id", recode("token", RESERVED)
    )
    return regular_tokens.unionByName(reserved_tokens).select(
        "token", "token_id", "occurrences"
    )
