"""Quality filtering by how much likelier a text is under trusted text than under the raw corpus.

Both are multinomials over hashed unigrams and bigrams (Xie et al. 2023). Everything here is built-in
expressions: one scan counts the buckets, and a second one scores. No text is shuffled unless the trusted ids
outgrow a broadcast; then those texts are that a filter of the ids lets through.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fitloom.functions.columns import ColumnOrName, as_column, nested_literal
from fitloom.llm.joins import join_with_minimal_shuffle
from fitloom.llm.text import (
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    map_sliding_windows,
    with_struct_fields,
    words,
)
from fitloom.plans.arrays import to_arrays
from fitloom.plans.parallel import repartition_small_input

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"
TOKEN_PATTERN = r"\p{L}+|\S"

NUM_BUCKETS = 2**14
BIGRAM_HASH_MULTIPLIER = 2_654_435_761
SMOOTHING = 10.0
MIN_LOG_RATIO = -0.15


def text_statistics(text: ColumnOrName) -> Column:
    """A struct of counts over the whole text, and ``base_failed``: too few words, or mostly repeated ones.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines with a word that equal an earlier
    line, and ``n_repeat_words`` the words in three-word windows that occur more than once.
    """

    def verdict(found: Column, repeats: Column) -> Column:
        size = F.size(found).cast("bigint")
        counts = {
            "n_words": size,
            "word_chars": length(array_join(found, "")),
            "n_symbols": F.size(words(text, SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": repeats,
        }
        failed = (size < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * size)
        return struct(
            *(n.cast("bigint").alias(name) for name, n in counts.items()),
            failed.alias("base_failed"),
        )

    return bind_once(
        words(text),
        lambda found: bind_once(
            _count_repeated_words(found), lambda repeats: verdict(found, repeats)
        ),
    )


def ngram_buckets(text: ColumnOrName, buckets: int) -> Column:
    """The bucket of every unigram and bigram of tokens: lower-case runs of letters, and single other signs."""
    bigram = partial(_bigram_bucket, buckets)
    return bind_once(
        _unigram_buckets(text, buckets),
        lambda unigrams: concat(unigrams, map_sliding_windows(unigrams, 2, bigram)),
    )


@dataclass(frozen=True)
class QualityModel:
    """Per bucket, the logarithm of its probability in trusted text over that in the raw corpus."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        is_trusted: ColumnOrName,
        text: str = "text",
        buckets: int = NUM_BUCKETS,
        smoothing: float = SMOOTHING,
    ) -> Self:
        """Count every n-gram of ``docs``; the rows where ``is_trusted`` is true are also the target.

        The raw counts are scaled to the target's total and both get ``smoothing`` more per bucket, so a bucket
        with little evidence has a ratio near 1. Without trusted text all ratios are 1.
        """
        texts = repartition_small_input(
            docs.select(
                col(text).alias("text"), as_column(is_trusted).alias("is_trusted")
            )
        )
        # The buckets are those of ``ngram_buckets``; a row per token keeps them in generated code.
        split = texts.select("is_trusted", _tokenize("text").alias("tokens"))
        tokens = split.select(
            "*", posexplode_outer("tokens").alias("at", "token")
        ).filter("token is not null")
        own, before = (
            _token_bucket(buckets, token)
            for token in (col("token"), get("tokens", col("at") - 1))
        )
        ngram = explode(
            array(own, when(col("at") > 0, _bigram_bucket(buckets, before, own)))
        ).alias("bucket")
        counts = (
            tokens.select("is_trusted", ngram)
            .filter("bucket is not null")
            .groupBy("bucket")
        )
        found = to_arrays(
            counts.agg(
                F.count("*").alias("raw"), count_if("is_trusted").alias("target")
            ).toArrow()
        )
        expected = found["raw"] * (found["target"].sum() / max(found["raw"].sum(), 1))
        log_ratios = np.zeros(buckets)
        log_ratios[found["bucket"]] = np.log(
            (found["target"] + smoothing) / (expected + smoothing)
        )
        return cls(log_ratios)

    @classmethod
    def fit_to_ids(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> Self:
        """Like ``fit``, with the target given as a table of ids. Null and repeated ids in it are ignored."""
        marks = trusted.select(
            col(doc_id).alias("id"), lit(True).alias("is_trusted")
        ).distinct()
        texts = docs.select(col(doc_id).alias("id"), col(text).alias("text"))
        return cls.fit(
            join_with_minimal_shuffle(texts, marks, ["id"], "left"), "is_trusted"
        )

    def log_ratio(self, text: ColumnOrName) -> Column:
        """The text's log-likelihood ratio per n-gram; 0 if it has none."""
        weights = nested_literal(self.log_ratios.round(6), "array<double>")
        buckets = len(self.log_ratios)

        def mean(unigrams: Column) -> Column:
            def ending_at(own: Column, at: Column) -> Column:
                bigram = weights[_bigram_bucket(buckets, get(unigrams, at - 1), own)]
                return weights[own] + coalesce(bigram, lit(0.0))

            total = aggregate(
                transform(unigrams, ending_at),
                lit(0.0),
                lambda so_far, more: so_far + more,
            )
            return total / greatest(2 * F.size(unigrams) - 1, lit(1))

        return bind_once(_unigram_buckets(text, buckets), mean)

    def keeps(self, text: ColumnOrName, threshold: float = MIN_LOG_RATIO) -> Column:
        """True if the text passes the base rules and its log ratio reaches ``threshold``; never null.

        The threshold is a fixed ratio and not a quantile, so a corpus that is all like the target loses nothing.
        """
        return ~text_statistics(text)["base_failed"] & (
            self.log_ratio(text) >= threshold
        )

    def assess(
        self, docs: DataFrame, text: str = "text", threshold: float = MIN_LOG_RATIO
    ) -> DataFrame:
        """Add ``text_statistics``, ``log_ratio`` and ``kept`` to every row, replacing columns of those names.

        A null or empty text has zero counts and is not kept. Equal texts get equal verdicts, a ratio exactly at
        the threshold is kept, texts of any length are read whole, and an empty table gives an empty table.
        """
        scored = with_struct_fields(docs, text_statistics(text)).withColumn(
            "log_ratio", self.log_ratio(text)
        )
        return scored.withColumn(
            "kept", ~col("base_failed") & (col("log_ratio") >= threshold)
        )


def _tokenize(text: ColumnOrName) -> Column:
    return words(lower(text), TOKEN_PATTERN)


def _token_bucket(buckets: int, token: Column) -> Column:
    return pmod(xxhash64(token), lit(buckets))


def _bigram_bucket(buckets: int, first: Column, second: Column) -> Column:
    """From the buckets of its two tokens, which costs less than hashing them again."""
    return (first * BIGRAM_HASH_MULTIPLIER + second) % buckets


def _unigram_buckets(text: ColumnOrName, buckets: int) -> Column:
    return transform(_tokenize(text), lambda token: _token_bucket(buckets, token))


def _count_duplicate_lines(text: ColumnOrName) -> Column:
    lines = F.filter(
        F.split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(lines, lambda found: F.size(found) - F.size(array_distinct(found)))


def _count_repeated_words(found: Column) -> Column:
    """Sorting brings equal windows together; each of them then adds the words that the one before left uncovered."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (before["digest"] == window["digest"]) | (
                after["digest"] == window["digest"]
            )

        return sort_array(F.filter(ordered, has_twin)["at"])

    def covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(added, lit(0).cast("bigint"), lambda total, more: total + more)

    def count(windows: Column) -> Column:
        numbered = transform(
            windows, lambda digest, at: struct(digest.alias("digest"), at.alias("at"))
        )
        has_repeats = F.size(array_distinct(windows)) < F.size(windows)
        return when(
            has_repeats,
            bind_once(bind_once(sort_array(numbered), repeated_starts), covered),
        ).otherwise(0)

    return bind_once(map_sliding_windows(found, REPEAT_WINDOW), count)
