"""License detection using phrase matching and an exact containment join of text blocks with license notices.

Tokens are word bigrams, so matching is sensitive to word order but ignores case, punctuation and line wrapping.
Blocks overlap by half, so every notice is fully contained in at least one block. Texts are scanned once with
built-in expressions, and only tokens that occur in a notice are passed downstream.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fitloom.functions.columns import all_of
from fitloom.llm.license_notices import LICENSE_PHRASES, NOTICE_TEMPLATES
from fitloom.llm.set_join import MAX_TEMPLATE_TOKENS, containment_join
from fitloom.llm.text import bind_once, lower_ascii, map_sliding_windows, words
from fitloom.plans.bounded import require_at_most, create_small_dataframe
from fitloom.plans.lineage import stage_table
from fitloom.plans.parallel import repartition_small_input

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_WORDS = 256
MIN_CONTAINMENT_PERCENT = 80


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    templates: Sequence[tuple[str, str]] = NOTICE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    percent: int = MIN_CONTAINMENT_PERCENT,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return one row per input row with the licenses that its text mentions by name or quotes.

    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of ``phrases`` matches, their minimum
      and maximum zero-based word offsets (null if there are none), and their labels.
    - ``matches``: the blocks, identified by starting word offset, that contain at least ``percent`` percent of the
      tokens of a (label, notice) template.
    - ``labels``: the distinct labels of all phrase and template matches, sorted and comma-separated.
    - ``score``: the highest containment among ``matches``, or 0 if there are none.

    A null or empty text has no words and no labels, and texts are never truncated. Rows with null or duplicate ids
    are scanned independently. Every template that meets the threshold is reported, including ties. Other columns
    are ignored, and empty input produces empty output.
    """
    stride = block_words // 2
    tokens = [
        (idx, token)
        for idx, (_, notice) in enumerate(templates)
        for token in _tokenize_notice(notice, stride)
    ]
    require_at_most(len(tokens), MAX_TEMPLATE_TOKENS, "template tokens")

    def scan_words(doc_words: Column) -> Column:
        hits = _filter_known_tokens(doc_words, sorted({token for _, token in tokens}))
        return struct(
            size(doc_words).alias("n_words"),
            _find_phrase_matches(doc_words, phrases).alias("places"),
            hits.alias("hits"),
        )

    texts = repartition_small_input(
        docs.select(col(doc_id).alias("id"), col(text).alias("text"))
    )
    parsed = texts.select(
        "id",
        bind_once(words(lower_ascii("text"), WORD_PATTERN), scan_words).alias("found"),
    )
    scanned = stage_table(
        parsed.select("id", "found.*").withColumn("row", monotonically_increasing_id())
    )

    stride_index = floor(col("at") / stride)
    block = explode(sequence(greatest(stride_index - 1, lit(0)), stride_index)).alias(
        "block"
    )
    block_tokens = scanned.select("row", inline("hits")).select("row", block, "token")
    template_tokens = create_small_dataframe(
        docs.sparkSession, tokens, "template int, token string"
    )
    pairs = containment_join(block_tokens, ["row", "block"], template_tokens, percent)

    label = lit([label for label, _ in templates]).cast("array<string>")[
        col("template")
    ]
    match = struct(
        (col("block") * stride).alias("word"), label.alias("label"), "containment"
    )
    matches_per_row = pairs.groupBy("row").agg(
        sort_array(collect_set(match)).alias("matches")
    )
    matches = coalesce("matches", array())
    phrase_matches = col("places")
    return scanned.join(matches_per_row, "row", "left").select(
        col("id").alias(doc_id),
        col("n_words").cast("bigint"),
        size(phrase_matches).cast("bigint").alias("n_base"),
        array_min(phrase_matches["at"]).cast("bigint").alias("first_word"),
        array_max(phrase_matches["at"]).cast("bigint").alias("last_word"),
        _format_labels(phrase_matches["label"]).alias("base_labels"),
        _format_labels(concat(phrase_matches["label"], matches["label"])).alias(
            "labels"
        ),
        coalesce(array_max(matches["containment"]), lit(0.0)).alias("score"),
        matches.alias("matches"),
    )


def _tokenize_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _tokenize_notice(notice: str, stride: int) -> list[str]:
    notice_words = _tokenize_words(notice)
    if not 2 <= len(notice_words) <= stride:
        raise ValueError(
            f"a notice needs from 2 words to half a block ({stride}), not {len(notice_words)}"
        )
    return sorted({" ".join(pair) for pair in pairwise(notice_words)})


def _filter_known_tokens(doc_words: Column, vocabulary: Sequence[str]) -> Column:
    tokens = map_sliding_windows(
        doc_words, 2, lambda first, second: concat(first, lit(" "), second)
    )
    hits = transform(
        tokens,
        lambda t, pos: when(
            t.isin(vocabulary), struct(pos.alias("at"), t.alias("token"))
        ),
    )
    return array_compact(hits)


def _find_phrase_matches(doc_words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the word offset and label of each phrase match, skipping phrases whose first word is not in the text."""

    def find_phrase(phrase: Sequence[str], label: str) -> Column:
        def match_at(word: Column, pos: Column) -> Column:
            rest_matches = all_of(
                get(doc_words, pos + k) == term
                for k, term in enumerate(phrase[1:], start=1)
            )
            return when(
                (word == phrase[0]) & rest_matches,
                struct(pos.alias("at"), lit(label).alias("label")),
            )

        matches = array_compact(transform(doc_words, match_at))
        return when(array_contains(doc_words, phrase[0]), matches).otherwise(array())

    empty = array().cast("array<struct<at: int, label: string>>")
    return concat(
        empty,
        *(
            find_phrase(_tokenize_words(phrase), label)
            for phrase, label in phrases.items()
        ),
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
