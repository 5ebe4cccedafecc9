"""Small test corpora. All texts are synthetic."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fitloom.plans.bounded import create_small_dataframe

SYLLABLES = ["th", "er", "on", "an", "ré", "ing", "ü", "st"]
# Column names that collide with the operators' output or intermediate columns, or that require quoting.
CONFLICTING_COLUMNS = (
    "id key ids row size digest version count bucket label score kept spans sketch n_words first payload draw a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = np.random.default_rng(seed)
    words = [
        "".join(rng.choice(SYLLABLES, size)) for size in rng.integers(1, 5, n_words)
    ]
    return "".join(
        word + separator
        for word, separator in zip(
            words, rng.choice([" "] * 9 + [", ", ".\n"], n_words)
        )
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "a b c a b c a b\n\nx y\nx y\n x y\n#1 <b> | 50% & $*",
    "no\xa0break \xa0 wide  space\x85 \x1c end 　\n",
    "İstanbul ΟΔΟΣ ǅ K 漢字とかな 👩‍💻 é ́x \x00 ￿",
    "it's   they'll 'd\n\n\n  1,234.5 a.'s end<|endoftext|>  <|endoftext|> <|startoftext|>x",
    "z" * 5_000,
    "漢字かな交じり文" * 400,
    "again and " * 3_000,
    generate_text(0, 30_000),
    generate_text(1, 80),
    generate_text(1, 80),
]
# The edge-case texts, plus rows with null IDs, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    *((2**40 - 7 * index, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (doc_id, generate_text(seed, 70))
        for doc_id, seed in [(None, 2), (None, 2), (-5, 3), (-5, 3), (6, 4), (6, 5)]
    ),
]


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *(
            when(col("doc_id") % 2 == 0, name).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )
