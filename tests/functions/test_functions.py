import hashlib
import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, lit
from pytest import approx

from fitloom.functions import tails
from fitloom.functions.columns import nested_literal, is_finite
from fitloom.functions.randomness import random_digest, random_uniform, splitmix64
from fitloom.functions.text import has_tokens, parse_decimal, tokenize
from fitloom.functions.vectors import (
    cross_entropy,
    add_positional_encoding,
    soft_cross_entropy,
)


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    ("probability", "expected"),
    [
        (tails.normal_two_sided_p_value(-1.959963984540054), 0.05),
        (tails.t_two_sided_p_value(1.0, 1), 0.5),
        (tails.t_two_sided_p_value(2.228138851986274, 10), 0.05),
        (tails.t_two_sided_p_value(0.0, 5), 1.0),
        (tails.t_two_sided_p_value(1.959966356814107, 1e6), 0.05),
        (tails.t_two_sided_p_value(1.959963984540054, 1e12), 0.05),
        (tails.f_sf(3.0, 2, 10), (1 + 2 * 3.0 / 10) ** -5),
        (tails.chi_squared_sf(3.841458820694124, 1), 0.05),
        (tails.chi_squared_sf(11.070497693516351, 5), 0.05),
        (tails.chi_squared_sf(31.410432844230918, 20), 0.05),
    ],
)
def test_tail_probabilities(probability, expected):
    assert probability == approx(expected, rel=1e-8)


def test_is_finite_handles_nan_infinity_and_null(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, *(is_finite(lit(value)) for value in values)) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_parse_decimal_accepts_only_plain_decimals(spark):
    texts = [" -1.50 ", "007", "1e3", "+1", "1.", "1\n", "", None]
    assert evaluate(spark, *(parse_decimal(lit(text)) for text in texts)) == [
        -1.5,
        7.0,
        *[None] * 6,
    ]


def test_tokenize_splits_only_on_spaces_tabs_and_line_breaks(spark):
    texts = [lit(text) for text in (" a\tb\r\nc d\x0be ", " \n", None)]
    assert evaluate(spark, *map(tokenize, texts)) == [["a", "b", "c d\x0be"], [], []]
    assert evaluate(spark, *map(has_tokens, texts)) == [True, False, None]


def test_nested_literal_preserves_full_precision(spark):
    values = np.array([[0.1 + 0.2, 5e-324], [math.inf, -1 / 3]])
    assert evaluate(spark, nested_literal(values, "array<array<double>>")) == [
        values.tolist()
    ]


def test_cross_entropy_is_numerically_stable_for_large_logits(spark):
    logits = lit([1000.0, 1000.0, -1000.0])
    losses = evaluate(
        spark,
        cross_entropy(logits, lit(1)),
        soft_cross_entropy(logits, lit([0.0, 1.0, 0.0])),
    )
    assert losses == approx([math.log(2)] * 2)


def test_add_positional_encoding(spark):
    (encoded,) = evaluate(
        spark, add_positional_encoding(lit([0.0, 0.0, 1.0, 1.0]), lit(2), 4)
    )
    assert encoded == approx(
        [math.sin(2), math.cos(2), 1 + math.sin(0.02), 1 + math.cos(0.02)]
    )


def test_random_draws_are_reproducible_and_uniform(spark):
    assert evaluate(spark, random_digest(lit(7), 42)) == [
        hashlib.md5(b"42:7").hexdigest()
    ]
    assert spark.range(20_000).agg(avg(random_uniform("id", seed=1))).first()[
        0
    ] == approx(0.5, abs=0.01)
    draws = splitmix64(np.arange(20_000), np.array([[0], [1]])) / 2.0**64
    assert (
        draws.mean(axis=1) == approx([0.5, 0.5], abs=0.01)
        and abs(np.corrcoef(draws)[0, 1]) < 0.03
    )
