"""Tests for data preparation, encoding, profiling, ordering and scoring grids."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, concat
from pytest import approx

from fitloom.operators import ordering, prepare, profile
from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.grids import Axis, build_scoring_grid
from fitloom.operators.scaling import Scaler
from fitloom.plans.bounded import create_small_dataframe
from tests.helpers import create_df_from_arrays


@pytest.fixture(scope="module")
def rows(spark):
    values = [
        (1, "a b", "?", 10, 1.5),
        (2, "?", " 2 ", 0, None),
        (3, None, "x", 9, -4.0),
    ]
    return create_small_dataframe(
        spark, values, "id int, name string, amount string, code int, x double"
    )


def collect_column(df, expression) -> list:
    return [value for _, value in sorted(df.select("id", expression).collect())]


def test_rename_columns(rows):
    assert prepare.rename_columns(rows, list("abcde")).columns == list("abcde")
    assert prepare.rename_columns(rows, {"id": "x", "x": "id"}).columns == [
        "x",
        "name",
        "amount",
        "code",
        "id",
    ]
    with pytest.raises(KeyError):
        prepare.rename_columns(rows, {"absent": "other"})


def test_select_features(rows):
    selected_df = prepare.select_features(rows, keep=["id"], drop=["name", "amount"])
    assert collect_column(selected_df, "features") == [
        [10.0, 1.5],
        [0.0, None],
        [9.0, -4.0],
    ]


def test_sentinel_and_missing_value_handling(rows):
    cleaned_df = prepare.sentinel_to_null(
        prepare.sentinel_to_null(rows, "?"), {"code": 0}
    )
    assert collect_column(
        prepare.filter_incomplete_rows(cleaned_df, rows.columns), "missing_fields"
    ) == ["amount", "name,code,x", "name"]
    assert collect_column(prepare.drop_missing(cleaned_df, ["code", "x"]), "id") == [
        1,
        3,
    ]
    assert collect_column(prepare.fill_missing(cleaned_df, {"x": 0.0}), "x") == [
        1.5,
        0.0,
        -4.0,
    ]


def test_to_numeric_coerces_or_raises_on_invalid_values(rows):
    assert collect_column(
        prepare.to_numeric(rows, ["amount"], coerce=True), "amount"
    ) == [None, 2.0, None]
    with pytest.raises(Exception, match="amount is not a number"):
        prepare.to_numeric(rows, ["amount"]).collect()


def test_value_mapping(rows):
    assert collect_column(rows, prepare.recode("code", {0: "none"})) == [
        None,
        "none",
        None,
    ]
    assert collect_column(
        rows, prepare.recode("code", {0: "none"}, keep_unmapped=True)
    ) == ["10", "none", "9"]
    assert collect_column(rows, prepare.binarize("x")) == [1, None, 0]
    assert collect_column(rows, prepare.strictly_between("code", 0, 10)) == [
        False,
        False,
        True,
    ]
    assert collect_column(
        prepare.replace_text(rows, " ", "_"), concat("name", "amount")
    ) == ["a_b?", "?_2_", None]


def test_concat_filter_by_ids_and_left_join(rows):
    subset_df = rows.filter("id = 2")
    assert collect_column(prepare.concat_rows(rows, subset_df, subset_df), "id") == [
        1,
        2,
        2,
        2,
        3,
    ]
    assert collect_column(
        prepare.filter_by_ids(rows, subset_df.union(subset_df), "id"), "id"
    ) == [2]
    assert collect_column(
        prepare.filter_by_ids(rows, subset_df, "id", complement=True), "id"
    ) == [1, 3]
    assert collect_column(
        prepare.left_join_columns(rows.select("id"), subset_df, ["id"]), "code"
    ) == [None, 0, None]
    with pytest.raises(ValueError, match="both tables"):
        prepare.left_join_columns(rows, subset_df, ["id"])


def test_encoder_sorts_levels_by_native_type_and_round_trips(spark, rows):
    encoder = FeatureEncoder.fit(rows, ["code", "name"], ["x"])
    assert encoder.names == ["x", "code_0", "code_9", "code_10", "name_?", "name_a b"]
    assert encoder.against_baseline().names == ["x", "code_9", "code_10", "name_a b"]
    assert collect_column(rows, encoder.vector())[2] == [-4.0, 0, 1, 0, 0, 0]
    expanded = encoder.expand(np.array(collect_column(rows, encoder.compact()), float))
    assert np.array_equal(
        expanded,
        np.array(collect_column(rows, encoder.vector()), float),
        equal_nan=True,
    )
    assert collect_column(rows, encoder.code("name")) == [1, 0, None]
    assert FeatureEncoder.from_table(encoder.to_table(spark)) == encoder
    assert FeatureEncoder.fit(rows.filter("id < 3"), ["code", "name"]).unseen_levels(
        rows
    ).collect() == [("code", "9", 1)]


def test_categorical_without_levels_has_no_indicators(rows):
    encoder = FeatureEncoder.fit(rows.limit(0), ["code", "name"])
    assert rows.select(
        encoder.vector(), encoder.compact(), encoder.active_names()
    ).first() == ([], [None, None], [])


def test_profiles_include_columns_of_empty_table(rows):
    assert profile.profile(rows.limit(0), ["x"]).collect() == [
        ("x", "double", 0, 0, 0, None, None, 0)
    ]
    assert profile.approximate_profile(rows.limit(0), ["x"]).collect() == [
        ("x", 0, 0, None, None, None)
    ]


def test_z_score_handles_large_offsets_and_constant_columns(spark):
    df = create_df_from_arrays(
        spark, shifted=1e9 + np.array([1.0, 2.0, 3.0]), constant=[0.1, 0.1, math.nan]
    )
    scaler = Scaler.fit(df, ["shifted", "constant"])
    assert collect_column(df, scaler.z_score("shifted", ddof=1)) == approx([-1, 0, 1])
    assert collect_column(df, scaler.z_score("constant")) == [0.0, 0.0, None]


def test_sorting_and_ranking(rows):
    assert [row.id for row in ordering.sort_rows(rows, ["x"], "id").collect()] == [
        3,
        1,
        2,
    ]
    assert [
        (row.rank, row.x)
        for row in ordering.top_by_magnitude(rows, "x", "id", 5).collect()
    ] == [(1, -4), (2, 1.5)]
    head_tail_df = ordering.head_and_tail(rows.select("id"), ["id"], 2)
    assert sorted(head_tail_df.collect()) == [
        ("head", 1, 1),
        ("head", 2, 2),
        ("tail", 2, 2),
        ("tail", 3, 3),
    ]
    assert collect_column(ordering.mark_best(rows, "code", tolerance=1), "is_best") == [
        True,
        False,
        True,
    ]
    assert collect_column(
        ordering.mark_best(rows, "code", 1, prefer=[-col("id")]), "is_best"
    ) == [False, False, True]


@pytest.mark.parametrize("size", [1, 10, 60_000])
def test_quantiles_are_exact_with_many_ties(spark, size):
    values = np.random.default_rng(size).normal(size=size)
    probabilities = [0, 0.1, 0.25, 0.5, 0.75, 1]
    values[::3] = 0.1
    df = create_df_from_arrays(
        spark, x=np.r_[values, math.nan], unknown=np.full(size + 1, math.nan)
    )
    quantiles = ordering.compute_exact_quantiles(
        df, ["x", "id", "unknown"], probabilities
    )
    assert quantiles["x"] == approx(np.quantile(values, probabilities), abs=1e-14)
    assert (
        quantiles["id"] == approx(np.multiply(probabilities, size))
        and quantiles["unknown"] == [None] * 6
    )


def test_build_scoring_grid(spark):
    grid_df = build_scoring_grid(
        spark, [Axis.by_count("a", 0, 1, 3), Axis.by_step("b", 1, 2, 0.5)]
    )
    assert grid_df.select("a", "b").collect() == [
        (0, 1),
        (0, 1.5),
        (0.5, 1),
        (0.5, 1.5),
        (1, 1),
        (1, 1.5),
    ]
