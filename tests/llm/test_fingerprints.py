import re

from pytest import approx

from fitloom.llm.fingerprints import (
    containment,
    estimate_containment,
    fingerprint,
    merge,
    merge_sketches_by_group,
    sketch,
    serialize_sketch,
    with_sketch,
)
from fitloom.plans.bounded import create_small_dataframe
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text


def test_sketch_contains_exactly_the_shingle_hashes_below_threshold(odd_docs, no_docs):
    sketches_df = with_sketch(odd_docs).withColumns(
        {"every": sketch("text", scale=1), "spelled": serialize_sketch("sketch")}
    )
    rows = sketches_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and with_sketch(no_docs).collect() == []
    for row in rows:
        assert len(row.every) == len(brute_force.get_shingles((row.text or "").lower()))
        assert row.sketch == [digest for digest in row.every if digest < 2**60]
        assert [
            int(digits, 36) for digits in row.spelled.split(",") if digits
        ] == row.sketch
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(sketches_df))


def test_containment_handles_unequal_text_lengths_and_merged_sketches(spark):
    excerpt = generate_text(1, 1_500)
    other = generate_text(2, 1_500)
    texts = [
        (
            excerpt,
            other,
            excerpt + other,
            generate_text(3, 20_000) + excerpt + generate_text(4, 20_000),
            None,
        )
    ]
    df = create_small_dataframe(
        spark,
        texts,
        "excerpt string, other string, half string, book string, none string",
    )
    sketches_df = df.select(*(fingerprint(name).alias(name) for name in df.columns))
    pairs = [
        ("excerpt", "book"),
        ("half", "book"),
        ("other", "book"),
        ("half", merge("book", "other")),
    ]
    scores = sketches_df.select(
        *(containment(*pair) for pair in [*pairs, ("none", "none"), ("none", "book")])
    ).first()
    assert scores == (1, approx(0.5, abs=0.06), 0, approx(1, abs=0.01), 1, 0)


def test_estimates_document_containment_in_merged_sketch(spark):
    reference_df = merge_sketches_by_group(
        with_sketch(
            create_documents_df(
                spark, [(seed, generate_text(seed % 3, 600)) for seed in range(9)]
            )
        )
    )
    query_df = with_sketch(
        create_documents_df(
            spark,
            enumerate(
                [
                    generate_text(1, 600),
                    generate_text(2, 600) + generate_text(9, 600),
                    generate_text(8, 600),
                    "",
                ]
            ),
        )
    )
    scores = [
        row.containment
        for row in sorted(estimate_containment(query_df, reference_df).collect())
    ]
    assert scores == [1, approx(0.5, abs=0.1), 0, 0]


def test_estimates_approximate_exact_shingle_containment(spark):
    texts = [
        (
            generate_text(1, 3_000),
            generate_text(1, 3_000)[:prefix_length] + generate_text(2, 900),
        )
        for prefix_length in range(0, 18_001, 3_000)
    ]
    df = create_small_dataframe(spark, texts, "text string, edited string").coalesce(1)
    containment_cols = (
        containment(fingerprint("text", scale), fingerprint("edited", scale))
        for scale in (1, 8)
    )
    for (text, edited), (exact, estimate) in zip(
        texts, df.select(*containment_cols).collect(), strict=True
    ):
        shingles = brute_force.get_shingles(text)
        assert (
            exact
            == len(shingles & brute_force.get_shingles(edited)) / len(shingles)
            == approx(estimate, abs=0.08)
        )


def test_texts_too_short_to_sketch_match_only_exact_duplicates(spark):
    texts = [None, "", *(f"short text {number}" for number in range(12))]
    pairs_df = create_small_dataframe(
        spark,
        [(left, right) for left in texts for right in texts],
        "one string, other string",
    )
    containment_col = containment(fingerprint("one"), fingerprint("other"))
    rows = pairs_df.select(
        "one",
        "other",
        containment_col,
        serialize_sketch(fingerprint("one")),
        sketch("one"),
    ).collect()
    assert all(
        score == ((left or "") == (right or "")) for left, right, score, *_ in rows
    )
    assert (
        len({row[3] for row in rows}) == 13
        and sum(not row[4] for row in rows) > len(rows) / 2
    )


def test_merge_and_containment_handle_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, None, [1, 2]),
        (None, None, [2, 3]),
        (1, "a", None),
        (2, "a", []),
        *[(3, "a", [3, 4])] * 2,
    ]
    df = create_small_dataframe(
        spark, rows, "doc_id int, source string, sketch array<bigint>"
    )
    assert set(merge_sketches_by_group(df, ["source"]).collect()) == {
        (None, 1),
        (None, 2),
        (None, 3),
        ("a", 3),
        ("a", 4),
    }
    reference_df = merge_sketches_by_group(df.filter("doc_id = 3"))
    assert dict(estimate_containment(df, reference_df).collect()) == {
        None: 0.25,
        1: 0,
        2: 0,
        3: 1,
    }
    assert not any(
        dict(estimate_containment(df, reference_df.limit(0)).collect()).values()
    )
    assert estimate_containment(df.limit(0), reference_df).collect() == []
