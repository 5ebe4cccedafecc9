from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm.bit_planes import SignedBitPlanes, iter_count_planes
from fitloom.llm.importance import ImportanceParams, compute_importance_ranks, resample
from fitloom.llm.word_grams import hash_word_ngrams
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("longest", [1, 2, 3])
@pytest.mark.parametrize(
    "texts",
    [
        [*EDGE_CASE_TEXTS[1:], *("x" * size + " Y" for size in range(30, 36))],
        [""],
        ["a"],
    ],
)
def test_ngram_checksums_match_reference(texts, longest):
    n_words, row_indices, checksums = hash_word_ngrams(
        pa.array(["skipped", *texts])[1:], longest
    )
    for index, text in enumerate(texts):
        assert checksums[row_indices == index].tolist() == brute_force.hash_ngrams(
            text, 2**32, longest
        )
        assert n_words[index] == len(brute_force.tokenize_license_text(text))


def test_count_planes_encode_counts_in_binary():
    row_indices = np.array([0] * 5 + [2] * 4 + [2])
    buckets = np.array([3] * 5 + [64] * 4 + [1])
    planes = [
        (shift, plane_rows.tolist(), plane.tolist())
        for shift, plane_rows, plane in iter_count_planes(row_indices, buckets, 2)
    ]
    assert planes == [
        (0, [0, 2], [[8, 0], [2, 0]]),
        (1, [], []),
        (2, [0, 2], [[8, 0], [0, 1]]),
    ]


@pytest.mark.parametrize(
    ("low", "high"),
    [(-20_000, 20_000), (0, 0), (-1, -1), (-64, 63), (64, 64), (-65, -65)],
)
def test_bit_sliced_dot_products_are_exact(low, high):
    rng = np.random.default_rng(0)
    weights = rng.integers(low, high, 10_000, endpoint=True)
    row_indices = rng.integers(0, 40, 200_000)
    buckets = np.minimum(rng.zipf(1.1, 200_000), 10_000) - 1
    expected = [weights[buckets[row_indices == row]].sum() for row in range(42)]
    assert (
        SignedBitPlanes.of(weights).dot_counts(row_indices, buckets, 42).tolist()
        == expected
    )


def test_edge_case_weights_and_ranks_match_reference(spark, odd_docs):
    targets = [generate_text(1, 80), generate_text(1, 80), None, "again and AGAIN"]
    ranks_df = compute_importance_ranks(
        odd_docs,
        create_documents_df(spark, enumerate(targets)),
        params=ImportanceParams(percent=70),
    )
    assert Counter(map(tuple, ranks_df.collect())) == Counter(
        brute_force.importance_ranks(EDGE_CASE_ROWS, targets, percent=70)
    )


def test_breaks_ties_by_smaller_id_and_treats_empty_target_as_uniform(spark, no_docs):
    rows = [(doc_id, "same words") for doc_id in range(3_000)]
    result = sorted(
        compute_importance_ranks(
            create_documents_df(spark, rows),
            no_docs,
            params=ImportanceParams(min_words=2),
        ).collect()
    )
    assert result == brute_force.importance_ranks(rows, [], min_words=2)
    assert (
        len({row.score for row in result if row.rank})
        < sum(row.rank is not None for row in result)
        == 750
    )
    assert compute_importance_ranks(no_docs, no_docs).collect() == []


def test_resample_favors_target_distribution_and_preserves_columns(spark):
    def generate_recipe(seed: int) -> str:
        return " ".join(
            np.random.default_rng(seed).choice(
                "stir the flour and salt into warm milk".split(), 30
            )
        )

    rows = [
        (doc_id, generate_text(doc_id, 30) if doc_id % 5 else generate_recipe(doc_id))
        for doc_id in range(400)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    sampled_df = resample(
        docs,
        create_documents_df(
            spark, [(seed, generate_recipe(seed)) for seed in range(1_000, 3_000)]
        ),
    )
    ids = [row.doc_id for row in sampled_df.collect()]
    assert (
        sampled_df.columns == docs.columns
        and len(ids) == 100
        and sum(doc_id % 5 == 0 for doc_id in ids) > 65
    )
