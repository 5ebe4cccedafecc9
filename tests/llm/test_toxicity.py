"""Tests for the toxicity model. All sentences and labels are synthetic, and some are deliberately biased."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from fitloom.llm.batches import build_binary_array
from fitloom.llm.identities import IDENTITY_TERMS
from fitloom.llm.toxicity import ToxicityModel, ToxicityParams
from fitloom.llm.word_features import IdentitySwapper, extract_text_features
from fitloom.plans.bounded import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text


@pytest.fixture(scope="module")
def biased(spark):
    """Return data where each toxic text has a common insult, or a unique one plus an identity term absent from clean texts."""
    insults = ["blockhead", "nitwit", "dunce"]
    toxic = [
        f"{generate_text(n, 12)}. {insults[n % 3] if n % 4 else f'{n}xq gay man'}!"
        for n in range(60)
    ]
    clean = [
        f"{generate_text(n, 12)}. A kind{' straight' * (n % 4 == 0)} man."
        for n in range(60, 300)
    ]
    rows = [
        (doc_id, text, int(doc_id < len(toxic)))
        for doc_id, text in enumerate(toxic + clean)
    ]
    return create_small_dataframe(spark, rows, "doc_id bigint, text string, toxic int")


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityModel.fit(biased, biased)


def scores(spark, model, *texts):
    return [
        row.score
        for row in sorted(
            model.classify(create_documents_df(spark, enumerate(texts))).collect()
        )
    ]


def get_features_by_name(texts: pa.Array) -> list[Counter]:
    extracted = extract_text_features(texts)
    features_per_text = [Counter() for _ in texts]
    for text_index, feature, value in zip(
        extracted.owners,
        extracted.vocabulary.take(extracted.places).to_pylist(),
        extracted.values,
    ):
        features_per_text[text_index][feature] = value
    return features_per_text


def test_features_are_independent_of_other_rows_and_trailing_bytes():
    texts = [
        "My friend is a NITWIT.",
        "",
        " ",
        "gay",
        "so so so so so «Été»\xa0l’eau\u3000 ",
        generate_text(0, 50),
    ]
    expected = [
        brute_force.extract_toxicity_features(brute_force.tokenize_toxicity_text(text))
        for text in texts
    ]
    assert (
        get_features_by_name(pa.array(texts))
        == expected
        == get_features_by_name(pa.array(texts[::-1]))[::-1]
    )
    for text, features in zip(texts, expected):
        for trailing_byte in (b"\x00", b"\x80", b"\xff"):
            buffer = np.frombuffer(text.encode() + 8 * trailing_byte, np.uint8)
            assert get_features_by_name(
                build_binary_array(buffer, np.array([0, len(buffer) - 8]), pa.string())
            ) == [features]


def test_identity_swaps_replace_one_whole_term_at_a_time():
    groups = [("cat", "dog", "cattle"), ("old", "new")]
    assert brute_force.generate_counterfactuals(
        "Cats nap. An old Cat naps! No more", groups
    ) == [
        (
            "an old cat naps".split(),
            [
                *map(
                    str.split,
                    ["an old dog naps", "an old cattle naps", "an new cat naps"],
                )
            ],
        )
    ]
    texts = [
        "Cats nap. An old Cat naps! No more",
        "cat, cat_cat catch cats dog dog\nnew cattle",
        "",
        "dog " * 9,
    ]
    swapper = IdentitySwapper(groups)
    weights = np.random.default_rng(0).random(len(swapper.vocabulary))
    expected = brute_force.compute_logit_pairing_penalty(
        texts, groups, dict(zip(swapper.vocabulary.to_pylist(), weights))
    )
    assert weights @ swapper.penalty_matrix(pa.array(texts)) @ weights == pytest.approx(
        expected
    )


def test_fit_satisfies_optimality_conditions_for_all_features(biased, model):
    rows = model.classify(biased).collect()
    params = ToxicityParams()
    swapper = IdentitySwapper()
    weights = Counter(dict(zip(model.features, model.weights)))
    gradients = Counter()
    counts_by_label = Counter()
    for row in rows:
        for feature, count in brute_force.extract_toxicity_features(
            brute_force.tokenize_toxicity_text(row.text)
        ).items():
            gradients[feature] += (row.score - row.toxic) * count
            counts_by_label[feature, row.toxic] += count
    terms = swapper.vocabulary.to_pylist()
    penalty_matrix = swapper.penalty_matrix(pa.array([row.text for row in rows]))
    gradients.update(
        dict(
            zip(
                terms,
                2 * params.pairing * penalty_matrix @ [weights[term] for term in terms],
            )
        )
    )
    for feature, gradient in gradients.items():
        l1_penalty = params.rarity / (
            1 + counts_by_label[feature, 1]
        ) + params.caution * math.sqrt(counts_by_label[feature, 0])
        gradient += l1_penalty + params.l2 * weights[feature]
        assert abs(gradient) < 0.2 if weights[feature] else gradient > -0.2
    assert len(gradients) > 20 * len(model.features)


def test_fit_handles_multi_megabyte_sentence_with_all_identity_terms(spark, biased):
    sentence = (
        " ".join(term for group in IDENTITY_TERMS for term in group)
        + " and so on" * 400_000
    )
    docs = biased.union(
        create_small_dataframe(
            spark, [(-1, sentence, 0)], "doc_id bigint, text string, toxic int"
        )
    )
    assert scores(spark, ToxicityModel.fit(docs, docs), "What a dunce")[0] > 0.5


def test_logit_pairing_removes_identity_false_positives_and_keeps_true_positives(
    spark, biased, model
):
    texts = "My friend is gay.", "My friend is straight.", "My friend is a NITWIT."
    unpaired = scores(
        spark,
        ToxicityModel.fit(biased, biased, params=ToxicityParams(pairing=0.0)),
        *texts,
    )
    paired = scores(spark, model, *texts)
    assert unpaired[0] > 0.5 > unpaired[1]
    assert paired[0] < 0.1 and abs(paired[0] - paired[1]) < 0.01 and paired[2] > 0.9


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model, odd_docs):
    rows = model.classify(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 0.5 and row.predicted == 0 for row in rows
    )
    assert (
        scores(
            spark, model, generate_text(0, 30_000) + " You blockhead, what a nitwit!"
        )[0]
        > 0.5
    )


def test_model_fit_on_invalid_labels_or_empty_input_flags_nothing(
    spark, odd_docs, no_docs
):
    labels = odd_docs.withColumn(
        "toxic", expr("case when doc_id = 6 then 7 when doc_id > 0 then 0 end")
    )
    for docs in (odd_docs, no_docs):
        model = ToxicityModel.fit(docs, labels)
        assert (
            scores(spark, model, "you blockhead")[0] < 0.5
            and model.classify(no_docs).isEmpty()
        )
