from dataclasses import replace
from functools import reduce

import numpy as np
import pytest
from pytest import approx

from fitloom.functions.activations import log_softmax
from fitloom.operators.neural.embedding import EmbeddingModel, cross_entropy_gradient
from fitloom.operators.neural.sharded import ShardedEmbeddings
from fitloom.operators.neural.tokens import build_vocabulary, count_text_pairs
from fitloom.plans.bounded import create_small_dataframe
from tests.helpers import to_pandas, create_df_from_arrays


def test_capped_vocabulary_breaks_ties_lexicographically_and_maps_oov_tokens_to_unk(
    spark,
):
    texts_df = create_small_dataframe(
        spark, [("d d d c é b <UNK>",), (None,), (" ",), ("b c é a",)], "text string"
    )
    vocabulary_df = build_vocabulary(texts_df, "text", max_size=4)
    assert sorted(vocabulary_df.collect()) == [
        ("<EOS>", 0, 0),
        ("<UNK>", 1, 6),
        ("b", 3, 2),
        ("d", 2, 3),
    ]
    pair_counts = {
        (row[0], row[1]): row[2]
        for row in count_text_pairs(texts_df, "text", vocabulary_df).collect()
    }
    assert pair_counts == {
        (2, 2): 2,
        (2, 1): 1,
        (1, 1): 3,
        (1, 3): 1,
        (3, 1): 2,
        (1, 0): 2,
    }
    assert sorted(build_vocabulary(texts_df.limit(0), "text", 9).collect()) == [
        ("<EOS>", 0, 0),
        ("<UNK>", 1, 0),
    ]


def test_sharded_embeddings_match_dense_gradients_and_updates(spark):
    rng = np.random.default_rng(2)
    token_ids, next_ids = np.divmod(rng.choice(23 * 23, 150, replace=False), 23)
    # Leave the last of the three shards without any input tokens.
    counts = {
        "token_id": token_ids,
        "next_id": next_ids,
        "occurrences": rng.integers(1, 50, 150),
    }
    counts = {name: values[token_ids % 3 < 2] for name, values in counts.items()}
    pairs_df = create_df_from_arrays(spark, **counts).drop("id")
    initial_model = ShardedEmbeddings.random(
        spark.range(23).toDF("token_id"), width=3, shard_tokens=8
    )

    gradients_pdf = to_pandas(
        initial_model.gradients(pairs_df, initial_model.predict(pairs_df)), "token_id"
    )
    weights = np.array([[*gradients_pdf.embed], [*gradients_pdf.output]])
    gradient = np.array(
        [[*gradients_pdf.embed_gradient], [*gradients_pdf.output_gradient]]
    )
    assert gradient == approx(cross_entropy_gradient(weights, counts)[1])
    log_probs = log_softmax(weights[0] @ weights[1].T)
    assert list(gradients_pdf.next_id) == list(log_probs.argmax(axis=1))
    assert list(gradients_pdf.next_probability) == approx(np.exp(log_probs.max(axis=1)))

    one_step_model, (loss,) = initial_model.fit(pairs_df, 0.1, 1)
    assert loss == approx(
        -np.average(
            log_probs[counts["token_id"], counts["next_id"]],
            weights=counts["occurrences"],
        )
    )
    resumed_pdf = to_pandas(
        replace(one_step_model, shard_tokens=100).fit(pairs_df, 0.1, 2)[0].weights,
        "token_id",
    )
    dense_model = EmbeddingModel(*weights).fit(pairs_df, 0.1, 3)
    assert np.stack(resumed_pdf.embed) == approx(dense_model.embed) and np.stack(
        resumed_pdf.output
    ) == approx(dense_model.output)
