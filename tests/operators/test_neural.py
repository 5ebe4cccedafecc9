import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pytest import approx

from fitloom.operators.neural import attention, decoder, dense, embedding, lstm, tokens
from fitloom.plans.bounded import create_small_dataframe
from tests import brute_force
from tests.helpers import to_pandas, create_df_from_arrays


def test_dense_gradient_and_column_expression_are_consistent_with_loss(spark):
    rng = np.random.default_rng(3)
    network = dense.DenseNetwork(
        [rng.normal(size=(3, 3)), rng.normal(size=(2, 4)), rng.uniform(size=(1, 3))]
    )
    block = {"inputs": rng.normal(size=(30, 2)), "target": rng.normal(size=30)}

    def compute_loss(params):
        return dense.squared_error_gradient(
            network.with_parameters(params).layers, block
        )[1]

    gradient = dense.squared_error_gradient(network.layers, block)[2]
    assert gradient[0] != 0 and gradient == approx(
        brute_force.compute_numeric_gradient(compute_loss, network.parameters), abs=1e-6
    )
    df = create_df_from_arrays(
        spark, a=block["inputs"][:, 0], b=block["inputs"][:, 1], y=block["target"]
    )
    assert df.agg(F.sum((network.output(["a", "b"]) - df.y) ** 2)).first()[0] == approx(
        compute_loss(network.parameters)
    )


def test_output_bias_converges_at_epoch_34_on_toy_dose_data(spark):
    df = create_df_from_arrays(spark, dose=[0, 0.5, 1], effect=[0.0, 1.0, 0.0])
    network = dense.DenseNetwork(
        [np.array([[1.7, -0.85], [12.6, 0]]), np.array([[-40.8, 2.7, 0]])]
    )
    # Learning rate 0.1 and tolerance 0.0001 for the summed loss, rescaled for the mean over three rows.
    trained, steps = dense.fit_dense(
        df, ["dose"], "effect", network, 0.3, 100, np.arange(7) == 6, 0.0001 / 3
    )
    assert len(steps) - 1 == 34 and trained.parameters == approx(
        [*network.parameters[:6], -16.0019], abs=1e-4
    )


def test_bias_objective_is_exact_when_bins_must_be_split(spark, monkeypatch):
    monkeypatch.setattr(dense, "NEW_CELLS_PER_PASS", 8)
    x, y = np.random.default_rng(0).normal(size=(2, 5_000))
    biases = [0.3, -x[0], 9.0, -9.0]
    network = dense.DenseNetwork([np.eye(1, 2)])
    results = dense.tune_output_bias(
        create_df_from_arrays(spark, x=x, y=y),
        ["x"],
        "y",
        network,
        lambda f: [f([b]) for b in biases],
    )
    for bias, (loss, gradient) in zip(biases, results, strict=True):
        errors = np.maximum(x + bias, 0) - y
        assert (loss, *gradient) == approx(
            (np.mean(errors**2), np.mean(2 * errors * (x + bias > 0))), rel=1e-10
        )


def test_lstm_gradient_and_column_expression_match_reference(spark):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=12)
    block = {"inputs": rng.random((20, 6)), "label": rng.random(20)}

    def compute_loss(params):
        return (
            (brute_force.compute_lstm_output(params, block["inputs"]) - block["label"])
            ** 2
        ).sum()

    gradient = lstm.squared_error_gradient(weights, block)[1]
    assert gradient == approx(
        brute_force.compute_numeric_gradient(compute_loss, weights), abs=1e-7
    )
    scored_df = create_df_from_arrays(spark, **block).withColumn(
        "output", lstm.lstm_final_state("inputs", weights)["short"]
    )
    assert to_pandas(scored_df, "id").output.to_numpy() == approx(
        brute_force.compute_lstm_output(weights, block["inputs"])
    )


def test_lstm_output_is_independent_of_batch_size(spark):
    window = lit([0.3, 0.7, 0.1, 0.9])
    weights = np.random.default_rng(1).normal(size=(12, 4, 3))
    df = spark.range(1, numPartitions=1).union(spark.range(37, numPartitions=1))
    assert (
        df.select(*(lstm.lstm_output(window, matrix) for matrix in weights))
        .distinct()
        .count()
        == 1
    )


@pytest.mark.parametrize("size", [3, 1_000])
def test_encoding_and_decoding_with_small_and_large_vocabularies(spark, size):
    vocabulary = tokens.Vocabulary([*tokens.RESERVED, *(f"w{i}" for i in range(size))])
    encoded_df = create_small_dataframe(
        spark, [("w2  W2\tw0",), (None,)], "text string"
    ).select(vocabulary.encode("text").alias("ids"))
    assert encoded_df.select("ids", vocabulary.decode("ids")).collect() == [
        ([4, 1, 2], "w2 <UNK> w0"),
        ([], ""),
    ]
    assert tokens.next_token_pairs(encoded_df, "ids").collect() == [
        (0, 4, 1),
        (1, 1, 2),
    ]


def test_embedding_gradient():
    weights = np.random.default_rng(0).normal(size=(2, 5, 3))
    pairs = {
        "token_id": np.array([0, 0, 3]),
        "next_id": np.array([1, 4, 1]),
        "occurrences": np.array([2, 1, 5]),
    }

    def compute_loss(params):
        logits = params[0, pairs["token_id"]] @ params[1].T
        return pairs["occurrences"] @ (
            np.log(np.exp(logits).sum(axis=1)) - logits[[0, 1, 2], pairs["next_id"]]
        )

    _, gradient = embedding.cross_entropy_gradient(weights, pairs)
    assert gradient == approx(
        brute_force.compute_numeric_gradient(compute_loss, weights), abs=1e-7
    )


def test_distributed_embedding_fit_matches_single_task_fit(spark, monkeypatch):
    pairs_df = embedding.count_token_pairs(
        create_df_from_arrays(spark, ids=np.array([[0, 1, 2, 3, 1]], np.int32)), "ids"
    )
    initial_model = embedding.EmbeddingModel.random(4, 2)
    single_task_model = initial_model.fit(pairs_df, 0.1, 25)
    monkeypatch.setattr(embedding, "LOGITS_AT_ONCE", 4)
    assert initial_model.fit(pairs_df, 0.1, 25).embed == approx(single_task_model.embed)
    assert to_pandas(single_task_model.with_loss(pairs_df)).probability.min() > 0.8


@pytest.mark.parametrize("weights_at_once", [8, 2**21])
def test_decoder_gradient_with_and_without_chunked_attention(
    monkeypatch, weights_at_once
):
    monkeypatch.setattr(attention, "WEIGHTS_AT_ONCE", weights_at_once)
    tensors = decoder.Decoder.random(5, 4).tensors
    sequences = [[0, 1, 2, 1, 4], [2, 2, 0, 4, 3]]
    gradients = decoder.cross_entropy_gradient(
        tensors, np.array(sequences), np.array([1, 3])
    )
    for name, tensor in tensors.items():

        def compute_loss(params, name=name):
            return np.dot(
                [1, 3],
                [
                    brute_force.compute_sequence_loss(tensors | {name: params}, ids)
                    for ids in sequences
                ],
            )

        assert gradients[name] == approx(
            brute_force.compute_numeric_gradient(compute_loss, tensor), abs=1e-7
        )


def test_attention_is_causal_for_long_sequences(spark):
    ids = np.random.default_rng(0).integers(0, 5, 3_000).tolist()
    df = create_small_dataframe(
        spark, [(ids,), (ids[:2_000],), ([],), (None,)], "ids array<int>"
    )
    full, prefix, *empty = (
        row[0]
        for row in df.select(decoder.Decoder.random(5, 2).attention("ids")).collect()
    )
    actual, expected = (
        np.array([token.attention for token in sequence])
        for sequence in (full[:2_000], prefix)
    )
    assert actual == approx(expected)
    assert len(full) == 3_000 and full[0].weight == 1 and empty == [[], []]


def test_decoder_learns_to_answer_two_prompts(spark):
    df = create_df_from_arrays(
        spark, ids=np.array([[2, 3, 4, 0, 5, 0], [4, 3, 2, 0, 5, 0]], np.int32)
    )
    model = decoder.Decoder.random(6, 4).fit(df, "ids", rate=0.1, epochs=15, batches=2)
    assert (
        df.select(model.generate(F.slice("ids", 1, 4), max_length=6)).collect()
        == [([5, 0],)] * 2
    )
