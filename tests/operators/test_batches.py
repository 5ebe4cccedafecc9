import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit
from pytest import approx

from fitloom.operators.errors import FitError
from fitloom.operators.neural import lstm
from fitloom.operators.neural.batches import (
    TrainingConfig,
    BatchTrainer,
    _average_optimizer_states,
)
from fitloom.operators.neural.dense import DenseNetwork, squared_error_gradient
from fitloom.operators.neural.descent import Adam
from fitloom.operators.neural.recurrent import LstmNetwork
from fitloom.operators.sampling import with_batches
from fitloom.sources.outputs import OutputFolder
from tests.helpers import to_pandas, create_df_from_arrays

RNG = np.random.default_rng(0)
INPUTS = RNG.random((1_003, 2))
SEQUENCES = RNG.normal(size=(4_000, 5, 2))
TARGETS = np.abs(INPUTS[:, 0] - INPUTS[:, 1])
NETWORK = DenseNetwork.random(2, [6], output_bias=0.3)
BATCH_ROWS_CONFIG_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def examples(spark):
    return create_df_from_arrays(spark, inputs=INPUTS, target=TARGETS)


def train_network(
    examples, config, epochs, network=NETWORK, held_out=None, **train_kwargs
):
    with BatchTrainer(examples, "id", config, held_out) as trainer:
        return trainer.train(network, epochs, **train_kwargs)


def stepped(network, rows, learning_rate):
    n, _, gradient = squared_error_gradient(
        network.layers, {"inputs": INPUTS[rows], "target": TARGETS[rows]}
    )
    return network.with_parameters(network.parameters - learning_rate * gradient / n)


@pytest.mark.parametrize(
    ("shuffle", "column"), [(True, "shuffled_batch"), (False, "batch")]
)
def test_single_shard_matches_sgd_over_assigned_batches(
    spark, examples, request, shuffle, column
):
    expected = NETWORK
    for (epoch, _), batch in to_pandas(
        with_batches(examples.select("id"), "id", 25, epochs=2)
    ).groupby(["epoch", column]):
        expected = stepped(expected, batch.id, 0.1 * 0.5**epoch)
    spark.conf.set(BATCH_ROWS_CONFIG_KEY, 60)
    request.addfinalizer(lambda: spark.conf.unset(BATCH_ROWS_CONFIG_KEY))
    network, history = train_network(
        examples,
        TrainingConfig(0.1, 25, "plain", decay=0.5, lanes=1, shuffle=shuffle),
        2,
    )
    assert network.parameters == approx(expected.parameters, rel=1e-10) and [
        epoch.steps for epoch in history
    ] == [0, 41]


def test_averaging_single_batch_shards_matches_full_batch_step(examples):
    is_held_out = np.arange(1_003) % 4 == 0
    network, (epoch,) = train_network(
        examples,
        TrainingConfig(0.1, 5_000, "plain", lanes=21),
        1,
        held_out=col("id") % 4 == 0,
    )
    assert network.parameters == approx(
        stepped(NETWORK, ~is_held_out, 0.1).parameters, rel=1e-10
    )
    assert epoch[2:] == approx(
        [((TARGETS[mask] - 0.3) ** 2).mean() for mask in (~is_held_out, is_held_out)]
    )


def test_weights_are_unaffected_by_partitioning_cache_loss_or_resuming(
    spark, examples, tmp_path
):
    config = TrainingConfig(0.02, 8, lanes=3, rounds_per_epoch=2)
    checkpoint_dir = OutputFolder(spark, tmp_path)
    uninterrupted, history = train_network(examples, config, 3)
    train_network(examples.repartition(5), config, 1, folder=checkpoint_dir)
    # Nothing is cached outside the context manager, so each round recomputes its shards as a retried task would.
    resumed, resumed_history = BatchTrainer(
        examples.orderBy(desc("id")), "id", config
    ).train(NETWORK, 3, folder=checkpoint_dir)
    assert (
        list(resumed.parameters) == list(uninterrupted.parameters)
        and resumed_history == history
    )
    assert history[-1].train_loss < history[0].train_loss / 2


def test_frozen_parameters_are_unchanged_and_empty_training_set_raises(examples):
    bias_mask = np.arange(len(NETWORK.parameters)) == len(NETWORK.parameters) - 1
    network, _ = train_network(
        examples, TrainingConfig(0.02, lanes=2), 1, trainable=bias_mask
    )
    assert list(network.parameters != NETWORK.parameters) == list(bias_mask)
    with pytest.raises(FitError, match="no training rows"):
        train_network(examples, TrainingConfig(0.02, lanes=2), 1, held_out=lit(True))


def test_lstm_gradient_matches_finite_differences():
    network = LstmNetwork.random(2, 3)
    batch = {"inputs": SEQUENCES[:9], "target": TARGETS[:9]}
    deltas = 1e-6 * np.eye(len(network.parameters))
    perturbed = [
        [network.with_parameters(network.parameters + sign * delta) for sign in (1, -1)]
        for delta in deltas
    ]
    numerical_gradient = [
        (plus.losses(batch) - minus.losses(batch)).sum() / 2e-6
        for plus, minus in perturbed
    ]
    assert network.gradient(batch) == approx(numerical_gradient, abs=1e-7)


def test_single_unit_lstm_with_identity_readout_matches_scalar_lstm(spark):
    gates = RNG.normal(size=(4, 3))
    network = LstmNetwork.from_table(
        LstmNetwork(gates[:, None], np.array([1.0, 0.0])).to_table(spark)
    )
    df = create_df_from_arrays(
        spark, flat=SEQUENCES[:20, :, 0], nested=SEQUENCES[:20, :, :1]
    )
    outputs = np.array(
        df.select(
            network.predict("nested"), lstm.lstm_final_state("flat", gates)["short"]
        ).collect()
    )
    assert outputs[:, 0] == approx(outputs[:, 1])


def test_multi_unit_lstm_learns_product_that_single_unit_cannot(spark):
    product_df = create_df_from_arrays(
        spark, inputs=SEQUENCES, target=SEQUENCES[:, 2, 0] * SEQUENCES[:, 4, 1]
    )
    config = TrainingConfig(0.02, 16, lanes=2)
    held_out = col("id") >= 3_200
    single_unit, multi_unit = (
        train_network(product_df, config, 9, LstmNetwork.random(2, units), held_out)[1][
            -1
        ]
        for units in (1, 12)
    )
    assert multi_unit.held_out_loss < 0.2 and single_unit.held_out_loss > 0.5


def test_adam_step_is_finite_when_second_moments_decay_to_zero_in_all_shards():
    zeros = np.zeros(1_000)
    shard_sizes = [499_871, 500_213, 498_997]
    initial_state = Adam(zeros, zeros, np.random.default_rng(1).random(1_000), 60_000)
    weighted_deltas = [
        zeros,
        zeros,
        sum(n_rows * -initial_state.second_moment for n_rows in shard_sizes),
        60_000 * sum(shard_sizes),
    ]
    state = _average_optimizer_states(
        initial_state, weighted_deltas, np.array([[sum(shard_sizes), 0], [0, 0]])
    )
    assert (
        state.second_moment.min() >= 0
        and np.isfinite(state.stepped(zeros, 0.01).weights).all()
    )
