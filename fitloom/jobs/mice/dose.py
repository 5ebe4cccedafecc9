"""A small neural network that predicts a drug's effectiveness from its dose."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, element_at, stddev_pop

from fitloom.functions.columns import finite_or_null, is_finite
from fitloom.functions.randomness import random_uniform
from fitloom.jobs.mice.table import MICE
from fitloom.operators.errors import FitError
from fitloom.operators.grids import Axis, build_scoring_grid
from fitloom.operators.metrics import squared_error
from fitloom.operators.neural.batches import LOG_SCHEMA, TrainingConfig, BatchTrainer
from fitloom.operators.neural.dense import DenseNetwork, fit_dense, tune_output_bias
from fitloom.operators.neural.descent import (
    Objective,
    DescentStep,
    gradient_descent,
    search_learning_rate,
)
from fitloom.operators.neural.journal import TrainingJournal
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.weights import build_tensors_table

# Calibrated dose-response network: (weight, bias) for each of two hidden units, then the output weights and bias.
CALIBRATED_NETWORK = DenseNetwork(
    [np.array([[1.7, -0.85], [12.6, 0.0]]), np.array([[-40.8, 2.7, -16.0]])]
)
PARAMETER_NAMES = ("weight1", "bias1", "weight2", "bias2", "output1", "output2", "bias")
INITIAL_BIAS = 0.0
INITIAL_PARAMS = np.array([INITIAL_BIAS])
TARGET_LOSS = 0.0001
HOLDOUT_FRACTION = 0.2
DOSE_AXIS = Axis.by_count("dose", 0.0, 1.0, 11)


def dose_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every mouse that has a finite dose with the calibrated network."""
    scored_df = (
        MICE.read(spark, data_dir)
        .filter(is_finite("dose"))
        .withColumn("predicted", CALIBRATED_NETWORK.output(["dose"]))
    )
    error = (scored_df["predicted"] - finite_or_null("effectiveness")) ** 2
    return scored_df.select(
        "mouse_id", "dose", "predicted", error.alias("squared_error")
    )


def dose_network_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = 0.1,
    epochs: int = 100,
) -> DataFrame:
    """Train the output bias from 0 by gradient descent, with the other weights frozen.

    Writes the per-epoch ``log``, the final bias as ``report``, and the ``response`` curve before and after training.
    """
    optimize = partial(
        gradient_descent,
        start=INITIAL_PARAMS,
        rates=[rate] * epochs,
        stop_below=TARGET_LOSS,
    )
    steps = (
        tune_output_bias(
            MICE.read(spark, data_dir),
            ["dose"],
            "effectiveness",
            CALIBRATED_NETWORK,
            optimize,
        )
        or []
    )
    log_rows = [
        (epoch, *step.weights, step.loss, *step.next_weights)
        for epoch, step in enumerate(steps)
    ]
    (bias,) = steps[-1].next_weights if steps else INITIAL_PARAMS
    return OutputFolder(spark, output_dir).write_all(
        log=create_small_dataframe(
            spark, log_rows, "epoch int, bias double, loss double, next_bias double"
        ),
        report=create_small_dataframe(spark, [(bias,)], "final_bias double"),
        response=_predict_response_curve(spark, bias),
    )["log"]


def dose_rate_search_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, epochs: int = 34
) -> DataFrame:
    """Run a learning rate search for the output bias, then retrain it from 0 at the suggested rate.

    Writes the ``log`` of both phases, the suggested rate as ``report``, and the ``response`` curve.
    """

    def search_and_train(objective: Objective) -> dict[str, list[DescentStep]]:
        suggested_rate, search_steps = search_learning_rate(objective, INITIAL_PARAMS)
        return {
            "search": search_steps,
            "train": gradient_descent(
                objective, INITIAL_PARAMS, [suggested_rate] * epochs
            ),
        }

    phases = (
        tune_output_bias(
            MICE.read(spark, data_dir),
            ["dose"],
            "effectiveness",
            CALIBRATED_NETWORK,
            search_and_train,
        )
        or {}
    )
    rate, (bias,) = (
        (phases["train"][-1].rate, phases["train"][-1].next_weights)
        if phases
        else (None, INITIAL_PARAMS)
    )
    log_rows = [
        (phase, step_index, step.rate, *step.next_weights, step.next_loss)
        for phase, steps in phases.items()
        for step_index, step in enumerate(steps)
    ]
    return OutputFolder(spark, output_dir).write_all(
        log=create_small_dataframe(
            spark,
            log_rows,
            "phase string, step int, rate double, bias double, loss double",
        ),
        report=create_small_dataframe(
            spark, [(rate, bias)], "suggested_rate double, final_bias double"
        ),
        response=_predict_response_curve(spark, bias),
    )["log"]


def dose_network_refit(
    spark: SparkSession, data_dir: str, rate: float = 0.0005, epochs: int = 30
) -> DataFrame:
    """Fine-tune all seven parameters of the calibrated network on observed effectiveness, logging every epoch."""
    _, steps = fit_dense(
        MICE.read(spark, data_dir),
        ["dose"],
        "effectiveness",
        CALIBRATED_NETWORK,
        rate,
        epochs,
    )
    log_rows = [
        (epoch, step.loss, step.next_loss, step.next_weights)
        for epoch, step in enumerate(steps)
    ]
    return create_small_dataframe(
        spark,
        log_rows,
        "epoch int, loss double, next_loss double, next_parameters array<double>",
    )


def dose_batch_refit(
    spark: SparkSession,
    data_dir: str,
    rate: float = 0.0005,
    epochs: int = 5,
    batch_size: int = 16,
) -> DataFrame:
    """Fine-tune the calibrated network like ``dose_network_refit``, but with mini-batch instead of full-batch updates.

    The learning rate halves every epoch. Returns the step count and the exact loss before each epoch.
    """
    config = TrainingConfig(rate, batch_size, optimizer="plain", decay=0.5)
    with BatchTrainer(_examples(spark, data_dir), "mouse_id", config) as trainer:
        return create_small_dataframe(
            spark, trainer.train(CALIBRATED_NETWORK, epochs)[1], LOG_SCHEMA
        ).drop("held_out_loss")


def dose_minibatch_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = 0.1,
    epochs: int = 34,
    batch_size: int = 32,
    shuffle: bool = True,
    trainable: str = "bias",
) -> DataFrame:
    """Train the network in mini-batches from an output bias of 0, and report the exact loss after every epoch.

    ``trainable`` is a comma-separated subset of weight1, bias1, weight2, bias2, output1, output2 and bias. Appends to
    ``checkpoints`` and ``training_log``, so rerunning with more ``epochs`` resumes an earlier run. Writes the trained
    ``weights``, the ``response`` curve before and after training, and the ``log``. Returns the ``log``, which is
    empty if there are no valid training examples.
    """
    if unknown_params := set(trainable.split(",")) - set(PARAMETER_NAMES):
        raise ValueError(f"the network has no parameters {sorted(unknown_params)}")
    output_folder = OutputFolder(spark, output_dir)
    examples_df = _examples(spark, data_dir)
    journal = TrainingJournal(output_folder)
    trained = untrained = CALIBRATED_NETWORK.with_output_bias(INITIAL_BIAS)
    if not examples_df.isEmpty():
        with BatchTrainer(
            examples_df,
            "mouse_id",
            TrainingConfig(rate, batch_size, "plain", shuffle=shuffle),
        ) as trainer:
            trained = journal.train(
                trainer,
                untrained,
                epochs,
                np.isin(PARAMETER_NAMES, trainable.split(",")),
            )
    response_cols = untrained.output(["dose"]).alias("untrained"), trained.output(
        ["dose"]
    ).alias("trained")
    bias = element_at("weights", -1).alias("bias")
    return output_folder.write_all(
        log=journal.epochs()
        .filter(col("epoch") <= epochs)
        .select("epoch", "n", "batches", bias, "loss"),
        weights=create_small_dataframe(
            spark,
            zip(PARAMETER_NAMES, trained.parameters),
            "parameter string, value double",
        ),
        response=build_scoring_grid(spark, [DOSE_AXIS]).select("dose", *response_cols),
    )["log"]


def dose_curve_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden: int = 16,
    rate: float = 0.02,
    epochs: int = 12,
    batch_size: int = 8,
) -> DataFrame:
    """Fit the dose-response curve in mini-batches, using two randomly initialized layers of ``hidden`` units.

    Holds out 20% of the mice. Saves ``checkpoints`` and resumes from the latest one, so rerunning with more ``epochs``
    extends an earlier run. Writes ``training_log``, ``weights``, ``response``, ``errors`` and ``predictions``.
    """
    output_folder = OutputFolder(spark, output_dir)
    examples_df = _examples(spark, data_dir)
    dose = col("inputs")[0]
    is_held_out = random_uniform("mouse_id", seed="held out") < HOLDOUT_FRACTION
    mean, stddev = (
        examples_df.filter(~is_held_out).agg(avg(dose), stddev_pop(dose)).first()
    )
    if not stddev:
        raise FitError("the doses do not vary")
    standardized_df = examples_df.withColumn("inputs", array((dose - mean) / stddev))
    with BatchTrainer(
        standardized_df,
        "mouse_id",
        TrainingConfig(rate, batch_size, decay=0.9),
        is_held_out,
    ) as trainer:
        trained, log_rows = trainer.train(
            DenseNetwork.random(1, [hidden, hidden], output_bias=0.5),
            epochs,
            folder=output_folder,
        )
    network = trained.on_raw_inputs(np.array([mean]), np.array([stddev]))

    example_cols = (
        dose.alias("dose"),
        col("target").alias("effectiveness"),
        is_held_out.alias("held_out"),
    )
    prediction_col = network.predict("inputs").alias("predicted")
    predictions_df = output_folder.write(
        "predictions", examples_df.select("mouse_id", *example_cols, prediction_col)
    )
    output_folder.write_all(
        training_log=create_small_dataframe(spark, log_rows, LOG_SCHEMA),
        weights=build_tensors_table(
            spark,
            "dose",
            {f"layer{i}": layer for i, layer in enumerate(network.layers)},
            {},
        ),
        response=build_scoring_grid(spark, [DOSE_AXIS])
        .withColumn("inputs", array("dose"))
        .select("dose", prediction_col),
        errors=squared_error(
            predictions_df, "effectiveness", "predicted", ["held_out"]
        ),
    )
    return predictions_df


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = MICE.read(spark, data_dir).filter(is_finite("dose", "effectiveness"))
    return valid_df.select(
        "mouse_id", array("dose").alias("inputs"), col("effectiveness").alias("target")
    )


def _predict_response_curve(spark: SparkSession, trained_bias: float) -> DataFrame:
    biases = {"untrained": INITIAL_BIAS, "trained": trained_bias}
    response_cols = [
        CALIBRATED_NETWORK.with_output_bias(bias).output(["dose"]).alias(name)
        for name, bias in biases.items()
    ]
    return build_scoring_grid(spark, [DOSE_AXIS]).select("dose", *response_cols)
