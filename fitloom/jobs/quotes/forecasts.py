"""LSTM jobs that forecast a company's next price from its previous four prices."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    log1p,
    size,
    unix_micros,
    unix_seconds,
    when,
)

from fitloom.functions.columns import is_finite
from fitloom.operators.metrics import squared_error
from fitloom.operators.neural.batches import (
    LOG_SCHEMA,
    TrainingConfig,
    BatchTrainer,
    choose_lane_count,
)
from fitloom.operators.neural.journal import TrainingJournal
from fitloom.operators.neural.lstm import (
    GATES,
    LstmTraining,
    lstm_final_state,
    lstm_output,
)
from fitloom.operators.neural.recurrent import LstmNetwork
from fitloom.operators.series import (
    MICROS_PER_DAY,
    daily_closes,
    with_latest_flag,
    with_lag_features,
)
from fitloom.plans.blocks import Blocks
from fitloom.plans.bounded import create_small_dataframe
from fitloom.plans.lineage import stage_table
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import Table
from fitloom.sources.weights import NET_WEIGHTS, read_tensors
from fitloom.streaming.keyed import track_series_tails
from fitloom.streaming.publish import get_current_rows, publish_stream

QUOTES = Table(
    "company_quotes",
    "quote_id bigint, company_id bigint, quoted_at timestamp, received_at timestamp, price double",
)
WINDOW_SIZE = 4
INPUT_COLUMNS = [f"x{lag_index}" for lag_index in range(1, WINDOW_SIZE + 1)]
CUMULATIVE_STAGE_EPOCHS = (20, 30, 50)
HOLDOUT_FRACTION = 0.2
TEST_FRACTION = 0.25
# At a high learning rate, lanes that take many steps diverge too much to average, so batch size scales with lane size.
STEPS_PER_LANE = 12
MIN_BATCH, MAX_BATCH = 32, 65_536
# Initial weights approximate a last-value forecast: forget gate mostly closed, input and output gates mostly open.
NAIVE_FORECAST_WEIGHTS = np.array(
    [[0.0, 0.0, -1.0], [0.0, 0.0, 2.0], [0.0, 1.0, 0.0], [0.0, 0.0, 2.0]]
)


def series_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows over each company's prices, with four lag features and the next price as the label."""
    quotes = _filter_valid_quotes(QUOTES.read(spark, data_dir)).distinct()
    windows = with_lag_features(
        quotes, "company_id", ["quoted_at", "quote_id"], "price", WINDOW_SIZE
    )
    return windows.select(
        "quote_id",
        "company_id",
        "quoted_at",
        *INPUT_COLUMNS,
        col("price").alias("label"),
    )


def lstm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pretrained LSTM over each company's full history of daily closing prices."""
    series = daily_closes(
        _filter_valid_quotes(QUOTES.read(spark, data_dir)),
        "company_id",
        "quoted_at",
        "quote_id",
        "price",
    )
    return series.withColumn(
        "memory", lstm_final_state("closes", _load_pretrained_weights(spark, data_dir))
    ).select(
        "company_id",
        size("closes").alias("days"),
        col("memory.long").alias("long_memory"),
        col("memory.short").alias("prediction"),
    )


def lstm_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 300,
    patience: int = 0,
) -> DataFrame:
    """Train the LSTM on all examples and return its predictions alongside the actual prices.

    Runs all ``epochs``, or stops early if ``patience`` is set and the loss drops by under 1% over that many epochs.
    Saves ``checkpoints`` during training and resumes from the latest. Writes ``training_log`` and ``predictions``.
    """
    folder = OutputFolder(spark, output_dir)
    examples = stage_table(_examples(spark, data_dir))
    trainer = LstmTraining(folder, NAIVE_FORECAST_WEIGHTS)
    with Blocks(examples.drop("company_id"), ["quote_id"]) as blocks:
        weights = trainer.train(blocks, epochs, patience=patience)
    predictions = examples.withColumn("predicted", lstm_output("inputs", weights)).drop(
        "inputs"
    )
    return folder.write_all(predictions=predictions, training_log=trainer.log())[
        "predictions"
    ]


def lstm_resume_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fine-tune the pretrained LSTM to 20, 30 and 50 total epochs, resuming each stage from ``checkpoints`` only.

    Returns the training log, which matches that of an uninterrupted run. Completed stages are skipped.
    """
    trainer = LstmTraining(
        OutputFolder(spark, output_dir), _load_pretrained_weights(spark, data_dir)
    )
    with Blocks(_examples(spark, data_dir).drop("company_id"), ["quote_id"]) as blocks:
        for stage, total_epochs in enumerate(CUMULATIVE_STAGE_EPOCHS, start=1):
            trainer.train(blocks, total_epochs, stage)
    return trainer.log().drop("step")


def lstm_network_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden: int = 8,
    window: int = WINDOW_SIZE,
    rate: float = 0.02,
    epochs: int = 10,
    batch_size: int = 32,
) -> DataFrame:
    """Train an LSTM with ``hidden`` units on price and quote age, holding out the last 20% of the time range.

    Saves ``checkpoints`` and resumes from the latest. Writes ``weights``, ``training_log``, the saved model's
    ``predictions``, and ``errors`` for both the model and a last-price baseline.
    """
    folder = OutputFolder(spark, output_dir)
    examples = stage_table(_build_examples_with_age(spark, data_dir, window))
    min_hours, max_hours = (
        hours or 0.0 for hours in examples.agg(F.min("hours"), F.max("hours")).first()
    )
    is_holdout = col("hours") > max_hours - HOLDOUT_FRACTION * (max_hours - min_hours)
    with BatchTrainer(
        examples, "quote_id", TrainingConfig(rate, batch_size, decay=0.7), is_holdout
    ) as trainer:
        trained_model, log_rows = trainer.train(
            LstmNetwork.random(2, hidden), epochs, folder=folder
        )
    saved_model = LstmNetwork.from_table(
        folder.write("weights", trained_model.to_table(spark))
    )

    forecast_cols = {
        "predicted": saved_model.predict("inputs"),
        "last_price": element_at("inputs", -1)[0],
    }
    forecast_df = examples.withColumns(
        {"held_out": is_holdout, "label": col("target"), **forecast_cols}
    )
    predictions = folder.write(
        "predictions", forecast_df.drop("hours", "inputs", "target")
    )
    forecasts_by_method = predictions.unpivot(
        ["held_out", "label"], list(forecast_cols), "method", "forecast"
    )
    errors = squared_error(
        forecasts_by_method, "label", "forecast", ["method", "held_out"]
    )
    folder.write_all(
        training_log=create_small_dataframe(spark, log_rows, LOG_SCHEMA), errors=errors
    )
    return predictions


def lstm_multi_unit_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden: int = 4,
    inputs: str = "price,gap",
    rate: float = 0.1,
    epochs: int = 25,
    batch_size: int = 0,
) -> DataFrame:
    """Train an LSTM with ``hidden`` units and a linear output layer, testing on each company's latest 25% of examples.

    ``inputs`` is a comma-separated list of features per time step: ``price``, ``gap`` (time to the next quote) and
    ``age`` (time to the target quote), the last two as ln(1 + days). If ``batch_size`` is 0, it is derived from the
    number of examples. Appends to ``checkpoints`` and ``training_log`` and resumes from them. Writes ``weights``, the
    train and test ``errors``, and ``predictions`` with the LSTM states they are computed from.
    """
    folder = OutputFolder(spark, output_dir)
    network = LstmNetwork.random(len(inputs.split(",")), hidden)
    features_df = _build_examples_with_time_features(spark, data_dir, inputs.split(","))
    examples = stage_table(
        with_latest_flag(
            features_df,
            "company_id",
            ["quoted_at", "quote_id"],
            TEST_FRACTION,
            "is_test",
        )
    )
    if n_train := examples.filter("not is_test").count():
        auto_batch_size = min(
            max(
                math.ceil(n_train / choose_lane_count(n_train) / STEPS_PER_LANE),
                MIN_BATCH,
            ),
            MAX_BATCH,
        )
        config = TrainingConfig(
            rate, batch_size or auto_batch_size, lanes=choose_lane_count(n_train)
        )
        with BatchTrainer(
            examples.drop("company_id", "quoted_at"), "quote_id", config, col("is_test")
        ) as trainer:
            network = TrainingJournal(folder).train(trainer, network, epochs)

    base_cols = "quote_id", "company_id", col("target").alias("label"), "is_test"
    states_df = examples.select(*base_cols, network.memory("inputs").alias("memory"))
    scored_df = stage_table(
        states_df.withColumn("predicted", network.read_out("memory"))
    )
    errors = folder.write(
        "errors", squared_error(scored_df, "label", "predicted", ["is_test"])
    )
    predictions = scored_df.withColumn(
        "test_mse", errors.filter("is_test").agg(F.max("mse")).scalar()
    )
    return folder.write_all(weights=network.to_table(spark), predictions=predictions)[
        "predictions"
    ]


def lstm_forecast_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, every: str = ""
) -> DataFrame:
    """Update each company's forecast from a stream of quotes, including late-arriving ones.

    Publishes each update to ``forecast_changes``, resumes from the previous run and returns the current forecasts.
    """
    quote_stream = _filter_valid_quotes(QUOTES.read_stream(spark, data_dir))
    series_tails = track_series_tails(
        quote_stream, "company_id", "quoted_at", "quote_id", "price", WINDOW_SIZE
    )
    forecast = when(
        size("price") == WINDOW_SIZE,
        lstm_final_state("price", _load_pretrained_weights(spark, data_dir))["short"],
    )
    last_quote_cols = {
        "last_quote_id": element_at("quote_id", -1),
        "last_price": element_at("price", -1),
    }
    changes = series_tails.withColumns(last_quote_cols | {"forecast": forecast}).drop(
        "quote_id", "price"
    )
    return get_current_rows(
        publish_stream(
            changes, OutputFolder(spark, output_dir), "forecast_changes", every
        ),
        "company_id",
    )


def _filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.filter(is_finite("price")).drop("received_at")


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_windows(spark, data_dir).select(
        "quote_id", "company_id", "label", array(*INPUT_COLUMNS).alias("inputs")
    )


def _build_examples_with_age(
    spark: SparkSession, data_dir: str, window_size: int
) -> DataFrame:
    """Build examples where each time step of ``inputs`` holds a price and ln(1 + its age in days at the target time)."""
    hours = unix_seconds("quoted_at") / 3_600
    quotes = (
        _filter_valid_quotes(QUOTES.read(spark, data_dir))
        .distinct()
        .withColumn("quote", array("price", hours))
    )
    windows = with_lag_features(
        quotes, "company_id", ["quoted_at", "quote_id"], "quote", window_size
    )
    lag_cols = (col(f"x{i + 1}") for i in range(window_size))
    inputs = array(
        *(array(quote[0], log1p((hours - quote[1]) / 24)) for quote in lag_cols)
    ).alias("inputs")
    return windows.select(
        "quote_id",
        "company_id",
        hours.alias("hours"),
        inputs,
        col("price").alias("target"),
    )


def _build_examples_with_time_features(
    spark: SparkSession, data_dir: str, inputs: list[str]
) -> DataFrame:
    """Build the same windows as ``series_windows``, with the features named in ``inputs`` at each time step."""
    quote_cols = [col(name) for name in (*INPUT_COLUMNS, "quote")]

    def build_step_features(quote: Column, next_quote: Column) -> Column:
        gap, age = (
            log1p((later_quote[1] - quote[1]) / MICROS_PER_DAY)
            for later_quote in (next_quote, quote_cols[-1])
        )
        available_features = {"price": quote[0], "gap": gap, "age": age}
        if unknown := set(inputs) - set(available_features):
            raise ValueError(
                f"unknown inputs {sorted(unknown)}; there are {sorted(available_features)}"
            )
        return array(*(available_features[name] for name in inputs))

    step_features = array(*map(build_step_features, quote_cols, quote_cols[1:])).alias(
        "inputs"
    )
    valid_quotes = _filter_valid_quotes(QUOTES.read(spark, data_dir)).distinct()
    timestamped_quotes = valid_quotes.withColumn(
        "quote", array("price", unix_micros("quoted_at").cast("double"))
    )
    windows = with_lag_features(
        timestamped_quotes,
        "company_id",
        ["quoted_at", "quote_id"],
        "quote",
        WINDOW_SIZE,
    )
    return windows.select(
        "quote_id",
        "company_id",
        "quoted_at",
        step_features,
        col("price").alias("target"),
    )


def _load_pretrained_weights(spark: SparkSession, data_dir: str) -> np.ndarray:
    tensors, row_names = read_tensors(NET_WEIGHTS.read(spark, data_dir), "lstm")
    return tensors["gates"][[row_names["gates"].index(gate) for gate in GATES]]
