"""Test the mini-batch training jobs that checkpoint every epoch."""

import shutil

import numpy as np
import pytest
from pytest import approx

from fitloom.jobs.mice import dose
from fitloom.jobs.mice.table import MICE
from fitloom.jobs.quotes import forecasts
from fitloom.operators.neural.recurrent import LstmNetwork
from fitloom.sources.outputs import OutputFolder
from tests.helpers import to_pandas, run_sql


def test_dose_job_logs_exact_losses_and_resumes_from_checkpoint_without_log(
    spark, data_dir, tmp_path
):
    full_run = to_pandas(dose.dose_minibatch_job(spark, data_dir, epochs=4), "epoch")
    MICE.read(spark, data_dir).repartition(3, "weight").write.parquet(
        f"{tmp_path}/mice.parquet"
    )
    dose.dose_minibatch_job(spark, tmp_path, tmp_path / "first", epochs=2)
    shutil.copytree(
        tmp_path / "first" / "checkpoints", tmp_path / "out" / "checkpoints"
    )
    resumed = to_pandas(
        dose.dose_minibatch_job(spark, tmp_path, tmp_path / "out", epochs=4), "epoch"
    )
    assert resumed.equals(full_run)
    assert list(
        to_pandas(
            OutputFolder(spark, tmp_path / "out").read_log("training_log"), "epoch"
        ).loss
    ) == [*full_run.loss]

    mice = run_sql(
        data_dir, "SELECT * FROM mice WHERE isfinite(dose + effectiveness)"
    ).to_pandas()
    weighted_sum = -40.8 * np.maximum(1.7 * mice.dose - 0.85, 0) + 2.7 * np.maximum(
        12.6 * mice.dose, 0
    )
    losses = [
        ((np.maximum(weighted_sum + bias, 0) - mice.effectiveness) ** 2).mean()
        for bias in full_run.bias
    ]
    assert (
        list(full_run.loss) == approx(losses)
        and losses[4] < losses[0] / 1_000
        and full_run.bias[0] == 0
    )
    assert (full_run.n == len(mice)).all() and full_run.batches[0] == 0
    assert full_run.batches[1:].between(len(mice) / 32, len(mice) / 32 + 8).all()


def test_only_trainable_parameters_are_updated(spark, tiny_dir, tmp_path):
    dose.dose_minibatch_job(
        spark, tiny_dir, tmp_path, 0.001, 1, shuffle=False, trainable="output2,bias2"
    )
    weights = dict(OutputFolder(spark, tmp_path).read("weights").collect())
    initial_weights = zip(
        dose.PARAMETER_NAMES, dose.CALIBRATED_NETWORK.with_output_bias(0).parameters
    )
    assert [name for name, value in initial_weights if weights[name] != value] == [
        "bias2",
        "output2",
    ]
    with pytest.raises(ValueError, match="slope"):
        dose.dose_minibatch_job(spark, tiny_dir, trainable="slope")


def test_empty_input_returns_empty_result(spark, tmp_path):
    for table, job in (
        (MICE, dose.dose_minibatch_job),
        (forecasts.QUOTES, forecasts.lstm_multi_unit_job),
    ):
        spark.createDataFrame([], table.schema).write.parquet(
            f"{tmp_path}/{table.name}.parquet"
        )
        assert job(spark, tmp_path).count() == 0


def test_lstm_uses_time_deltas_holds_out_last_25_percent_per_series_and_resumes_exactly(
    spark, tiny_dir, tmp_path
):
    full_run = to_pandas(
        forecasts.lstm_multi_unit_job(spark, tiny_dir, epochs=4), "quote_id"
    )
    forecasts.lstm_multi_unit_job(spark, tiny_dir, tmp_path, epochs=2)
    resumed = to_pandas(
        forecasts.lstm_multi_unit_job(spark, tiny_dir, tmp_path, epochs=4), "quote_id"
    )
    assert list(resumed.predicted) == list(full_run.predicted)

    valid_quotes_sql = "SELECT DISTINCT * FROM company_quotes WHERE isfinite(price) ORDER BY quoted_at, quote_id"
    expected = {}
    for _, quotes in (
        run_sql(tiny_dir, valid_quotes_sql).to_pandas().groupby("company_id")
    ):
        features = np.c_[
            quotes.price,
            np.log1p(quotes.quoted_at.diff().shift(-1) / np.timedelta64(1, "D")),
        ]
        for i in range(4, len(quotes)):
            expected[quotes.quote_id.iloc[i]] = (
                features[i - 4 : i],
                i >= len(quotes) - (len(quotes) - 4) // 4,
            )
    inputs, is_test = map(np.array, zip(*map(expected.get, sorted(expected))))
    network = LstmNetwork.from_table(OutputFolder(spark, tmp_path).read("weights"))
    errors = network.losses({"inputs": inputs, "target": resumed.label.to_numpy()})
    assert list(resumed.is_test) == list(is_test) and list(
        (resumed.predicted - resumed.label) ** 2
    ) == approx(errors)
    assert (
        resumed.test_mse[0] == approx(errors[is_test].mean())
        and errors[is_test].mean() < resumed.label.var() / 2
    )
