import numpy as np
import pytest
from pytest import approx

from fitloom.jobs.quotes import forecasts, sql
from fitloom.sources.outputs import OutputFolder
from tests import brute_force
from tests.helpers import to_pandas, run_sql


def test_staged_training_resumed_from_checkpoint_matches_uninterrupted_run(
    spark, tiny_dir, tmp_path, monkeypatch
):
    examples = run_sql(tiny_dir, sql.SERIES_WINDOWS).to_pandas()
    inputs = examples[forecasts.INPUT_COLUMNS].to_numpy()
    labels = examples.label.to_numpy()
    initial_weights = run_sql(
        tiny_dir, "SELECT weights FROM net_weights WHERE model = 'lstm' ORDER BY row_no"
    )

    def loss(weights):
        return np.mean((brute_force.compute_lstm_output(weights, inputs) - labels) ** 2)

    weights, first_moment, second_moment, expected = (
        np.ravel(initial_weights["weights"].to_pylist()),
        0,
        0,
        [],
    )
    for epoch in range(50):
        outputs = brute_force.compute_lstm_output(weights, inputs)
        stage = 1 + (epoch >= 20) + (epoch >= 30)
        expected.append(
            (
                epoch,
                stage,
                loss(weights),
                outputs[labels < 0.5].mean(),
                outputs[labels >= 0.5].mean(),
            )
        )
        gradient = np.array(
            [
                loss(weights + 1e-30j * basis_vector).imag * 1e30
                for basis_vector in np.eye(12)
            ]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        denominator = np.sqrt(second_moment / (1 - 0.999 ** (epoch + 1))) + 1e-8
        weights = weights - 0.1 * first_moment / (1 - 0.9 ** (epoch + 1)) / denominator

    original_write = OutputFolder.write

    def fail_on_second_checkpoint(folder, name, df):
        if folder.versions(name):
            (tmp_path / name / "v000002").mkdir()
            raise InterruptedError
        return original_write(folder, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputFolder, "write", fail_on_second_checkpoint)
        forecasts.lstm_resume_job(spark, tiny_dir, tmp_path)
    for _ in range(2):
        log = to_pandas(forecasts.lstm_resume_job(spark, tiny_dir, tmp_path), "epoch")
        assert log.to_numpy() == approx(np.array(expected), rel=1e-8)
        assert OutputFolder(spark, tmp_path).versions("checkpoints") == [1, 3, 4]


def test_trained_forecasts_beat_mean_baseline(spark, data_dir, tmp_path):
    result = to_pandas(
        forecasts.lstm_forecast_job(spark, data_dir, tmp_path), "quote_id"
    )
    assert ((result.predicted - result.label) ** 2).mean() < result.label.var() / 4
    log = to_pandas(OutputFolder(spark, tmp_path).read("training_log"), "epoch")
    assert list(log.epoch) == list(range(300))
    assert to_pandas(
        forecasts.lstm_forecast_job(spark, data_dir, tmp_path), "quote_id"
    ).equals(result)
