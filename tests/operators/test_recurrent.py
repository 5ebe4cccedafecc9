import numpy as np
from pytest import approx

from fitloom.operators.neural.recurrent import LstmNetwork
from tests.helpers import measure_peak_memory


def test_large_batch_gradient_matches_finite_difference_in_bounded_memory():
    rng = np.random.default_rng(0)
    network = LstmNetwork.random(2, 4)
    batch = {
        "inputs": rng.normal(size=(30_001, 4, 2)),
        "target": rng.normal(size=30_001),
    }
    delta = 1e-6 * rng.normal(size=len(network.parameters))
    loss_plus, loss_minus = (
        network.with_parameters(network.parameters + step).losses(batch).sum()
        for step in (delta, -delta)
    )
    assert network.gradient(batch) @ delta == approx(
        (loss_plus - loss_minus) / 2, rel=1e-6
    )
    assert measure_peak_memory(lambda: network.gradient(batch)) < 2**22


def test_saturated_gates_do_not_overflow():
    batch = {"inputs": np.array([[[1e9, 0.0], [-1e9, 0.0]]]), "target": np.zeros(1)}
    with np.errstate(over="raise", invalid="raise"):
        assert np.isfinite(LstmNetwork.random(2, 4).gradient(batch)).all()
