import numpy as np
from pytest import approx

from fitloom.operators.svm import landmarks


def test_kernel_is_reused_for_integer_multiples_of_gamma(monkeypatch):
    rng = np.random.default_rng(0)
    gammas = [1e-4, 1e-3, 0.01, 1 / 88, 0.1, 1]
    evaluated_gammas = []
    original_kernel = landmarks._kernel
    squared_distances = np.exp(rng.uniform(-3, 12, (50, 20)))
    trials = rng.normal(size=(1, 21))
    block = {"label": rng.integers(0, 2, 50), "fold": np.arange(50) % 5}
    requests = [
        (gamma, np.array([[0]]), np.array([[0.25]]), trials) for gamma in gammas
    ]
    monkeypatch.setattr(
        landmarks,
        "_kernel",
        lambda gamma, distances: evaluated_gammas.append(gamma)
        or original_kernel(gamma, distances),
    )
    batched_results = landmarks._evaluate_block(
        lambda _: squared_distances, requests, block
    )
    assert evaluated_gammas == [1e-4, 1 / 88]
    for request, actual in zip(requests, batched_results, strict=True):
        (expected,) = landmarks._evaluate_block(
            lambda _: squared_distances, [request], block
        )
        assert np.concatenate(actual, axis=None) == approx(
            np.concatenate(expected, axis=None), rel=1e-9
        )
