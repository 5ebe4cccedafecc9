import numpy as np
import pytest
from pytest import approx

from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.errors import FitError
from fitloom.operators.svm import landmarks
from fitloom.operators.svm.landmarks import fit_kernel_classifier, kernel_grid_search
from fitloom.operators.svm.model import KernelClassifier
from fitloom.plans.bounded import TooLargeError
from tests import brute_force
from tests.helpers import to_pandas, create_df_from_arrays

LABELS = np.arange(240) % 2
ENCODER = FeatureEncoder(["x", "y"], {"kind": ["ring"]})
PARAM_GRID = {"cost": [1.0, 10.0], "gamma": ["0.0001", "scale"]}


@pytest.fixture(scope="module")
def rings(spark):
    """Create two overlapping rings with very different feature scales, plus a constant feature."""
    rng = np.random.default_rng(0)
    angle = rng.uniform(0, 2 * np.pi, 240)
    radius = rng.normal(1 + LABELS, 0.3)
    x = 1_000 * radius * np.cos(angle)
    y = radius * np.sin(angle)
    return create_df_from_arrays(
        spark, x=x, y=y, kind=["ring"] * 240, label=LABELS, fold=np.arange(240) // 80
    )


def objective(model: KernelClassifier, df, cost: float) -> tuple[float, float]:
    """Return the soft-margin objective and its regularization term."""
    kernel = np.exp(
        -model.gamma * ((model.centres[:, None] - model.centres) ** 2).sum(axis=2)
    )
    penalty = model.weights @ kernel @ model.weights / 2
    functional_margins = to_pandas(model.transform(df), "id").margin * (2 * LABELS - 1)
    return penalty + cost * np.maximum(1 - functional_margins, 0).sum(), penalty


def test_low_smoothing_full_fit_closes_duality_gap_and_landmark_subset_is_near_optimal(
    rings,
):
    model = fit_kernel_classifier(
        rings, "id", "label", ENCODER, 5.0, "scale", landmarks=240, rounding=0.002
    )
    points = brute_force.compute_z_scores(
        to_pandas(rings, "id")[["x", "y"]].to_numpy(), 0
    )
    dual_optimum = brute_force.solve_soft_margin_dual(
        np.exp(-brute_force.compute_euclidean_distances(points) ** 2 / 2), LABELS, 5.0
    )
    assert model.gamma == 0.5 and model.weights.sum() == approx(0, abs=1e-6)
    assert objective(model, rings, 5.0)[0] == approx(dual_optimum, rel=1e-3)
    subset_objective, _ = objective(
        fit_kernel_classifier(
            rings, "id", "label", ENCODER, 5.0, "scale", landmarks=60
        ),
        rings,
        5.0,
    )
    assert subset_objective == approx(dual_optimum, rel=0.02)


def test_separable_fit_anneals_smoothing_in_fewer_passes_than_initial_stage(
    rings, monkeypatch
):
    original_advance = landmarks._advance
    smoothing_history = []

    def spy_advance(blocks, distances, fits, bases):
        smoothing_history.append(fits[0].rounding)
        original_advance(blocks, distances, fits, bases)

    monkeypatch.setattr(landmarks, "_advance", spy_advance)
    model = fit_kernel_classifier(
        rings, "id", "label", ENCODER, 100.0, 200.0, landmarks=240, rounding=0.002
    )
    functional_margins = to_pandas(model.transform(rings), "id").margin * (
        2 * LABELS - 1
    )
    assert functional_margins.min() == approx(1, abs=0.002) and smoothing_history[
        -1
    ] == approx(0.002)
    assert len(smoothing_history) < 2 * smoothing_history.count(
        landmarks.HINGE_SMOOTHING
    )


@pytest.mark.parametrize("count", [60, 240])
def test_grid_search_selects_gamma_that_separates_rings(spark, rings, count):
    result = kernel_grid_search(
        rings, "id", "label", ENCODER, PARAM_GRID, 3, landmarks=count
    )
    assert result.best["gamma"] == "scale"
    assert (
        np.mean(result.fold_scores[1]) > 0.88 and np.mean(result.fold_scores[0]) < 0.7
    )
    reloaded = KernelClassifier.from_tables(**result.model.to_tables(spark))
    assert (
        reloaded.transform(rings).collect() == result.model.transform(rings).collect()
    )


def test_single_class_fit_always_predicts_that_class(rings):
    fit_args = (rings.where("label = 1"), "id", "label", ENCODER)
    for model in (
        fit_kernel_classifier(*fit_args, 1.0, 1.0, landmarks=count)
        for count in (60, 240)
    ):
        assert set(to_pandas(model.transform(rings)).predicted) == {1}


def test_too_many_landmarks_raises(rings):
    with pytest.raises(TooLargeError):
        fit_kernel_classifier(
            rings, "id", "label", ENCODER, 1.0, 1.0, landmarks=100_000
        )


def test_non_convergence_raises(rings, monkeypatch):
    monkeypatch.setattr(landmarks, "MAX_PASSES", 2)
    with pytest.raises(FitError, match="converge"):
        fit_kernel_classifier(rings, "id", "label", ENCODER, 5.0, "scale")
