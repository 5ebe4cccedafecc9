"""Distances, principal components and scaling."""

import numpy as np
import pytest
from pytest import approx
from fitloom.operators.pca import with_group_scores
from fitloom.operators.scaling import standardize_within
from fitloom.plans.lineage import checkpoint
from tests import brute_force
from tests.helpers import to_pandas, create_df_from_arrays

COUNTS = np.random.default_rng(0).poisson(np.arange(1, 13), (130, 12)).astype(float)
LOG_COUNTS = np.log2(np.where(COUNTS > 0, COUNTS, np.nan))
GROUP_LABELS = (np.arange(130) >= 120).astype(int)


def test_grouped_pca_scores_are_independent_of_slicing(spark):
    scaled_df = standardize_within(
        create_df_from_arrays(spark, g=GROUP_LABELS, v=COUNTS), "v", ["g"]
    )
    scores = (
        to_pandas(with_group_scores(scaled_df, "v", ["g"], slice_rows=25), "id")[
            ["pc1", "pc2"]
        ]
        .abs()
        .to_numpy()
    )
    for group_mask in (GROUP_LABELS == 0, GROUP_LABELS == 1):
        expected, _ = brute_force.compute_classical_mds(
            brute_force.compute_euclidean_distances(
                brute_force.compute_z_scores(COUNTS[group_mask], 1)
            )
        )
        assert scores[group_mask] == approx(np.abs(expected), abs=1e-9)
