"""On-the-fly feature expansion inside Spark tasks."""

import numpy as np
from pytest import approx

from fitloom.jobs.wide.samples import add_interaction_terms
from fitloom.operators.pca import PrincipalComponents
from fitloom.plans.arrays import MAX_CHUNK_CELLS, iter_expanded_chunks
from tests.helpers import to_pandas, create_df_from_arrays


def test_features_are_expanded_in_bounded_chunks():
    x = np.random.default_rng(0).normal(size=(1_000, 200))
    chunks = list(
        iter_expanded_chunks(
            add_interaction_terms, {"values": x, "row": np.arange(1_000)}
        )
    )
    interactions = [
        x[:, i] * x[:, (i + offset) % 100]
        for offset in range(1, 49)
        for i in range(100)
    ]
    assert np.array_equal(
        np.vstack([chunk["values"] for chunk in chunks]),
        np.column_stack([x, *interactions]),
    )
    assert all(
        len(chunk["row"]) * 5_000 == chunk["values"].size <= MAX_CHUNK_CELLS
        for chunk in chunks
    )


def test_pca_on_expanded_features_matches_dense_svd(spark):
    x = np.random.default_rng(1).normal(size=(30, 200))
    df = create_df_from_arrays(spark, x=x)
    expanded = add_interaction_terms(x)
    model = PrincipalComponents.fit(df, "x", k=2, expand=add_interaction_terms)
    z_scores = (expanded - expanded.mean(axis=0)) / expanded.std(axis=0, ddof=1)
    assert model.variances == approx(
        np.linalg.svd(z_scores, compute_uv=False)[:2] ** 2 / 29
    )
    scores = to_pandas(
        df.select("id", model.scores("x", 2, add_interaction_terms).alias("scores")),
        "id",
    ).scores
    assert np.stack(scores) == approx(z_scores @ model.loadings)
