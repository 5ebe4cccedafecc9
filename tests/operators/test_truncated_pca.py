import numpy as np
import pytest
from pytest import approx

from fitloom.operators.errors import FitError
from fitloom.operators.pca import PrincipalComponents
from tests.helpers import to_pandas, create_df_from_arrays


@pytest.mark.parametrize(("standardize", "ddof"), [(True, 0), (False, 1)])
def test_truncated_pca_matches_leading_components_of_full_pca(spark, standardize, ddof):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(400, 150)) * rng.uniform(0.5, 3, 150) + 1e6
    values[:, 7], values[:, 9] = 2.5, values[:, 8]
    df = create_df_from_arrays(spark, values=values)
    full, truncated = (
        PrincipalComponents.fit(df, "values", standardize, ddof, k) for k in (None, 4)
    )
    assert truncated.variances == approx(full.variances[:4])
    assert truncated.loadings == approx(full.loadings[:, :4], abs=1e-5)
    assert to_pandas(truncated.scree(spark)).to_numpy() == approx(
        to_pandas(full.scree(spark)).to_numpy()[:4]
    )
    reloaded = PrincipalComponents.from_tables(**truncated.to_tables(spark))
    scores = to_pandas(
        df.select(
            full.scores("values", 4).alias("a"), reloaded.scores("values", 4).alias("b")
        )
    )
    assert np.stack(scores.a) == approx(np.stack(scores.b), abs=1e-4)


def test_pca_of_wide_matrix_matches_dense_svd(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(60, 3)) @ rng.normal(size=(3, 30_000)) + 3 * rng.normal(
        size=(60, 30_000)
    )
    model = PrincipalComponents.fit(
        create_df_from_arrays(spark, values=values), "values", k=5
    )
    _, singular_values, vt = np.linalg.svd(
        (values - values.mean(axis=0)) / values.std(axis=0, ddof=1), full_matrices=False
    )
    assert model.variances == approx(singular_values[:5] ** 2 / 59)
    assert np.abs(vt[:5] @ model.loadings) == approx(np.eye(5), abs=1e-5)
    assert model.variances.sum() + model.unexplained == approx(30_000)


def test_component_count_is_limited_by_row_count(spark):
    df = create_df_from_arrays(
        spark,
        values=[[1.0, 5.0, 2.0], [2.0, 5.0, 4.0], [4.0, 5.0, 8.0], [np.inf, 0.0, 0.0]],
    )
    collinear, single_row, empty = (
        PrincipalComponents.fit(df.where(f"id < {n}"), "values", k=3) for n in (3, 1, 0)
    )
    assert (
        list(collinear.variances) == [approx(2), 0]
        and len(single_row.variances) == len(empty.variances) == 0
    )
    with pytest.raises(FitError, match="finite"):
        PrincipalComponents.fit(df, "values", k=1)
