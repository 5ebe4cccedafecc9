"""Truncated PCA for samples with any number of predictors."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs.wide.samples import NUM_PREDICTORS, SAMPLES, has_all_predictors
from fitloom.jobs.wide.summary import (
    NUM_COMPONENTS,
    TOLERANCE,
    report_loadings,
    summarize_components,
)
from fitloom.sources.outputs import OutputFolder


def wide_pca_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    predictors: int = NUM_PREDICTORS,
) -> DataFrame:
    """Project each complete sample onto the top ``k`` principal components of the standardised ``predictors``.

    Needs no covariance matrix, so it scales to hundreds of thousands of predictors. Writes the model as ``features``
    and ``spectrum``, the ``scree`` table, each component's ``top_loadings`` and the ``scores``.
    """
    complete_df = SAMPLES.read(spark, data_dir).filter(has_all_predictors(predictors))
    return summarize_components(complete_df, k, OutputFolder(spark, output_dir))


def wide_loadings_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_COMPONENTS,
    predictors: int = NUM_PREDICTORS,
    slack: float = TOLERANCE,
) -> DataFrame:
    """Fit the top ``k`` principal components of any number of standardised ``predictors`` and return all loadings.

    ``slack`` is the relative tolerance on component variances. Writes the IDs of incomplete samples as ``set_aside``,
    the sample ``counts``, the model as ``features`` and ``spectrum``, the ``loadings``, the ``scree`` table, the first
    component's ``top_loadings`` and each complete sample's ``coordinates``.
    """
    samples = SAMPLES.read(spark, data_dir)
    folder = OutputFolder(spark, output_dir)
    return report_loadings(samples, has_all_predictors(predictors), folder, k, slack)
