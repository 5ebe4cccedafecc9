"""Helpers that fit a truncated PCA and write its summary tables."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, posexplode

from fitloom.functions.columns import nested_literal
from fitloom.operators.pca import PrincipalComponents
from fitloom.operators.prepare import concat_rows
from fitloom.plans.arrays import Expansion
from fitloom.plans.bounded import create_small_dataframe
from fitloom.plans.parallel import repartition_small_input
from fitloom.sources.outputs import OutputFolder

NUM_COMPONENTS = 10
TOLERANCE = 0.002


def summarize_components(
    samples: DataFrame, k: int, folder: OutputFolder, expand: Expansion = np.asarray
) -> DataFrame:
    """Fit and save ``k`` principal components of ``x``. Return ``score`` and ``percent`` per sample and ``component``."""
    spark, components = folder.spark, range(1, k + 1)
    model = PrincipalComponents.fit(
        samples, "x", k=k, expand=expand, identity=["sample_id"]
    )
    feature_names = [f"x{position + 1}" for position in range(len(model.mean))]
    top_loadings_dfs = (
        model.top_loadings(spark, feature_names, component).withColumn(
            "component", lit(component)
        )
        for component in components
    )
    exploded_scores = posexplode(model.scores("x", k, expand)).alias("place", "score")
    scores_df = repartition_small_input(samples, "sample_id").select(
        "sample_id", exploded_scores
    )
    variance_percent = get(
        nested_literal([*map(model.percent, components)], "array<double>"), col("place")
    ).alias("percent")
    return folder.write_all(
        **model.to_tables(spark),
        scree=model.scree(spark),
        top_loadings=concat_rows(*top_loadings_dfs),
        scores=scores_df.select(
            "sample_id",
            (col("place") + 1).alias("component"),
            "score",
            variance_percent,
        ),
    )["scores"]


def report_loadings(
    samples: DataFrame,
    is_complete: Column,
    folder: OutputFolder,
    k: int = NUM_COMPONENTS,
    slack: float = TOLERANCE,
    expand: Expansion = np.asarray,
) -> DataFrame:
    """Fit ``k`` principal components of ``x`` and write the model and its summary tables.

    In rows matching ``is_complete``, ``x`` must be finite and of equal length. Returns the ``loading`` of each
    non-constant feature on each component with nonzero variance, with the component's ``sdev`` and unrounded
    ``percent``. ``position`` and ``component`` are 1-based; positions refer to the features in ``expand(x)``.
    """
    spark = folder.spark
    complete_df = samples.filter(is_complete)
    model = PrincipalComponents.fit(
        complete_df, "x", k=k, slack=slack, expand=expand, identity=["sample_id"]
    )
    model_tables = model.to_tables(spark)
    n_nonconstant = int((model.scale != 0).sum())
    component_stats = [
        (variance**0.5, 100 * variance / n_nonconstant)
        for variance in model.variances.tolist()
        if variance
    ]
    exploded_df = (
        model_tables["features"]
        .filter("scale != 0")
        .select("position", posexplode("loadings").alias("at", "loading"))
    )
    stats_col = get(nested_literal(component_stats, "array<array<double>>"), col("at"))
    loadings_df = exploded_df.filter(col("at") < len(component_stats)).select(
        (col("at") + 1).alias("component"),
        col("position").cast("int"),
        "loading",
        stats_col[0].alias("sdev"),
        stats_col[1].alias("percent"),
    )
    top_loadings_df = model.top_loadings(
        spark, [str(position + 1) for position in range(len(model.mean))]
    )
    scree_rows = [
        (component, *stats) for component, stats in enumerate(component_stats, start=1)
    ]
    written_tables = folder.write_all(
        **model_tables,
        loadings=loadings_df,
        scree=create_small_dataframe(
            spark, scree_rows, "component int, sdev double, percent double"
        ),
        top_loadings=top_loadings_df.select(
            "rank", col("feature").cast("int").alias("position"), "loading"
        ),
        coordinates=complete_df.select(
            "sample_id",
            model.scores("x", len(component_stats), expand).alias("coordinates"),
        ),
        set_aside=samples.filter(~is_complete.eqNullSafe(True)).select("sample_id"),
    )
    counts = [written_tables[name].count() for name in ("coordinates", "set_aside")]
    folder.write(
        "counts",
        create_small_dataframe(spark, [counts], "used bigint, set_aside bigint"),
    )
    return written_tables["loadings"]
