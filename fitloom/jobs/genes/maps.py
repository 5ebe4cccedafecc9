"""Pairwise sample distances and multidimensional scaling (MDS) embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    lit,
    sequence,
    try_divide,
    try_element_at,
    when,
)

from fitloom.jobs.genes import counts
from fitloom.jobs.genes.counts import SAMPLE_KEY, STUDY_KEY
from fitloom.operators.distances import (
    euclidean,
    mean_absolute_difference,
    number_samples,
    pair_distances,
)
from fitloom.operators.mds import (
    LANDMARKS,
    MAP_COLUMNS,
    classical_mds,
    double_centred,
    landmark_mds,
    leading_axes,
)
from fitloom.operators.pca import with_group_scores
from fitloom.operators.prepare import (
    left_join_columns,
    concat_rows,
    fill_missing,
    log2_transform,
)
from fitloom.operators.scaling import standardize_within
from fitloom.plans.lineage import stage_table
from fitloom.sources.outputs import OutputFolder

MIN_EIGENVALUE = 1e-9


def euclidean_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Euclidean distances between a study's samples, with each gene standardised within the study."""
    return _flatten_pairs(
        _compute_euclidean_distances(
            _standardize_counts(_read_indexed_samples(spark, data_dir))
        )
    ).drop("genes")


def logfc_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute log2 fold change for each sample pair in a study, over genes positive in both."""
    return _flatten_pairs(
        _compute_logfc_distances(_read_indexed_samples(spark, data_dir))
    )


def gene_mds_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed each study's samples in 2D with exact classical MDS, using both Euclidean and log fold change distances.

    Writes ``euclidean_distances``, ``logfc_distances``, the embeddings as ``maps`` and each study's
    ``principal_components``, which match its Euclidean embedding up to sign.
    """
    folder = OutputFolder(spark, output_dir)
    indexed_df = _read_indexed_samples(spark, data_dir)
    standardized_df = _standardize_counts(indexed_df)
    outputs = folder.write_all(
        euclidean_distances=_compute_euclidean_distances(standardized_df),
        logfc_distances=_compute_logfc_distances(indexed_df),
        principal_components=with_group_scores(
            standardized_df, "values", STUDY_KEY
        ).select(*STUDY_KEY, *SAMPLE_KEY, "pc1", "pc2"),
    )
    metrics = ["euclidean", "logfc"]
    group_cols = [*STUDY_KEY, "metric"]
    pairs_df = concat_rows(
        *(
            outputs[f"{name}_distances"].withColumn("metric", lit(name))
            for name in metrics
        )
    )
    samples_df = indexed_df.select(
        *STUDY_KEY, explode(lit(metrics)).alias("metric"), *SAMPLE_KEY, "index"
    )
    embedding_df = left_join_columns(
        samples_df, classical_mds(pairs_df, group_cols), [*group_cols, "index"]
    )
    # A single-sample study has no pairwise distances, so its coordinates default to the origin.
    return folder.write(
        "maps",
        fill_missing(embedding_df, dict.fromkeys(MAP_COLUMNS, 0.0)).drop("index"),
    )


def mds_leading_axes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, axes: int = 3
) -> DataFrame:
    """Compute each study's top ``axes`` classical MDS axes by log fold change, to show what a 2D embedding omits.

    Returns one row per sample and axis, with the ``coordinate``, the ``eigenvalue``, its ``percent`` of the total and
    the sample's diagonal entry in the double-centred matrix (``centred``). Writes ``samples`` with their ``index``,
    and the lower triangle of each study's ``centred_matrix``.
    """
    folder = OutputFolder(spark, output_dir)
    indexed_df = _read_indexed_samples(spark, data_dir)
    pairs_df = stage_table(_compute_logfc_distances(indexed_df))
    samples_df = indexed_df.select(*STUDY_KEY, *SAMPLE_KEY, "index")
    embedding_df = left_join_columns(
        samples_df, leading_axes(pairs_df, STUDY_KEY, axes), [*STUDY_KEY, "index"]
    )
    embedding_df = folder.write("samples", fill_missing(embedding_df, {"centred": 0.0}))
    folder.write("centred_matrix", double_centred(pairs_df, embedding_df, STUDY_KEY))
    coordinate, eigenvalue = (
        try_element_at(name, "axis") for name in ("coordinates", "eigenvalues")
    )
    axis_values = {
        "coordinate": coordinate,
        "eigenvalue": eigenvalue,
        "percent": try_divide(100 * eigenvalue, "total"),
    }
    output_cols = [
        when(eigenvalue > MIN_EIGENVALUE, value).otherwise(0.0).alias(name)
        for name, value in axis_values.items()
    ]
    per_axis_df = embedding_df.withColumn("axis", explode(sequence(lit(1), lit(axes))))
    return per_axis_df.select(*STUDY_KEY, *SAMPLE_KEY, "axis", *output_cols, "centred")


def mds_all_samples(
    spark: SparkSession, data_dir: str, landmarks: int = LANDMARKS
) -> DataFrame:
    """Embed all studies' samples jointly with landmark MDS, using log fold change distances to ``landmarks`` samples."""
    samples_df, _ = counts.read_samples(spark, data_dir)
    log_counts_df = stage_table(samples_df).select(
        *SAMPLE_KEY, counts.extract_genotype(), log2_transform("values").alias("logs")
    )
    return landmark_mds(
        log_counts_df, SAMPLE_KEY, "logs", mean_absolute_difference, landmarks
    ).drop("x_percent", "y_percent")


def _read_indexed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_samples(
        counts.read_samples(spark, data_dir)[0], SAMPLE_KEY, STUDY_KEY
    )


def _standardize_counts(indexed_df: DataFrame) -> DataFrame:
    return standardize_within(
        indexed_df.withColumn("values", counts.zero_filled_counts()),
        "values",
        STUDY_KEY,
    )


def _compute_euclidean_distances(standardized_df: DataFrame) -> DataFrame:
    return pair_distances(standardized_df, SAMPLE_KEY, "values", euclidean, STUDY_KEY)


def _compute_logfc_distances(indexed_df: DataFrame) -> DataFrame:
    log_counts_df = indexed_df.withColumn("values", log2_transform("values"))
    return pair_distances(
        log_counts_df, SAMPLE_KEY, "values", mean_absolute_difference, STUDY_KEY
    )


def _flatten_pairs(pairs_df: DataFrame) -> DataFrame:
    flattened_df = pairs_df.select(*STUDY_KEY, "a.*", "b.*", "features", "distance")
    return flattened_df.toDF(
        *STUDY_KEY, "plate_a", "sample_a", "plate_b", "sample_b", "genes", "distance"
    )
