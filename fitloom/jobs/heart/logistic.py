"""Logistic regression models for heart disease."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, lower, size, when

from fitloom.functions.columns import all_of
from fitloom.jobs.heart import exams
from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.ordering import with_rank
from fitloom.operators.prepare import drop_missing, filter_incomplete_rows, recode
from fitloom.operators.profile import missing_counts
from fitloom.operators.regression.logistic import LogisticModel, fit_logistic_models
from fitloom.plans.bounded import create_small_dataframe
from fitloom.plans.lineage import stage_table
from fitloom.sources.outputs import OutputFolder
from fitloom.streaming.keyed import deduplicate_stream
from fitloom.streaming.publish import publish_stream

COEFFICIENTS_SCHEMA = "model string, term string, estimate double, std_error double, z_value double, p_value double"
FIT_QUALITY_SCHEMA = (
    "model string, n bigint, k int, null_deviance double, deviance double, df_residual bigint, "
    "aic double, pseudo_r2 double, chi2 double, p_value double"
)


def heart_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix, dummy-encoding each categorical column with its lowest valid code as the baseline."""
    valid_levels = exams.VALID_CODES | {
        "sex": [name.lower() for name in exams.SEX_LABELS.values()]
    }
    feature_cols = []
    for name in exams.PREDICTORS:
        encoder = (
            FeatureEncoder([], {name: valid_levels[name]})
            if name in valid_levels
            else FeatureEncoder([name], {})
        )
        feature_cols += encoder.against_baseline().columns()
    recoded_df = _recode_sex(exams.read_complete_exams(spark, data_dir))
    return recoded_df.select(
        "exam_id", "label", lit(1).alias("intercept"), *feature_cols
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log odds ratios with Wald tests for the sex-only and the full model."""
    return _build_coefficients_table(
        spark, _fit_models(exams.read_complete_exams(spark, data_dir), "sex", "full")[1]
    )


def logistic_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two models by deviance, AIC, McFadden's R-squared and a likelihood-ratio test."""
    return _build_fit_quality_table(
        spark, _fit_models(exams.read_complete_exams(spark, data_dir), "sex", "full")[1]
    )


def heart_logistic_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the exams, fit logistic regression models for disease and rank the exams by fitted probability.

    Writes ``set_aside``, ``missing_counts``, ``contingency``, ``coefficients``, ``fit_quality`` and
    ``ranked_probabilities``. Raises ``FitError`` if the full model has no unique finite solution.
    """
    validated_df = stage_table(exams.read_validated_exams(spark, data_dir))
    complete_df = drop_missing(validated_df, exams.FIELDS)
    encoder, models = _fit_models(complete_df, "sex", "full")
    probability = (
        models["full"]
        .probability(encoder.against_baseline().columns())
        .alias("probability")
    )
    scored_df = stage_table(
        _recode_sex(complete_df).select("exam_id", "status", probability)
    )
    return OutputFolder(spark, output_dir).write_all(
        set_aside=filter_incomplete_rows(validated_df, exams.FIELDS),
        missing_counts=missing_counts(validated_df, exams.FIELDS),
        contingency=exams.crosstab_status_by_factor(complete_df),
        coefficients=_build_coefficients_table(spark, models),
        fit_quality=_build_fit_quality_table(spark, models),
        ranked_probabilities=with_rank(scored_df, ["probability", "exam_id"]),
    )["ranked_probabilities"]


def heart_risk_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, every: str = ""
) -> DataFrame:
    """Deduplicate and validate incoming exam lines, and score them with the full model.

    The first run fits and saves ``model`` and ``levels``. Every run loads the saved model and resumes from the last
    checkpoint. ``lines`` is partitioned by status: ``scored``, or ``rejected`` for quarantined lines, which keep
    their raw text.
    """
    folder = OutputFolder(spark, output_dir)
    if not folder.versions("model"):
        encoder, models = _fit_models(
            exams.read_complete_exams(spark, data_dir), "full"
        )
        folder.write("levels", encoder.to_table(spark))
        folder.write("model", models["full"].required().to_table(spark))
    encoder = FeatureEncoder.from_table(folder.read("levels"))
    model = LogisticModel.from_table(folder.read("model"))

    stream_df = deduplicate_stream(
        exams.LINES.read_stream(spark, data_dir).select("line_id", "line"), ["line_id"]
    )
    feature_checks = [
        *map(isnotnull, encoder.numbers),
        *map(encoder.is_known, encoder.levels),
    ]
    lines_df = _recode_sex(exams.parse_lines(stream_df))
    lines_df = lines_df.withColumn(
        "scorable", all_of([size("pieces") == len(exams.FIELDS), *feature_checks])
    )
    result_df = lines_df.select(
        "line_id",
        when(col("scorable"), "scored").otherwise("rejected").alias("status"),
        when(
            col("scorable"), model.probability(encoder.against_baseline().columns())
        ).alias("probability"),
        when(~col("scorable"), col("line")).alias("line"),
    )
    return publish_stream(
        result_df, folder, "lines", every, partition_by=["status"]
    ).select("line_id", "status", "probability")


def _recode_sex(df: DataFrame) -> DataFrame:
    """Recode ``sex`` to f/m so that its dummy variable is named ``sex_m``."""
    return df.withColumn("sex", lower(recode("sex", exams.SEX_LABELS)))


def _fit_models(
    complete_df: DataFrame, *model_names: str
) -> tuple[FeatureEncoder, dict[str, LogisticModel]]:
    """Fit the encoder and the requested models (``sex`` or ``full``), using the lowest observed levels as baselines."""
    recoded_df = _recode_sex(complete_df)
    encoder = FeatureEncoder.fit(
        recoded_df, exams.CATEGORICAL_COLUMNS, exams.NUMERIC_COLUMNS
    )
    dummy_encoder = encoder.against_baseline()
    terms = {
        "sex": [name for name in dummy_encoder.names if name.startswith("sex_")],
        "full": dummy_encoder.names,
    }
    design_df = recoded_df.select("label", *dummy_encoder.columns())
    return encoder, fit_logistic_models(
        design_df, "label", {name: terms[name] for name in model_names}
    )


def _build_coefficients_table(
    spark: SparkSession, models: dict[str, LogisticModel]
) -> DataFrame:
    rows = [
        {"model": name, **test}
        for name, model in models.items()
        for test in model.wald_tests()
    ]
    return create_small_dataframe(spark, rows, COEFFICIENTS_SCHEMA)


def _build_fit_quality_table(
    spark: SparkSession, models: dict[str, LogisticModel]
) -> DataFrame:
    rows = [{"model": name, **model.fit_quality()} for name, model in models.items()]
    return create_small_dataframe(spark, rows, FIT_QUALITY_SCHEMA)
