"""Ingestion, validation and preprocessing of heart exams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, size, trim, when

from fitloom.jobs.heart import exams
from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.prepare import drop_missing, filter_incomplete_rows, recode
from fitloom.operators.profile import label_balance, missing_counts
from fitloom.operators.sampling import with_ordered_folds
from fitloom.plans.lineage import stage_table
from fitloom.sources.outputs import OutputFolder

# Placeholders used in the source files for fields that were not measured.
MISSING_VALUE_MARKERS = ("", "?")


def heart_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse lines from headerless exam files into a typed table and quarantine malformed or invalid lines.

    A line is ``malformed`` if it does not have exactly 14 fields, ``invalid`` if a non-missing field fails validation,
    ``incomplete`` if a field is missing, and ``complete`` otherwise. Writes ``exams``, ``quarantine`` and
    ``status_counts``, and returns one row per deduplicated line.
    """
    lines_df = exams.parse_lines(
        exams.LINES.read(spark, data_dir)
        .select("line_id", "file_name", "line")
        .distinct()
    )
    valid_count = size(array_compact("values"))
    missing_count = size(
        F.filter("pieces", lambda token: trim(token).isin(*MISSING_VALUE_MARKERS))
    )
    status = (
        when(size("pieces") != len(exams.FIELDS), "malformed")
        .when(valid_count == len(exams.FIELDS), "complete")
        .when(valid_count + missing_count == len(exams.FIELDS), "incomplete")
        .otherwise("invalid")
    )
    validated_df = stage_table(
        lines_df.withColumn("status", status).drop("pieces", "values")
    )
    is_accepted = col("status").isin("complete", "incomplete")
    metadata_cols = ["line_id", "file_name", "status"]
    outputs = OutputFolder(spark, output_dir).write_all(
        exams=validated_df.filter(is_accepted).select(*metadata_cols, *exams.FIELDS),
        quarantine=validated_df.filter(~is_accepted).select(*metadata_cols, "line"),
        status_counts=validated_df.groupBy("status").count(),
    )
    return outputs["exams"].unionByName(
        outputs["quarantine"].drop("line"), allowMissingColumns=True
    )


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exams that have missing or invalid fields, with the names of those fields."""
    incomplete_df = filter_incomplete_rows(
        exams.read_validated_exams(spark, data_dir), exams.FIELDS
    )
    return incomplete_df.select("exam_id", "clinic_id", "missing_fields", "n_missing")


def missing_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per field, to help choose between dropping rows and imputing."""
    return missing_counts(exams.read_validated_exams(spark, data_dir), exams.FIELDS)


def heart_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete exams for analysis, with typed fields, sex recoded to F/M and a binary status."""
    complete_df = exams.read_complete_exams(spark, data_dir).withColumn(
        "sex", recode("sex", exams.SEX_LABELS)
    )
    return complete_df.select("exam_id", *exams.PREDICTORS, "status")


def heart_factor_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each categorical column's sorted observed levels from 0, for tools that need dense codes."""
    validated_df = exams.read_validated_exams(spark, data_dir)
    encoder = FeatureEncoder.fit(validated_df, exams.CATEGORICAL_COLUMNS)
    return validated_df.select(
        "exam_id",
        *(encoder.code(name).alias(name) for name in exams.CATEGORICAL_COLUMNS)
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the disease rate per clinic and overall, with the positive class weight that balances the labels."""
    labelled_df = drop_missing(
        exams.read_validated_exams(spark, data_dir), ["clinic_id", "label"]
    )
    return label_balance(labelled_df, "label", ["clinic_id"])


def heart_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate disease status against each categorical column, to find levels too sparse to model."""
    return exams.crosstab_status_by_factor(exams.read_complete_exams(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete exam to stratified 3-, 5- and 10-fold splits, in ``exam_id`` order."""
    labels_df = exams.read_complete_exams(spark, data_dir).select("exam_id", "label")
    return with_ordered_folds(
        stage_table(labels_df),
        "exam_id",
        {"fold3": 3, "fold5": 5, "fold10": 10},
        "label",
    )
