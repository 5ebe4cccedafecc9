"""Heart exam table schemas and field validation rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    get,
    split,
    transform,
    when,
    zip_with,
)

from fitloom.functions.columns import all_of, nested_literal, finite_or_null, is_finite
from fitloom.functions.text import parse_decimal
from fitloom.operators.prepare import valid_code_or_null, binarize, recode, to_numeric
from fitloom.operators.profile import contingency
from fitloom.sources.tables import Table

EXAMS = Table(
    "heart_exams",
    "exam_id bigint, clinic_id bigint, age double, sex double, cp double, restbp double, chol double, fbs double, "
    "restecg double, thalach double, exang double, oldpeak double, slope double, ca string, thal string, hd int",
)
LINES = Table(
    "heart_lines", "line_id bigint, file_name string, arrived_at timestamp, line string"
)

# Exam fields in file order, and the valid codes for each categorical field.
FIELDS = (
    "age sex cp restbp chol fbs restecg thalach exang oldpeak slope ca thal hd".split()
)
VALID_CODES = {
    "sex": [0, 1],
    "cp": [1, 2, 3, 4],
    "fbs": [0, 1],
    "restecg": [0, 1, 2],
    "exang": [0, 1],
    "slope": [1, 2, 3],
    "ca": [0, 1, 2, 3],
    "thal": [3, 6, 7],
    "hd": [0, 1, 2, 3, 4],
}
PREDICTORS = FIELDS[:-1]
CATEGORICAL_COLUMNS = [name for name in PREDICTORS if name in VALID_CODES]
NUMERIC_COLUMNS = [name for name in PREDICTORS if name not in VALID_CODES]
STRING_COLUMNS = ("ca", "thal")
SEX_LABELS = {0: "F", 1: "M"}
STATUS_LABELS = ("Healthy", "Unhealthy")


def read_validated_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all exams, set invalid fields to null, and add the outcome as a 0/1 ``label`` and a string ``status``."""
    return _with_label_and_status(
        EXAMS.read(spark, data_dir).withColumns(
            {name: _valid_or_null(name) for name in FIELDS}
        )
    )


def read_complete_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete rows of ``read_validated_exams``, filtering on the source columns for predicate pushdown."""
    is_complete = is_finite(*NUMERIC_COLUMNS) & all_of(
        _parse_field(name).isin(*codes) for name, codes in VALID_CODES.items()
    )
    numeric_df = to_numeric(
        EXAMS.read(spark, data_dir).filter(is_complete), STRING_COLUMNS, coerce=True
    )
    return _with_label_and_status(
        numeric_df.withColumns(
            {name: col(name).try_cast("int") for name in VALID_CODES}
        )
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Split each line on commas into ``pieces``, parse them into ``values`` (null if invalid) and add a column per field."""

    def valid_or_null(number: Column, codes: Column) -> Column:
        return when(coalesce(array_contains(codes, number), is_finite(number)), number)

    numbers = transform("pieces", lambda token: parse_decimal(token))
    values = zip_with(
        numbers,
        nested_literal(
            [VALID_CODES.get(name) for name in FIELDS], "array<array<double>>"
        ),
        valid_or_null,
    )
    field_types = {name: "int" if name in VALID_CODES else "double" for name in FIELDS}
    field_cols = {
        name: get("values", index).cast(field_types[name])
        for index, name in enumerate(FIELDS)
    }
    return (
        lines_df.withColumn("pieces", split("line", ","))
        .withColumn("values", values)
        .withColumns(field_cols)
    )


def crosstab_status_by_factor(exams_df: DataFrame) -> DataFrame:
    return contingency(
        exams_df.withColumn("sex", recode("sex", SEX_LABELS)),
        "status",
        STATUS_LABELS,
        CATEGORICAL_COLUMNS,
    )


def _parse_field(field: str) -> Column:
    return parse_decimal(field) if field in STRING_COLUMNS else col(field)


def _valid_or_null(field: str) -> Column:
    return (
        valid_code_or_null(_parse_field(field), VALID_CODES[field])
        if field in VALID_CODES
        else finite_or_null(field)
    )


def _with_label_and_status(exams_df: DataFrame) -> DataFrame:
    return exams_df.withColumns(
        {"label": binarize("hd"), "status": binarize("hd", labels=STATUS_LABELS)}
    )
