"""Batch and streaming readers for input tables with declared schemas, stored as Parquet or delimited files."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark reads a quoted empty string as null unless nullValue is set to a different string.
NULL_SENTINEL = f"null-{uuid.uuid4()}"
LINE_FEED = "\n"


class SchemaError(ValueError):
    """Raised when the stored columns do not match the declared schema."""


@dataclass(frozen=True)
class Table:
    """A table stored as ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table after validating its column names and types against the declared schema."""
        df = spark.read.parquet(f"{data_dir}/{self.name}.parquet")
        expected_dtypes = [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(self.schema)
        ]
        missing = set(expected_dtypes) - set(df.dtypes)
        unexpected = set(df.dtypes) - set(expected_dtypes)
        if missing or unexpected:
            raise SchemaError(
                f"{self.name}: missing {sorted(missing)}, unexpected {sorted(unexpected)}"
            )
        return df.select(*(name for name, _ in expected_dtypes))

    def read_csv(
        self, spark: SparkSession, data_dir: str, multiline: bool = False
    ) -> DataFrame:
        """Read ``<data_dir>/<name>.csv``. The read fails if a file's header does not match the schema."""
        path = f"{data_dir}/{self.name}.csv"
        return read_delimited(
            spark, path, header=True, schema=self.schema, multiline=multiline
        )

    def read_stream(
        self, spark: SparkSession, data_dir: str, max_files_per_trigger: int = 1_000
    ) -> DataFrame:
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        # The braces turn the path into a glob, which can match a single file as well as a folder.
        return reader.parquet(f"{data_dir}/{{{self.name}}}.parquet")


def read_delimited(
    spark: SparkSession,
    path: str,
    header: bool = False,
    names: Sequence[str] | None = None,
    schema: str | None = None,
    separator: str = ",",
    missing: str = "",
    multiline: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read delimited files with an optional header, treating the string ``missing`` as null.

    With a ``schema``, a mismatched header or malformed row fails the read. Without one, types are inferred at the
    cost of an extra scan. ``names`` renames the columns by position. An empty field is null, while a quoted empty
    field is an empty string. ``multiline`` allows line breaks in quoted fields but limits each file to one task.
    If ``line_end`` is omitted, the line separator is auto-detected and normalized to a line feed in quoted fields.
    """
    reader = spark.read.options(
        header=header, sep=separator, escape='"', multiLine=multiline, mode="FAILFAST"
    )
    reader = reader.options(
        nullValue=missing or NULL_SENTINEL,
        **({"lineSep": line_end} if line_end else {}),
    )
    df = (
        reader.csv(path, schema, enforceSchema=False)
        if schema
        else reader.csv(path, inferSchema=True)
    )
    return df.toDF(*names) if names else df


def write_delimited(
    df: DataFrame, path: str, header: bool = True, separator: str = ","
) -> None:
    """Write delimited files to a new folder. Values, whitespace and nulls round-trip through ``read_delimited``."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.write.options(
        header=header,
        sep=separator,
        escape='"',
        lineSep=LINE_FEED,
        **whitespace_options,
    )
    writer.csv(path, mode="errorifexists")
