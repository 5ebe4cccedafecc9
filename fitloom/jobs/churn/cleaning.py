"""Load, profile, encode and split the customer export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, try_divide
from pyspark.sql.types import StructType

from fitloom.functions.randomness import DEFAULT_SEED
from fitloom.functions.text import is_blank
from fitloom.jobs.churn import customers
from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.prepare import drop_missing, recode
from fitloom.operators.profile import level_counts
from fitloom.operators.sampling import exact_random_split, fraction_to_count
from fitloom.plans.lineage import stage_table
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import LINE_FEED, read_delimited, write_delimited

TEST_FRACTION = 0.25


def churn_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Load the export, fill blank totals, normalize spaces, and write a table that is ready for modelling.

    With ``file_format="csv"``, the export is read from delimited files whose header must match the schema;
    ``"multiline_csv"`` also allows line breaks in quoted values. Writes ``customers``, ``quarantine`` and the count of
    blank totals as ``report``. Returns one row per customer.
    """
    readers = {
        "parquet": customers.EXPORT.read_checked,
        "csv": customers.EXPORT.read_csv,
        "multiline_csv": partial(customers.EXPORT.read_csv, multiline=True),
    }
    raw_df = readers[file_format](spark, data_dir)
    cleaned_df = stage_table(customers.repaired(raw_df))
    is_accepted = col("status") == customers.ACCEPTED
    tables = OutputFolder(spark, output_dir).write_all(
        customers=cleaned_df.filter(is_accepted),
        quarantine=cleaned_df.filter(~is_accepted),
        report=raw_df.filter(is_blank("total_charges")).agg(
            count_distinct("customer_id").alias("blank_totals")
        ),
    )
    return tables["customers"].unionByName(tables["quarantine"])


def churn_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the export as CSV files with a header, then read them back and return all rows.

    Each run writes a new version under ``delimited``, which can be used as the input directory for ``churn_ingest``.
    """
    output = OutputFolder(spark, output_dir)
    table = customers.EXPORT
    export_dir = output.version_path("delimited", output.next_version("delimited"))
    write_delimited(
        table.read_checked(spark, data_dir), f"{export_dir}/{table.name}.csv"
    )
    return table.read_csv(spark, export_dir, multiline=True)


def churn_delimited_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header: bool = True,
    load_only: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Export the customers to CSV and load the files back losslessly as a typed table.

    Each run exports a new version under ``delimited``; ``load_only`` skips the export and reads CSV files from
    ``data_dir``. Headers must match the schema, and with ``header=False`` columns are named by position.
    ``infer_types`` infers column types from the data instead of using the schema. Writes the result as ``loaded``.
    """
    output = OutputFolder(spark, output_dir)
    table = customers.EXPORT
    csv_dir = str(data_dir)
    if not load_only:
        csv_dir = output.version_path("delimited", output.next_version("delimited"))
        write_delimited(table.read_checked(spark, data_dir), csv_dir, header)
    column_names = None if header else StructType.fromDDL(table.schema).names
    schema = None if infer_types else table.schema
    loaded_df = read_delimited(
        spark, csv_dir, header, column_names, schema, multiline=True, line_end=LINE_FEED
    )
    return output.write("loaded", loaded_df)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per raw value of each categorical column, to reveal placeholders and spelling variants."""
    columns = [*customers.CATEGORIES, "churn"]
    deduplicated_df = (
        customers.EXPORT.read(spark, data_dir)
        .select("customer_id", *columns)
        .distinct()
    )
    return level_counts(deduplicated_df, columns).withColumnRenamed("n", "customers")


def churn_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode customers as feature vectors, one-hot encoding the categorical columns.

    The first run saves the feature names and ``levels``. Later runs with the same output directory reuse the saved
    encoder and report unknown category levels as ``unseen_levels``.
    """
    output = OutputFolder(spark, output_dir)
    accepted_df = customers.accepted_customers(spark, data_dir)
    if output.versions("levels"):
        encoder = FeatureEncoder.from_table(output.read("levels"))
        output.write("unseen_levels", encoder.unseen_levels(accepted_df))
    else:
        encoder = customers.fit_encoder(accepted_df)
        output.write("levels", encoder.to_table(spark))
    encoded_columns = [
        encoder.vector().alias("features"),
        encoder.active_names().alias("active"),
    ]
    return accepted_df.select("customer_id", "label", *encoded_columns)


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out a random 25% of each class for testing, and report the churn rate in the train and test sets."""
    label = recode("churn", customers.LABELS).alias("label")
    labelled_df = drop_missing(
        customers.EXPORT.read(spark, data_dir).select("customer_id", label), ["label"]
    ).distinct()
    split = exact_random_split(
        labelled_df,
        "customer_id",
        lambda size: [fraction_to_count(size, TEST_FRACTION)],
        "label",
        seed,
    )
    test_sizes = {
        value: fraction_to_count(size, TEST_FRACTION)
        for value, size in split.sizes.items()
    }
    train_sizes = {
        value: size - test_sizes[value] for value, size in split.sizes.items()
    }
    churn_rates = {
        name: try_divide(lit(sizes.get(1, 0)), lit(sum(sizes.values())))
        for name, sizes in (("train_rate", train_sizes), ("test_rate", test_sizes))
    }
    class_size = recode("label", split.sizes).cast("bigint")
    return labelled_df.withColumns(
        {"is_test": split.part == 0, "class_size": class_size, **churn_rates}
    )
