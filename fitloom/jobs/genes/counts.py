"""The read count table, stored with genes as rows, and helpers to load it as per-sample vectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, substring, transform

from fitloom.operators.matrices import feature_names, transpose
from fitloom.sources.tables import Table

# Each plate has five wild-type and five knock-out samples.
SAMPLE_COLUMNS = [
    f"{genotype}{replicate}" for genotype in ("wt", "ko") for replicate in range(1, 6)
]
SAMPLE_KEY = ["plate_id", "sample"]
STUDY_KEY = ["study_id"]
COUNTS = Table(
    "gene_counts",
    ", ".join(
        [
            "plate_id bigint, study_id bigint, gene string",
            *(f"{name} int" for name in SAMPLE_COLUMNS),
        ]
    ),
)


def read_samples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return one row per sample with at least one non-null count, and the gene names in ``values`` order."""
    counts_df = COUNTS.read(spark, data_dir)
    genes = feature_names(counts_df, "gene")
    return (
        transpose(counts_df, "plate_id", "gene", genes, SAMPLE_COLUMNS, keep=STUDY_KEY),
        genes,
    )


def extract_genotype() -> Column:
    return substring("sample", 1, 2).alias("genotype")


def zero_filled_counts() -> Column:
    """Cast a sample's counts to doubles and fill missing counts with 0."""
    return transform("values", lambda count: coalesce(count.cast("double"), lit(0.0)))
