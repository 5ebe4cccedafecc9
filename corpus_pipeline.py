"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. All stages
except the last preserve their input columns. Null text is treated as empty, long text is never truncated, and every
stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from fitloom.llm.batches import configure_arrow_batch_size
from fitloom.llm.minhash import drop_near_duplicates
from fitloom.llm.packing import pack_documents
from fitloom.llm.secrets import SecretScanner
from fitloom.llm.tables import (
    BYTE_TOKENIZER,
    DOCUMENTS,
    EOS_TOKEN_ID,
    train_quality_model,
    train_toxicity_model,
)
from fitloom.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from fitloom.plans.lineage import stage_table
from fitloom.plans.parallel import repartition_small_input


def filter_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, empty or repetitive documents and those unlike the trusted set. The filter is deterministic."""
    return repartition_small_input(docs).filter(
        train_quality_model(docs, sf_dir).keeps("text")
    )


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.5 or higher. Identical texts get the same result."""
    configure_arrow_batch_size(spark)
    return repartition_small_input(docs).filter(
        train_toxicity_model(docs, sf_dir).probability("text") < 0.5
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate cluster to one row with the smallest id. Rows with a null id are all kept."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` if present. Preserves all rows and null text."""
    configure_arrow_batch_size(spark)
    redacted = repartition_small_input(docs).withColumn(
        "text", SecretScanner().redacted("text")
    )
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every input row into training sequences. Return one row per segment, with token ids and their checksum."""
    configure_arrow_batch_size(spark)
    segments = pack_documents(
        docs, TextEncoder.load(resolve_tokenizer_path(BYTE_TOKENIZER)), EOS_TOKEN_ID
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_low_quality),
    ("toxicity", filter_toxic),
    ("near_duplicates", keep_one_per_class),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result to shared storage and reading it back."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_table(stage_fn(spark, docs, sf_dir))
    return docs
