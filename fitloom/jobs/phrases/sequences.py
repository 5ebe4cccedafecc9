"""Read phrases and encode them as sequences of token ids."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.text import has_tokens
from fitloom.operators.neural.tokens import Vocabulary, concat_with_eos
from fitloom.plans.parallel import repartition_small_input
from fitloom.sources.tables import Table
from fitloom.sources.weights import NET_WEIGHTS, read_tensors

PHRASES = Table("phrases", "phrase_id bigint, prompt string, answer string")
DOCUMENTS = Table("documents", "doc_id bigint, text string")


def load_pretrained_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[dict[str, np.ndarray], Vocabulary]:
    tensors, row_names = read_tensors(NET_WEIGHTS.read(spark, data_dir), model_name)
    return tensors, Vocabulary(row_names["embed"])


def read_encoded_prompts(
    spark: SparkSession, data_dir: str, vocab: Vocabulary
) -> DataFrame:
    """Read phrases with a non-empty ``prompt`` and encode it as token ids."""
    phrases_df = repartition_small_input(
        PHRASES.read(spark, data_dir).filter(has_tokens("prompt")), "phrase_id"
    )
    return phrases_df.select("phrase_id", vocab.encode("prompt").alias("prompt"))


def read_prompt_answer_pairs(
    spark: SparkSession, data_dir: str, vocab: Vocabulary
) -> DataFrame:
    """Read phrases with a non-empty ``prompt`` and ``answer`` and encode both as token ids.

    Adds a ``sequence`` column that concatenates the two, with <EOS> after each.
    """
    phrases_df = repartition_small_input(
        PHRASES.read(spark, data_dir).filter(
            has_tokens("prompt") & has_tokens("answer")
        ),
        "phrase_id",
    )
    encoded_df = phrases_df.withColumns(
        {name: vocab.encode(col(name)) for name in ("prompt", "answer")}
    )
    return encoded_df.withColumn("sequence", concat_with_eos("prompt", "answer"))
