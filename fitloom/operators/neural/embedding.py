"""Word embeddings trained by next-token prediction with a full softmax.

The logit for token b following token a is the dot product of a's embedding and b's output weights. Training
depends only on bigram counts, so the corpus is scanned once and every epoch reuses those counts.
The weights are held on the driver; ``sharded`` stores them in a table instead.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, exp, posexplode

from fitloom.functions.activations import softmax
from fitloom.functions.randomness import DEFAULT_SEED
from fitloom.functions.vectors import dot, log_sum_exp
from fitloom.operators.neural.descent import Adam
from fitloom.operators.neural.tokens import next_token_pairs
from fitloom.plans.arrays import Arrays, numpy_udf
from fitloom.plans.blocks import Blocks
from fitloom.plans.bounded import create_small_dataframe
from fitloom.plans.joins import join_summary
from fitloom.plans.lineage import checkpoint

LOGITS_AT_ONCE = 2**22


def count_token_pairs(df: DataFrame, ids: str) -> DataFrame:
    """Count the ``occurrences`` of each (``token_id``, ``next_id``) bigram."""
    return (
        next_token_pairs(df, ids)
        .groupBy("token_id", "next_id")
        .agg(count("*").alias("occurrences"))
    )


@dataclass(frozen=True)
class EmbeddingModel:
    """Embedding and output weight matrices, each with one row per token id."""

    embed: np.ndarray
    output: np.ndarray

    @classmethod
    def random(cls, tokens: int, width: int, seed: int = DEFAULT_SEED) -> Self:
        return cls(*np.random.default_rng(seed).uniform(-0.5, 0.5, (2, tokens, width)))

    def fit(self, pairs: DataFrame, rate: float, epochs: int) -> Self:
        """Train on pair counts from the current weights, with one Adam step per epoch on the mean cross-entropy."""
        state = Adam.start(np.array([self.embed, self.output]))
        num_tasks = math.ceil(len(self.embed) ** 2 / LOGITS_AT_ONCE)
        with Blocks(
            pairs.repartition("token_id"), ["token_id"], tasks=num_tasks
        ) as blocks:
            for _ in range(epochs):
                num_examples, gradient = blocks.total(
                    partial(cross_entropy_gradient, state.weights)
                ) or (0, None)
                if not num_examples:
                    break
                state = state.stepped(gradient / num_examples, rate)
        return type(self)(*state.weights)

    def token_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``token_id`` with its weights and next-token logits.

        The other columns are ``embed``, ``output``, ``logits`` and ``normaliser`` (the log-sum-exp of the logits).
        """
        rows = zip(range(len(self.embed)), self.embed, output := self.output)
        tokens_df = create_small_dataframe(
            spark, rows, "token_id int, embed array<double>, output array<double>"
        )
        logits = numpy_udf(
            lambda embed: np.einsum("ad,bd->ab", embed, output), "array<double>"
        )("embed")
        logits_df = tokens_df.repartition(
            math.ceil(len(output) ** 2 / LOGITS_AT_ONCE)
        ).withColumn("logits", logits)
        return logits_df.withColumn("normaliser", log_sum_exp("logits"))

    def next_token_probabilities(self, spark: SparkSession) -> DataFrame:
        """Return the conditional ``probability`` of every ``next_id`` given every ``token_id``."""
        logits_df = self.token_table(spark).select(
            "token_id", "normaliser", posexplode("logits").alias("next_id", "z")
        )
        return logits_df.select(
            "token_id",
            "next_id",
            exp(col("z") - col("normaliser")).alias("probability"),
        )

    def with_loss(self, pairs: DataFrame) -> DataFrame:
        """Add the ``probability`` of ``next_id`` given ``token_id``, and the negative log-likelihood as ``loss``."""
        tokens_df = checkpoint(self.token_table(pairs.sparkSession).drop("logits"))
        joined_df = pairs
        for join_key, columns in ("token_id", ["embed", "normaliser"]), (
            "next_id",
            ["output"],
        ):
            key_counts_df = pairs.groupBy(join_key).agg(count("*").alias("_size"))
            weights_df = tokens_df.select(
                col("token_id").alias(join_key), *columns
            ).join(key_counts_df, join_key)
            joined_df = join_summary(joined_df, weights_df, [join_key], "_size").drop(
                "_size"
            )
        loss = col("normaliser") - dot("embed", "output")
        return joined_df.select(
            *pairs.columns, exp(-loss).alias("probability"), loss.alias("loss")
        )


def cross_entropy_gradient(weights: np.ndarray, pairs: Arrays) -> tuple:
    """Return the number of examples in a block of pair counts and the gradient of their total loss."""
    (embed, output), gradient = weights, np.zeros_like(weights)
    token_ids = pairs["token_id"]
    next_ids = pairs["next_id"]
    counts = pairs["occurrences"]
    for dim in range(embed.shape[1]):
        gradient[0, :, dim] -= np.bincount(
            token_ids, counts * output[next_ids, dim], len(embed)
        )
        gradient[1, :, dim] -= np.bincount(
            next_ids, counts * embed[token_ids, dim], len(embed)
        )
    token_counts = np.bincount(token_ids, counts, len(embed))
    unique_ids = np.unique(token_ids)
    for chunk_ids in np.array_split(
        unique_ids, len(unique_ids) * len(embed) // LOGITS_AT_ONCE + 1
    ):
        expected_counts = token_counts[chunk_ids, None] * softmax(
            embed[chunk_ids] @ output.T
        )
        gradient[0, chunk_ids] += expected_counts @ output
        gradient[1] += expected_counts.T @ embed[chunk_ids]
    return counts.sum(), gradient
