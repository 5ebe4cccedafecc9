"""Next-token embeddings with weights stored in a DataFrame, for vocabularies too large for one process.

The model and loss are the same as in ``embedding``. The logit matrix is partitioned into tiles, each of which needs one
shard of embeddings and one shard of output weights. Each tile computes a partial softmax per row, and the partial
results merge exactly (Milakov and Gimelshein 2018). An epoch makes two passes over the tiles: row-wise for the
normalisers and the embedding gradient, then column-wise for the output weight gradient.

The exact softmax is quadratic in vocabulary size, but depends on the corpus only through its number of distinct pairs.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    transform,
    zip_with,
)

from fitloom.functions.randomness import DEFAULT_SEED, Seed, random_uniform
from fitloom.functions.vectors import dot
from fitloom.operators.neural.descent import Adam
from fitloom.plans.arrays import Arrays, numpy_udf, to_arrays, to_arrow
from fitloom.plans.lineage import stage_table
from fitloom.plans.parallel import group_with_fixed_partitions

SHARD_TOKENS = 2_560
SIDES = ("embed", "output")
STATE_TYPE = "struct<embed: array<double>, output: array<double>, moments: array<array<array<double>>>, steps: int>"
SOFTMAX_TYPE = "struct<log_mass: double, mean: array<double>, observed: array<double>, best_key: bigint, best_logit: double>"


@dataclass(frozen=True)
class ShardedEmbeddings:
    """Embedding model whose ``weights`` hold ``embed``, ``output`` and Adam's ``moments`` and ``steps`` per ``token_id``.

    ``weights`` is a complete checkpoint from which training resumes exactly. ``shard_tokens`` does not affect results.
    """

    weights: DataFrame
    shard_tokens: int = SHARD_TOKENS

    @classmethod
    def random(
        cls,
        tokens: DataFrame,
        width: int,
        seed: Seed = DEFAULT_SEED,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Initialise weights uniformly between -0.5 and 0.5, derived from a hash of each ``token_id``."""

        def init_weights(side: str) -> Column:
            dims = sequence(lit(1), lit(width))
            return transform(
                dims,
                lambda dim: random_uniform("token_id", dim, seed=f"{seed}:{side}")
                - 0.5,
            )

        moments = array_repeat(
            array_repeat(array_repeat(lit(0.0), width), len(SIDES)), 2
        )
        columns = {side: init_weights(side) for side in SIDES} | {
            "moments": moments,
            "steps": lit(0),
        }
        return cls(
            stage_table(
                tokens.select(col("token_id").cast("bigint")).withColumns(columns)
            ),
            shard_tokens,
        )

    def fit(
        self, pairs: DataFrame, rate: float, epochs: int
    ) -> tuple[Self, list[float]]:
        """Run one Adam step per epoch on the mean cross-entropy of materialised pair counts.

        Returns the trained model and the loss before each step.
        """
        model, losses = self, []
        num_examples = pairs.agg(F.sum("occurrences")).first()[0]
        for _ in range(epochs if num_examples else 0):
            predictions = model.predict(pairs)
            losses.append(predictions.agg(F.sum("loss")).first()[0] / num_examples)
            gradients = model.gradients(pairs, predictions)
            adam_udf = numpy_udf(partial(_adam_step, rate, num_examples), STATE_TYPE)
            state = adam_udf(
                array(*SIDES),
                array(*(f"{side}_gradient" for side in SIDES)),
                "moments",
                "steps",
            )
            updated_weights = gradients.select("token_id", state.alias("state")).select(
                "token_id", "state.*"
            )
            model = replace(model, weights=stage_table(updated_weights))
        return model, losses

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return the weights with each token's most likely ``next_id`` (lowest id on ties) and ``next_probability``.

        Also adds the number of ``examples`` in ``pairs`` that start with the token, their total ``loss``, its gradient
        ``embed_gradient``, and ``normaliser``, the log of the softmax denominator.
        """
        queries = self.weights.select("token_id", "embed")
        keys = self.weights.select("token_id", "output", lit(0.0))
        counts = pairs.groupBy("token_id").agg(F.sum("occurrences").alias("examples"))
        softmax = self._softmax(
            queries, keys, pairs.select("token_id", "next_id", "occurrences")
        )
        joined = (
            self.weights.hint("merge")
            .join(softmax, "token_id")
            .join(counts.hint("merge"), "token_id", "left")
        )
        num_examples = coalesce("examples", lit(0))
        output_columns = {
            "next_id": col("best_key"),
            "next_probability": exp(col("best_logit") - col("log_mass")),
            "examples": num_examples,
            "loss": num_examples * col("log_mass") - dot("embed", "observed"),
            "embed_gradient": _softmax_gradient(num_examples),
            "normaliser": col("log_mass"),
        }
        return stage_table(
            joined.withColumns(output_columns).select(
                *self.weights.columns, *output_columns
            )
        )

    def gradients(self, pairs: DataFrame, predictions: DataFrame) -> DataFrame:
        """Add ``output_gradient`` to the result of ``predict`` for the same pairs."""
        # With this bias, a tile's exponentiated logits equal the model's expected count for each pair.
        keys = predictions.filter("examples > 0").select(
            "token_id", "embed", log("examples") - col("normaliser")
        )
        queries = predictions.select("token_id", "output")
        softmax = self._softmax(
            queries, keys, pairs.select("next_id", "token_id", "occurrences")
        )
        joined = predictions.hint("merge").join(softmax, "token_id")
        return joined.select(
            *predictions.columns,
            _softmax_gradient(exp("log_mass")).alias("output_gradient"),
        )

    def _softmax(
        self, queries: DataFrame, keys: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        """Compute softmax statistics per query, using its dot product with each key plus the key's bias as logits.

        ``log_mass`` is the log of the denominator, ``mean`` is the softmax-weighted mean of the keys, and ``observed``
        is the sum of the keys weighted by the counts in the (query, key, count) ``pairs``.
        """
        num_shards = max(1, math.ceil(self.weights.count() / self.shard_tokens))
        shard_id = pmod("id", lit(num_shards))
        all_shards = explode(sequence(lit(0), lit(num_shards - 1)))
        tiled_queries = queries.toDF("id", "vector").select(
            "*", shard_id.alias("row"), all_shards.alias("column")
        )
        tiled_keys = keys.toDF("id", "vector", "bias").select(
            "*", all_shards.alias("row"), shard_id.alias("column")
        )
        tile_columns = {
            "row": pmod("query", lit(num_shards)),
            "column": pmod("key", lit(num_shards)),
        }
        counts = pairs.select(
            *(col(name).cast("bigint") for name in pairs.columns)
        ).toDF("query", "key", "count")
        vectors = group_with_fixed_partitions(
            tiled_queries.unionByName(tiled_keys, allowMissingColumns=True),
            *tile_columns,
        )
        tiles = vectors.cogroup(
            group_with_fixed_partitions(counts.withColumns(tile_columns), *tile_columns)
        )
        parts = tiles.applyInArrow(
            _partial_softmaxes, "token_id bigint, part array<double>"
        )
        parts_by_token = parts.groupBy("token_id").agg(
            sort_array(collect_list("part")).alias("parts")
        )
        merged = numpy_udf(_merge_softmaxes, SOFTMAX_TYPE)("parts").alias("softmax")
        return parts_by_token.select("token_id", merged).select("token_id", "softmax.*")


def _softmax_gradient(count: Column) -> Column:
    """Return the expected sum of key vectors over ``count`` examples minus the observed sum."""
    return zip_with("mean", "observed", lambda mean, observed: count * mean - observed)


def _partial_softmaxes(vectors: pa.Table, pairs: pa.Table) -> pa.Table:
    """Compute the partial softmax of each query in a tile.

    Each result holds the maximum logit, its key, the sum of max-shifted exponentials, and the sums of key vectors
    weighted by those exponentials and by the observed counts.
    """
    vectors = vectors.sort_by("id")
    queries = to_arrays(vectors.filter(vectors["bias"].is_null()))
    keys = to_arrays(vectors.drop_null())
    if not (len(queries["id"]) and len(keys["id"])):
        return pa.table(
            {"token_id": queries["id"][:0], "part": to_arrow(np.empty((0, 0)))}
        )
    logits = queries["vector"] @ keys["vector"].T
    logits += keys["bias"]
    best_idx = logits.argmax(axis=1)
    max_logits = np.take_along_axis(logits, best_idx[:, None], axis=1)
    exp_logits = np.exp(np.subtract(logits, max_logits, out=logits), out=logits)

    counts = to_arrays(pairs.sort_by([("query", "ascending"), ("key", "ascending")]))
    query_idx = queries["id"].searchsorted(counts["query"])
    key_vectors = keys["vector"][keys["id"].searchsorted(counts["key"])]
    observed = [
        np.bincount(query_idx, counts["count"] * component, len(max_logits))
        for component in key_vectors.T
    ]
    parts = np.column_stack(
        [
            max_logits,
            keys["id"][best_idx],
            exp_logits.sum(axis=1),
            exp_logits @ keys["vector"],
            *observed,
        ]
    )
    return pa.table({"token_id": queries["id"], "part": to_arrow(parts)})


def _merge_softmaxes(parts: np.ndarray) -> Arrays:
    """Merge partial softmaxes across tiles. ``parts`` has axes (query, tile, entry)."""
    tile_max, best_keys, exp_sums = parts[:, :, :3].transpose(2, 0, 1)
    (weighted, observed), global_max = np.split(
        parts[:, :, 3:], 2, axis=2
    ), tile_max.max(axis=1, keepdims=True)
    scale = np.exp(tile_max - global_max)
    denominator = (scale * exp_sums).sum(axis=1)
    return {
        "log_mass": global_max[:, 0] + np.log(denominator),
        "mean": (scale[:, :, None] * weighted).sum(axis=1) / denominator[:, None],
        "observed": observed.sum(axis=1),
        "best_key": np.where(tile_max == global_max, best_keys, np.inf)
        .min(axis=1)
        .astype(np.int64),
        "best_logit": global_max[:, 0],
    }


def _adam_step(
    rate: float,
    examples: int,
    weights: np.ndarray,
    gradient: np.ndarray,
    moments: np.ndarray,
    steps: np.ndarray,
) -> Arrays:
    state = Adam(weights, moments[:, 0], moments[:, 1], steps[:, None, None]).stepped(
        gradient / examples, rate
    )
    moments = np.stack([state.first_moment, state.second_moment], axis=1)
    return dict(zip(SIDES, state.weights.transpose(1, 0, 2))) | {
        "moments": moments,
        "steps": steps + 1,
    }
