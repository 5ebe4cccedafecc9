"""A decoder-only transformer: embedding, positional encoding, one causal attention head, residual, linear output.

Each sequence is stored in a single row, so scoring and generation need no shuffle or token-level self-join.
Training first groups identical sequences, then sums each mini-batch's gradient across the cluster.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count

from fitloom.functions.activations import log_softmax, softmax
from fitloom.functions.columns import ColumnOrName
from fitloom.functions.randomness import DEFAULT_SEED, random_long, splitmix64
from fitloom.operators.neural.attention import (
    attend,
    causal_attention_gradients,
    batch_by_length,
    positional_encodings,
)
from fitloom.operators.neural.descent import Adam
from fitloom.operators.neural.tokens import END
from fitloom.plans.arrays import Arrays, from_ragged, to_arrow, to_numpy, to_ragged
from fitloom.plans.blocks import Blocks

PROJECTIONS = ("query", "key", "value")

Tensors = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Decoder:
    """Decoder weights.

    ``embed``, ``output`` and ``bias`` have one row per token; ``query``, ``key`` and ``value`` are square matrices.
    """

    tensors: Tensors

    @classmethod
    def random(cls, vocab_size: int, width: int, seed: int = DEFAULT_SEED) -> Self:
        rng = np.random.default_rng(seed)
        limit = width**-0.5
        shapes = {
            "output": (vocab_size, width),
            "bias": (vocab_size, 1),
            **dict.fromkeys(PROJECTIONS, (width, width)),
        }
        linear_weights = {
            name: rng.uniform(-limit, limit, shape) for name, shape in shapes.items()
        }
        return cls({"embed": rng.normal(size=(vocab_size, width)), **linear_weights})

    def attention(
        self, ids: ColumnOrName, context: ColumnOrName | None = None
    ) -> Column:
        """Return the ``attention`` output vector and one attention ``weight`` for each token.

        Without ``context``, this is causal self-attention and ``weight`` is the token's weight on itself. With
        ``context``, it is cross-attention over that entire sequence and ``weight`` is the maximum weight.
        """
        tensors, causal = self.tensors, context is None

        def attend_batch(*sequences: pa.Array) -> pa.Array:
            (tokens, lengths), (context_tokens, context_lengths) = to_ragged(
                sequences[0]
            ), to_ragged(sequences[-1])
            outputs = np.zeros((len(tokens), tensors["value"].shape[0]))
            weights = np.zeros(len(tokens))
            for _, indices, context_indices in batch_by_length(
                lengths, context_lengths
            ):
                queries = _encode(tensors, tokens[indices]) @ tensors["query"].T
                _, keys, values = _project_qkv(
                    tensors, _encode(tensors, context_tokens[context_indices])
                )
                outputs[indices], weights[indices] = attend(
                    queries, keys, values, causal
                )
            return from_ragged({"weight": weights, "attention": outputs}, lengths)

        attention_udf = arrow_udf(
            attend_batch, "array<struct<weight:double,attention:array<double>>>"
        )
        return attention_udf(ids) if causal else attention_udf(ids, context)

    def next_logits(self, context: ColumnOrName) -> Column:
        """Return the next-token logits for a non-empty context."""
        tensors = self.tensors

        def predict_batch(sequences: pa.Array) -> pa.Array:
            tokens, lengths = to_ragged(sequences)
            logits = np.full((len(lengths), len(tensors["output"])), np.nan)
            for rows, indices in batch_by_length(lengths):
                logits[rows] = _next_token_logits(tensors, tokens[indices])
            return to_arrow(logits)

        return arrow_udf(predict_batch, "array<double>")(context)

    def score(self, ids: ColumnOrName) -> Column:
        """Evaluate next-token prediction: the number of ``targets``, their mean ``loss`` and the ``correct`` count."""
        tensors = self.tensors

        def score_batch(sequences: pa.Array) -> pa.Array:
            tokens, lengths = to_ragged(sequences)
            loss = np.full(len(lengths), np.nan)
            correct = np.zeros(len(lengths), np.int32)
            for rows, indices in batch_by_length(lengths):
                if indices.shape[1] > 1:
                    logits = _logits(
                        tensors,
                        _compute_hidden_states(tensors, tokens[indices[:, :-1]]),
                    )
                    targets = tokens[indices[:, 1:]]
                    loss[rows] = -np.take_along_axis(
                        log_softmax(logits), targets[..., None], 2
                    ).mean(axis=(1, 2))
                    correct[rows] = (logits.argmax(axis=2) == targets).sum(axis=1)
            target_counts = np.maximum(lengths - 1, 0).astype(np.int32)
            return to_arrow(
                {
                    "targets": target_counts,
                    "loss": pa.array(loss, from_pandas=True),
                    "correct": correct,
                }
            )

        return arrow_udf(score_batch, "struct<targets:int,loss:double,correct:int>")(
            ids
        )

    def generate(self, context: ColumnOrName, max_length: int) -> Column:
        """Generate tokens by greedy decoding until <EOS> or until the context exceeds ``max_length``.

        At least one token is always generated, and the context is never truncated.
        """
        tensors = self.tensors

        def generate_batch(sequences: pa.Array) -> pa.Array:
            tokens, lengths = to_ragged(sequences)
            generated = np.full((len(lengths), max(max_length, 1)), -1, np.int32)
            for rows, indices in batch_by_length(lengths):
                ids = tokens[indices]
                for step in range(max(1, max_length + 1 - ids.shape[1])):
                    generated[rows, step] = next_ids = _next_token_logits(
                        tensors, ids
                    ).argmax(axis=1)
                    rows = rows[next_ids != END]
                    ids = np.column_stack([ids, next_ids])[next_ids != END]
                    if not len(rows):
                        break
            return from_ragged(generated[generated >= 0], (generated >= 0).sum(axis=1))

        return arrow_udf(generate_batch, "array<int>")(context)

    def fit(
        self, df: DataFrame, ids: str, rate: float, epochs: int, batches: int
    ) -> Self:
        """Train from the current weights with Adam on the cross-entropy loss.

        Rows are reassigned to ``batches`` mini-batches every epoch.
        """
        counts_df = df.groupBy(col(ids).alias("ids")).agg(count("*").alias("copies"))
        states = {name: Adam.start(tensor) for name, tensor in self.tensors.items()}
        with Blocks(
            counts_df.withColumn("key", random_long("ids", seed="batches")),
            ["key"],
            _to_sequence_block,
        ) as blocks:
            for step in range(epochs * batches):
                tensors = {name: state.weights for name, state in states.items()}
                num_targets, gradients = blocks.total(
                    partial(_batch_gradient, tensors, step, batches)
                ) or (0, None)
                if num_targets:
                    for name, gradient in zip(tensors, gradients, strict=True):
                        states[name] = states[name].stepped(
                            gradient / num_targets, rate
                        )
        return type(self)({name: state.weights for name, state in states.items()})


def cross_entropy_gradient(
    tensors: Tensors, sequences: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the gradient of the total loss over equal-length sequences, weighted by ``counts``."""
    inputs = sequences[:, :-1]
    targets = sequences[:, 1:]
    encoded = _encode(tensors, inputs)
    qkv = _project_qkv(tensors, encoded)
    hidden = (encoded + attend(*qkv, causal=True)[0]).reshape(inputs.size, -1)
    grad_logits = softmax(_logits(tensors, hidden))
    grad_logits[np.arange(inputs.size), targets.ravel()] -= 1
    grad_logits *= counts.repeat(inputs.shape[1])[:, None]

    gradients = {
        "output": grad_logits.T @ hidden,
        "bias": grad_logits.sum(axis=0)[:, None],
    }
    grad_encoded = grad_logits @ tensors["output"]
    grad_qkv = causal_attention_gradients(
        *qkv, grad_encoded.reshape(encoded.shape)
    ).reshape(3, *hidden.shape)
    for name, grad_projection in zip(PROJECTIONS, grad_qkv, strict=True):
        gradients[name] = grad_projection.T @ encoded.reshape(hidden.shape)
        grad_encoded += grad_projection @ tensors[name]
    vocab_size = len(tensors["embed"])
    gradients["embed"] = np.column_stack(
        [np.bincount(inputs.ravel(), column, vocab_size) for column in grad_encoded.T]
    )
    return gradients


def _encode(tensors: Tensors, ids: np.ndarray) -> np.ndarray:
    return tensors["embed"][ids] + positional_encodings(
        ids.shape[1], tensors["embed"].shape[1]
    )


def _project_qkv(tensors: Tensors, encoded: np.ndarray) -> list[np.ndarray]:
    return [encoded @ tensors[name].T for name in PROJECTIONS]


def _compute_hidden_states(tensors: Tensors, ids: np.ndarray) -> np.ndarray:
    encoded = _encode(tensors, ids)
    return encoded + attend(*_project_qkv(tensors, encoded), causal=True)[0]


def _logits(tensors: Tensors, hidden: np.ndarray) -> np.ndarray:
    return hidden @ tensors["output"].T + tensors["bias"][:, 0]


def _next_token_logits(tensors: Tensors, ids: np.ndarray) -> np.ndarray:
    encoded = _encode(tensors, ids)
    queries, keys, values = _project_qkv(tensors, encoded)
    hidden = encoded[:, -1:] + attend(queries[:, -1:], keys, values, causal=False)[0]
    return _logits(tensors, hidden)[:, 0]


def _to_sequence_block(table: pa.Table) -> Arrays:
    tokens, lengths = to_ragged(table["ids"].combine_chunks())
    return {
        "tokens": tokens,
        "lengths": lengths,
        "copies": to_numpy(table["copies"]),
        "key": to_numpy(table["key"]),
    }


def _batch_gradient(tensors: Tensors, step: int, batches: int, block: Arrays) -> tuple:
    """Return a block's target count and gradients for one mini-batch.

    Duplicates of a sequence are distributed round-robin across mini-batches, starting at a random offset.
    """
    epoch, batch_index = divmod(step, batches)
    offset = (
        batch_index + (splitmix64(block["key"], epoch) % np.uint64(batches)).astype(int)
    ) % batches
    counts = (block["copies"] + offset) // batches
    num_targets = 0
    gradient_sums = {name: np.zeros_like(tensor) for name, tensor in tensors.items()}
    for rows, indices in batch_by_length(block["lengths"]):
        in_batch = counts[rows] > 0
        if in_batch.any() and indices.shape[1] > 1:
            num_targets += counts[rows].sum() * (indices.shape[1] - 1)
            gradients = cross_entropy_gradient(
                tensors, block["tokens"][indices[in_batch]], counts[rows[in_batch]]
            )
            for name, gradient in gradients.items():
                gradient_sums[name] += gradient
    return num_targets, list(gradient_sums.values())
