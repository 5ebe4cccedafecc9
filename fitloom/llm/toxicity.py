"""A toxicity classifier trained to be insensitive to identity terms alone (based on Garg et al. 2019).

The model is a logistic regression on capped counts of words and word prefixes, so a toxic passage is not diluted by
the length of the surrounding text. In addition to the log loss, training applies counterfactual logit pairing: it
penalises the squared change in a labelled sentence's logit when one identity term is swapped for another.

Weights are non-negative and have per-feature L1 penalties, which keeps the model sparse. The fit is optimal over all
observed features. Executors compute the full gradient, features that would reduce the loss are added to a working set,
and only that set's columns of the sample are collected and refitted. This repeats until no feature would reduce it.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, length, log1p, sqrt, xxhash64

from fitloom.functions.activations import sigmoid
from fitloom.functions.columns import ColumnOrName
from fitloom.functions.randomness import DEFAULT_SEED, Seed
from fitloom.llm.batches import (
    get_bytes_and_offsets,
    get_offsets,
    make_sliced_udf,
    iter_slices,
    sanitize_utf8,
)
from fitloom.llm.word_features import IdentitySwapper, extract_text_features
from fitloom.operators.errors import FitError
from fitloom.plans.arrays import to_numpy
from fitloom.plans.bounded import take_pilot_sample, require_at_most
from fitloom.plans.lineage import stage_table

LONG_TEXT_CHARS = 2_000
MAX_FEATURES = 4_000_000
MAX_SAMPLE_FILES = 32
INITIAL_WORKING_SET_SIZE = 128
GRADIENT_TOLERANCE = 0.05
MAX_SWEEPS = 2_000
CONVERGENCE_TOLERANCE = 1e-5
SPARSE_ENTRY_TYPE = np.dtype([("place", "<i4"), ("row", "<i4"), ("value", "u1")])


@dataclass(frozen=True)
class ToxicityParams:
    """Training hyperparameters. ``max_rows`` limits the random sample of labelled documents used for training.

    The L1 penalty is adaptive (Zou 2006): it is higher for features more likely to be spurious. A feature's penalty is
    ``rarity / (1 + toxic_count) + caution * sqrt(clean_count)``, using its counts in toxic and non-toxic texts.
    ``pairing`` scales a sentence's mean squared logit change relative to the log loss, and ``l2`` scales half the sum
    of squared weights.
    """

    max_rows: int = 30_000
    pairing: float = 5.0
    rarity: float = 12.0
    caution: float = 1.0
    l2: float = 0.4
    seed: Seed = DEFAULT_SEED


@dataclass(frozen=True)
class ToxicityModel:
    """Each feature occurrence adds its weight to the logit. A length penalty offsets chance matches in long texts."""

    features: list[str]
    weights: np.ndarray
    intercept: float
    length_weight: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        params: ToxicityParams = ToxicityParams(),
        swapper: IdentitySwapper = IdentitySwapper(),
    ) -> Self:
        """Train on the documents labelled 0 or 1 in ``labels``. Features come from the text column only.

        Null ids and other labels are ignored. Documents are deduplicated by id and by text, and count as toxic if any
        duplicate is labelled toxic. With no toxic examples, including for empty tables, every text scores below 0.5.
        """
        sample = _sample_labelled_docs(docs, labels, doc_id, text, label, params)
        rows = (
            sample.select("key", "label", _length_feature("text").alias("length"))
            .toArrow()
            .sort_by("key")
        )
        solver = _WorkingSetSolver(
            to_numpy(rows["label"]), to_numpy(rows["length"]), params
        )
        if not 0 < solver.labels.sum() < len(rows):
            return cls([], np.zeros(0), solver.intercept, 0.0)
        vocabulary, penalties = _select_features_with_penalties(
            sample, swapper.vocabulary, params
        )
        swap_matrix = _aggregate_batches(
            sample, lambda batch: swapper.penalty_matrix(batch["text"])
        )
        entries = sample.mapInArrow(
            partial(_encode, vocabulary, to_numpy(rows["key"])), "entries binary"
        ).persist()
        try:
            weights = solver.run(entries, penalties, swap_matrix)
        finally:
            entries.unpersist()
        return cls(
            vocabulary.filter(weights > 0).to_pylist(),
            weights[weights > 0],
            solver.intercept,
            solver.length_weight,
        )

    def probability(self, text: ColumnOrName) -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts get the intercept-only score."""
        vocabulary = pa.array(self.features, pa.string())
        weights = self.weights

        def sum_feature_weights(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts, vocabulary)
            return pa.array(
                np.bincount(
                    features.owners,
                    weights[features.places] * features.values,
                    len(texts),
                ),
                pa.float64(),
            )

        logit = (
            make_sliced_udf(sum_feature_weights, "double")(sanitize_utf8(text))
            + self.intercept
            + self.length_weight * _length_feature(text)
        )
        return 1 / (1 + exp(-logit))

    def classify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or overwrite the columns ``score`` and ``predicted`` (1 if the score is at least 0.5).

        A score depends only on the row's text. Duplicate rows are preserved, and empty input gives empty output.
        """
        scored = docs.withColumn("score", self.probability(text))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _length_feature(text: ColumnOrName) -> Column:
    return -log1p(length(sanitize_utf8(text)) / LONG_TEXT_CHARS)


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str,
    text: str,
    label: str,
    params: ToxicityParams,
) -> DataFrame:
    valid_labels = labels.filter(col(doc_id).isNotNull() & col(label).isin(0, 1))
    doc_labels = valid_labels.groupBy(col(doc_id).alias("id")).agg(
        F.max(label).cast("int").alias("label")
    )
    sampled_labels = take_pilot_sample(
        doc_labels, ["id"], params.max_rows, doc_labels.count(), params.seed
    )
    texts = docs.select(col(doc_id).alias("id"), col(text).alias("text")).join(
        broadcast(sampled_labels), "id"
    )
    unique_docs = texts.dropDuplicates(["id"]).select(
        sanitize_utf8("text").alias("text"), "label"
    )
    unique_texts = (
        unique_docs.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("key", xxhash64("text"))
    )
    return stage_table(
        unique_texts.repartition(
            min(docs.sparkSession.sparkContext.defaultParallelism, MAX_SAMPLE_FILES)
        )
    )


def _select_features_with_penalties(
    sample: DataFrame, identity_features: pa.Array, params: ToxicityParams
) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary (``identity_features`` first, then all other candidates) and each feature's L1 penalty.

    The negative log-loss gradient of a weight is less than its feature's count in toxic texts. If that count does not
    exceed the penalty, the optimal weight is 0 regardless of the other weights, so the feature can be safely dropped.
    """
    partial_counts = sample.mapInArrow(
        _count_features, "feature string, toxic bigint, clean bigint"
    )
    penalty = params.rarity / (1 + F.sum("toxic")) + params.caution * sqrt(
        F.sum("clean")
    )
    feature_stats = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), penalty.alias("price")
    )
    is_candidate = (col("toxic") > col("price")) | col("feature").isin(
        identity_features.to_pylist()
    )
    candidates = stage_table(feature_stats.filter(is_candidate).drop("toxic"))
    require_at_most(
        candidates.count(), MAX_FEATURES, "toxicity features; lower max_rows"
    )
    features, penalties = (
        column.combine_chunks()
        for column in candidates.toArrow().sort_by("feature").columns
    )
    vocabulary = pa.concat_arrays([identity_features, features]).unique()
    return (
        vocabulary,
        penalties.take(pc.index_in(vocabulary, features))
        .fill_null(params.rarity)
        .to_numpy(),
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(get_offsets(batch["text"]))
    ):
        features = extract_text_features(rows["text"])
        bins = 2 * features.places + to_numpy(rows["label"])[features.owners]
        clean, toxic = (
            np.bincount(bins, features.values, 2 * len(features.vocabulary))
            .astype(np.int64)
            .reshape(-1, 2)
            .T
        )
        yield pa.record_batch(
            {"feature": features.vocabulary, "toxic": toxic, "clean": clean}
        )


def _encode(
    vocabulary: pa.Array, keys: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each text's features as ``SPARSE_ENTRY_TYPE`` records. A text's row index is its position in ``keys``."""
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(get_offsets(batch["text"]))
    ):
        features = extract_text_features(rows["text"], vocabulary)
        fields = (
            features.places,
            keys.searchsorted(to_numpy(rows["key"]))[features.owners],
            features.values,
        )
        yield pa.record_batch(
            {"entries": [np.rec.fromarrays(fields, SPARSE_ENTRY_TYPE).tobytes()]}
        )


def _compute_gradient(
    residuals: np.ndarray, width: int, batch: pa.RecordBatch
) -> np.ndarray:
    entries = get_bytes_and_offsets(batch["entries"])[0].view(SPARSE_ENTRY_TYPE)
    return np.bincount(
        entries["place"], residuals[entries["row"]] * entries["value"], width
    )


def _filter_entries(is_wanted: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    entries = get_bytes_and_offsets(batch["entries"])[0].view(SPARSE_ENTRY_TYPE)
    return entries[is_wanted[entries["place"]]]


def _aggregate_batches(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], np.ndarray],
    merge: Callable = np.add,
) -> np.ndarray:
    """Apply ``map_batch`` to each batch and merge the results in each of the few partitions, then on the driver."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            yield pa.record_batch(
                {
                    "part": [
                        pickle.dumps(
                            reduce(merge, map(map_batch, batches), map_batch(first))
                        )
                    ]
                }
            )

    return reduce(
        merge,
        (
            pickle.loads(part)
            for (part,) in df.mapInArrow(aggregate_partition, "part binary").collect()
        ),
    )


class _WorkingSetSolver:
    """Minimises the total log loss plus ``pairing * w'Qw + penalties'w + l2 * w'w / 2`` over non-negative weights."""

    def __init__(self, labels: np.ndarray, lengths: np.ndarray, params: ToxicityParams):
        self.labels = labels
        self._lengths = lengths
        self._params = params
        self.intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1)))
        self.length_weight = 0.0
        self._logits = np.full(len(labels), self.intercept)
        self._gained = 0.0
        self._columns: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def run(
        self, entries: DataFrame, penalties: np.ndarray, swap_matrix: np.ndarray
    ) -> np.ndarray:
        """Fit the weights. Each pass at most doubles the working set, ranking by negative gradient over penalty."""
        weights = np.zeros(len(penalties))
        pairing_hessian = 2 * self._params.pairing * swap_matrix
        while True:
            self._descend(weights, penalties, pairing_hessian)
            neg_gradient = -_aggregate_batches(
                entries,
                partial(
                    _compute_gradient,
                    sigmoid(self._logits) - self.labels,
                    len(penalties),
                ),
            )
            neg_gradient[: len(swap_matrix)] -= (
                pairing_hessian @ weights[: len(swap_matrix)]
            )
            neg_gradient[list(self._columns)] = 0
            if not len(
                candidates := np.flatnonzero(
                    neg_gradient > penalties + GRADIENT_TOLERANCE
                )
            ):
                return weights
            ranking = np.argsort(
                -(neg_gradient / penalties)[candidates].round(6), kind="stable"
            )
            self._fetch(
                entries,
                candidates[
                    ranking[: max(INITIAL_WORKING_SET_SIZE, len(self._columns))]
                ],
                len(penalties),
            )

    def _fetch(self, entries: DataFrame, new_features: np.ndarray, width: int) -> None:
        collected = _aggregate_batches(
            entries,
            partial(_filter_entries, np.isin(np.arange(width), new_features)),
            np.append,
        )
        collected = collected[np.lexsort([collected["row"], collected["place"]])]
        for feature, start, end in zip(
            new_features.tolist(),
            *collected["place"].searchsorted([new_features, new_features + 1]),
        ):
            self._columns[feature] = collected["row"][start:end].astype(
                np.intp
            ), collected["value"][start:end].astype(float)

    def _descend(
        self, weights: np.ndarray, penalties: np.ndarray, pairing_hessian: np.ndarray
    ) -> None:
        """Run coordinate descent with Newton steps until a full sweep reduces the loss by less than the tolerance."""
        active_features = list(self._columns)
        is_full_sweep = True
        for _ in range(MAX_SWEEPS):
            self._gained = 0.0
            for feature in active_features:
                row = (
                    pairing_hessian[feature] if feature < len(pairing_hessian) else None
                )
                gradient, curvature = (
                    (0.0, 0.0)
                    if row is None
                    else (row @ weights[: len(row)], row[feature])
                )
                weights[feature] += self._step(
                    *self._columns[feature],
                    weights[feature],
                    penalties[feature] + gradient,
                    curvature,
                )
            self.length_weight += self._step(
                slice(None), self._lengths, self.length_weight, 0.0, 0.0
            )
            self._centre()
            loss = (np.logaddexp(0, self._logits) - self.labels * self._logits).sum()
            if (
                converged := self._gained < CONVERGENCE_TOLERANCE * loss
            ) and is_full_sweep:
                return
            active_features = [
                feature for feature in self._columns if converged or weights[feature]
            ]
            is_full_sweep = converged
        raise FitError(f"the toxicity weights did not settle in {MAX_SWEEPS} sweeps")

    def _step(
        self,
        rows: np.ndarray | slice,
        values: np.ndarray,
        weight: float,
        penalty_gradient: float,
        penalty_curvature: float,
    ) -> float:
        """Take a clipped Newton step for one weight, given the gradient and curvature of its L1 and pairing terms."""
        fitted = sigmoid(self._logits[rows])
        gradient = (
            ((fitted - self.labels[rows]) * values).sum()
            + penalty_gradient
            + self._params.l2 * weight
        )
        curvature = (
            (fitted * (1 - fitted) * values**2).sum()
            + penalty_curvature
            + self._params.l2
        )
        step = float(min(max(-gradient / curvature, -weight, -1), 1))
        self._logits[rows] += step * values
        self._gained -= gradient * step
        return step

    def _centre(self) -> None:
        fitted = sigmoid(self._logits)
        gradient = (fitted - self.labels).sum()
        step = float(np.clip(-gradient / ((fitted * (1 - fitted)).sum() + 1e-9), -1, 1))
        self.intercept += step
        self._logits += step
        self._gained -= gradient * step
