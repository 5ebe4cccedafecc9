"""Select documents from a raw corpus that resemble a target corpus, using importance resampling (Xie et al. 2023).

Both corpora are reduced to counts of hashed word n-grams. Each bucket gets the log ratio of its smoothed target and
raw frequencies, scaled by 1,000 and floored, and a document's weight is the mean log ratio of its n-grams. The log
ratios are integers, so weights are computed exactly from bit planes, regardless of summation order. Adding Gumbel
noise to the weights and taking the top scores samples without replacement.

The texts are scanned twice in place. Only bucket counts and a few numbers per document are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    isnotnull,
    lit,
    log,
    sha2,
    substring,
    when,
)

from fitloom.functions.columns import ColumnOrName
from fitloom.llm.batches import get_offsets, make_sliced_udf, iter_slices, sanitize_utf8
from fitloom.llm.bit_planes import SignedBitPlanes
from fitloom.llm.joins import join_with_minimal_shuffle
from fitloom.llm.word_grams import hash_word_ngrams
from fitloom.plans.lineage import stage_table
from fitloom.plans.parallel import run_concurrently, repartition_small_input
from fitloom.plans.ranges import RangePartitionedWindow

LOG_RATIO_SCALE = 1_000
NOISE_DIGITS = 8


@dataclass(frozen=True)
class ImportanceParams:
    """Parameters for importance resampling.

    N-grams of up to ``longest`` words are hashed into ``buckets`` buckets, and ``percent`` percent of the documents
    with at least ``min_words`` words are sampled.
    """

    buckets: int = 10_000
    longest: int = 2
    min_words: int = 20
    percent: int = 25
    seed: int = 7


@dataclass(frozen=True)
class ImportanceModel:
    """Scaled integer log ratios (``gains``), one per hash bucket, for n-grams of up to ``longest`` words."""

    gains: np.ndarray
    longest: int

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        text: str = "text",
        params: ImportanceParams = ImportanceParams(),
    ) -> Self:
        """Fit on the n-gram counts of both corpora, including duplicate rows. An empty corpus is treated as uniform."""
        histograms = run_concurrently(
            raw.sparkSession,
            lambda docs: _count_buckets(docs, text, params),
            (raw, target),
        )
        raw_total, target_total = (
            float(sum(counts) + params.buckets) for counts in histograms
        )
        ratios = (
            (n_target + 1) * raw_total / ((n_raw + 1) * target_total)
            for n_raw, n_target in zip(*histograms)
        )
        return cls(
            np.array(
                [math.floor(LOG_RATIO_SCALE * math.log(ratio)) for ratio in ratios]
            ),
            params.longest,
        )

    def weigh(self, text: ColumnOrName) -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``weight``, computed over the full text.

        The weight is the floored mean log ratio of the text's n-grams, or 0 if it has none.
        """
        planes = SignedBitPlanes.of(self.gains)
        buckets = len(self.gains)
        longest = self.longest

        def compute_weights(texts: pa.Array) -> pa.StructArray:
            n_words, doc_indices, hashes = hash_word_ngrams(texts, longest)
            n_features = np.bincount(doc_indices, minlength=len(texts))
            weights = planes.dot_counts(
                doc_indices, hashes % buckets, len(texts)
            ) // np.maximum(n_features, 1)
            return pa.StructArray.from_arrays(
                [n_words, n_features, weights], ["n_words", "n_features", "weight"]
            )

        return make_sliced_udf(
            compute_weights, "n_words bigint, n_features bigint, weight bigint"
        )(sanitize_utf8(text))


def compute_importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    params: ImportanceParams = ImportanceParams(),
) -> DataFrame:
    """Return each row's id, ``n_features``, ``weight``, ``score``, ``rank`` (null unless sampled) and ``n_words``.

    The top ``percent`` percent of candidates by score are sampled, rounding the count down and breaking ties by
    smallest id. Texts are never truncated; a null or empty text has weight 0 and is not a candidate. A row with a
    null id has a null score and is not a candidate either. Duplicate rows are separate candidates with the same
    noise. Other columns are ignored, and empty input produces empty output.
    """
    model = ImportanceModel.fit(docs, target, text, params)
    texts = repartition_small_input(
        docs.select(col(doc_id).alias("id"), col(text).alias("text"))
    )
    weighted = texts.select("id", model.weigh("text").alias("weighed")).select(
        "id", "weighed.*"
    )
    scored = stage_table(
        weighted.withColumn("score", col("weight") + _gumbel_noise("id", params.seed))
    )

    is_candidate = isnotnull("id") & (col("n_words") >= params.min_words)
    candidates = scored.filter(is_candidate).withColumn("behind", -col("score"))
    sample_size = candidates.count() * params.percent // 100
    window = RangePartitionedWindow(candidates, ["behind", "id", "n_words"])
    ranked = window.with_columns(place=window.row_number())
    all_rows = ranked.unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    )
    rank = when(col("place") <= sample_size, col("place")).alias("rank")
    return all_rows.select(
        col("id").alias(doc_id), "n_features", "weight", "score", rank, "n_words"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    params: ImportanceParams = ImportanceParams(),
) -> DataFrame:
    """Return the rows of ``docs`` whose id is sampled by ``compute_importance_ranks``, keeping all columns."""
    sampled_ids = stage_table(
        compute_importance_ranks(docs, target, doc_id, text, params)
        .filter("rank is not null")
        .select(doc_id)
    )
    return join_with_minimal_shuffle(docs, sampled_ids, [doc_id], "left_semi")


def _count_buckets(docs: DataFrame, text: str, params: ImportanceParams) -> list[int]:
    texts = repartition_small_input(docs.select(sanitize_utf8(text).alias("text")))
    partial_counts = texts.mapInArrow(
        partial(_count_partition_buckets, params.buckets, params.longest),
        "bucket bigint, count bigint",
    )
    counts = dict(partial_counts.groupBy("bucket").sum("count").collect())
    return [counts.get(bucket, 0) for bucket in range(params.buckets)]


def _count_partition_buckets(
    buckets: int, longest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in iter_slices(get_offsets(batch["text"]))
    ):
        counts += np.bincount(
            hash_word_ngrams(texts, longest).checksums % buckets, minlength=buckets
        )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _gumbel_noise(doc_id: str, seed: int) -> Column:
    """Return Gumbel noise scaled by ``LOG_RATIO_SCALE``.

    The noise is derived from the SHA-256 of ``<seed>:<id>``, so any other system can reproduce it.
    """
    digest = sha2(concat(lit(f"{seed}:"), col(doc_id).cast("string")), 256)
    uniform = (
        conv(substring(digest, 1, NOISE_DIGITS), 16, 10).cast("double") + 0.5
    ) / 16.0**NOISE_DIGITS
    return floor(-LOG_RATIO_SCALE * log(-log(uniform)))
