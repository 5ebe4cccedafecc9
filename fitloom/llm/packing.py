"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al. 2006).

Documents are hash-partitioned into lanes (independently packed buckets) and sorted in a pseudorandom order that is
stable across task retries. Packing is online: each placement is final and depends only on the fill levels of the
windows (bins). The algorithm balances the number of windows at each fill level, so a later chunk of any size is
likely to find an exact fit.

On its own, this leaves partially filled windows at the end of a lane. To reduce padding, a lane stops opening windows
once they can hold all its tokens. After that, a document that fits in no window is split to fill the largest gap.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from fitloom.functions.randomness import DEFAULT_SEED, Seed, random_long
from fitloom.llm.batches import (
    build_binary_array,
    get_bytes_and_offsets,
    get_offsets,
    sizes_to_offsets,
    make_sliced_udf,
    iter_slices,
    sanitize_utf8,
)
from fitloom.llm.joins import join_with_minimal_shuffle
from fitloom.llm.tokenizing import TextEncoder
from fitloom.plans.arrays import group_sorted_batches
from fitloom.plans.lineage import stage_table
from fitloom.plans.parallel import get_shuffle_partitions, repartition_small_input

SEQUENCE_TOKENS = 2048
LANE_TOKENS = 2**23
NO_WINDOW = 2**40


class FillLevelIndex:
    """Index of open windows by fill level.

    Tracks how the sum of squared window counts changes when a window leaves or enters each level.
    """

    def __init__(self, capacity: int, max_windows: float = math.inf):
        self.windows = 0
        self._capacity = capacity
        self._max_windows = max_windows
        self._open: dict[int, list[int]] = defaultdict(list)
        # Empty and full windows are excluded from the sum, so those levels have zero cost.
        self._leaving = np.r_[0, np.full(capacity, NO_WINDOW)]
        self._entering = np.r_[np.ones(capacity, np.int64), 0]

    def place_document(self, size: int) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, length, window, offset) per chunk, splitting the document only if it fits in no window."""
        start = 0
        while start < size:
            lowest_level = int((self._leaving < NO_WINDOW).argmax())
            length = min(size - start, self._capacity - lowest_level)
            yield start, length, *self.place(length)
            start += length

    def place(self, size: int) -> tuple[int, int]:
        """Place a chunk that is known to fit and return its (window, offset). Cost ties go to the fullest window."""
        max_level = self._capacity - size
        costs = self._leaving[: max_level + 1] + self._entering[size:]
        level = max_level - int(costs[::-1].argmin())
        if level:
            window = self._open[level].pop()
            self._recount(level)
        else:
            window, self.windows = self.windows, self.windows + 1
            self._leaving[0] = 0 if self.windows < self._max_windows else NO_WINDOW
        if level < max_level:
            self._open[level + size].append(window)
            self._recount(level + size)
        return window, level

    def _recount(self, level: int) -> None:
        count = len(self._open[level])
        self._leaving[level] = 1 - 2 * count if count else NO_WINDOW
        self._entering[level] = 2 * count + 1


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    lane_tokens: int = LANE_TOKENS,
    fill_gaps: bool = True,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Tokenize each document in full, append ``end_id`` and pack it into sequences of at most ``capacity`` tokens.

    A document longer than ``capacity`` is split into full sequences plus a remainder. With ``fill_gaps``, the last
    few documents in each lane are also split, which keeps the padding per lane below one sequence. ``lane_tokens``
    is the approximate maximum lane size, estimated at one token per byte.

    Returns one row per chunk with ``doc_id``, ``start`` (position in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (position in the sequence) and ``ids`` (little-endian uint32). The result does not
    depend on the input's partitioning or row order.

    Null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are all packed, other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    id_type, encoder = encoder.id_type(end_id), encoder.for_workers(docs.sparkSession)
    encode_udf = make_sliced_udf(
        lambda texts: build_binary_array(
            *encoder.encode_documents(texts, end_id, id_type)
        ),
        "binary",
    )
    texts = docs.select(col(doc_id).alias("id"), sanitize_utf8(text).alias("text"))
    keyed_df, lanes = _add_shuffle_keys(texts, lane_tokens, seed)
    lane = pmod("draw", lit(lanes)).cast("int").alias("lane")
    encoded_df = repartition_small_input(keyed_df).select(
        "id", "draw", lane, encode_udf("text").alias("ids")
    )
    partitioned_df = encoded_df.repartitionById(
        min(lanes, get_shuffle_partitions(docs.sparkSession)), "lane"
    )
    placement_fields = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    schema = f"doc_id {texts.schema['id'].dataType.simpleString()}, {placement_fields}, ids binary"
    pack_lanes = partial(_pack_lanes, id_type, capacity, lanes, fill_gaps)
    return partitioned_df.sortWithinPartitions("lane", "draw", "id").mapInArrow(
        pack_lanes, schema
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, chunk ``offsets`` and ``ids`` padded to ``capacity``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences_df = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _add_shuffle_keys(
    texts: DataFrame, lane_tokens: int, seed: Seed
) -> tuple[DataFrame, int]:
    """Add a pseudorandom shuffle key, ``draw``, and return the DataFrame and the number of lanes required.

    Duplicate rows get the same key. To avoid skew, duplicates that together exceed half a lane are deduplicated and
    then exploded back to their original count, with each key salted by its copy number.
    """
    keyed_df = texts.withColumn("draw", random_long("id", "text", seed=seed))
    estimated_tokens = F.sum(octet_length("text") + 1).alias("tokens")
    key_stats_df = stage_table(
        keyed_df.groupBy("draw").agg(F.count("*").alias("copies"), estimated_tokens)
    )
    is_hot_key = (col("copies") > 1) & (2 * col("tokens") > lane_tokens)
    total_tokens, n_hot_keys = key_stats_df.agg(
        F.sum("tokens"), count_if(is_hot_key)
    ).first()
    if n_hot_keys:
        hot_keys_df = key_stats_df.filter(is_hot_key).drop("tokens")
        n_partitions = get_shuffle_partitions(texts.sparkSession)
        deduplicated_df = join_with_minimal_shuffle(
            keyed_df, hot_keys_df, ["draw"]
        ).distinct()
        replicated_df = deduplicated_df.withColumn(
            "first", explode(sequence(lit(1), least("copies", lit(n_partitions))))
        )
        copy_number = explode(sequence("first", "copies", lit(n_partitions))).alias(
            "number"
        )
        copies_df = replicated_df.repartition(n_partitions, "draw", "first").select(
            "*", copy_number
        )
        salted_df = copies_df.select(
            "id", "text", xxhash64("draw", "number").alias("draw")
        )
        keyed_df = join_with_minimal_shuffle(
            keyed_df, hot_keys_df, ["draw"], "left_anti"
        ).unionByName(salted_df)
    return keyed_df, math.ceil((total_tokens or 1) / lane_tokens)


def _pack_lanes(
    id_type: np.dtype,
    capacity: int,
    lanes: int,
    fill_gaps: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack documents sorted by lane and yield their chunks. Buffers one lane at a time to count its tokens."""
    for lane, lane_batches in group_sorted_batches(batches, "lane"):
        buffered_batches = [
            batch[rows]
            for batch in lane_batches
            for rows in iter_slices(get_offsets(batch["ids"]))
        ]
        n_tokens = (
            sum(len(get_bytes_and_offsets(docs["ids"])[0]) for docs in buffered_batches)
            // id_type.itemsize
        )
        fill_index = FillLevelIndex(
            capacity, math.ceil(n_tokens / capacity) if fill_gaps else math.inf
        )
        for docs in buffered_batches:
            data, offsets = get_bytes_and_offsets(docs["ids"])
            sizes = np.diff(offsets) // id_type.itemsize
            placements = [
                (row, *chunk)
                for row, size in enumerate(sizes.tolist())
                for chunk in fill_index.place_document(size)
            ]
            doc_indices, starts, lengths, windows, window_offsets = np.array(
                placements
            ).T
            doc_columns = {
                "doc_id": docs["id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": sizes[doc_indices],
            }
            ids = build_binary_array(
                data.view(id_type).astype("<u4"), sizes_to_offsets(lengths)
            )
            yield pa.record_batch(
                doc_columns
                | {
                    "sequence_id": windows * lanes + lane,
                    "offset": window_offsets,
                    "ids": ids,
                }
            )
