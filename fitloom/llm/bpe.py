"""Byte-level BPE that encodes text shared between documents only once.

Texts are split by content-defined chunking with a rolling hash, so duplicates and quoted passages produce the same
chunks regardless of their position. Chunks that occur more than once are encoded once, and their token ids are
joined back to the documents that contain them, using a broadcast join for hot chunks and a shuffle join for the rest.
A chunk boundary may split a token, so each document then re-encodes a window around every boundary and widens it
until it matches the tokens on both sides.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    first,
    inline,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from fitloom.functions.columns import ColumnOrName
from fitloom.functions.randomness import splitmix64
from fitloom.llm.batches import (
    build_binary_array,
    get_bytes_and_offsets,
    build_list_array,
    get_offsets,
    sizes_to_offsets,
    make_sliced_udf,
    sanitize_utf8,
)
from fitloom.llm.joins import join_with_minimal_shuffle, split_by_bloom_filter
from fitloom.llm.text import temp_column_name
from fitloom.llm.tokenizing import (
    PROBE_TEXT,
    TextEncoder,
    take_with_fallback,
    find_word_boundaries,
)
from fitloom.plans.joins import join_summary
from fitloom.plans.lineage import stage_table
from fitloom.plans.parallel import repartition_small_input

CHUNK_BYTES = 512
HASH_WINDOW = 32
MAX_HOT_CHUNK_BYTES = 2**20
GEAR_TABLE = splitmix64(np.zeros(1, np.int64), np.arange(256)).astype(np.uint32)
# Byte-level vocabularies map these bytes to themselves, and all other bytes to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Chunks:
    """Concatenated UTF-8 texts, with text boundaries in ``offsets`` and chunk boundaries in ``cuts``."""

    data: np.ndarray
    offsets: np.ndarray
    cuts: np.ndarray

    def texts(self) -> pa.Array:
        return build_binary_array(self.data, self.cuts, pa.string())

    def digests(self) -> pa.Array:
        chunks = build_binary_array(self.data, self.cuts).to_pylist()
        return pa.array(
            (hashlib.blake2b(chunk, digest_size=16).digest() for chunk in chunks),
            pa.binary(),
        )

    def firsts(self) -> np.ndarray:
        """Return the index of each text's first chunk, followed by the total number of chunks."""
        return np.searchsorted(self.cuts, self.offsets)


def chunk_by_content(texts: pa.Array, mean_bytes: int) -> Chunks:
    """Split texts before each character where the gear hash of the last ``HASH_WINDOW`` bytes is below a threshold.

    A candidate boundary is skipped if it is within one window of the start of its text or of the previous candidate.
    """
    data, offsets = get_bytes_and_offsets(texts)
    hashes = GEAR_TABLE[data]
    for shift in (2**power for power in range(HASH_WINDOW.bit_length() - 1)):
        hashes[shift:] += hashes[:-shift] << shift
    candidates = np.flatnonzero(hashes < 2**32 // mean_bytes)
    text_starts = offsets[np.searchsorted(offsets, candidates, "right") - 1]
    candidates = candidates[
        (candidates - text_starts >= HASH_WINDOW) & (data[candidates] & 0xC0 != 0x80)
    ]
    return Chunks(
        data,
        offsets,
        np.union1d(candidates[np.diff(candidates, prepend=0) >= HASH_WINDOW], offsets),
    )


class ChunkedBpe:
    """Chunked encoder and decoder whose output is identical to running a byte-level tokenizer on whole texts.

    ``chunk_bytes`` is the mean chunk size. ``margin`` is the number of whole words on each side of a chunk boundary
    included in the initial re-encoding window. Neither affects the result.
    """

    def __init__(
        self, encoder: TextEncoder, chunk_bytes: int = CHUNK_BYTES, margin: int = 1
    ):
        self._encoder = encoder
        self._chunk_bytes = chunk_bytes
        self._margin = margin
        self._id_type = encoder.id_type()
        self._spellings = _spellings(encoder.tokenizer)
        if (
            b"".join(
                self._spellings[token_id]
                for token_id in encoder.encode(pa.array([PROBE_TEXT]))[0].as_py()
            )
            != PROBE_TEXT.encode()
        ):
            raise ValueError(
                "the tokenizer must be byte-level and leave its input unchanged"
            )

    def encode(
        self,
        docs: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        output: str = "ids",
    ) -> DataFrame:
        """Add or replace the ``output`` column with each full text's token ids, without adding special tokens.

        A null or empty text yields no tokens. ``doc_id`` is only used to spread duplicate texts across tasks, so
        rows with null or duplicate ids are preserved. Empty input returns an empty DataFrame. Documents with no
        shared chunks are encoded in the task that reads them.
        """
        key_col = temp_column_name()
        cached_col = temp_column_name()
        token_sizes = np.array([len(token) for token in self._spellings], np.int32)
        encoder = self._encoder.for_workers(docs.sparkSession)
        codec = _ChunkCodec(
            encoder, token_sizes, self._id_type, self._chunk_bytes, self._margin
        )
        keyed_docs = repartition_small_input(docs).withColumn(
            key_col, xxhash64(doc_id, text)
        )
        texts = keyed_docs.select(
            col(key_col).alias("key"), sanitize_utf8(text).alias("text")
        )
        digests_udf = make_sliced_udf(
            partial(_compute_chunk_digests, mean_bytes=self._chunk_bytes),
            "array<binary>",
        )
        occurrences = stage_table(
            texts.select("key", explode_outer(digests_udf("text")).alias("digest"))
        ).dropna()
        chunk_counts = occurrences.groupBy("digest").agg(
            count("*").alias("uses"), F.min("key").alias("key")
        )
        shared_chunks = stage_table(chunk_counts.filter("uses > 1"))

        shared_occurrences = stage_table(
            join_summary(
                occurrences, shared_chunks.drop("key"), ["digest"], "uses"
            ).drop("uses")
        )
        encoded_chunks = _encode_shared_chunks(codec, texts, shared_chunks)
        encoded_occurrences = join_summary(
            shared_occurrences,
            encoded_chunks,
            ["digest"],
            "uses",
            broadcast_bytes=MAX_HOT_CHUNK_BYTES,
        )
        chunks_per_doc = encoded_occurrences.groupBy(col("key").alias(key_col)).agg(
            collect_set(struct("digest", "ids")).alias(cached_col)
        )
        candidate_docs, unmatched_docs = split_by_bloom_filter(
            keyed_docs,
            shared_occurrences.select(col("key").alias(key_col)),
            shared_occurrences.count(),
        )
        all_docs = candidate_docs.join(chunks_per_doc, key_col, "left").unionByName(
            unmatched_docs, allowMissingColumns=True
        )
        ids = make_sliced_udf(codec.assemble, "array<int>")(
            sanitize_utf8(text), cached_col
        )
        return all_docs.withColumn(output, ids).drop(key_col, cached_col)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text, including special tokens. Null yields empty text and unknown ids are skipped."""
        decode_udf = make_sliced_udf(
            partial(_decode_token_ids, pa.array(self._spellings, pa.binary())), "binary"
        )
        return sanitize_utf8(decode_udf(ids).cast("string"))


@dataclass(frozen=True)
class _ChunkCodec:
    """Executor-side encoding of a slice of texts. ``token_bytes`` holds each token's byte length, indexed by id."""

    encoder: TextEncoder
    token_bytes: np.ndarray
    id_type: np.dtype
    chunk_bytes: int
    margin: int

    def encode_listed(self, texts: pa.Array, digests: pa.ListArray) -> pa.ListArray:
        """Return the packed token ids of the chunk for each digest, or null if the chunk is not found in ``texts``."""
        chunks = chunk_by_content(texts, self.chunk_bytes)
        chunk_indices = pc.index_in(digests.flatten(), chunks.digests())
        encoded = self.encoder.encode(chunks.texts().take(chunk_indices).fill_null(""))
        packed_ids = build_binary_array(
            encoded.values.to_numpy().astype(self.id_type), get_offsets(encoded)
        )
        offsets = get_offsets(digests)
        return build_list_array(
            pc.if_else(chunk_indices.is_valid(), packed_ids, None), offsets - offsets[0]
        )

    def assemble(self, texts: pa.Array, cached_chunks: pa.ListArray) -> pa.ListArray:
        """Build each text's token ids from ``cached_chunks`` and newly encoded chunks, then repair the boundaries."""
        chunks = chunk_by_content(texts, self.chunk_bytes)
        digests, packed_ids = cached_chunks.flatten().flatten()
        data, offsets = get_bytes_and_offsets(packed_ids)
        cached_ids = build_list_array(
            data.view(self.id_type).astype(np.int32), offsets // self.id_type.itemsize
        )
        cache_indices = pc.index_in(chunks.digests(), digests)
        new_ids = self.encoder.encode(chunks.texts().filter(cache_indices.is_null()))
        ids = self._repair(
            chunks,
            take_with_fallback(cached_ids, cache_indices, new_ids).values.to_numpy(),
        )
        return build_list_array(ids, np.searchsorted(self._edges(ids), chunks.offsets))

    def _repair(self, chunks: Chunks, ids: np.ndarray) -> np.ndarray:
        """Replace the token ids around each chunk boundary by re-encoding a window that spans it.

        Windows start and end at anchors, which are token offsets where a word starts. A window is widened if its
        first or last token differs from the token it would replace. Overlapping windows are merged.
        """
        boundaries = np.setdiff1d(chunks.cuts, chunks.offsets)
        if not len(boundaries):
            return ids
        token_offsets = self._edges(ids)
        anchors = token_offsets[
            find_word_boundaries(chunks.data, chunks.offsets)[token_offsets]
        ]
        text_indices = np.searchsorted(chunks.offsets, boundaries) - 1
        min_anchor, max_anchor = (
            np.searchsorted(anchors, chunks.offsets[indices])
            for indices in (text_indices, text_indices + 1)
        )
        prev_anchor = np.searchsorted(anchors, boundaries) - 1
        next_anchor = np.searchsorted(anchors, boundaries, "right")
        margins = np.full(len(boundaries), self.margin)
        while True:
            starts = np.maximum(prev_anchor - margins, min_anchor)
            ends = np.minimum(next_anchor + margins, max_anchor)
            windows, window_indices = _merge_intervals(anchors[starts], anchors[ends])
            patches = self.encoder.encode(
                build_binary_array(chunks.data, windows.ravel(), pa.string())[::2]
            )
            spans = np.searchsorted(token_offsets, windows)
            patch_offsets = get_offsets(patches)
            ends_match = (
                ids[spans - [0, 1]]
                == patches.values.to_numpy()[
                    np.c_[patch_offsets[:-1], patch_offsets[1:] - 1]
                ]
            )
            converged = (ends_match | np.isin(windows, chunks.offsets)).all(axis=1)
            if converged.all():
                return _apply_patches(ids, spans, patches)
            margins = np.where(converged[window_indices], margins, 2 * margins + 1)

    def _edges(self, ids: np.ndarray) -> np.ndarray:
        return sizes_to_offsets(self.token_bytes[ids])


def _encode_shared_chunks(
    codec: _ChunkCodec, texts: DataFrame, shared_chunks: DataFrame
) -> DataFrame:
    """Return each shared chunk with its packed ``ids``, encoded from the document assigned in ``shared_chunks``."""
    assignments = shared_chunks.groupBy("key").agg(
        collect_list(struct("digest", "uses")).alias("duties")
    )
    packed_ids = make_sliced_udf(codec.encode_listed, "array<binary>")(
        "text", "duties.digest"
    ).alias("ids")
    encoded_per_doc = join_with_minimal_shuffle(texts, assignments, ["key"]).select(
        "duties", packed_ids
    )
    chunks = encoded_per_doc.select(inline(arrays_zip("duties", "ids"))).select(
        "duties.*", "ids"
    )
    return (
        chunks.groupBy("digest", "uses")
        .agg(first("ids", ignorenulls=True).alias("ids"))
        .dropna()
    )


def _spellings(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id."""
    unicode_to_byte = dict(
        enumerate(
            (byte for byte in range(256) if byte not in PRINTABLE_BYTES), start=256
        )
    )
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    bytes_by_id = {
        token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token, token_id in vocabulary.items()
    }
    bytes_by_id |= {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _decode_token_ids(spellings: pa.Array, texts: pa.ListArray) -> pa.Array:
    """Concatenate the token bytes for each list of token ids."""
    ids = texts.flatten().fill_null(-1).to_numpy()
    data, token_offsets = get_bytes_and_offsets(
        spellings.take(pa.array(ids, mask=(ids < 0) | (ids >= len(spellings))))
    )
    return build_binary_array(
        data,
        token_offsets[sizes_to_offsets(texts.value_lengths().fill_null(0).to_numpy())],
    )


def _compute_chunk_digests(texts: pa.Array, mean_bytes: int) -> pa.ListArray:
    chunks = chunk_by_content(texts, mean_bytes)
    return build_list_array(chunks.digests(), chunks.firsts())


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals, which must surround points in ascending order.

    Returns the disjoint (start, end) rows and, for each input interval, the index of the row that contains it.
    """
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    ends = np.maximum.accumulate(ends)
    is_first = np.r_[True, starts[1:] >= ends[:-1]]
    return np.c_[starts[is_first], ends[np.roll(is_first, -1)]], np.cumsum(is_first) - 1


def _apply_patches(
    ids: np.ndarray, spans: np.ndarray, patches: pa.ListArray
) -> np.ndarray:
    """Return ``ids`` with each (start, end) span replaced by its patch."""
    segments = build_list_array(ids, np.r_[0, spans.ravel(), len(ids)])
    indices = np.arange(len(segments), dtype=np.int32)
    return take_with_fallback(
        segments, pa.array(indices, mask=indices % 2 == 1), patches
    ).values.to_numpy()
