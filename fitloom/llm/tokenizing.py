"""Fast tokenization that produces the same token ids as the tokenizers library, several times faster on full texts.

BPE never merges across word boundaries, and most words repeat. Each task therefore splits its texts into words, calls
the library only for words its worker process has not seen yet, and reads the rest from a bounded cache.
"""

import os
from pathlib import Path
from types import SimpleNamespace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fitloom.llm.batches import (
    build_binary_array,
    get_bytes_and_offsets,
    build_list_array,
    get_offsets,
)

MAX_CACHED_WORDS = 750_000
MAX_CACHED_WORD_BYTES = 48
WORDS_PER_CALL = 512
SEPARATOR = chr(0xFFFF)
PROBE_TEXT = "It's 12.50,  or so.\n\n\tÉté, naïve. e.g., 漢字\N{NO-BREAK SPACE}  x\N{COMBINING ACUTE ACCENT} ...!\r\n end, "
# The last two UTF-8 bytes of each non-ASCII whitespace character.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where concatenated UTF-8 texts can be split and encoded independently.

    The mask includes the end position. Boundaries fall at the start and end of each text, before a space or line feed
    that follows non-whitespace, and before a comma or period that follows a lowercase ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    ends_word = ((current == ord(" ")) | (current == ord("\n"))) & (previous > ord(" "))
    ends_word |= (
        ((current == ord(",")) | (current == ord(".")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_word
    after_multibyte = np.flatnonzero(ends_word & (previous >= 0x80)) + 1
    last_bytes = (
        data[after_multibyte - 2].astype(np.intp) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(last_bytes, UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[offsets] = True
    return is_boundary


def take_with_fallback(
    values: pa.Array, places: pa.Array, fallback: pa.Array
) -> pa.Array:
    """Take ``values`` at the indices in ``places``, using the next item of ``fallback`` for each null index."""
    fallback_indices = np.cumsum(
        places.is_null().to_numpy(zero_copy_only=False), dtype=np.int32
    ) + (len(values) - 1)
    return pa.concat_arrays([values, fallback]).take(
        pc.coalesce(places, pa.array(fallback_indices))
    )


class TextEncoder:
    """A tokenizer with a cache of encoded words. Use ``for_workers`` to get a broadcast copy for Spark tasks."""

    def __init__(self, definition: str):
        words = pa.array([], pa.string())
        ids = pa.array([], pa.list_(pa.int32()))
        self._held = SimpleNamespace(
            definition=definition, tokenizers={}, words=words, ids=ids
        )

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a tokenizers JSON file. Raises ``ValueError`` if the tokenizer merges across words in the probe text."""
        encoder = cls(Path(path).read_text(encoding="utf-8"))
        if encoder.encode(pa.array([PROBE_TEXT])).to_pylist() != [
            encoder._library_ids(PROBE_TEXT)
        ]:
            raise ValueError(
                f"{path} does not split its input at white space and punctuation"
            )
        return encoder

    def for_workers(self, spark: SparkSession) -> Self:
        """Return a broadcast copy. Executors need no file, and workers reuse their tokenizer and cache across tasks."""
        copy = type(self)(self._state.definition)
        copy._held = spark.sparkContext.broadcast(copy._held)
        return copy

    @property
    def tokenizer(self) -> Tokenizer:
        return self._tokenizer_with()

    def id_type(self, end_id: int = 0) -> np.dtype:
        """Return little-endian uint16 if it can hold every token id, otherwise little-endian uint32."""
        return np.dtype(
            "<u2" if max(self.tokenizer.get_vocab_size() - 1, end_id) < 2**16 else "<u4"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens, truncating or padding."""
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = np.flatnonzero(find_word_boundaries(data, offsets))
        words = build_binary_array(data, boundaries, pa.string()).dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        return build_list_array(
            ids_per_word.values,
            get_offsets(ids_per_word)[np.searchsorted(boundaries, offsets)],
        )

    def encode_documents(
        self, texts: pa.Array, end_id: int, id_type: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the offsets of the texts."""
        encoded = self.encode(texts)
        ids = encoded.values.to_numpy().astype(id_type)
        offsets = get_offsets(encoded)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. The cache keeps the first words seen, which tend to be frequent."""
        cache = self._state
        word_indices = pc.index_in(cache.words, words)
        hits = word_indices.drop_null().to_numpy()
        hit_indices = np.full(len(words), -1, np.int32)
        hit_indices[hits] = np.arange(len(hits))
        cached_ids = cache.ids.filter(word_indices.is_valid())
        new_words = words.filter(hit_indices < 0)
        new_ids = self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        if free_slots := MAX_CACHED_WORDS - len(cache.words):
            is_short = pc.less_equal(pc.binary_length(new_words), MAX_CACHED_WORD_BYTES)
            cache.words = pa.concat_arrays(
                [cache.words, new_words.filter(is_short)[:free_slots]]
            )
            cache.ids = pa.concat_arrays(
                [cache.ids, new_ids.filter(is_short)[:free_slots]]
            )
        return take_with_fallback(
            cached_ids, pa.array(hit_indices, mask=hit_indices < 0), new_ids
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in batches delimited by a ``SEPARATOR`` token, or one at a time if any word contains it."""
        if not words or SEPARATOR in "".join(words):
            return pa.array(map(self._library_ids, words), self._state.ids.type)
        tokenizer = self._tokenizer_with(SEPARATOR)
        ids = []
        for start in range(0, len(words), WORDS_PER_CALL):
            joined = SEPARATOR.join(words[start : start + WORDS_PER_CALL]) + SEPARATOR
            ids += tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.int32)
        word_ends = np.flatnonzero(ids == tokenizer.token_to_id(SEPARATOR))
        return build_list_array(
            np.delete(ids, word_ends), np.r_[0, word_ends - np.arange(len(word_ends))]
        )

    def _library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    @property
    def _state(self) -> SimpleNamespace:
        return self._held.value if isinstance(self._held, Broadcast) else self._held

    def _tokenizer_with(self, *special_tokens: str) -> Tokenizer:
        tokenizer_cache = self._state.tokenizers
        if special_tokens not in tokenizer_cache:
            # Disable the library's own parallelism, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = tokenizer_cache[special_tokens] = Tokenizer.from_str(
                self._state.definition
            )
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.add_special_tokens(list(special_tokens))
        return tokenizer_cache[special_tokens]
