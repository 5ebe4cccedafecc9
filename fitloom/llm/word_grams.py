"""Executor-side CRC-32 hashing of the word n-grams in a batch of texts.

N-gram strings are never materialised: each checksum is computed incrementally from that of its (n-1)-gram prefix.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.batches import get_bytes_and_offsets

UINT32_MASK = 0xFFFFFFFF
CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), UINT32_MASK) ^ UINT32_MASK for byte in range(256)],
    np.uint32,
)
IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# Hashing is vectorised across words up to this length; the few longer words are finished individually.
SHORT_WORD_BYTES = 32


class WordNgrams(NamedTuple):
    """The word count of each text, plus the text index (``owners``) and checksum of each n-gram."""

    n_words: np.ndarray
    owners: np.ndarray
    checksums: np.ndarray


def hash_word_ngrams(texts: pa.Array, max_n: int) -> WordNgrams:
    """Hash all space-joined n-grams of 1 to ``max_n`` words.

    Words consist of ASCII letters (lowercased), ASCII digits and any non-ASCII characters.
    """
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    starts, ends = (
        np.flatnonzero(np.diff(IS_WORD_BYTE[data], prepend=False)).reshape(-1, 2).T
    )
    words = _LengthSortedWords(data, starts, ends)
    n_words = np.diff(np.searchsorted(starts, offsets))
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    crc_states = words.appended_to(np.full(len(starts), UINT32_MASK, np.uint32))
    ngrams = [(text_ids, ~crc_states)]
    for lag in range(1, max_n):
        crc_states = words.appended_to(_update_crc(np.roll(crc_states, 1), ord(" ")))
        is_same_text = text_ids[lag:] == text_ids[:-lag]
        ngrams.append((text_ids[lag:][is_same_text], ~crc_states[lag:][is_same_text]))
    return WordNgrams(n_words, *map(np.concatenate, zip(*ngrams)))


class _LengthSortedWords:
    """Words sorted by descending length, so those with a k-th byte always form a leading slice."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        lengths = np.minimum(ends - starts, SHORT_WORD_BYTES + 1).astype(np.uint8)
        self._order = np.argsort(~lengths, kind="stable")
        *n_longer_than, n_long = (
            len(lengths)
            - np.cumsum(np.bincount(lengths, minlength=SHORT_WORD_BYTES + 2))[:-1]
        )
        starts, ends = starts[self._order], ends[self._order[:n_long]]
        self._columns = [
            data[offset:][starts[:count]]
            for offset, count in enumerate(n_longer_than)
            if count
        ]
        self._tails = [
            data[start + SHORT_WORD_BYTES : end]
            for start, end in zip(starts[:n_long], ends)
        ]

    def appended_to(self, crc_states: np.ndarray) -> np.ndarray:
        """Update each CRC register with the bytes of the corresponding word and return the new registers."""
        sorted_states = crc_states[self._order]
        for column in self._columns:
            sorted_states[: len(column)] = _update_crc(
                sorted_states[: len(column)], column
            )
        for index, tail in enumerate(self._tails):
            sorted_states[index] = (
                zlib.crc32(tail, int(sorted_states[index]) ^ UINT32_MASK) ^ UINT32_MASK
            )
        updated_states = np.empty_like(crc_states)
        updated_states[self._order] = sorted_states
        return updated_states


def _update_crc(crc_states: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return CRC_TABLE.take(crc_states.astype(np.uint8) ^ byte) ^ (crc_states >> 8)
