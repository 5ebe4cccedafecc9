"""Shingle sets and their MinHash signatures, for a stretch of texts inside a task."""

import hashlib
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fitloom.functions.randomness import splitmix64
from fitloom.llm.batches import build_binary_array, sizes_to_offsets

SHINGLE_TYPE = np.dtype("<u8")
MINHASH_TYPE = np.dtype("<u2")
LOW_32_BITS_MASK = 2**32 - 1

Count = TypeVar("Count")


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes, joined, and their offsets.

    Words lie between ASCII white space, with A to Z in lower case. A text of fewer than ``width`` words is one
    shingle, and one without words has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(is_word).dictionary_encode()
    owners = split.value_parent_indices().filter(is_word)
    spellings = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), SHINGLE_TYPE)[
        words.indices.to_numpy()
    ]

    # Zeros after each text fill up its one shingle if it is short, and keep shingles from spanning two texts.
    owners = owners.to_numpy()
    padded = np.zeros(len(hashes) + width * len(texts), SHINGLE_TYPE)
    padded[np.arange(len(hashes)) + width * owners] = hashes
    windows = sum(
        np.roll(padded, -at) * factor
        for at, factor in enumerate(_generate_odd_multipliers(width, stream=0))
    )
    counts = np.bincount(owners, minlength=len(texts))
    sizes = np.maximum(counts - width + 1, counts > 0)
    sets = [
        _deduplicate_sorted(windows[first : first + size])
        for first, size in zip(sizes_to_offsets(counts + width), sizes)
    ]
    return np.concatenate(sets), sizes_to_offsets([len(one) for one in sets])


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Per set, its minimum under each of ``length`` multiply-add hash functions, cut to 16 of its bits."""
    is_filled = np.diff(offsets) > 0
    minima = np.zeros((len(is_filled), length), MINHASH_TYPE)
    firsts = offsets[:-1][is_filled]
    values = np.empty_like(shingles)
    for at, (factor, term) in enumerate(
        zip(
            _generate_odd_multipliers(length, stream=1),
            _generate_odd_multipliers(length, stream=2),
        )
    ):
        np.add(np.multiply(shingles, factor, out=values), term, out=values)
        minima[is_filled, at] = np.minimum.reduceat(values, firsts) >> 16
    return minima


def compute_sketches(texts: pa.Array, width: int, length: int) -> pa.StructArray:
    """Per text: the ``size`` of its set, a ``digest`` that identifies the set, and its ``signature``."""
    shingles, offsets = compute_shingle_sets(texts, width)
    digests = [
        hashlib.blake2b(shingles[first:last], digest_size=16).digest()
        for first, last in pairwise(offsets)
    ]
    minima = build_binary_array(
        compute_signatures(shingles, offsets, length).ravel(),
        np.arange(len(offsets)) * length,
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), digests, minima], ["size", "digest", "signature"]
    )


def count_overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of the non-empty sets ``others`` shares with the sorted set ``one``."""
    joined = np.concatenate(others)
    is_shared = one.take(np.searchsorted(one, joined), mode="clip") == joined
    return np.add.reduceat(
        is_shared,
        sizes_to_offsets([len(other) for other in others])[:-1],
        dtype=np.int64,
    )


def in_prefix(left: Count, size: Count, percent: int, as_smaller: bool) -> Count:
    """Whether a shingle may be the rarest that its set shares with a partner of ``percent`` Jaccard similarity.

    ``left`` counts that shingle and the commoner ones of its set, which is the most that the two can then share. A
    set needs to share more when it is the smaller of the two (Xiao et al. 2008). Takes arrays or columns.
    """
    return (
        (100 + percent) * left >= 2 * percent * size
        if as_smaller
        else 100 * left >= percent * size
    )


class PrefixIndex:
    """Tells which of some non-empty sets can reach ``percent`` Jaccard similarity with each one. It misses none."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self._sizes = np.array([len(one) for one in sets])
        self._offsets, owners = sizes_to_offsets(self._sizes), np.repeat(
            np.arange(len(sets)), self._sizes
        )
        _, codes, holders = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        rarity = np.argsort(np.argsort(holders, kind="stable"))
        self._rarest_first = np.sort(owners << 32 | rarity[codes]) & LOW_32_BITS_MASK
        left = self._offsets[1:][owners] - np.arange(len(owners))
        self._prefixes = [
            in_prefix(left, self._sizes[owners], percent, as_smaller)
            for as_smaller in (False, True)
        ]
        self._postings = [
            np.sort(self._rarest_first[listed] << 32 | owners[listed])
            for listed in self._prefixes
        ]

    def may_link(self, member: int) -> np.ndarray:
        """A mask over all the sets."""
        own = slice(*self._offsets[member : member + 2])
        found = np.zeros((2, len(self._sizes)), bool)
        for sharing, prefix, postings in zip(
            found, self._prefixes, reversed(self._postings)
        ):
            shingles = self._rarest_first[own][prefix[own]]
            firsts, ends = np.searchsorted(
                postings, [shingles << 32, (shingles + 1) << 32]
            )
            before = sizes_to_offsets(ends - firsts)
            sharing[
                postings[
                    np.arange(before[-1])
                    + np.repeat(firsts - before[:-1], ends - firsts)
                ]
                & LOW_32_BITS_MASK
            ] = True
        return np.where(self._sizes < self._sizes[member], *found)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def _generate_odd_multipliers(count: int, stream: int) -> np.ndarray:
    return splitmix64(np.array([stream], np.int64), np.arange(count)) | np.uint64(1)
