"""Exact, task-local dot products of integer vectors using bit-sliced arithmetic (O'Neil and Quass 1997).

Bit plane i of a vector holds bit i of every entry, packed 64 per word. Each pair of planes is combined with a bitwise
AND and a population count. The dot product is the sum of those counts, weighted by both planes' powers of two.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

WORD_BITS = 64
WORD_TYPE = np.dtype("<u8")


@dataclass(frozen=True)
class SignedBitPlanes:
    """A vector stored as two's complement bit planes. The last plane is the sign bit and has a negative weight."""

    planes: np.ndarray
    powers: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        shifts = np.arange(int(np.maximum(values, ~values).max()).bit_length() + 1)
        bits = np.pad(values, (0, -len(values) % WORD_BITS)) >> shifts[:, None] & 1
        planes = np.packbits(bits, axis=1, bitorder="little").view(WORD_TYPE)
        return cls(planes, np.where(shifts < shifts[-1], 1, -1) << shifts)

    def dot_counts(
        self, row_indices: np.ndarray, col_indices: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Return the dot product of this vector with each row of a sparse count matrix.

        Each (row index, column index) pair adds one to that cell of the matrix.
        """
        totals = np.zeros(num_rows, np.int64)
        for shift, active_rows, count_plane in iter_count_planes(
            row_indices, col_indices, self.planes.shape[1]
        ):
            popcounts = [
                np.bitwise_count(count_plane & plane).sum(axis=1, dtype=np.int64)
                for plane in self.planes
            ]
            totals[active_rows] += self.powers @ np.array(popcounts) << shift
        return totals


def iter_count_planes(
    row_indices: np.ndarray, col_indices: np.ndarray, num_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each bit of the counts, yield its position, the rows with that bit set in any column, and their planes."""
    cells, counts = np.unique(
        row_indices * (num_words * WORD_BITS) + col_indices, return_counts=True
    )
    for shift in count():
        if not len(cells):
            return
        rows, bits = np.divmod(cells[counts & 1 == 1], num_words * WORD_BITS)
        is_row_start = np.diff(rows, prepend=-1) > 0
        plane = np.zeros(is_row_start.sum() * num_words, WORD_TYPE)
        masks = np.uint64(1) << (bits % WORD_BITS).astype(np.uint64)
        np.add.at(
            plane, (np.cumsum(is_row_start) - 1) * num_words + bits // WORD_BITS, masks
        )
        yield shift, rows[is_row_start], plane.reshape(-1, num_words)
        cells = cells[counts > 1]
        counts = counts[counts > 1] >> 1
