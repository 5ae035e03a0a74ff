"""Parity bitmaps for sets of hashes, which give an upper bound on the overlap of two sets.

Each element toggles one bit, so every bit that differs between two bitmaps implies at least one element in the sets'
symmetric difference. Bitmap width scales with set size to avoid saturation. Widths are powers of two, so a wide
bitmap can be XOR-folded into the bitmap of the same set at a narrower width.
"""

import numpy as np
import pyarrow as pa

from gradmart.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    to_binary,
)

# Width limits in 64-bit words. Within this range, a bitmap has two to four bits per element.
MIN_BITMAP_WORDS = 16
MAX_BITMAP_WORDS = 1_024

_WORDS_IN_CACHE = 1 << 15


def build_parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Build one parity bitmap per set from the flattened hashes and the set sizes."""
    widths = np.clip(
        1 << np.frexp(sizes // 32)[1].astype(np.int64),
        MIN_BITMAP_WORDS,
        MAX_BITMAP_WORDS,
    )
    offsets = lengths_to_offsets(widths)
    set_indices = parent_indices(sizes)
    bit_indices = 64 * offsets[set_indices] + (
        hashes.view(np.int64) & (64 * widths - 1)[set_indices]
    )
    parity = np.bincount(bit_indices, minlength=64 * offsets[-1]) % 2
    return to_binary(np.packbits(parity).view(np.uint64), offsets)


class Bitmaps:
    """A column of parity bitmaps that supports pairwise comparison."""

    def __init__(self, column: pa.Array):
        self._words, self._offsets = from_binary(column, "<u8")
        self._widths = np.diff(self._offsets)

    def differing_bits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each row pair's Hamming distance, a lower bound on the size of the sets' symmetric difference."""
        distances = np.empty(len(left), np.int64)
        pair_widths = np.minimum(self._widths[left], self._widths[right])
        for width in np.flatnonzero(np.bincount(pair_widths)):
            pairs = np.flatnonzero(pair_widths == width)
            row_mask = np.zeros(len(self._widths), bool)
            row_mask[left[pairs]] = row_mask[right[pairs]] = True
            folded = self._folded(np.flatnonzero(row_mask), width)
            idx = np.cumsum(row_mask) - 1
            for chunk in np.array_split(
                pairs, 1 + len(pairs) * width // _WORDS_IN_CACHE
            ):
                distances[chunk] = np.bitwise_count(
                    folded[idx[left[chunk]]] ^ folded[idx[right[chunk]]]
                ).sum(axis=1)
        return distances

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        folded = np.empty((len(rows), width), np.uint64)
        widths = self._widths[rows]
        for source_width in np.unique(widths):
            words = self._words[
                self._offsets[rows[widths == source_width], None]
                + np.arange(source_width)
            ]
            folded[widths == source_width] = np.bitwise_xor.reduce(
                words.reshape(len(words), -1, width), axis=1
            )
        return folded
