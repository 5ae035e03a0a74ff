"""Vectorized word splitting and hashing for batches of text, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from gradmart.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

# Bytes of text that a task processes at a time. Intermediate arrays use about thirty times as much memory.
BATCH_BYTES = 1 << 22

ASCII_LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `size` bytes of `column`. Individual values are never split."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = from_binary(batch[column])
            for start, length in zip(*find_runs(offsets[:-1] // size)):
                yield batch.slice(start, length)


class Words:
    """The words in each text, delimited by ASCII whitespace. A null text has no words.

    `translation` is a `bytes.translate` table applied before splitting. `starts` and `ends` are byte offsets into
    `data`, and text `i` contains the words from `offsets[i]` up to `offsets[i + 1]`.
    """

    def __init__(self, texts: pa.Array, translation: bytes | None = None):
        data, self.text_offsets = from_binary(texts)
        self._padded = (
            data.tobytes().translate(translation) if translation else data.tobytes()
        ) + bytes(8)
        self.data = np.frombuffer(self._padded, np.uint8)[: len(data)]

        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word[1:] ^ continues_word)
        self.ends = np.flatnonzero(in_word[:-1] ^ continues_word)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, computed in eight-byte chunks."""
        hashes = mix64(
            self._read(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            extra_chunks = (self.lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, extra_chunks)
            offsets = 8 * concat_ranges(1, extra_chunks)
            chunk_hashes = mix64(
                self._read(
                    self.starts[word_indices] + offsets,
                    self.lengths[word_indices] - offsets,
                )
                ^ mix64(offsets)
            )
            hashes[long_words] += np.add.reduceat(
                chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
            )
        return hashes

    def prefixes(self, word_indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the first `length` bytes (at most eight) of the given words. These differ from whole-word hashes."""
        return mix64(
            mix64(
                self._read(
                    self.starts[word_indices],
                    np.minimum(self.lengths[word_indices], length),
                )
            )
        )

    def ngrams(self, n: int, keep_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams, in text order, and the n-gram count per text.

        With `keep_short`, a text with 1 to `n - 1` words gets a single hash of all its words.
        """
        multipliers = mix64(np.arange(1, n + 1)) | 1
        sums = np.zeros(len(self.hashes), np.uint64)
        for shift, multiplier in enumerate(multipliers[: len(sums)]):
            sums[: len(sums) - shift] += self.hashes[shift:] * multiplier
        counts = np.maximum(self.counts - n + 1, 0)
        if keep_short:
            for text_index in np.flatnonzero((counts == 0) & (self.counts > 0)):
                start, end = self.offsets[text_index : text_index + 2]
                sums[start], counts[text_index] = (
                    self.hashes[start:end] @ multipliers[: end - start],
                    1,
                )
        return mix64(sums[concat_ranges(self.offsets[:-1], counts)]), counts

    def _read(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
