"""Surface statistics that distinguish prose from low-quality text in any language with whitespace-delimited words."""

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from gradmart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    row_sums,
    run_start_mask,
    find_runs,
)
from gradmart.llm.words import Words

# Byte classes whose relative frequency is measured in each text.
BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": punctuation.encode().translate(None, b".,;:!?"),
    "line_ends": b"\n",
}
STATISTICS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "brevity",
    "log_word_length",
    "short_words",
    "repeated_words",
    "commonest_word",
    "stutter",
    "repeated_trigrams",
)

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
# Number of leading hash bits packed with the text index into a single integer sort key.
_HASH_BITS = 40


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. Proportions are square-root transformed to stabilize their variance."""
    words = Words(texts)
    byte_counts = np.array(
        [
            np.bincount(words.data[start:end], minlength=256)
            for start, end in pairwise(words.text_offsets)
        ]
    )
    byte_frequencies = byte_counts / np.maximum(
        byte_counts.sum(axis=1, keepdims=True), 1
    )
    entropy = -(
        byte_frequencies * np.log2(np.where(byte_counts > 0, byte_frequencies, 1))
    ).sum(axis=1)

    def mean_per_word(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(words.counts, 1)

    is_consecutive_repeat = ~run_start_mask(words.hashes)
    is_consecutive_repeat[words.offsets[:-1][words.counts > 0]] = False
    repeated_words, top_word_counts = _count_repeats(words.hashes, words.counts)
    repeated_trigrams, _ = _count_repeats(*words.ngrams(3))
    return np.column_stack(
        [
            np.sqrt(byte_frequencies @ _BYTE_CLASS_MATRIX),
            entropy,
            np.log1p(words.counts),
            1 / np.sqrt(1 + words.counts),
            np.log1p(mean_per_word(row_sums(words.lengths, words.offsets))),
            np.sqrt(mean_per_word(row_sums(words.lengths <= 3, words.offsets))),
            np.sqrt(mean_per_word(repeated_words)),
            np.sqrt(mean_per_word(top_word_counts)),
            np.sqrt(mean_per_word(row_sums(is_consecutive_repeat, words.offsets))),
            np.sqrt(mean_per_word(repeated_trigrams)),
        ]
    )


def _count_repeats(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of hashes that duplicate an earlier one and the count of the most frequent hash."""
    text_indices = parent_indices(counts)
    run_starts, run_lengths = find_runs(
        np.sort(
            text_indices.view(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
        )
    )
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(max_counts, text_indices[run_starts], run_lengths)
    return (
        counts - np.diff(np.searchsorted(run_starts, lengths_to_offsets(counts))),
        max_counts,
    )
