"""Score texts by their hashed n-gram likelihood ratio between trusted text and the raw corpus.

Each dataset is modelled as a multinomial over hash buckets of unigrams and bigrams (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). A token is a run of ASCII punctuation or a run of other
non-whitespace characters. Case is preserved, so the features capture both markup and all-caps text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradmart.llm.arrays import parent_indices
from gradmart.llm.words import Words, split_batches_by_size

NGRAM_LENGTHS = (1, 2)
BUCKET_BITS = 16
SMOOTHING_COUNT = 4

_IS_PUNCTUATION = np.isin(np.arange(256), list(punctuation.encode()))


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratio of the n-gram probability in trusted text to that in the corpus."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, trusted_df: DataFrame, corpus_df: DataFrame, bits: int = BUCKET_BITS
    ) -> "LikelihoodRatio":
        """Fit the model on n-gram counts from the `text` column of both DataFrames."""
        return cls.of_counts(
            count_ngrams(trusted_df, bits), count_ngrams(corpus_df, bits)
        )

    @classmethod
    def of_counts(
        cls, trusted_counts: np.ndarray, corpus_counts: np.ndarray
    ) -> "LikelihoodRatio":
        """Build the model from bucket counts, scaling the corpus to the trusted total and smoothing both equally.

        Additive smoothing gives a near-zero log ratio to n-grams too rare to be expected in the trusted text. With no
        trusted text, every log ratio is zero.
        """
        expected_counts = corpus_counts * (
            trusted_counts.sum() / max(corpus_counts.sum(), 1)
        )
        return cls(
            np.log(
                (trusted_counts + SMOOTHING_COUNT) / (expected_counts + SMOOTHING_COUNT)
            )
        )

    def per_ngram(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log ratio per n-gram for each text, or 0 for a text with no tokens."""
        log_ratio_sums = np.zeros(len(texts))
        ngram_counts = np.zeros(len(texts), np.int64)
        for buckets, counts in _hash_ngrams_to_buckets(texts, len(self.log_ratios)):
            log_ratio_sums += np.bincount(
                parent_indices(counts), self.log_ratios[buckets], len(texts)
            )
            ngram_counts += counts
        return log_ratio_sums / np.maximum(ngram_counts, 1)


def count_ngrams(texts_df: DataFrame, bits: int) -> np.ndarray:
    """Count the n-grams in each of `2 ** bits` hash buckets. Each task pre-aggregates to one count per bucket."""
    num_buckets = 1 << bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in split_batches_by_size(batches):
            for buckets, _ in _hash_ngrams_to_buckets(batch["text"], num_buckets):
                counts += np.bincount(buckets, minlength=num_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        texts_df.select("text")
        .mapInArrow(count_partition, "bucket long, count long")
        .groupBy("bucket")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return counts


class _Tokens(Words):
    """Words that are further split at punctuation boundaries."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        word_bounds = np.zeros((2, len(self.data) + 1), bool)
        word_bounds[0, self.starts] = word_bounds[1, self.ends] = True
        punctuation_bounds = np.diff(
            _IS_PUNCTUATION[self.data], prepend=False, append=False
        ) & ~(word_bounds[0] | word_bounds[1])
        self.starts, self.ends = map(np.flatnonzero, word_bounds | punctuation_bounds)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)


def _hash_ngrams_to_buckets(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the bucket of every n-gram and the n-gram count per text."""
    tokens = _Tokens(texts)
    for length in NGRAM_LENGTHS:
        hashes, counts = tokens.ngrams(length)
        yield hashes.view(np.int64) & (num_buckets - 1), counts
