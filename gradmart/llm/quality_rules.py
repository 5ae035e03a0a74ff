"""Rule-based quality filtering of training documents.

Two heuristic rules first reject texts that are too short or too repetitive. A text that passes them is kept unless
its n-grams are much less likely in trusted text than in the overall corpus. The corpus is scanned twice, once to
count n-grams and once to score documents, and is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.llm.arrays import mix64, parent_indices, concat_ranges, row_sums
from gradmart.llm.documents import select_texts
from gradmart.llm.ngram_ratio import BUCKET_BITS, LikelihoodRatio
from gradmart.llm.words import Words, split_batches_by_size
from gradmart.sources.shipping import ship_library

SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WORDS = 5

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def apply_quality_rules(
    documents: DataFrame,
    trusted: DataFrame,
    min_log_ratio: float = -0.3,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Return `doc_id`, five counts, `base_failed`, `kept` and `log_ratio` per row. `trusted` has the reference `text`.

    `word_chars` counts characters in words, `n_symbols` characters in `#*$%&|<>`, `n_dup_lines` non-blank lines that
    duplicate an earlier line, and `n_repeat_words` words in any 5-gram that repeats within the text (compared by
    64-bit hash). `base_failed` is true below `min_words` or above `max_repeat_percent` of repeated words. Any other
    text is `kept` if its `log_ratio`, the mean over its n-grams, is at least `min_log_ratio`: -0.3 allows n-grams to
    be about 25% less likely in trusted text. Results are deterministic for the same inputs.

    Null or empty text gets counts and a ratio of 0, and fails. Without trusted text every ratio is 0, so only the
    heuristic rules apply. Rows with a null or duplicate `doc_id` are counted and evaluated too. Other columns are
    ignored, empty input produces empty output, and texts are not truncated.
    """
    spark = documents.sparkSession
    ship_library(spark)
    texts = select_texts(documents)
    model = LikelihoodRatio.fit(
        trusted.select(F.col("text").cast("string")), texts, bucket_bits
    )
    broadcast_model = spark.sparkContext.broadcast(model)

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            counts = _counts(batch["text"])
            log_ratio = broadcast_model.value.per_ngram(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **counts, "log_ratio": log_ratio}
            )

    metrics = texts.mapInArrow(
        compute_metrics,
        f"doc_id long, {' long, '.join(COUNT_COLUMNS)} long, log_ratio double",
    )
    base_failed = (metrics.n_words < min_words) | (
        100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
    )
    is_kept = ~base_failed & (metrics.log_ratio >= min_log_ratio)
    return metrics.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio",
    )


def select_trusted_documents(
    documents: DataFrame, trusted_ids: DataFrame, max_trusted: int = 1_000_000
) -> DataFrame:
    """Return the texts whose `doc_id` is in `trusted_ids`, sampling at most `max_trusted` ids by hash.

    The limit keeps the ids small enough to broadcast. Null, unknown and duplicate ids add no rows.
    """
    sampled_ids = (
        trusted_ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    return select_texts(documents).join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def _counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))

    continuation_bytes = count_bytes(words.data & 0xC0 == 0x80)
    word_chars = row_sums(words.lengths, words.offsets) - continuation_bytes
    symbol_counts = count_bytes(_IS_SYMBOL[words.data])
    return dict(
        zip(
            COUNT_COLUMNS,
            (
                words.counts,
                word_chars,
                symbol_counts,
                _count_duplicate_lines(texts),
                _count_repeated_words(words),
            ),
        )
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_nonblank = pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(lines)), 0)
    text_indices = pc.list_parent_indices(lines_per_text).filter(is_nonblank).to_numpy()
    distinct_keys = np.unique(
        text_indices * len(lines)
        + lines.filter(is_nonblank).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(text_indices, minlength=len(texts)) - np.bincount(
        distinct_keys // len(lines), minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, counts = words.ngrams(REPEAT_WORDS)
    ngram_ids = (
        pa.array(hashes + mix64(parent_indices(counts)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeat_starts = concat_ranges(words.offsets[:-1], counts)[
        np.bincount(ngram_ids)[ngram_ids] > 1
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WORDS):
        is_repeated[repeat_starts + offset] = True
    return row_sums(is_repeated, words.offsets)
