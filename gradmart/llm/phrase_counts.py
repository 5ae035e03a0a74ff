"""Mine frequent phrases from a corpus with dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is split into shards that are scanned cyclically. Words are counted from the first scan. An n-word phrase
is counted from the scan after both its (n - 1)-word prefix and suffix reach the threshold, even if their counts are
still partial, so phrases of all lengths are counted concurrently. Each phrase is counted for one full cycle from the
shard where it starts, and scanning stops when no counter is active.

Counters are never collected on one node: they are stored in a table as sorted arrays per key bucket, without the
phrase text. A counter that reaches the threshold records a bundle of blocks containing its phrase, from which the
text is decoded later.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.llm.arrays import from_binary, find_runs, to_binary, to_lists
from gradmart.llm.phrase_blocks import Block, SlotTable, encode_blocks
from gradmart.llm.staging import Stage, keep, workspace
from gradmart.operators.joins import lookup
from gradmart.sources.shipping import ship_library

# Allocate one bucket of counters for every this many words in the corpus.
WORDS_PER_BUCKET = 1 << 21

_GROUP_KEYS = ("length", "started", "bucket")
_COUNTERS_SCHEMA = "length long, started long, bucket long, keys binary, counts binary"
# Counters at or above the threshold are also listed in `frequent`, with the scan and a bundle where they reached it.
_MERGED_SCHEMA = f"{_COUNTERS_SCHEMA}, frequent array<struct<key: long, count: long, reached: long, bundle: long>>"


def count_phrases(
    documents_df: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    shards: int = 3,
    filter_bits: int = 24,
    bucket_words: int = WORDS_PER_BUCKET,
) -> tuple[DataFrame, DataFrame]:
    """Count the phrases of up to `max_words` words that occur at least `min_count` times in a language.

    Returns the phrase counts (`lang`, `phrase`, `length`, `count`), including single words, and the total word count
    per language (`lang`, `n_words`). ASCII letters are lowercased, words are split on spaces and tabs, and phrases
    never span a line break or any of `.,;:!?`. Overlapping occurrences all count. Phrases are keyed by 64-bit hashes.

    Tasks look up frequent phrases in a broadcast table of `2 ** filter_bits` bytes; allow about ten slots per frequent
    phrase. `filter_bits` and `shards` affect performance only, never the result.

    A null or missing `lang` defaults to 'und', and a null or empty `text` has no words. Duplicate rows and rows without
    an ID are counted. Other columns are ignored, empty input returns empty DataFrames, and texts are not truncated.
    """
    if min(min_count, max_words, shards) < 1 or max_words * shards > 255:
        raise ValueError(
            "min_count, max_words and shards must be positive, and max_words * shards at most 255"
        )
    spark = documents_df.sparkSession
    ship_library(spark)
    lang = (
        F.coalesce(F.col("lang").cast("string"), F.lit("und"))
        if "lang" in documents_df.columns
        else F.lit("und")
    )
    texts_df = documents_df.select(
        lang.alias("lang"),
        F.xxhash64(lang).alias("lang_key"),
        F.col("text").cast("string"),
    )
    with workspace(spark, "phrases") as stage, workspace(
        spark, "counters", only_last=True
    ) as stage_counters:
        blocks_df = stage(encode_blocks(texts_df, shards))
        word_counts_df = blocks_df.select(
            F.inline(F.arrays_zip("langs", "lang_words"))
        ).toDF("lang", "n_words")
        word_counts_df = keep(
            word_counts_df.groupBy("lang").agg(F.sum("n_words").alias("n_words")),
            "language-sizes",
        )
        buckets = ceil(
            (word_counts_df.agg(F.sum("n_words")).first()[0] or 1) / bucket_words
        )

        phrase_counter = _PhraseCounter(
            blocks_df, shards, min_count, max_words, filter_bits, buckets
        )
        return (
            keep(
                phrase_counter.spell(phrase_counter.run(stage_counters), stage),
                "frequent-phrases",
            ),
            word_counts_df,
        )


class _PhraseCounter:
    """Counts phrases by scanning the shards of encoded blocks cyclically."""

    def __init__(
        self,
        blocks_df: DataFrame,
        shards: int,
        min_count: int,
        max_words: int,
        filter_bits: int,
        buckets: int,
    ):
        self._blocks = blocks_df
        self._shards = shards
        self._min_count = min_count
        self._max_words = max_words
        self._bits = filter_bits
        self._buckets = buckets
        self._frequent = SlotTable(filter_bits)

    def run(self, stage_counters: Stage) -> DataFrame:
        """Scan until every counter has covered all shards, and return the counters."""
        counters_df = None
        scan = 0
        num_scans = self._shards
        while scan < num_scans:
            frequent = self._blocks.sparkSession.sparkContext.broadcast(self._frequent)
            counters_df = stage_counters(self._scan(scan, frequent, counters_df))
            frequent.destroy()
            extendable_df = counters_df.where(F.col("length") < self._max_words).select(
                F.inline("frequent")
            )
            slot = F.col("key").bitwiseAND((1 << self._bits) - 1)
            # Safe to collect: the number of distinct slots is bounded by the table size.
            slots = (
                extendable_df.where(F.col("reached") == scan)
                .select(slot)
                .distinct()
                .toArrow()
                .column(0)
                .to_numpy()
            )
            scan += 1
            if self._frequent.mark(slots, scan):
                num_scans = scan + self._shards
        return counters_df

    def spell(self, counters_df: DataFrame, stage: Stage) -> DataFrame:
        """Decode frequent counters to `lang`, `phrase`, `length` and `count`, each from its recorded bundle only."""
        requested_phrases = F.collect_list(F.struct("key", "count")).alias("asked")
        requests_df = stage(
            counters_df.select(F.inline("frequent"))
            .groupBy("bundle")
            .agg(requested_phrases)
        )
        frequent = self._blocks.sparkSession.sparkContext.broadcast(self._frequent)
        decode_partition = partial(
            _decode_phrases, frequent=frequent, max_words=self._max_words
        )
        blocks_df = lookup(self._blocks, requests_df, ["bundle"]).dropna(subset="asked")
        decoded_df = blocks_df.mapInArrow(
            decode_partition, "lang string, phrase binary, length long, count long"
        )
        return decoded_df.withColumn(
            "phrase", F.col("phrase").cast("string")
        ).distinct()

    def _scan(
        self, scan: int, frequent: Broadcast, counters_df: DataFrame | None
    ) -> DataFrame:
        """Scan one shard and return the updated counters. Those that started at scan `oldest` complete their cycle."""
        oldest = scan - self._shards + 1
        min_count = self._min_count
        shard_df = self._blocks.where(F.col("shard") == scan % self._shards).select(
            "bundle", "codes", "word_keys"
        )
        count_partition = partial(
            _compute_partial_counts,
            frequent=frequent,
            max_words=self._max_words,
            oldest=oldest,
            buckets=self._buckets,
        )
        partials_df = shard_df.mapInArrow(
            count_partition, f"{_COUNTERS_SCHEMA}, bundle long"
        )
        if counters_df is not None:
            partials_df = partials_df.unionByName(counters_df, allowMissingColumns=True)
        return partials_df.groupBy(*_GROUP_KEYS).applyInArrow(
            lambda partials: _merge_counts(partials, scan, oldest, min_count),
            _MERGED_SCHEMA,
        )


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
    frequent: Broadcast,
    max_words: int,
    oldest: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield per-bundle partial counts for phrases with active counters."""
    for bundle, blocks in groupby(Block.each(batches), attrgetter("bundle")):
        keys_by_group = defaultdict(list)
        for occurrences in (
            occurrences
            for block in blocks
            for occurrences in block.phrases(frequent.value, max_words)
        ):
            for start_scan in range(
                max(oldest, 0), int(occurrences.started.max(initial=0)) + 1
            ):
                if len(keys := occurrences.keys[occurrences.started == start_scan]):
                    keys_by_group[occurrences.length, start_scan].append(keys)
        while keys_by_group:
            (length, start_scan), key_arrays = keys_by_group.popitem()
            keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
            bucket_ids = (((keys >> 32) * buckets) >> 32).view(np.int64)
            run_starts, _ = find_runs(bucket_ids)
            *group_cols, bundle_ids = np.broadcast_arrays(
                length, start_scan, bucket_ids[run_starts], bundle
            )
            bounds = np.append(run_starts, len(keys))
            columns = [
                *group_cols,
                to_binary(keys, bounds),
                to_binary(counts, bounds),
                bundle_ids,
            ]
            yield pa.record_batch(columns, [*_GROUP_KEYS, "keys", "counts", "bundle"])


def _merge_counts(
    partials: pa.Table, scan: int, oldest: int, min_count: int
) -> pa.Table:
    """Sum the partial counts for one bucket, dropping completed counters below `min_count`."""
    if (start_scan := partials["started"][0].as_py()) < oldest:
        return partials.drop_columns(["bundle"])
    (keys, offsets), (counts, _) = (
        from_binary(partials[name].combine_chunks(), np.int64)
        for name in ("keys", "counts")
    )
    order = np.argsort(keys)
    run_starts, _ = find_runs(keys := keys[order])
    keys = keys[run_starts]
    counts = np.add.reduceat(counts[order], run_starts)
    frequent_indices = np.flatnonzero(counts >= min_count)

    # Stored counters have no bundle but contribute at most one entry per key, so a newly frequent key has a bundle
    # in its first or last entry.
    run_endpoints = order[
        [
            run_starts[frequent_indices],
            np.append(run_starts, len(order))[frequent_indices + 1] - 1,
        ]
    ]
    bundle_ids = (
        partials["bundle"]
        .fill_null(-1)
        .to_numpy()[np.searchsorted(offsets, run_endpoints, "right") - 1]
        .max(axis=0)
    )
    frequent = {
        "key": keys[frequent_indices],
        "count": counts[frequent_indices],
        "reached": np.full(len(frequent_indices), scan),
        "bundle": bundle_ids,
    }
    if scan:
        previous_frequent = partials["frequent"].combine_chunks().flatten()
        for name in ("reached", "bundle"):
            frequent[name][
                np.searchsorted(frequent["key"], previous_frequent.field("key"))
            ] = previous_frequent.field(name)
    active_bounds = np.array([0, 0 if start_scan == oldest else len(keys)])
    return pa.table(
        {
            **{name: partials[name][:1] for name in _GROUP_KEYS},
            "keys": to_binary(keys[: active_bounds[1]], active_bounds),
            "counts": to_binary(counts[: active_bounds[1]], active_bounds),
            "frequent": to_lists(
                pa.record_batch(frequent).to_struct_array(),
                np.array([0, len(frequent_indices)]),
            ),
        }
    )


def _decode_phrases(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast, max_words: int
) -> Iterator[pa.RecordBatch]:
    for block in Block.each(batches):
        requests = block.row["asked"].flatten()
        for occurrences in block.phrases(frequent.value, max_words):
            request_indices = (
                pc.index_in(occurrences.keys.view(np.int64), requests.field("key"))
                .fill_null(-1)
                .to_numpy()
            )
            positions = np.full(len(requests), -1)
            positions[request_indices[request_indices >= 0]] = occurrences.places[
                request_indices >= 0
            ]
            if len(matched_indices := np.flatnonzero(positions >= 0)):
                lengths = np.full(len(matched_indices), occurrences.length)
                columns = [
                    *block.spell(positions[matched_indices], lengths),
                    lengths,
                    requests.field("count").take(matched_indices),
                ]
                yield pa.record_batch(columns, ["lang", "phrase", "length", "count"])
