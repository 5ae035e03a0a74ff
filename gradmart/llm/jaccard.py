"""Exact Jaccard similarity self-join over documents' word shingles, using vertical partitioning.

Shingles are 64-bit hashes, globally ordered by value. The hash space is range-partitioned into fragments, which splits
every set into segments. The overlap of two documents is counted independently in each fragment from their two segments,
and the partial counts are summed per pair (Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big
Data Analytics", 2017). Candidate pairs are pruned by filters that produce no false negatives:

1. Prefix filter: a document is dropped if too few of its prefix shingles occur in other documents.
2. Deduplication: documents with identical sets are replaced by one representative.
3. Blocking: matching sets share one of their rarest shingles, so boilerplate generates no candidates.
4. Overlap bounds: the set sizes, that shingle's rank and a parity bitmap sized to the set each bound the overlap.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradmart.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    find_runs,
    to_lists,
)
from gradmart.llm.bitmaps import Bitmaps, build_parity_bitmaps
from gradmart.llm.clusters import find_clusters
from gradmart.llm.documents import select_texts_with_id
from gradmart.llm.overlaps import LANE_DOCUMENTS, count_overlaps
from gradmart.llm.repeats import Occurrences, Repeats, find_repeats
from gradmart.llm.staging import Stage, keep, workspace
from gradmart.llm.words import ASCII_LOWER, Words, split_batches_by_size
from gradmart.operators.joins import lookup

Numbers = Column | np.ndarray

_PAIR_COLUMNS = "left_id", "left_size", "right_id", "right_size"
_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class SimilaritySettings:
    """Join settings. Documents match when their Jaccard similarity is at least `threshold`, compared as fractions.

    A shingle set holds the distinct n-grams of `shingle_words` words, split on ASCII whitespace with A-Z lowercased.
    A shorter text yields a single shingle. A text without words has an empty set, which matches nothing.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    fragments: int = 8

    def __post_init__(self):
        if self.shingle_words < 1 or self.fragments < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need at least one word and one fragment, and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each set needs for a match, which is also the minimum size of a matching set."""
        numerator, denominator = self.ratio
        return -(-sizes * numerator // denominator)

    def allows(
        self, overlap: Numbers, left_size: Numbers, right_size: Numbers
    ) -> Numbers:
        numerator, denominator = self.ratio
        return overlap * denominator >= (left_size + right_size - overlap) * numerator


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    The groups are exact, but not every pair within a group is verified: each document is first compared with the
    most central document for each of its rare shingles, and then only with documents still in another group. Runtime
    is therefore linear in the number of near-duplicates.

    A null or empty text forms its own group. Rows with a null `doc_id` are dropped, and duplicate ids keep the maximum
    text. Other columns are ignored, empty input gives empty output, and texts are not truncated.
    """
    with workspace(documents.sparkSession, "jaccard") as stage:
        join = _SimilarityJoin(documents, similarity, stage)
        groups = find_clusters(stage(join.count(join.central_pairs())))
        cross_group_matches = stage(join.count(join.pairs_across(groups)))
        groups = find_clusters(
            cross_group_matches.select("left_id", "right_id").union(groups)
        )
        grouped = lookup(
            join.members,
            groups.withColumnRenamed("doc_id", "representative"),
            ["representative"],
        )
        component = F.coalesce("component_id", "representative").alias("component_id")
        return keep(
            grouped.select("doc_id", "n_shingles", component), "near-duplicates"
        )


def similar_pairs(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the member documents of each set.

    Pairs have `left_id` < `right_id`, `overlap` and `jaccard`, and identify each set by its `representative`: the
    smallest `doc_id` with that set. Members have `doc_id`, `n_shingles`, `representative` and `n_links`, the number of
    documents they match, including exact duplicates. The pair count is quadratic in the number of near-duplicates, so
    prefer `find_near_duplicate_groups` when groups are enough. Both functions handle null and duplicate input alike.
    """
    with workspace(documents.sparkSession, "jaccard") as stage:
        join = _SimilarityJoin(documents, similarity, stage)
        matches = keep(join.count(join.pairs_across(None)), "similar-pairs")
        return matches, keep(
            _with_link_counts(stage(join.members), matches), "similar-members"
        )


def _with_link_counts(members: DataFrame, matches: DataFrame) -> DataFrame:
    member_counts = members.groupBy("representative").count()
    directed_edges = matches.select(
        F.inline(
            F.expr(
                "array(struct(left_id a, right_id b), struct(right_id a, left_id b))"
            )
        )
    )
    neighbour_counts = lookup(
        directed_edges, member_counts.toDF("b", "count"), ["b"]
    ).select("a", "count")
    link_counts = (
        member_counts.union(neighbour_counts)
        .groupBy("representative")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    return lookup(members, link_counts, ["representative"]).select(
        *members.columns, "n_links"
    )


class _SimilarityJoin:
    """Stages the shingle sets of documents that may have a match, then generates and verifies candidate pairs."""

    def __init__(
        self, documents: DataFrame, similarity: SimilaritySettings, stage: Stage
    ):
        self._similarity, self._stage = similarity, stage
        texts = select_texts_with_id(documents)
        shingle_sets = stage(
            _build_segmented_sets(
                texts,
                stage(_count_shared_prefix_shingles(texts, similarity)),
                similarity,
            )
        )

        digests = shingle_sets.select("doc_id", "n_shingles", "digest")
        min_ids = digests.dropna().groupBy("digest").agg(F.min("doc_id").alias("least"))
        representative = F.coalesce("least", "doc_id").alias("representative")
        self.members = lookup(digests, min_ids, ["digest"]).select(
            "doc_id", "n_shingles", representative
        )
        self._sets = stage(
            shingle_sets.dropna()
            .join(min_ids.select(F.col("least").alias("doc_id")), "doc_id")
            .drop("digest")
        )
        self._rare = stage(self._rarest_shingles())

    def count(self, pairs: DataFrame) -> DataFrame:
        """Return the `pairs` that meet the threshold, counting overlaps per fragment and summing them per pair."""
        overlaps = count_overlaps(
            pairs, self._sets, self._similarity.fragments, self._stage
        )
        overlap = F.col("overlap")
        sizes = (F.col("left_size"), F.col("right_size"))
        jaccard = (overlap / (add(*sizes) - overlap)).alias("jaccard")
        return overlaps.where(self._similarity.allows(overlap, *sizes)).select(
            "left_id", "right_id", "overlap", jaccard
        )

    def central_pairs(self) -> DataFrame:
        """Pair each rare shingle's documents with the one where it ranks earliest, at most one pair per posting."""
        centres = self._rare.groupBy("shingle").agg(
            F.min(F.struct("rarer", "doc_id", "n_shingles")).alias("other")
        )
        postings = self._rare.select(
            "shingle", F.struct("rarer", "doc_id", "n_shingles").alias("one")
        )
        max_overlap = F.expr(
            "least(one.n_shingles - one.rarer, other.n_shingles - other.rarer)"
        )
        is_candidate = self._similarity.allows(
            max_overlap, F.col("one.n_shingles"), F.col("other.n_shingles")
        )
        candidates = (
            lookup(postings, centres, ["shingle"])
            .where("one.doc_id != other.doc_id")
            .where(is_candidate)
        )
        endpoints = [
            F.struct(f"{side}.doc_id", f"{side}.n_shingles")
            for side in ("one", "other")
        ]
        ordered = candidates.select(
            F.least(*endpoints).alias("left"),
            F.greatest(*endpoints).alias("right"),
            "other.doc_id",
        )
        return _deduplicate_pairs(
            ordered.select("left.*", "right.*", "doc_id").toDF(*_PAIR_COLUMNS, "pool")
        )

    def pairs_across(self, groups: DataFrame | None) -> DataFrame:
        """Return all candidate pairs whose documents are not already in the same group in `groups`.

        Documents in a pool's largest group are never compared with each other. The rest are compared with the whole
        pool, one hash bucket (`lane`) at a time, and a pair is emitted only if it passes every overlap bound.
        """
        pooled = self._stage(self._disputed_pools(groups))
        largest_group = F.max(F.struct("count", "group"))["group"].alias("largest")
        num_buckets = F.ceil(F.sum("count") / LANE_DOCUMENTS).alias("lanes")
        num_probe_buckets = F.ceil(
            (F.sum("count") - F.max("count")) / LANE_DOCUMENTS
        ).alias("outer_lanes")
        pool_stats = (
            pooled.groupBy("pool", "one.group")
            .count()
            .groupBy("pool")
            .agg(largest_group, num_buckets, num_probe_buckets)
        )
        pool_members = lookup(pooled, pool_stats, ["pool"])

        def collect_by_bucket(
            df: DataFrame, num_buckets_col: str, output_col: str
        ) -> DataFrame:
            bucket = F.pmod(F.hash("one.doc_id"), F.col(num_buckets_col)).alias("lane")
            return df.groupBy("pool", "largest", "lanes", bucket).agg(
                F.collect_list("one").alias(output_col)
            )

        all_buckets = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        probes = collect_by_bucket(
            pool_members.where("one.group != largest"), "outer_lanes", "ones"
        ).withColumn("lane", all_buckets)
        bucket_pairs = probes.join(
            collect_by_bucket(pool_members, "lanes", "others"),
            ["pool", "largest", "lanes", "lane"],
        )
        schema = ", ".join(f"{name} long" for name in (*_PAIR_COLUMNS, "pool"))
        return _deduplicate_pairs(
            bucket_pairs.mapInArrow(
                partial(_generate_candidate_pairs, similarity=self._similarity), schema
            )
        )

    def _disputed_pools(self, groups: DataFrame | None) -> DataFrame:
        """Return documents with rare shingles that span multiple groups, as `one` structs deduplicated per `pool`.

        Near-duplicates share dozens of rare shingles and would otherwise be compared once per shingle. Shingles are
        therefore pooled by the MinHash of their document ids, which is likely to agree when their documents overlap.
        """
        postings = self._rare.withColumn("group", F.col("doc_id"))
        if groups is not None:
            postings = postings.join(groups, "doc_id", "left").withColumn(
                "group", F.coalesce("component_id", "doc_id")
            )
        pool = F.when(
            F.min("group") < F.max("group"), F.min(F.xxhash64("doc_id"))
        ).alias("pool")
        cross_group = lookup(
            postings, postings.groupBy("shingle").agg(pool).dropna(), ["shingle"]
        ).dropna(subset="pool")
        pooled = cross_group.groupBy("pool", "doc_id", "n_shingles", "group").agg(
            F.min("rarer").alias("rarer")
        )
        doc_struct = F.struct("doc_id", "n_shingles", "rarer", "group", "bitmap").alias(
            "one"
        )
        return pooled.join(self._sets.select("doc_id", "bitmap"), "doc_id").select(
            "pool", doc_struct
        )

    def _rarest_shingles(self) -> DataFrame:
        """Return each set's shared shingles whose frequency rank (`rarer`) leaves enough shingles for a match."""
        postings = self._sets.select(
            "doc_id", "n_shingles", F.explode(F.flatten("segments")).alias("shingle")
        )
        shared_shingles = postings.groupBy("shingle").count().where("count > 1")
        rank = (
            F.row_number().over(
                Window.partitionBy("doc_id").orderBy(
                    F.asc_nulls_first("count"), "shingle"
                )
            )
            - 1
        )
        ranked = lookup(
            postings, shared_shingles, ["shingle"], probe=postings
        ).withColumn("rarer", rank)
        numerator, denominator = self._similarity.ratio
        in_prefix = (F.col("n_shingles") - F.col("rarer")) * denominator >= F.col(
            "n_shingles"
        ) * numerator
        return ranked.where(in_prefix & F.col("count").isNotNull()).select(
            "shingle", "doc_id", "n_shingles", "rarer"
        )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.min("pool").alias("pool"))


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs from each row's `ones` and `others` that pass the group, positional and bitmap filters."""
    for batch in batches:
        docs = pa.concat_arrays([batch["ones"].flatten(), batch["others"].flatten()])
        ids, sizes, ranks, group = (
            docs.field(key).to_numpy()
            for key in ("doc_id", "n_shingles", "rarer", "group")
        )
        bitmaps = Bitmaps(docs.field("bitmap"))
        max_overlap = sizes - ranks
        row = parent_indices(batch["ones"].value_lengths().to_numpy())
        bucket_sizes = batch["others"].value_lengths().to_numpy()
        pool = batch["pool"].to_numpy()[row]
        largest_group = batch["largest"].to_numpy()[row]
        starts = len(row) + lengths_to_offsets(bucket_sizes)[row]
        pair_counts = bucket_sizes[row]
        for offset, count in zip(
            *find_runs(lengths_to_offsets(pair_counts)[:-1] // _PAIR_BATCH_SIZE)
        ):
            chunk = slice(offset, offset + count)
            probe, candidate = pairs = np.stack(
                [
                    offset + parent_indices(pair_counts[chunk]),
                    concat_ranges(starts[chunk], pair_counts[chunk]),
                ]
            )
            pairs = pairs[
                :,
                (group[candidate] == largest_group[probe])
                | (group[probe] < group[candidate]),
            ]
            pairs = pairs[
                :, similarity.allows(np.minimum(*max_overlap[pairs]), *sizes[pairs])
            ]
            bitmap_bound = (add(*sizes[pairs]) - bitmaps.differing_bits(*pairs)) // 2
            pairs = pairs[:, similarity.allows(bitmap_bound, *sizes[pairs])]
            left, right = np.where(np.less(*ids[pairs]), pairs, pairs[::-1])
            yield pa.record_batch(
                [ids[left], sizes[left], ids[right], sizes[right], pool[pairs[0]]],
                [*_PAIR_COLUMNS, "pool"],
            )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of all texts, each sorted by hash value, and their sizes."""
    shingles, counts = Words(texts, ASCII_LOWER).ngrams(shingle_words, keep_short=True)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], row_sums(distinct_mask, offsets)


def _prefix_extension(sizes: np.ndarray, similarity: SimilaritySettings) -> np.ndarray:
    """Return how far each prefix extends past the maximum number of unshared shingles that a matching set can have.

    With an extension of n, the prefix of a matching set contains the first n shingles that the pair has in common.
    """
    return -(-similarity.least_overlap(sizes) // 4)


def _count_shared_prefix_shingles(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return an upper bound, per document, on the number of prefix shingles also found in another document's prefix."""

    def extract_prefixes(batch: pa.RecordBatch) -> Occurrences:
        shingles, sizes = _build_shingle_sets(batch["text"], similarity.shingle_words)
        prefix_lengths = (
            sizes
            - similarity.least_overlap(sizes)
            + _prefix_extension(sizes, similarity)
        )
        prefixes = shingles[
            concat_ranges(lengths_to_offsets(sizes)[:-1], prefix_lengths)
        ]
        return Occurrences(
            prefixes,
            np.repeat(batch["doc_id"].to_numpy(), prefix_lengths),
            concat_ranges(0, prefix_lengths),
        )

    def count_by_document(repeats: Repeats) -> pa.RecordBatch:
        _, source_indices = np.unique(
            mix64(repeats.source_id) + repeats.source_position.view(np.uint64),
            return_index=True,
        )
        doc_ids = np.sort(
            np.concatenate([repeats.doc_id, repeats.source_id[source_indices]])
        )
        run_starts, counts = find_runs(doc_ids)
        return pa.record_batch({"doc_id": doc_ids[run_starts], "shared": counts})

    counts = find_repeats(
        texts, extract_prefixes, count_by_document, "doc_id long, shared long"
    )
    return counts.groupBy("doc_id").agg(F.sum("shared").alias("shared"))


def _build_segmented_sets(
    texts: DataFrame, shared_prefix_counts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each document's `n_shingles`, plus its `digest`, `segments` and `bitmap` if it passes the prefix filter."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingles, sizes = _build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            min_shared = np.maximum(
                _prefix_extension(similarity.least_overlap(sizes), similarity), 1
            )
            is_candidate = batch["shared"].fill_null(0).to_numpy() >= min_shared
            encoded = _encode_shingle_sets(
                shingles[np.repeat(is_candidate, sizes)],
                sizes[is_candidate],
                similarity.fragments,
            )
            encoded = encoded.take(
                pa.array(np.cumsum(is_candidate) - 1, mask=~is_candidate)
            )
            yield encoded.add_column(0, "doc_id", batch["doc_id"]).add_column(
                1, "n_shingles", pa.array(sizes)
            )

    deduplicated = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    schema = "doc_id long, n_shingles long, digest binary, segments array<array<long>>, bitmap binary"
    return deduplicated.join(shared_prefix_counts, "doc_id", "left").mapInArrow(
        encode_batches, schema
    )


def _encode_shingle_sets(
    shingles: np.ndarray, sizes: np.ndarray, fragments: int
) -> pa.RecordBatch:
    set_indices = parent_indices(sizes)
    row_offsets = np.arange(len(sizes) + 1)
    fragment = ((shingles >> 32) * fragments >> 32).view(np.int64)
    segment_sizes = np.bincount(
        set_indices * fragments + fragment, minlength=len(sizes) * fragments
    )
    digests = [
        blake2b(shingles[start:end], digest_size=16).digest()
        for start, end in pairwise(lengths_to_offsets(sizes))
    ]
    return pa.record_batch(
        {
            "digest": pa.array(digests, pa.binary()),
            "segments": to_lists(
                to_lists(shingles.view(np.int64), lengths_to_offsets(segment_sizes)),
                row_offsets * fragments,
            ),
            "bitmap": build_parity_bitmaps(shingles, sizes),
        }
    )
