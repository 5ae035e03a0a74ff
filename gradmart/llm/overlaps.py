"""Compute exact set overlaps for candidate pairs, fragment by fragment, without shuffling a set once per pair.

Pairs are grouped into pools that share documents. A pool's documents are hash-partitioned into lanes of bounded size,
and the pairs between two lanes form a tile. A segment is shuffled once to each tile that needs it, regardless of how
many pairs use it there. To limit skew, a document in many pairs is spread over one tile per lane of its paired
documents. Small tiles are combined into bundles, and a task holds one fragment of one bundle.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
    find_runs,
)
from gradmart.llm.staging import Stage
from gradmart.operators.joins import lookup

# Approximate limits on the number of documents and shingles per lane.
LANE_DOCUMENTS = 512
LANE_SHINGLES = 1 << 21
# Target size of a bundle of small tiles, measured in shingles plus pairs.
BUNDLE_SIZE = 1 << 21

_PROBES_AT_ONCE = 1 << 17


def count_overlaps(
    pairs: DataFrame, sets_df: DataFrame, fragments: int, stage: Stage
) -> DataFrame:
    """Return `left_id`, `right_id`, `left_size`, `right_size` and the intersection size `overlap` for each pair.

    `pairs` must be distinct and have the first four columns plus `pool`, which only affects partitioning. `sets_df`
    has `doc_id` and `segments`, which holds one list of shingles per fragment.
    """
    bundled_df = stage(_assign_bundles(stage(pairs)))
    bundle_sets_df = _get_pair_documents(bundled_df, "bundle").join(
        sets_df.select("doc_id", "segments"), "doc_id"
    )
    segments_df = bundle_sets_df.select(
        "bundle",
        "doc_id",
        "size",
        F.posexplode("segments").alias("fragment", "segment"),
    )
    fragment = F.explode(F.sequence(F.lit(0), F.lit(fragments - 1))).alias("fragment")
    fragment_pairs_df = bundled_df.select(
        F.col("bundle").alias("asked_in"), fragment, "left_id", "right_id"
    )
    cogrouped = fragment_pairs_df.groupBy("asked_in", "fragment").cogroup(
        segments_df.groupBy("bundle", "fragment")
    )
    schema = (
        "left_id long, right_id long, left_size long, right_size long, partial long"
    )
    grouped_by_pair = cogrouped.applyInArrow(_count_fragment_overlaps, schema).groupBy(
        "left_id", "right_id", "left_size", "right_size"
    )
    return grouped_by_pair.agg(F.sum("partial").alias("overlap"))


def count_shared_values(
    values: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the values shared by rows `left[i]` and `right[i]`. Each row must hold distinct small integers.

    Left rows are processed in batches of up to 64. Each sets its own bit in a bitmask table indexed by value, which
    the paired right rows then probe.
    """
    order = np.argsort(left, kind="stable")
    offsets = lengths_to_offsets(sizes)
    left, right = left[order], right[order]
    left_rank = np.cumsum(run_start_mask(left)) - 1
    bits = np.uint64(1) << (left_rank % 64).astype(np.uint64)
    bitmasks = np.zeros(values.max(initial=0) + 1, np.uint64)
    overlaps = np.empty(len(order), np.int64)
    for start, count in zip(
        *find_runs(
            left_rank // 64 + lengths_to_offsets(sizes[right])[:-1] // _PROBES_AT_ONCE
        )
    ):
        batch = slice(start, start + count)
        is_run_start = run_start_mask(left[batch])
        build_rows = left[batch][is_run_start]
        probe_rows = right[batch]
        build_values = values[concat_ranges(offsets[build_rows], sizes[build_rows])]
        np.add.at(
            bitmasks,
            build_values,
            np.repeat(bits[batch][is_run_start], sizes[build_rows]),
        )
        matches = bitmasks[
            values[concat_ranges(offsets[probe_rows], sizes[probe_rows])]
        ] & np.repeat(bits[batch], sizes[probe_rows])
        overlaps[order[batch]] = row_sums(
            matches != 0, lengths_to_offsets(sizes[probe_rows])
        )
        bitmasks[build_values] = 0
    return overlaps


def _get_pair_documents(pairs: DataFrame, key: str) -> DataFrame:
    """Return the `doc_id` and `size` of the documents on either side of the pairs, deduplicated per `key`."""
    both_sides_sql = "array(struct(left_id doc_id, left_size size), struct(right_id doc_id, right_size size))"
    return pairs.select(key, F.inline(F.expr(both_sides_sql))).distinct()


def _assign_bundles(pairs: DataFrame) -> DataFrame:
    num_lanes = F.ceil(
        F.greatest(F.count("*") / LANE_DOCUMENTS, F.sum("size") / LANE_SHINGLES)
    ).alias("lanes")
    pools_df = _get_pair_documents(pairs, "pool").groupBy("pool").agg(num_lanes)
    lane_ids = [
        F.pmod(F.hash(id_col), F.col("lanes")) for id_col in ("left_id", "right_id")
    ]
    tiled_df = lookup(pairs, pools_df, ["pool"]).withColumn(
        "tile", F.xxhash64("pool", F.least(*lane_ids), F.greatest(*lane_ids))
    )
    (total_size,) = (
        _get_pair_documents(tiled_df, "tile")
        .select("size")
        .union(pairs.select(F.lit(1)))
        .agg(F.sum("size"))
        .first()
    )
    bundle = F.pmod("tile", F.lit(ceil((total_size or 1) / BUNDLE_SIZE))).alias(
        "bundle"
    )
    return tiled_df.select("left_id", "right_id", "left_size", "right_size", bundle)


def _count_fragment_overlaps(pairs: pa.Table, segments: pa.Table) -> pa.Table:
    left, right = (
        pc.index_in(pairs[id_col], segments["doc_id"]).to_numpy()
        for id_col in ("left_id", "right_id")
    )
    shingles = (
        pc.list_flatten(segments["segment"])
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    sizes = segments["size"].to_numpy()
    return pa.table(
        {
            "left_id": pairs["left_id"],
            "right_id": pairs["right_id"],
            "left_size": sizes[left],
            "right_size": sizes[right],
            "partial": count_shared_values(
                shingles,
                pc.list_value_length(segments["segment"]).to_numpy(),
                left,
                right,
            ),
        }
    )
