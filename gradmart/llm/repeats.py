"""Find n-grams that also occur in an earlier document.

A corpus has one n-gram per word, too many to shuffle as rows. They are packed into binary shuffle blocks instead,
one per batch and hash partition, at about ten bytes per n-gram. Each stage first resolves repeats locally and
forwards only the earliest document for each hash, so even an n-gram found in a third of the corpus causes no skew.
A stage fans out to at most `FAN_OUT` partitions, which keeps blocks large; a corpus that needs more partitions goes
through additional shuffle stages.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.llm.arrays import lengths_to_offsets, concat_ranges, find_runs
from gradmart.llm.words import split_batches_by_size
from gradmart.sources.shipping import ship_library

# Input text per hash partition: about a million n-grams, which one task sorts in memory.
TEXT_BYTES_PER_RANGE = 1 << 23
FAN_OUT = 128

# A block with null `hashes` holds resolved repeats, which pass through unchanged.
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "lane": pa.int64(),
        "hashes": pa.binary(),
        "places": pa.binary(),
    }
)
_SHUFFLE_BLOCK_DDL = "part long, lane long, hashes binary, places binary"


class Occurrences(NamedTuple):
    """Unsigned 64-bit n-gram hashes, with the document id and position of each."""

    hashes: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray


class Repeats(NamedTuple):
    """Repeated occurrences, each with the coordinates of the same hash in a document with a smaller id."""

    doc_id: np.ndarray
    position: np.ndarray
    source_id: np.ndarray
    source_position: np.ndarray


def find_repeats(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    format_repeats: Callable[[Repeats], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Find all occurrences whose hash also appears in a document with a smaller id.

    `format_repeats` converts them to rows of `schema`. Each occurrence is emitted exactly once. Its source is the
    earliest occurrence visible to the stage that resolved it.
    """
    ship_library(texts.sparkSession)
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    part_counts = _plan_range_counts(ceil((total_bytes or 0) / TEXT_BYTES_PER_RANGE))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            yield _partition_occurrences(
                extract_occurrences(batch),
                part_counts[0],
                part_counts[-1] // part_counts[0],
            )

    def make_repartitioner(parts: int) -> Callable:
        def repartition_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = pa.Table.from_batches(batches)
            yield from blocks.filter(blocks["hashes"].is_null()).to_batches()
            yield _partition_occurrences(
                _decode_shuffle_blocks(blocks), parts, part_counts[-1] // parts
            )

        return repartition_blocks

    def emit_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = pa.Table.from_batches(batches)
        for resolved in blocks.filter(blocks["hashes"].is_null())["places"]:
            yield format_repeats(
                Repeats(
                    *_decompress_coordinates([resolved.as_py()], len(Repeats._fields))
                )
            )
        yield format_repeats(
            _split_first_and_repeats(_decode_shuffle_blocks(blocks))[1]
        )

    # Sort so that a retried task produces the same batches, and therefore the same blocks.
    blocks = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        build_blocks, _SHUFFLE_BLOCK_DDL
    )
    for parts in part_counts[1:]:
        blocks = blocks.groupBy("part", "lane").applyInArrow(
            make_repartitioner(parts), _SHUFFLE_BLOCK_DDL
        )
    return blocks.groupBy("part", "lane").applyInArrow(emit_repeats, schema)


def _plan_range_counts(min_parts: int) -> list[int]:
    """Return the number of hash partitions after each stage. Each count is a multiple of the previous one."""
    part_counts = [FAN_OUT]
    while part_counts[-1] < min_parts:
        part_counts.append(
            part_counts[-1] * min(FAN_OUT, ceil(min_parts / part_counts[-1]))
        )
    return part_counts


def _split_first_and_repeats(occurrences: Occurrences) -> tuple[Occurrences, Repeats]:
    """Split occurrences into those in the earliest document for their hash and the rest, preserving order."""
    hash_order = np.argsort(occurrences.hashes)
    run_starts, run_lengths = find_runs(occurrences.hashes[hash_order])
    run_starts, run_lengths = run_starts[run_lengths > 1], run_lengths[run_lengths > 1]
    duplicate_indices = hash_order[concat_ranges(run_starts, run_lengths)]
    group_starts = lengths_to_offsets(run_lengths)[:-1]

    def group_min(values: np.ndarray) -> np.ndarray:
        return np.repeat(np.minimum.reduceat(values, group_starts), run_lengths)

    doc_id = occurrences.doc_id[duplicate_indices]
    position = occurrences.position[duplicate_indices]
    source_id = group_min(doc_id)
    source_position = group_min(
        np.where(doc_id == source_id, position, np.iinfo(np.int64).max)
    )
    repeat_indices = np.flatnonzero(doc_id != source_id)
    repeat_indices = repeat_indices[np.argsort(duplicate_indices[repeat_indices])]
    is_earliest = np.ones(len(occurrences.hashes), bool)
    is_earliest[duplicate_indices[repeat_indices]] = False
    return (
        Occurrences(*(column[is_earliest] for column in occurrences)),
        Repeats(
            doc_id[repeat_indices],
            position[repeat_indices],
            source_id[repeat_indices],
            source_position[repeat_indices],
        ),
    )


def _partition_occurrences(
    occurrences: Occurrences, parts: int, lanes: int
) -> pa.RecordBatch:
    """Build the shuffle blocks for one batch or group. Partitions too large for one task are salted across `lanes`."""
    earliest, repeats = _split_first_and_repeats(occurrences)
    salt = int(
        (occurrences.hashes >> 32).sum() + occurrences.doc_id.view(np.uint32).sum()
    )
    part_ids = (earliest.hashes % parts).astype(np.min_scalar_type(parts))
    part_order = np.argsort(part_ids, kind="stable")
    part_ids, hashes = part_ids[part_order], earliest.hashes[part_order]
    coordinates = np.stack([earliest.doc_id[part_order], earliest.position[part_order]])
    blocks = [
        (
            int(part_ids[start]),
            salt % lanes,
            hashes[start : start + count].tobytes(),
            _compress_coordinates(coordinates[:, start : start + count]),
        )
        for start, count in zip(*find_runs(part_ids))
    ]
    if len(repeats.doc_id):
        blocks.append(
            (
                salt // lanes % parts,
                salt % lanes,
                None,
                _compress_coordinates(np.stack(repeats)),
            )
        )
    return pa.record_batch(
        [
            [block[field] for block in blocks]
            for field in range(len(_SHUFFLE_BLOCK_SCHEMA))
        ],
        schema=_SHUFFLE_BLOCK_SCHEMA,
    )


def _decode_shuffle_blocks(blocks: pa.Table) -> Occurrences:
    unresolved = blocks.filter(blocks["hashes"].is_valid())
    hashes = np.frombuffer(b"".join(unresolved["hashes"].to_pylist()), np.uint64)
    return Occurrences(
        hashes, *_decompress_coordinates(unresolved["places"].to_pylist(), 2)
    )


def _compress_coordinates(columns: np.ndarray) -> bytes:
    """Compress coordinates that are in document order, using delta encoding, byte shuffling and zstd."""
    byte_planes = np.diff(columns, prepend=0).view(np.uint8).reshape(-1, 8).T.copy()
    return byte_planes.size.to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress_coordinates(payloads: Iterable[bytes], num_columns: int) -> np.ndarray:
    columns = [np.empty((num_columns, 0), np.int64)]
    for payload in payloads:
        byte_planes = np.frombuffer(
            pa.decompress(payload[8:], int.from_bytes(payload[:8], "little"), "zstd"),
            np.uint8,
        )
        columns.append(
            np.stack(byte_planes.reshape(8, -1), axis=1)
            .view(np.int64)
            .reshape(num_columns, -1)
            .cumsum(axis=1)
        )
    return np.concatenate(columns, axis=1)
