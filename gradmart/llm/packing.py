"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The heuristic balances the number of open sequences across remaining capacities, so that most later chunks find an
exact fit. Only documents longer than a sequence are split.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradmart.llm.arrays import parent_indices, concat_ranges, to_binary
from gradmart.llm.documents import replace_invalid_utf8, quoted, select_texts
from gradmart.llm.staging import keep
from gradmart.llm.tokenizing import encoder_for, broadcast_tokenizer
from gradmart.llm.words import split_batches_by_size
from gradmart.sources.shipping import ship_library

# Chunks are packed in random groups of roughly this size. Each group leaves about one sequence partially filled.
CHUNKS_PER_GROUP = 16_384


def tokenize_into_chunks(
    documents_df: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Encode each text with the `tokenizer` file, append `end_id`, and split it into chunks of up to `capacity` tokens.

    Each output row has `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`
    and `ids` (little-endian 32-bit integers). A null or empty text yields only `end_id`. Rows with a null or duplicate
    `doc_id` are still processed. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents_df.sparkSession, tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
                batch["text"], end_id
            )
            chunk_counts = -(-np.diff(offsets) // capacity)
            doc_indices = parent_indices(chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            bounds = np.append(
                offsets[doc_indices] + chunk_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": to_binary(ids, bounds),
                }
            )

    return replace_invalid_utf8(select_texts(documents_df)).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int,
    group_pieces: int = CHUNKS_PER_GROUP,
    group_as: str | None = None,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    Only `length` is read, and it must be between 1 and `capacity`; other columns bypass the packing UDF. Duplicate
    chunks are preserved, and empty input returns an empty DataFrame. The chunks are materialized first so that task
    retries are deterministic.

    The result has one partition per group, and no sequence spans partitions. Set `group_as` to add the group ID as a
    column with that name; passing it to `assemble_sequences` in `within` avoids a shuffle.
    """
    ship_library(chunks_df.sparkSession)
    passthrough_cols = [
        name
        for name in chunks_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    indexed_df = chunks_df.select(
        F.monotonically_increasing_id().alias("number"),
        F.coalesce("length", F.lit(0)).cast("long").alias("length"),
        F.struct(*map(quoted, passthrough_cols)).alias("row"),
    )
    indexed_df = keep(indexed_df, "pieces")
    num_groups = max(1, ceil(indexed_df.count() / group_pieces))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("number", "ascending")])
        bins, offsets = pack_by_sum_of_squares(group["length"].to_numpy(), capacity)
        return pa.table(
            {
                "number": group["number"],
                "sequence_id": bins * num_groups + key[0].as_py(),
                "offset": offsets,
            }
        )

    def repartition_by_group(df: DataFrame) -> DataFrame:
        group_id = F.pmod(F.xxhash64("number"), F.lit(num_groups)).cast("int")
        return df.withColumn("group", group_id).repartitionById(num_groups, "group")

    assignments = repartition_by_group(indexed_df.select("number", "length")).groupBy(
        "group"
    )
    assignments = assignments.applyInArrow(
        pack_group, "number long, sequence_id long, offset long"
    )
    # A join would shuffle the chunks by `number`. A union and a window keep them partitioned by group.
    combined_df = repartition_by_group(
        indexed_df.unionByName(assignments, allowMissingColumns=True)
    )
    assignment_cols = {
        name: F.max(name).over(Window.partitionBy("group", "number"))
        for name in ("sequence_id", "offset")
    }
    packed_df = combined_df.withColumns(assignment_cols).where(
        F.col("length").isNotNull()
    )
    return packed_df.select(
        "row.*",
        *assignment_cols,
        *([F.col("group").alias(group_as)] if group_as else []),
    )


def assemble_sequences(packed_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its chunks' `doc_ids` and `offsets` for attention masks.

    Null `doc_id` values keep their position in the list, and duplicate chunks are preserved. Other columns are
    ignored, and empty input returns an empty DataFrame. Each aggregation group is a single sequence, so its size is
    bounded by the capacity. No shuffle is needed if the input is already partitioned by the `within` columns, which
    must be constant within each sequence.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy(*within, "sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the lengths in input order and return the bin and offset of each.

    Let N(g) be the number of open bins with remaining capacity (gap) g. Each chunk goes to the bin that minimises the
    sum of N(g) squared over all g > 0, with ties broken by best fit. A new bin is opened only when no open bin has
    room: the input is finite, so a bin opened speculatively could stay nearly empty.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    open_counts = np.zeros(capacity + 1, np.int64)
    open_bins = [[] for _ in open_counts]
    bins, offsets, num_bins = [], [], 0
    for length in lengths.tolist():
        remainders = (open_counts[length:] > 0).nonzero()[0]
        if len(remainders):
            # Reducing a gap from g to r changes the sum by 2 (N(r) - N(g)) + 2, or by one less if this fills the bin.
            cost_deltas = 2 * (
                open_counts[remainders] - open_counts[remainders + length]
            ) - (remainders == 0)
            gap = int(remainders[cost_deltas.argmin()]) + length
            open_counts[gap] -= 1
            bin_id = open_bins[gap].pop()
        else:
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        if gap > length:
            open_counts[gap - length] += 1
            open_bins[gap - length].append(bin_id)
        bins.append(bin_id)
        offsets.append(capacity - gap)
    return np.array(bins, np.int64), np.array(offsets, np.int64)
