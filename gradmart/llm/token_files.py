"""Read and write compact binary token files, which store each token id as its frequency rank in one to four bytes.

Directory layout:

- `ranking`: Parquet with the `token_id` and `count` of each `rank`. The 256 most frequent tokens take one byte.
- `*.tokens`: blocks of whole documents, sorted by `doc_id` within each file and across files in name order.
- `index`: Parquet with each block's `file`, byte `offset` and `size`, and `start`, its global token offset.

A block is little-endian throughout: a header (magic bytes, document count, token count and the CRC-32 of the
body), the 64-bit document ids, the 32-bit token count of each document, the control bytes and the data bytes.
The index is written last and lists only files from successful tasks, so losing an executor neither drops nor
duplicates blocks. Tasks access the files through pyarrow, which must support the directory's file system.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from math import ceil
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradmart.llm import varbyte
from gradmart.llm.arrays import from_binary, lengths_to_offsets, find_runs, to_binary
from gradmart.llm.documents import replace_invalid_utf8, select_texts_with_id
from gradmart.llm.staging import workspace
from gradmart.llm.tokenizing import ID_TYPE, encoder_for, broadcast_tokenizer
from gradmart.llm.words import split_batches_by_size
from gradmart.sources.files import SharedPath
from gradmart.sources.shipping import ship_library

MAGIC = b"GMT1"
HEADER = struct.Struct("<4sIII")
BLOCK_TOKENS = 1 << 18
READ_BYTES_PER_TASK = 1 << 25

# monotonically_increasing_id() stores the row number in this many low bits, with the partition id above them.
_ROW_BITS = 33


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text with the tokenizer at `tokenizer_path`, append `end_id`, and write to a new `folder`.

    Null or empty text is encoded as just `end_id`. Rows with a null `doc_id` are dropped. Rows with a duplicate
    `doc_id` are all written, ordered by text. Other columns are ignored, empty input yields an empty index, and a
    long text is never split across blocks.
    """
    spark = documents.sparkSession
    output_path = SharedPath(spark, folder)
    if output_path.exists():
        raise FileExistsError(folder)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    vocab_size = max(encoder_for(tokenizer_bc.value).largest_id, end_id) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            ids, offsets = encoder_for(tokenizer_bc.value).encode(batch["text"], end_id)
            yield batch.drop_columns("text").append_column(
                "ids", to_binary(ids.astype(id_dtype), offsets)
            )

    sorted_df = (
        select_texts_with_id(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    numbered_df = replace_invalid_utf8(sorted_df).withColumn(
        "place", F.monotonically_increasing_id()
    )
    with workspace(spark, "token-files") as stage:
        encoded_df = stage(
            numbered_df.mapInArrow(
                encode_partition, "doc_id long, place long, ids binary"
            )
        )
        ranking = _rank_tokens_by_frequency(encoded_df, id_dtype, vocab_size)
        spark.createDataFrame(ranking).coalesce(1).write.parquet(f"{folder}/ranking")
        id_to_rank = np.argsort(ranking["token_id"].to_numpy()).astype(np.uint32)
        blocks_df = stage(
            _write_blocks(encoded_df, id_dtype, id_to_rank, output_path.uri())
        )
        _with_start_offsets(blocks_df).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset) and `ids` (little-endian 32-bit integers)."""
    ship_library(spark)
    ranking = spark.read.parquet(f"{folder}/ranking").toArrow().sort_by("rank")
    rank_to_id = ranking["token_id"].to_numpy().astype(ID_TYPE)
    uri = SharedPath(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(uri)
        for block in (block for batch in batches for block in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{block['file']}") as file:
                doc_ids, offsets, ranks = unpack_block(
                    file.read_at(block["size"], block["offset"])
                )
            ids = to_binary(rank_to_id.take(ranks), offsets)
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": block["start"] + offsets[:-1], "ids": ids}
            )

    index_df = spark.read.parquet(f"{folder}/index")
    (total_bytes,) = index_df.agg(F.sum("size")).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        ceil((total_bytes or 0) / READ_BYTES_PER_TASK),
    )
    sorted_df = index_df.repartitionByRange(
        num_partitions, "start"
    ).sortWithinPartitions("start")
    return sorted_df.mapInArrow(read_partition, "doc_id long, start long, ids binary")


def pack_block(doc_ids: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> bytes:
    body = b"".join(
        [doc_ids.astype("<i8"), np.diff(offsets).astype("<u4"), *varbyte.encode(ranks)]
    )
    return HEADER.pack(MAGIC, len(doc_ids), len(ranks), crc32(body)) + body


def unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Validate a block and return its document ids, per-document token offsets and token ranks."""
    magic, num_docs, num_tokens, checksum = HEADER.unpack_from(block)
    body = np.frombuffer(block, np.uint8, offset=HEADER.size)
    if magic != MAGIC or crc32(body) != checksum:
        raise ValueError("a block of token ids is damaged")
    section_sizes = [8 * num_docs, 4 * num_docs, varbyte.control_size(num_tokens)]
    doc_ids, lengths, control, data = np.split(body, np.cumsum(section_sizes))
    return (
        doc_ids.view("<i8"),
        lengths_to_offsets(lengths.view("<u4")),
        varbyte.decode(control, data, num_tokens),
    )


def _rank_tokens_by_frequency(
    encoded_df: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> pa.Table:
    """Rank all vocabulary ids by descending corpus frequency, breaking ties by ascending id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches_by_size(batches, "ids"):
            counts += np.bincount(
                from_binary(batch["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals_df = (
        encoded_df.select("ids")
        .mapInArrow(count_partition, "token_id long, count long")
        .groupBy("token_id")
        .sum("count")
    )
    token_ids, frequencies = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[token_ids] = frequencies
    ranked_ids = np.argsort(-counts, kind="stable")
    return pa.table(
        {
            "rank": np.arange(vocab_size),
            "token_id": ranked_ids,
            "count": counts[ranked_ids],
        }
    )


def _write_blocks(
    encoded_df: DataFrame, id_dtype: np.dtype, id_to_rank: np.ndarray, uri: str
) -> DataFrame:
    """Write one file per contiguous run of row ids (`place`) in each partition, and return the block metadata."""
    block_bytes = BLOCK_TOKENS * id_dtype.itemsize

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(uri)
        for first_row_id, run in groupby(
            _split_contiguous_runs(split_batches_by_size(batches, "ids", block_bytes)),
            itemgetter(0),
        ):
            file_name = f"{first_row_id:016x}-{uuid4().hex[:8]}.tokens"
            blocks = []
            with fs.open_output_stream(f"{root}/{file_name}") as file:
                for _, batch in run:
                    ids, offsets = from_binary(batch["ids"], id_dtype)
                    block = pack_block(
                        batch["doc_id"].to_numpy(), offsets, id_to_rank.take(ids)
                    )
                    location = {
                        "file": file_name,
                        "offset": file.tell(),
                        "size": len(block),
                    }
                    blocks.append(
                        {
                            "place": batch["place"][0].as_py(),
                            "tokens": len(ids),
                            **location,
                        }
                    )
                    file.write(block)
            yield pa.RecordBatch.from_pylist(blocks)

    return encoded_df.mapInArrow(
        write_partition, "place long, tokens long, file string, offset long, size long"
    )


def _split_contiguous_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches where row ids (`place`) are not consecutive, and yield each slice with its run's first row id."""
    first_row_id = expected_row_id = None
    for batch in batches:
        row_ids = batch["place"].to_numpy()
        for start, length in zip(*find_runs(row_ids - np.arange(len(row_ids)))):
            if row_ids[start] != expected_row_id:
                first_row_id = int(row_ids[start])
            expected_row_id = row_ids[start] + length
            yield first_row_id, batch.slice(start, length)


def _with_start_offsets(blocks_df: DataFrame) -> DataFrame:
    """Add global token offsets: a running sum per range partition, plus the collected totals of earlier partitions."""
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    totals = dict(blocks_df.groupBy(partition_id).sum("tokens").collect())
    partition_offsets = list(
        accumulate((totals.get(i, 0) for i in range(max(totals, default=0))), initial=0)
    )
    local_offset = F.sum("tokens").over(
        Window.partitionBy(partition_id).orderBy("place")
    ) - F.col("tokens")
    start = (
        F.from_json(F.lit(str(partition_offsets)), "array<long>")[partition_id]
        + local_offset
    )
    return blocks_df.select("file", "offset", "size", "tokens", start.alias("start"))


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
