"""A uniform random shuffle into shards of equal row counts, with one exchange and no global sort.

Each input partition samples its row of a hypergeometric communication matrix, permutes its rows, and distributes
them according to those counts; each output partition then permutes the rows it receives. This makes every
permutation of the table equally likely. Each shard is split into cells of known size, one per output partition, so
that no task has to hold a whole shard.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradmart.llm.documents import quoted
from gradmart.llm.hypergeometric import sample_transfer_counts
from gradmart.sources.shipping import ship_library


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Assign each row a zero-based `shard` and `slot` within it, replacing any existing columns with those names.

    Shard sizes differ by at most one, with the larger shards first, and slots are contiguous. Rows are permuted by
    a hash of `key_columns`, so the result is deterministic for the same partitions and `seed`, even across task
    retries. Rows with equal keys, including nulls, are all kept but tend to land in the same shard. Texts are only
    hashed, so their length and content do not matter. With fewer rows than shards, the last shards are empty.

    Rows are counted per partition first, and the job fails if a partition has grown by the time it is shuffled.
    Materialize the input beforehand if its partitions can change.
    """
    if shards < 1 or seed < 0:
        raise ValueError("need at least one shard, and a seed that is not negative")
    ship_library(rows.sparkSession)
    passthrough_columns = [
        name for name in rows.columns if name.lower() not in ("shard", "slot")
    ]
    keyed_df = rows.select(
        F.spark_partition_id().alias("sender"),
        F.xxhash64(F.lit(seed), *map(quoted, key_columns)).alias("lot"),
        F.struct(*map(quoted, passthrough_columns)).alias("row"),
    )
    row_counts = dict(keyed_df.groupBy("sender").count().collect())
    partition_sizes = np.array(
        [
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0) + 1)
        ]
    )
    cells_per_shard = ceil(len(partition_sizes) / shards)
    cell_sizes = _split_evenly(
        _split_evenly(partition_sizes.sum(), shards), cells_per_shard
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_slots = (cell_sizes.cumsum(axis=1) - cell_sizes).ravel()
        cell_ends = None
        rows_seen = 0
        for batch in batches:
            partition_id = batch["sender"][0].as_py()
            if (
                partition_id >= len(partition_sizes)
                or rows_seen + batch.num_rows > partition_sizes[partition_id]
            ):
                raise RuntimeError(
                    "the partitions have changed since they were counted; store the input first"
                )
            if cell_ends is None:
                cell_ends = np.cumsum(
                    sample_transfer_counts(
                        partition_sizes, cell_sizes.ravel(), partition_id, seed
                    )
                )
            local_index = rows_seen + np.arange(batch.num_rows)
            rows_seen = rows_seen + batch.num_rows
            cell = np.searchsorted(cell_ends, local_index, side="right").astype(
                np.int32
            )
            global_index = partition_sizes[:partition_id].sum() + local_index
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "cell": cell,
                    "first_slot": first_slots[cell],
                    "number": global_index,
                }
            )

    schema = (
        StructType([keyed_df.schema["row"]])
        .add("cell", "integer")
        .add("first_slot", "long")
        .add("number", "long")
    )
    partitioned_df = (
        keyed_df.sortWithinPartitions("lot")
        .mapInArrow(assign_cells, schema)
        .repartitionById(cell_sizes.size, "cell")
    )
    row_number = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64(F.lit(seed), "number"), "number")
    )
    return partitioned_df.withColumn(
        "slot", F.col("first_slot") + row_number - 1
    ).select("row.*", F.expr(f"int(cell div {cells_per_shard})").alias("shard"), "slot")


def write_shards(rows: DataFrame, output_dir: str, shards: int, **options) -> DataFrame:
    """Shuffle the rows, write them to `output_dir` as Parquet partitioned by `shard`, and return the written table.

    `output_dir` must not already exist. Each file holds a contiguous, sorted range of one shard's slots.
    """
    shuffled = shuffle_into_shards(rows, shards, **options)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return (
        rows.sparkSession.read.schema(shuffled.schema)
        .parquet(output_dir)
        .select(*map(quoted, shuffled.columns))
    )


def _split_evenly(totals: np.ndarray, parts: int) -> np.ndarray:
    """Split each total into `parts` integers that differ by at most one, along a new last axis."""
    totals = np.asarray(totals)[..., None]
    return totals // parts + (np.arange(parts) < totals % parts)
