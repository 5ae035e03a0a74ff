"""Streaming file sources, table replay and stateful deduplication."""

from collections.abc import Iterator, Sequence
from math import ceil
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gradmart.model.tables import Table
from gradmart.sources.files import SharedPath
from gradmart.sources.folders import write_partitioned
from gradmart.sources.store import TableStore
from gradmart.sources.warehouse import Warehouse

REPLAY_BATCHES = 3
# Use a prime so that keys with a regular stride are also distributed evenly.
STATE_BUCKETS = 4_099

# By default Spark ignores files over a week older than the newest one, e.g. files restored from an archive.
_MAX_FILE_AGE = "36500d"


class UntrackedSourceError(RuntimeError):
    """Raised when a replay cannot identify new rows. Backfill a new target or stream from a landing directory."""


def read_file_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream existing and new Parquet files from `path` using the table's declared schema."""
    return _file_stream_reader(spark, table.schema, files_per_batch).parquet(path)


def replay(
    warehouse: Warehouse,
    table: Table,
    staging: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream to backfill a live table.

    Each call stages unprocessed files in `staging` as roughly `batches` micro-batches and marks them processed in the
    same commit. The stream covers all staged data, so it can resume from any point. To avoid missing rows, later
    calls fail if a processed file was modified or deleted, or if the table is not file-based.
    """
    spark = warehouse.spark
    file_stamps = {
        file: list(SharedPath(spark, unquote(file)).stamp())
        for file in warehouse[table].inputFiles()
    }
    with TableStore(spark, staging).edit() as txn:
        processed_files, staged_dirs = txn.notes.get("taken", {}), txn.notes.get(
            "deliveries", []
        )
        if changed_files := [
            file
            for file, stamp in processed_files.items()
            if file_stamps.get(file) != stamp
        ]:
            raise UntrackedSourceError(
                f"{changed_files[0]} has changed or gone since it was streamed"
            )
        if staged_dirs and not file_stamps and not warehouse[table].isEmpty():
            raise UntrackedSourceError(
                f"{table.name} is not made of files, so its additions cannot be told"
            )
        new_files = sorted(set(file_stamps) - set(processed_files))
        if new_files or not staged_dirs:
            df = (
                _read_table_files(warehouse, table, new_files)
                if processed_files
                else warehouse[table]
            )
            staged_dirs = [
                *staged_dirs,
                stage_files(df, txn.root, batches, df.isEmpty()),
            ]
            txn.notes.update(taken=file_stamps, deliveries=staged_dirs)
    return read_staged_stream(spark, table.schema, txn.root, staged_dirs, batches)


def stage_files(df: DataFrame, base_dir: str, num_slices: int, is_empty: bool) -> str:
    """Write each task's rows round-robin to `num_slices` files in a new directory, and return its name."""
    dir_name = uuid4().hex
    sliced_df = df.withColumn("slice", F.monotonically_increasing_id() % num_slices)
    # An empty partitioned write produces no files, and a view needs at least one file to initialize.
    write_partitioned(
        sliced_df, f"{base_dir}/{dir_name}", [] if is_empty else ["slice"]
    )
    return dir_name


def read_staged_stream(
    spark: SparkSession,
    schema: StructType,
    base_dir: str,
    staged_dirs: Sequence[str],
    batches: int,
) -> DataFrame:
    """Read all staged directories as one stream, sized so the latest spans roughly `batches` micro-batches."""
    latest_files = (
        spark.read.schema(schema).parquet(f"{base_dir}/{staged_dirs[-1]}").inputFiles()
    )
    reader = _file_stream_reader(
        spark, schema, max(ceil(len(latest_files) / batches), 1)
    ).option("recursiveFileLookup", True)
    return reader.parquet(f"{base_dir}/{{{','.join(staged_dirs)}}}")


def _file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def _read_table_files(
    warehouse: Warehouse, table: Table, files: Sequence[str]
) -> DataFrame:
    """Read the table's rows from the given files. For plain Parquet tables, no other files are scanned."""
    if table not in warehouse.paths:
        return warehouse[table].where(F.input_file_name().isin(files))
    reader = warehouse.spark.read.schema(table.schema).option(
        "basePath", warehouse.paths[table]
    )
    return reader.parquet(*map(unquote, files))


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key. There is no watermark, so duplicates are dropped however late they arrive."""
    return _deduplicate_arrow_batches(stream, keys).dropDuplicates(list(keys))


def latest_row_changelog(
    stream: DataFrame, key: str, order_by: Sequence[str], buckets: int = STATE_BUCKETS
) -> DataFrame:
    """Emit a changelog of the latest row per key: `sign` 1 for the new row and -1 to retract the previous one.

    `key` and the `order_by` columns must be non-null integers and are excluded from the output. The latest rows
    are kept in the state store. Each state entry costs a Python call, so keys are grouped into `buckets` buckets.
    That count must not change across restarts. A micro-batch only touches the buckets containing its keys.
    """
    payload = F.struct(
        *(column for column in stream.columns if column not in (key, *order_by))
    )
    # Serialize to JSON, because pandas converts integer columns containing nulls to floats.
    serialized_df = stream.select(key, *order_by, F.to_json(payload).alias("row"))
    sort_keys = [(column, "descending") for column in (key, *order_by, "_held", "row")]

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_tables = (
            [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
        )
        incoming = (
            pa.table({name: batch[name].to_numpy() for name in (key, *order_by, "row")})
            for batch in batches
        )
        rows = pa.concat_tables([*state_tables, *filter(len, incoming)])
        was_latest = np.arange(len(rows)) < sum(map(len, state_tables))
        is_latest = np.zeros(len(rows), bool)
        sorted_indices = pc.sort_indices(
            rows.append_column("_held", [was_latest]), sort_keys
        ).to_numpy()
        is_latest[
            sorted_indices[
                np.unique(rows[key].to_numpy()[sorted_indices], return_index=True)[1]
            ]
        ] = True
        if (changed_mask := is_latest != was_latest).any():
            state.update((_serialize_rows(rows.filter(is_latest)),))
            signs = np.where(is_latest[changed_mask], 1, -1)
            yield pd.DataFrame(
                {"row": rows["row"].filter(changed_mask).to_numpy(), "sign": signs}
            )

    bucketed_df = _deduplicate_arrow_batches(serialized_df, [key], order_by).withColumn(
        "_bucket", F.pmod(key, F.lit(buckets))
    )
    changelog_df = bucketed_df.groupBy("_bucket").applyInPandasWithState(
        update_state,
        "row string, sign int",
        "last_rows binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    parsed_payload = F.from_json(
        "row", stream.select(payload).schema[0].dataType
    ).alias("row")
    return changelog_df.select(parsed_payload, "sign").select("row.*", "sign")


def _serialize_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deduplicate_arrow_batches(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key within each Arrow batch, sorting by `order_by` descending if given.

    Stateful operators have no map-side combine, so a hot key could send millions of rows to one task. This
    reduces them to one per Arrow batch (10,000 rows by default).
    """
    keys = list(keys)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if order_by:
                batch = batch.sort_by([(column, "descending") for column in order_by])
            indexed = (
                pa.table(batch)
                .select(keys)
                .append_column("_row", [np.arange(batch.num_rows)])
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
            yield batch.take(first_indices.to_numpy())

    return stream.mapInArrow(deduplicate, stream.schema)
