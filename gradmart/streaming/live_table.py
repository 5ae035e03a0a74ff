"""A stored table updated by a stream with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradmart.operators.rows import last_per_key
from gradmart.sources.scratch import is_single_machine
from gradmart.sources.store import Transaction, StoreVersion, TableStore

Trigger = Mapping[str, object]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
CATCH_UP: Trigger = {"availableNow": True}

BATCH = "_batch"
COMPACTION_THRESHOLD = 16
# In a table that has this column, a key is deleted by upserting a tombstone row with a count of 0.
LIVE_ROWS = "live_rows"

# Late rows are never dropped, so state cannot expire and must be able to grow beyond the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Start streams one at a time, so that one cannot unset these session settings while another is copying them.
_STREAM_START_LOCK = Lock()


class LiveTable:
    """The table `name` in the store `<folder>/<name>`, with one row per combination of `keys`.

    Upserts write only the changed rows, and reads select the latest version of each key (merge-on-read). When there
    are more than `compact_after` parts, the newest are compacted into one. An older part is included only if it is no
    larger than all newer parts combined, so the cost of small batches does not grow with the size of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        name: str,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.store = TableStore(spark, folder and f"{folder}/{name}")
        self.name = name
        self.keys = list(keys)
        self.compact_after = compact_after

    def read(
        self, edition: StoreVersion | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to `among`, whose columns are a subset of the keys."""
        edition = edition or self.store.latest()
        versions_df = edition.read(self.name)
        if among is not None:
            lookup_keys_df = among.select(F.struct(*among.columns).alias("_wanted"))
            versions_df = versions_df.join(
                lookup_keys_df,
                F.struct(*among.columns) == F.col("_wanted"),
                "left_semi",
            )
        if len(edition.parts(self.name)) > 1:
            versions_df = last_per_key(versions_df, self.keys, [BATCH])
        return _drop_deleted_rows(versions_df).drop(BATCH)

    def upsert(
        self, txn: Transaction, changes_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert `changes_df`, which must have one row per key, and return its rows as stored."""
        stored_df = txn.put(
            self.name,
            f"batch-{batch_id:012d}",
            changes_df.withColumn(BATCH, F.lit(batch_id).cast("long")),
        )
        if len(txn.parts(self.name)) > self.compact_after:
            self._compact(txn)
        return stored_df.drop(BATCH)

    def _compact(self, txn: Transaction) -> None:
        *older_parts, previous_part, latest_part = sorted(txn.parts(self.name))
        part_sizes = {
            part: txn.size(self.name, part) for part in (previous_part, latest_part)
        }
        while older_parts and (size := txn.size(self.name, older_parts[-1])) <= sum(
            part_sizes.values()
        ):
            part_sizes[older_parts.pop()] = size
        compacted_df = last_per_key(txn.read(self.name, part_sizes), self.keys, [BATCH])
        for part in part_sizes:
            txn.withdraw(self.name, part)
        txn.put(
            self.name,
            latest_part,
            compacted_df if older_parts else _drop_deleted_rows(compacted_df),
        )

    def follow(
        self,
        changes_df: DataFrame,
        trigger: Trigger = CATCH_UP,
        batch_handler: Callable[[Transaction, DataFrame, int], object] | None = None,
    ) -> StreamingQuery:
        """Start or resume a streaming query that upserts each micro-batch, or passes it to `batch_handler`.

        The batch ID is committed atomically with the batch's writes. If the query stops after that commit but before
        its own checkpoint, Spark replays the batch, which is then recognised by its ID and not applied again.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.store.edit() as txn:
                if batch_id <= txn.notes.get("last_batch", -1):
                    # A replayed batch must still be executed to advance the streaming state.
                    batch_df.write.format("noop").mode("append").save()
                else:
                    (batch_handler or self.upsert)(txn, batch_df, batch_id)
                    txn.notes["last_batch"] = batch_id

        with _STREAM_START_LOCK, _state_settings(changes_df.sparkSession):
            # The first foreachBatch in a process starts the Py4J callback server, and that setup is not thread-safe.
            writer = (
                changes_df.writeStream.outputMode("update")
                .foreachBatch(process_batch)
                .trigger(**trigger)
            )
            return writer.option(
                "checkpointLocation", f"{self.store.root}/_progress"
            ).start()


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(LIVE_ROWS) > 0) if LIVE_ROWS in df.columns else df


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state settings. A query copies them at startup, so they need not persist."""
    defaults = dict(STATE_SETTINGS)
    if is_single_machine(spark):
        # State partitions are never coalesced, and each commits files in every batch. Spark's default is 200.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
