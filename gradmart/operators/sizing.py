"""Size estimation and skew detection for choosing a join strategy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A table whose size has been measured can be broadcast at up to this multiple of Spark's broadcast threshold,
MEASURED_BROADCAST_FACTOR = 10
# provided that this avoids shuffling a DataFrame at least this many times larger.
MIN_SIZE_RATIO = 4
# Per-value overhead in a broadcast row, in addition to the value's string length.
BYTES_PER_VALUE = 16

# On-disk size limit per task for a hash join's build side. The total is capped too, as buckets may be fewer than tasks.
HASHED_BYTES_PER_TASK = 8 << 20
MAX_HASHED_BYTES = 256 << 20

SAMPLE_FRACTION = 0.01
# A key with fewer sampled rows than this may look frequent only because of sampling noise.
MIN_SAMPLED_ROWS = 20
# A hot key accounts for at least 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 1_000


def can_broadcast(table: DataFrame, to: DataFrame | None = None) -> bool:
    """Whether the table's estimated size is within `spark.sql.autoBroadcastJoinThreshold`.

    If it is to be broadcast `to` far more rows, a table somewhat beyond that is worth a scan. The estimate is
    that of compressed files, so the table is then admitted by its measured size in memory.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    estimate = _estimated_bytes(table)
    if estimate <= threshold:
        return True
    if to is None or to.isStreaming:
        return False
    limit = get_broadcast_limit_bytes(table.sparkSession)
    return (
        estimate <= limit
        and estimate * MIN_SIZE_RATIO <= _estimated_bytes(to)
        and _measured_bytes(table) <= limit
    )


def get_broadcast_limit_bytes(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes for a table of known in-memory size, or 0 if broadcasts are disabled."""
    return max(MEASURED_BROADCAST_FACTOR * spark._jconf.autoBroadcastJoinThreshold(), 0)


def can_hash_join(table: DataFrame) -> bool:
    """Return whether one shuffle partition of a stored table fits in a task's hash table, which cannot spill."""
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _estimated_bytes(table) <= min(
        num_partitions * HASHED_BYTES_PER_TASK, MAX_HASHED_BYTES
    )


def find_skewed_values(df: DataFrame, column: Column, num_partitions: int) -> list:
    """Sample `df` and return the values, including null, that are each frequent enough to fill a partition."""
    sample_df = df.select(column.alias("value")).sample(SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.rollup("value").agg(
        F.count("*").alias("rows"), F.grouping("value").alias("is_total")
    )
    ranked_rows = (
        counts_df.orderBy(F.desc("is_total"), F.desc("rows"))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    if not ranked_rows:
        return []
    total_row, *top_rows = ranked_rows
    threshold = max(
        total_row.rows / min(num_partitions, MAX_HOT_KEYS), MIN_SAMPLED_ROWS
    )
    return [row.value for row in top_rows if row.rows >= threshold]


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _measured_bytes(df: DataFrame) -> int:
    row_text = F.concat_ws("", *(F.col(column).cast("string") for column in df.columns))
    (size_bytes,) = df.agg(
        F.sum(F.octet_length(row_text) + BYTES_PER_VALUE * len(df.columns))
    ).first()
    return size_bytes or 0
