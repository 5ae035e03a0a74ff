"""Partitioned writes that avoid sorting rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from gradmart.sources.settings import session_setting

# Writes Parquet files to a path.
SaveFunction = Callable[[DataFrameWriter, str], None]

# A task writes up to this many files concurrently and buffers one row group per file.
MAX_OPEN_FILES = 32
ROW_GROUP_BYTES = 8 << 20


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    save: SaveFunction = DataFrameWriter.parquet,
) -> None:
    """Write each row directly to its partition's file using concurrent writers.

    By default Spark keeps one file open, so it first sorts all of a task's rows, uncompressed. Here a task falls
    back to sorting only after it exceeds `MAX_OPEN_FILES` partitions, and then sorts only its remaining rows.
    """
    if not by:
        return save(df.write, path)
    with session_setting(
        df.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(MAX_OPEN_FILES + 1),
    ):
        save(
            df.write.partitionBy(*by).option("parquet.block.size", ROW_GROUP_BYTES),
            path,
        )
