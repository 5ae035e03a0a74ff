"""Staging tables on shared storage, for jobs in which each step shuffles about as much data as the whole corpus."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from gradmart.sources.scratch import scratch_folder
from gradmart.sources.settings import session_setting

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(
    spark: SparkSession, purpose: str, only_last: bool = False
) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame in a new staging directory, which is deleted on exit.

    With `only_last`, intended for iterative jobs, each table is deleted as soon as the next one is written.
    """
    folder = scratch_folder(spark, purpose)
    table_ids = count()

    def stage(rows: DataFrame) -> DataFrame:
        table_id = next(table_ids)
        staged_df = _store(rows, f"{folder}/{table_id}")
        if only_last and table_id:
            _delete_staging_dir(spark, f"{folder}/{table_id - 1}")
        return staged_df

    try:
        yield stage
    finally:
        _delete_staging_dir(spark, folder)


def keep(rows: DataFrame, purpose: str, target: str | None = None) -> DataFrame:
    """Materialize rows in a table that is retained because the caller's result reads it. `target` must not exist."""
    return _store(rows, target or scratch_folder(rows.sparkSession, purpose))


def _store(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to Parquet and read them back. Spark cleans up the shuffle files, which the table makes redundant."""
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP, "true"):
        rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _delete_staging_dir(spark: SparkSession, folder: str) -> None:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )
