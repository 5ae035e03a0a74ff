"""Bucketed store tables, which Spark can join without a shuffle.

Spark reads bucketing metadata only from its catalog. The tables registered here are external and own no files.
"""

from collections.abc import Sequence
from hashlib import sha256
from math import ceil
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from gradmart.sources.files import SharedPath
from gradmart.sources.store import Transaction, StoreVersion

# Each task writes one bucket for about this many partitions, few enough to keep all its files open at once.
PARTITIONS_PER_TASK = 6

_CATALOG_LOCK = Lock()


def write_bucketed(
    transaction: Transaction,
    table: str,
    df: DataFrame,
    partition_column: str,
    by: Sequence[str],
    buckets: int,
    num_partitions: int = 1,
) -> None:
    """Write a partition per value of the string `partition_column` (about `num_partitions`), with one file per bucket."""

    def save(writer: DataFrameWriter, path: str) -> None:
        temp_table = f"gradmart_writing_{uuid4().hex}"
        writer.bucketBy(buckets, *by).saveAsTable(
            temp_table, "parquet", path=SharedPath(transaction.spark, path).uri()
        )
        transaction.spark.sql(f"DROP TABLE {temp_table}")

    tasks_per_bucket = max(ceil(num_partitions / PARTITIONS_PER_TASK), 1)
    task_id = F.pmod(
        F.hash(partition_column), F.lit(tasks_per_bucket)
    ) * buckets + _bucket_id(by, buckets)
    transaction.put_each(
        table,
        df.repartitionById(tasks_per_bucket * buckets, task_id),
        partition_column,
        save,
    )


def read_bucketed(
    store_version: StoreVersion,
    table: str,
    partition_column: str,
    by: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read the table through a catalog entry that is immutable because its name hashes the partition locations."""
    spark = store_version.spark
    schema = store_version.read(table, []).schema
    partition_uris = {
        part.partition("=")[2]: store_version.path(table, part).uri()
        for part in sorted(store_version.parts(table))
    }
    table_uri = SharedPath(spark, f"{store_version.root}/{table}").uri()
    catalog_table = f"gradmart_{table}_{sha256(repr((table_uri, partition_uris)).encode()).hexdigest()[:24]}"
    with _CATALOG_LOCK:
        if not spark.catalog.tableExists(catalog_table):
            columns = ", ".join(
                f"{field.name} {field.dataType.simpleString()}" for field in schema
            )
            layout = f"PARTITIONED BY ({partition_column}) CLUSTERED BY ({', '.join(by)}) INTO {buckets} BUCKETS"
            spark.sql(
                f"CREATE TABLE {catalog_table} ({columns}) USING parquet {layout} LOCATION {_quote_sql_string(table_uri)}"
            )
        if partition_uris:
            partition_clauses = (
                f"PARTITION ({partition_column} = {_quote_sql_string(value)}) LOCATION {_quote_sql_string(uri)}"
                for value, uri in partition_uris.items()
            )
            spark.sql(
                f"ALTER TABLE {catalog_table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
    return spark.table(catalog_table)


def _bucket_id(by: Sequence[str], buckets: int) -> Column:
    """Return the bucket id that Spark's writer assigns to a row."""
    return F.pmod(F.hash(*by), F.lit(buckets))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
