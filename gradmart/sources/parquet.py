"""Parquet source for a warehouse stored as one file or directory per table."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradmart.model.tables import Table
from gradmart.sources.files import SharedPath
from gradmart.sources.schema_check import check_schema


def table_path(base_dir: str, table: Table) -> str:
    return f"{str(base_dir).rstrip('/')}/{table.name}.parquet"


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Validate the file schema against the table's declared schema, then read the table.

    Without validation, Spark would read a dropped or renamed column as nulls.
    """
    location = SharedPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"no table {table.name} at {path}")
    _check_file_schemas(spark, path, location.stamp(), table)
    df = spark.read.schema(table.schema).parquet(path)
    return df if df.columns == table.columns else df.select(*table.columns)


@lru_cache(maxsize=256)
def _check_file_schemas(
    spark: SparkSession, path: str, stamp: tuple[int, int], table: Table
) -> None:
    """Validate the file schema. Cached until `stamp` changes, because reading a footer triggers a Spark job."""
    df = spark.read.parquet(path)
    sample_path = next(iter(df.inputFiles()), "")
    # Partition columns exist only as untyped directory names, so use their declared types.
    fields = [
        (
            table.schema[field.name]
            if field.name in table.columns and f"/{field.name}=" in sample_path
            else field
        )
        for field in df.schema
    ]
    check_schema(table, StructType(fields))
