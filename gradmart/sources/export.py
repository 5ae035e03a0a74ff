"""A warehouse that another system has exported as Parquet, under its own table and column names."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gradmart.model.tables import Table
from gradmart.sources.schema_check import SchemaDriftError, coerce_to_schema


@dataclass(frozen=True)
class Export:
    """The location and name mappings of an export. Unmapped tables and columns use the library's names.

    `table_names` maps a warehouse table to its name in `folder`, or to a full path if it is stored elsewhere.
    `column_names` maps each warehouse table's columns to the exported columns. The files are never modified.
    """

    folder: str
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a table with its declared schema. Raises `SchemaDriftError` naming each missing column and its table."""
        name = self.table_names.get(table.name, table.name)
        column_mapping = self.column_names.get(table.name, {})
        if unknown := sorted(set(column_mapping) - set(table.columns)):
            raise ValueError(f"{table.name} has no columns {unknown} to map")
        df = spark.read.parquet(
            name if "/" in name else f"{self.folder.rstrip('/')}/{name}.parquet"
        )
        columns = [column_mapping.get(column, column) for column in table.columns]
        if missing := [column for column in columns if column not in df.columns]:
            raise SchemaDriftError(
                "; ".join(f"{name}.{column} is missing" for column in missing)
            )
        return coerce_to_schema(
            table,
            df.select(*(f"`{column}`" for column in columns)).toDF(*table.columns),
        )
