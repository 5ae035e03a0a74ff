"""JDBC source for a warehouse stored in a relational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gradmart.model.tables import TIMESTAMP, Table
from gradmart.sources.schema_check import coerce_to_schema, conform_to_schema

# Without a fetch size, some JDBC drivers load an entire partition into executor memory.
_TRANSFER_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    `properties` are passed to Spark's JDBC source (user, password, etc.). `table_names` maps a warehouse table
    to its name in the database if that differs, or to `(SELECT ...) alias` if columns need to be renamed
    or cast. `slices` is the number of JDBC partitions, i.e. parallel connections.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    slices: int = 8

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a table. Growing tables are partitioned into key ranges that cover each row exactly once."""
        partitioning = (
            self._key_ranges(spark, table) if table.grows and self.slices > 1 else {}
        )
        # Dates stored as timestamps without a time zone must not be shifted by the local time zone.
        ntz_options = {
            "preferTimestampNTZ": str(
                all(column.dataType != TIMESTAMP for column in table.schema)
            )
        }
        df = spark.read.jdbc(
            self.url,
            self._name(table),
            properties=ntz_options | self._options(),
            **partitioning,
        )
        return coerce_to_schema(table, df)

    def create(self, table: Table, df: DataFrame) -> None:
        """Write `df` to a new database table. Fails if the table exists."""
        options = self._options() | {"numPartitions": str(self.slices)}
        conform_to_schema(table, df).write.jdbc(
            self.url, self._name(table), properties=options
        )

    def _name(self, table: Table) -> str:
        return self.table_names.get(table.name, table.name)

    def _options(self) -> dict[str, str]:
        return {**_TRANSFER_OPTIONS, **self.properties}

    def _key_ranges(self, spark: SparkSession, table: Table) -> dict:
        key, name = f'"{table.key}"', self._name(table)
        bounds_query = f"(SELECT MIN({key}) AS first_key, MAX({key}) AS last_key FROM {name}) key_bounds"
        min_key, max_key = spark.read.jdbc(
            self.url, bounds_query, properties=self._options()
        ).first()
        if min_key is None:
            return {}
        return {
            "column": table.key,
            "lowerBound": min_key,
            "upperBound": max_key,
            "numPartitions": self.slices,
        }
