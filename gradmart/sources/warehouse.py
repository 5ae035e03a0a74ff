"""A common interface to the warehouse tables across storage backends."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.model.policy import STANDARD_POLICY, Policy
from gradmart.model.tables import (
    FACTS,
    GRADUATES,
    QUARANTINE,
    SUBMISSIONS,
    WAREHOUSE_TABLES,
    Table,
)
from gradmart.operators.joins import lookup
from gradmart.sources.buckets import read_bucketed
from gradmart.sources.export import Export
from gradmart.sources.jdbc import Database
from gradmart.sources.parquet import read_parquet, table_path
from gradmart.sources.schema_check import conform_to_schema
from gradmart.sources.store import StoreVersion, TableStore

# Metadata key for the version whose facts have denormalized graduate members. Any later commit makes them stale.
SERVING_VERSION = "serving_edition"
# Small table in that version with the graduates whose members were `corrected` after their facts were written.
CORRECTIONS = "corrected_members"

# Metadata key for a bucketed copy's bucket count, and the two columns added to its fact and graduate tables.
BUCKETS = "buckets"
GRADUATE_SALT = "graduate_lane"
LOAD_PARTITION = "load_folder"
NO_LOAD = "none"
BUCKET_KEYS = (GRADUATES.key, GRADUATE_SALT)


class Warehouse:
    """`warehouse[table]` returns a table in its declared schema, including all row versions and duplicates.

    `tables` lists the tables needed to copy the warehouse. `paths` locates the plain Parquet tables, and
    `edition` is the store version, if the tables match exactly one. `notes` holds metadata recorded by loads.
    A `restricted` warehouse filters the facts for one caller, so shared precomputed results must not be used.
    `policy` supplies the code lists and thresholds for every job. A bucketed copy also exposes `bucketed_graduates`,
    which its facts join on `BUCKET_KEYS` without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[Table], DataFrame],
        tables: Sequence[Table] = WAREHOUSE_TABLES,
        paths: Mapping[Table, str] | None = None,
        edition: StoreVersion | None = None,
    ):
        self.spark = spark
        self.tables = tables
        self.paths = paths or {}
        self.edition = edition
        self.notes = edition.notes if edition else {}
        self.restricted = False
        self.policy = STANDARD_POLICY
        self.bucketed_graduates: DataFrame | None = None
        self._read = read
        self._opened: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._read(table)
        return self._opened[table]

    @classmethod
    def from_parquet(cls, spark: SparkSession, base_dir: str) -> Warehouse:
        """Open tables stored as `<base_dir>/<table>.parquet`."""
        paths = {
            table: table_path(base_dir, table)
            for table in (*WAREHOUSE_TABLES, SUBMISSIONS)
        }
        return cls(
            spark,
            lambda table: read_parquet(spark, table_path(base_dir, table), table),
            paths=paths,
        )

    @classmethod
    def from_edition(cls, edition: StoreVersion) -> Warehouse:
        """Open a store version, giving a consistent view across tables."""
        tables = (
            [*WAREHOUSE_TABLES, QUARANTINE]
            if QUARANTINE.name in edition
            else WAREHOUSE_TABLES
        )
        if BUCKETS in edition.notes:
            bucketed = cls(
                edition.spark,
                lambda table: _read_bucketed_table(edition, table),
                tables,
                edition=edition,
            )
            bucketed.bucketed_graduates = _read_bucketed_raw(edition, GRADUATES)
            return bucketed
        if edition.notes.get(SERVING_VERSION) == edition.number:
            return cls(
                edition.spark,
                lambda table: _read_serving_table(edition, table),
                tables,
                edition=edition,
            )
        return cls(
            edition.spark,
            lambda table: conform_to_schema(table, edition.read(table.name)),
            tables,
            edition=edition,
        )

    @classmethod
    def from_database(cls, spark: SparkSession, database: Database) -> Warehouse:
        """Open tables in a relational database."""
        return cls(spark, lambda table: database.read(spark, table))

    @classmethod
    def from_export(cls, spark: SparkSession, export: Export) -> Warehouse:
        """Open a Parquet export that uses another system's naming."""
        return cls(spark, lambda table: export.read(spark, table))

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Warehouse:
        """Open tables or views in a namespace of the session catalog."""
        return cls(
            spark,
            lambda table: conform_to_schema(
                table, spark.table(f"{namespace}.{table.name}")
            ),
        )

    def with_tables(self, tables: Mapping[Table, DataFrame]) -> Warehouse:
        """Return a warehouse with the given tables overridden, e.g. by filtered facts."""
        overrides = {
            table: conform_to_schema(table, df) for table, df in tables.items()
        }
        paths = {
            table: path for table, path in self.paths.items() if table not in overrides
        }

        def read(table: Table) -> DataFrame:
            return overrides[table] if table in overrides else self[table]

        return self.derived(read, paths)

    def derived(
        self,
        read: Callable[[Table], DataFrame],
        paths: Mapping[Table, str] | None = None,
    ) -> Warehouse:
        """Return a warehouse backed by `read` that inherits this one's policy, metadata and access restriction."""
        derived = Warehouse(self.spark, read, self.tables, paths)
        derived.policy, derived.notes, derived.restricted = (
            self.policy,
            self.notes,
            self.restricted,
        )
        if (
            self.bucketed_graduates is not None
            and derived[GRADUATES] is self[GRADUATES]
        ):
            derived.bucketed_graduates = self.bucketed_graduates
        return derived

    def under(self, policy: Policy) -> Warehouse:
        """Return a copy that applies `policy` to every request, rollup, view and load."""
        warehouse = copy(self)
        warehouse.policy = policy
        return warehouse

    def sql(self, query: str) -> DataFrame:
        """Run a SELECT query that references warehouse tables by name.

        Tables are bound as CTEs for this query only, so existing session views are unaffected.
        """
        known_tables = (*WAREHOUSE_TABLES, SUBMISSIONS)
        referenced_dfs = {
            table.name: self[table]
            for table in known_tables
            if table.name in query.lower()
        }
        if not referenced_dfs:
            return self.spark.sql(query)
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_dfs
        )
        escaped_query = (
            query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        return self.spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", **referenced_dfs
        )


def _read_bucketed_raw(edition: StoreVersion, table: Table) -> DataFrame:
    return read_bucketed(
        edition, table.name, LOAD_PARTITION, BUCKET_KEYS, edition.notes[BUCKETS]
    )


def _read_bucketed_table(edition: StoreVersion, table: Table) -> DataFrame:
    if table in FACTS:
        return _read_bucketed_raw(edition, table)
    df = edition.read(table.name)
    return conform_to_schema(
        table, df.where(F.col(GRADUATE_SALT) == 0) if table is GRADUATES else df
    )


def _read_serving_table(edition: StoreVersion, table: Table) -> DataFrame:
    df = edition.read(table.name)
    if table not in FACTS or CORRECTIONS not in edition:
        return df
    joined_df = lookup(
        df, edition.read(CORRECTIONS), [GRADUATES.key], probe=df, stored=True
    )
    corrected = F.col("corrected")
    members = joined_df.schema["corrected"].dataType.names
    updates = {
        member: F.when(corrected.isNull(), F.col(member)).otherwise(corrected[member])
        for member in members
    }
    return joined_df.withColumns(updates).select(*df.columns)


Source = Warehouse | str


def open_warehouse(
    spark: SparkSession, source: Source, policy: Policy | None = None
) -> Warehouse:
    """Open a warehouse from a directory of Parquet tables, a table store path or an existing `Warehouse`.

    If `policy` is omitted, an existing `Warehouse` keeps its own and other sources use the standard policy.
    """
    if not isinstance(source, Warehouse):
        version = TableStore(spark, source).latest()
        source = (
            Warehouse.from_edition(version)
            if version.number
            else Warehouse.from_parquet(spark, str(source))
        )
    return source.under(policy) if policy else source
