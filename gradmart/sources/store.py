"""A versioned Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, so files are never overwritten or deleted. A job writes new directories,
then commits a small numbered manifest listing the directories of every table. Readers use the latest
manifest: they see the previous version until the commit, and a failed job leaves no visible changes.

    <root>/<table>/write=<uuid>/part-*.parquet
    <root>/_editions/00000001.json

Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from gradmart.operators.rows import union_by_name
from gradmart.sources.files import SharedPath
from gradmart.sources.folders import SaveFunction, write_partitioned
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.scratch import scratch_folder

logger = logging.getLogger(__name__)

BULK = "bulk"


class StoreVersion:
    """A point-in-time view of a store's tables, with job metadata in `notes`."""

    def __init__(
        self, spark: SparkSession, root: str, number: int, tables: dict, notes: dict
    ):
        self.spark = spark
        self.root = root
        self.number = number
        self.tables = tables
        self.notes = notes

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def parts(self, table: str) -> dict[str, str]:
        """Map the name of each separately written part of a table to its immutable directory."""
        return dict(self.tables[table]["parts"]) if table in self else {}

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given parts."""
        if table not in self:
            raise FileNotFoundError(f"{self.root} has no table {table}")
        schema = StructType.fromJson(self.tables[table]["schema"])
        part_dirs = self.parts(table)
        paths = {
            part: self._resolve(part_dirs[part])
            for part in (part_dirs if parts is None else parts)
        }
        # Scan the bulk part separately, since it may be external or partitioned differently.
        scans = (
            [self.spark.read.schema(schema).parquet(paths.pop(BULK))]
            if BULK in paths
            else []
        )
        if paths:
            reader = self.spark.read.schema(schema).option(
                "basePath", self._resolve(table)
            )
            scans.append(reader.parquet(*paths.values()))
        df = (
            union_by_name(scans)
            if scans
            else create_local_dataframe(self.spark, [], schema)
        )
        return df if df.columns == schema.names else df.select(*schema.names)

    def size(self, table: str, part: str) -> int:
        """Return the size of a part in bytes."""
        return self.path(table, part).size()

    def path(self, table: str, part: str) -> SharedPath:
        return SharedPath(self.spark, self._resolve(self.parts(table)[part]))

    def _resolve(self, path: str) -> str:
        """Resolve a manifest path. Managed paths are relative so the store can be moved; external ones are URIs."""
        return path if ":/" in path else f"{self.root}/{path}"


class Transaction(StoreVersion):
    """An uncommitted store version. It reads its own writes, which are not yet visible to other readers."""

    def as_it_stands(self) -> StoreVersion:
        """Return a snapshot of the transaction, isolated from later changes."""
        return StoreVersion(
            self.spark,
            self.root,
            self.number,
            deepcopy(self.tables),
            deepcopy(self.notes),
        )

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(table, {"schema": schema.jsonValue(), "parts": {}})

    def share(self, table: str, path: str, schema: StructType) -> None:
        """Register external Parquet files as a table without copying them. The files are never modified."""
        self.tables[table] = {
            "schema": schema.jsonValue(),
            "parts": {BULK: SharedPath(self.spark, path).uri()},
        }

    def replace(
        self,
        table: str,
        df: DataFrame,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with `df` and return a DataFrame over the written files.

        If `schema` is given, readers of the table see only those columns. Extra columns, such as the action a load
        applied to each row, remain available to the caller.
        """
        write_dir, written_df = self._write(table, df, partition_by)
        self.tables[table] = {
            "schema": (schema or written_df.schema).jsonValue(),
            "parts": {BULK: write_dir},
        }
        return written_df

    def put(
        self, table: str, part: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Add or replace the named part with `df` and return a DataFrame over the written files.

        All parts added to a table must use the same partitioning.
        """
        write_dir, written_df = self._write(table, df, partition_by)
        self.declare(table, written_df.schema)
        self.tables[table]["parts"][part] = write_dir
        return written_df

    def put_each(
        self,
        table: str,
        df: DataFrame,
        column: str,
        save: SaveFunction = DataFrameWriter.parquet,
    ) -> DataFrame:
        """Like `put`, but write one part named `<column>=<value>` per distinct value of `column`."""
        write_dir, written_df = self._write(table, df, [column], save)
        self.declare(table, written_df.schema)
        for part in SharedPath(self.spark, self._resolve(write_dir)).folders():
            self.tables[table]["parts"][part] = f"{write_dir}/{part}"
        return written_df

    def withdraw(self, table: str, part: str) -> None:
        """Remove a part from this version, if present. Its files are retained for readers of earlier versions."""
        self.tables[table]["parts"].pop(part, None)

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        save: SaveFunction = DataFrameWriter.parquet,
    ) -> tuple[str, DataFrame]:
        # Use a key=value name, because Spark's partition discovery only descends through partition directories.
        write_dir = f"{table}/write={uuid4()}"
        write_partitioned(df, f"{self.root}/{write_dir}", partition_by, save)
        return write_dir, self.spark.read.schema(df.schema).parquet(
            f"{self.root}/{write_dir}"
        )


class TableStore:
    """A directory of versioned tables. `root` defaults to a new scratch directory on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_folder(spark, "store")

    def latest(self) -> StoreVersion:
        """Return the latest committed version. A new store is at version 0 and has no tables."""
        number = self._latest_number()
        manifest = (
            json.loads(self._manifest(number).read_text())
            if number
            else {"tables": {}, "notes": {}}
        )
        return StoreVersion(
            self.spark, self.root, number, manifest["tables"], manifest["notes"]
        )

    def read(self, table: str) -> DataFrame:
        return self.latest().read(table)

    @contextmanager
    def edit(self) -> Iterator[Transaction]:
        """Open a transaction that atomically commits table and metadata changes if the block succeeds."""
        base = self.latest()
        txn = Transaction(
            self.spark, self.root, base.number + 1, base.tables, base.notes
        )
        old_manifest = _serialize_manifest(txn)
        yield txn
        if (new_manifest := _serialize_manifest(txn)) != old_manifest:
            self._manifest(txn.number).create_text(new_manifest)
            logger.info("published edition %d of %s", txn.number, self.root)

    def _manifest(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_editions/{number:08d}.json")

    def _latest_number(self) -> int:
        """Binary search the consecutive version numbers; streams write too many manifests to list on every batch."""
        low, high = 0, 1
        while self._manifest(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._manifest(mid).exists() else (low, mid)
        return low


def _serialize_manifest(version: StoreVersion) -> str:
    return json.dumps(
        {"tables": version.tables, "notes": version.notes}, indent=1, sort_keys=True
    )
