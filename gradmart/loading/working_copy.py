"""Clone or copy a warehouse into a table store so that loads can modify it.

Facts are partitioned by snapshot, so a job rewrites only the snapshots it changes. The bulk partition holds the
rest: rows with no known snapshot, or shallow-cloned source files that no job has rewritten yet.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.loading.key_ranges import RANGE_PARTITIONED_TABLES, store_in_ranges
from gradmart.model.tables import CALENDAR, FACTS, Table
from gradmart.operators.parallel import run_concurrently
from gradmart.operators.rows import union_by_name
from gradmart.plans.snapshots import PARTIAL_LOADS, Calendar
from gradmart.sources.store import BULK, Transaction, StoreVersion, TableStore
from gradmart.sources.warehouse import BUCKETS, Warehouse

_SNAPSHOT_PARTITION_PREFIX = f"{CALENDAR.key}="


@contextmanager
def working_copy(
    source: Warehouse, target: str | None, tables: Sequence[Table] | None = None
) -> Iterator[Transaction]:
    """Open a transaction on the `target` store, first adding any missing `tables` from `source`.

    Parquet tables are shallow-cloned: the store references their files and never writes to them, so the cost of
    a load scales with the changed data rather than the warehouse size. Other tables are copied.
    """
    with TableStore(source.spark, target).edit() as draft:
        if BUCKETS in draft.notes:
            raise ValueError(
                f"{target} is a bucketed copy; change its source and publish it again"
            )
        missing_tables = [
            table for table in tables or source.tables if table.name not in draft
        ]
        for table in missing_tables:
            if table in source.paths:
                draft.share(table.name, source.paths[table], source[table].schema)
        copy_tables(
            source,
            draft,
            [table for table in missing_tables if table not in source.paths],
        )
        yield draft


def import_warehouse(source: Warehouse, store: TableStore) -> None:
    """Copy an entire warehouse into a store, for example to migrate it from a relational database."""
    with store.edit() as draft:
        copy_tables(
            source,
            draft,
            [table for table in source.tables if table not in RANGE_PARTITIONED_TABLES],
        )
        run_concurrently(
            source.spark,
            [
                partial(store_in_ranges, draft, table, source[table])
                for table in RANGE_PARTITIONED_TABLES
            ],
        )


def copy_tables(source: Warehouse, draft: Transaction, tables: Sequence[Table]) -> None:
    """Copy dimensions before facts, because the calendar determines the facts' snapshot partitions."""
    if CALENDAR in tables:
        draft.notes[PARTIAL_LOADS] = dict(source.notes.get(PARTIAL_LOADS, {}))
    for is_fact in (False, True):
        batch = [table for table in tables if (table in FACTS) == is_fact]
        run_concurrently(
            source.spark,
            [partial(rewrite, draft, table, source[table]) for table in batch],
        )


def rewrite(
    draft: Transaction,
    table: Table,
    rows: DataFrame,
    parts: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite a warehouse table, or only the fact partitions in `parts`, and return the written rows."""
    if table not in FACTS:
        return draft.replace(table.name, rows, table.schema)
    snapshots = set(get_partitioned_snapshots(draft.parts(table.name)))
    if CALENDAR.name in draft:
        snapshots |= {
            snapshot.key
            for snapshot in Calendar(Warehouse.from_edition(draft)).snapshots
        }
    draft.declare(table.name, table.schema)
    return replace_fact_partitions(
        draft,
        table,
        rows,
        {BULK, *draft.parts(table.name)} if parts is None else parts,
        snapshots,
    )


def replace_fact_partitions(
    draft: Transaction,
    fact: Table,
    rows: DataFrame,
    parts: Collection[str],
    snapshots: Collection[int],
) -> DataFrame:
    """Replace `parts` with `rows`, writing one partition per key in `snapshots` and the rest to the bulk partition."""
    for partition in parts:
        draft.withdraw(fact.name, partition)
    in_snapshot_partition = F.col(CALENDAR.key).isin(sorted(snapshots))
    written_dfs = []
    if snapshots:
        written_dfs.append(
            draft.put_each(fact.name, rows.where(in_snapshot_partition), CALENDAR.key)
        )
    if len(parts) > len(get_partitioned_snapshots(parts)):
        bulk_df = rows.where(~in_snapshot_partition | F.col(CALENDAR.key).isNull())
        written_dfs.append(
            draft.put(fact.name, BULK, bulk_df.sortWithinPartitions(CALENDAR.key))
        )
    return union_by_name(written_dfs)


def snapshot_part(snapshot: int | None) -> str:
    return f"{_SNAPSHOT_PARTITION_PREFIX}{snapshot}"


def get_partitioned_snapshots(parts: Iterable[str]) -> list[int]:
    """Return the keys of the snapshots that have a dedicated partition in `parts`."""
    return [
        int(partition.removeprefix(_SNAPSHOT_PARTITION_PREFIX))
        for partition in parts
        if partition.startswith(_SNAPSHOT_PARTITION_PREFIX)
    ]


def get_partitions_for_snapshots(
    version: StoreVersion, fact: Table, snapshots: Iterable[int | None]
) -> list[str]:
    """Return the fact partitions that may contain rows from the given snapshots."""
    partitions = version.parts(fact.name)
    requested_partitions = set(map(snapshot_part, snapshots))
    has_unpartitioned_snapshots = not requested_partitions <= set(partitions)
    return [
        partition
        for partition in partitions
        if partition in requested_partitions
        or has_unpartitioned_snapshots
        and not partition.startswith(_SNAPSHOT_PARTITION_PREFIX)
    ]
