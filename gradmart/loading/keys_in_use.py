"""Find each table's unused surrogate keys and row count without scanning its full history."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradmart.model.dimensions import get_joinable_dimensions
from gradmart.model.tables import FACTS, Table
from gradmart.operators.free_keys import (
    GREATEST_KEY,
    KeyRange,
    find_free_ranges,
    allocate_keys,
)
from gradmart.operators.rows import union_all
from gradmart.sources.store import Transaction

METADATA_KEY = "folder_summaries"
ROWS = "rows"

# Number of consecutive keys reserved for the rows that one load inserts into a dimension.
DIMENSION_KEY_HEADROOM = 1 << 36


def get_max_keys(txn: Transaction, tables: Sequence[Table]) -> dict[Table, int]:
    """Return the maximum key in use for each table, with a floor of 0.

    Foreign keys in the transaction's fact tables count too, so that a new row never matches an orphaned foreign key.
    """
    source_tables = list(dict.fromkeys([*tables, *FACTS]))
    folder_stats = _get_folder_stats(txn, source_tables)
    max_keys = dict.fromkeys(tables, 0)
    for source in source_tables:
        for folder, (column, owner) in product(
            txn.parts(source.name).values(), _get_key_columns(source).items()
        ):
            if owner in max_keys:
                max_keys[owner] = max(
                    max_keys[owner], folder_stats[folder][column] or 0
                )
    return max_keys


def find_unused_keys(
    txn: Transaction, table: Table, count: int, max_key: int, seed: int = 0
) -> list[KeyRange]:
    """Return ranges totalling `count` unused keys, preferring those above `max_key` because they need no scan.

    If those would overflow, as can happen with hashed keys, the table's key columns are scanned once for free ranges.
    """
    if count <= GREATEST_KEY - max_key:
        return [KeyRange(min(max_key + 1, GREATEST_KEY), count)]
    return allocate_keys(_find_free_key_ranges(txn, table, seed), count)


def get_key_offsets(txn: Transaction, tables: Sequence[Table]) -> dict[Table, int]:
    """Return an offset per dimension, usually its maximum key, followed by `DIMENSION_KEY_HEADROOM` unused keys."""
    offsets = get_max_keys(txn, tables)
    for table in tables:
        free_range, *extra_ranges = find_unused_keys(
            txn, table, DIMENSION_KEY_HEADROOM, offsets[table]
        )
        if extra_ranges:
            raise OverflowError(
                f"{table.name} has no {DIMENSION_KEY_HEADROOM:,} unused keys in a row; renumber it"
            )
        offsets[table] = free_range.first - 1
    return offsets


def get_row_counts(txn: Transaction, tables: Sequence[Table]) -> dict[Table, int]:
    """Return the number of rows in each table's files."""
    folder_stats = _get_folder_stats(txn, tables)
    return {
        table: sum(
            folder_stats[folder][ROWS] for folder in txn.parts(table.name).values()
        )
        for table in tables
    }


def _get_key_columns(table: Table) -> dict[str, Table]:
    """Map each of a table's primary and foreign key columns to the table that owns the key."""
    dimensions = get_joinable_dimensions(table.columns) if table in FACTS else []
    return {table.key: table} | {
        dimension.foreign_key: dimension.table for dimension in dimensions
    }


def _find_free_key_ranges(txn: Transaction, table: Table, seed: int) -> list[KeyRange]:
    source_tables = [
        source for source in dict.fromkeys([table, *FACTS]) if source.name in txn
    ]
    columns = [
        (source, name)
        for source in source_tables
        for name, owner in _get_key_columns(source).items()
        if owner is table
    ]
    return find_free_ranges(
        union_all(txn.read(source.name).select(name) for source, name in columns), seed
    )


def _get_folder_stats(
    txn: Transaction, tables: Sequence[Table]
) -> dict[str, dict[str, int | None]]:
    """Return the row count and the maximum of each key column for each of the tables' folders.

    Folders are immutable, so their statistics are cached in the store metadata. A weekly load then scans only the
    keys of the latest snapshot instead of the full history.
    """
    active_folders = {
        folder for name in txn.tables for folder in txn.parts(name).values()
    }
    cache = {
        folder: stats
        for folder, stats in txn.notes.get(METADATA_KEY, {}).items()
        if folder in active_folders
    }
    stats_dfs = []
    for table in tables:
        uncached = {
            partition: folder
            for partition, folder in txn.parts(table.name).items()
            if folder not in cache
        }
        # Hive-style (key=value) partitions are stored in folders of the same name, so one scan can tell them apart.
        hive_partitions = [partition for partition in uncached if "=" in partition]
        for partition in set(uncached) - set(hive_partitions):
            stats_dfs.append(
                txn.read(table.name, [partition]).agg(
                    F.lit(table.name), F.lit(partition), _build_stats_column(table)
                )
            )
        if hive_partitions:
            df = txn.read(table.name, hive_partitions).withColumn(
                "part", _folder_name()
            )
            stats_dfs.append(
                df.groupBy(F.lit(table.name), "part").agg(_build_stats_column(table))
            )
    if stats_dfs:
        cache |= {
            txn.parts(name)[partition]: stats
            for name, partition, stats in union_all(stats_dfs).collect()
        }
    txn.notes[METADATA_KEY] = cache
    return cache


def _folder_name() -> Column:
    return F.substring_index(F.substring_index(F.input_file_name(), "/", -2), "/", 1)


def _build_stats_column(table: Table) -> Column:
    key_cols = list(_get_key_columns(table))
    return F.map_from_arrays(
        F.lit([ROWS, *key_cols]), F.array(F.count("*"), *map(F.max, key_cols))
    ).alias("summary")
