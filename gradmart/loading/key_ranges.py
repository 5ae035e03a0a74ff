"""Range-partition growing dimensions by business key, so that a load rewrites only the ranges it changes.

Each range is one table partition, and the lower bounds are kept in the store metadata. All versions of an employer
share a range, and new graduates with increasing ids all go to the last one. An oversized range is split the next time
it is written. A table that is not range-partitioned, because it is new to the store or was fully overwritten, is
treated as a single range.
"""

from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.functions.search import SortedValues
from gradmart.model.tables import (
    BUSINESSES,
    EMPLOYERS,
    GRADUATES,
    Table,
    VersionedTable,
)
from gradmart.sources.scratch import materialize
from gradmart.sources.store import Transaction

RANGE_PARTITIONED_TABLES = (GRADUATES, EMPLOYERS, BUSINESSES)

METADATA_KEY = "key_ranges"
KEY_RANGE = "key_range"

# Target range size is the table's rows divided by this count, clamped to the limits below. Ranges split above twice that.
TARGET_RANGE_COUNT = 16
MIN_RANGE_ROWS = 64
MAX_RANGE_ROWS = 2_000_000
SAMPLES_PER_RANGE = 16


class UpsertResult(NamedTuple):
    """The merged rows of the `touched` ranges, including any change-tracking columns, and the `untouched` rows."""

    touched: DataFrame
    untouched: DataFrame


def upsert_ranges(
    draft: Transaction,
    table: Table,
    keys: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    is_changed: Column,
) -> UpsertResult:
    """Apply `merge_fn` to the ranges that cover the business `keys`, without scanning the others.

    `merge_fn` may insert and update rows for those keys, but must not delete any. A range is rewritten only if one
    of its merged rows satisfies `is_changed`.
    """
    ranges = _Ranges.stored(draft, table)
    (key,) = keys.columns
    touched_partitions = ranges.parts(
        [
            index
            for (index,) in keys.dropna().select(ranges.place(key)).distinct().collect()
        ]
    )
    untouched = draft.read(
        table.name, set(draft.parts(table.name)) - set(touched_partitions)
    )
    merged = materialize(
        merge_fn(draft.read(table.name, touched_partitions)), "dimension"
    )
    ranges.write(merged, is_changed)
    return UpsertResult(merged, untouched)


def store_in_ranges(draft: Transaction, table: Table, rows: DataFrame) -> None:
    """Overwrite the table with `rows`, range-partitioned so that even the first load rewrites only changed ranges."""
    rows = materialize(rows, "dimension")
    draft.tables.pop(table.name, None)
    draft.declare(table.name, table.schema)
    _Ranges(draft, table).write(rows, F.lit(True))


class _Ranges:
    """A table's range partitioning. The first range also holds the rows with a null business key.

    `bounds` are the inclusive lower bounds of the other ranges. `aim` is the target rows per range at the last write.
    """

    def __init__(
        self, draft: Transaction, table: Table, bounds: Sequence = (), aim: int = 0
    ):
        self._draft = draft
        self._table = table
        self._bounds = sorted(set(bounds))
        self._aim = aim
        self._key = (
            table.business_key if isinstance(table, VersionedTable) else table.key
        )
        self._names = [
            f"from-{sha256(repr(bound).encode()).hexdigest()[:16]}"
            for bound in [None, *self._bounds]
        ]

    @classmethod
    def stored(cls, draft: Transaction, table: Table) -> "_Ranges":
        ranges = cls(
            draft, table, **draft.notes.get(METADATA_KEY, {}).get(table.name, {})
        )
        matches_metadata = set(draft.parts(table.name)) <= {
            f"{KEY_RANGE}={name}" for name in ranges._names
        }
        return ranges if matches_metadata else cls(draft, table)

    def place(self, key: str) -> Column:
        """Return an expression for the index of the range that contains the key."""
        return SortedValues(self._bounds, self._table.schema[self._key].dataType).rank(
            F.col(key)
        )

    def parts(self, indices: Sequence[int]) -> list[str]:
        stored = self._draft.parts(self._table.name)
        if indices and not self._bounds:
            return list(stored)
        return [
            partition
            for index in indices
            if (partition := f"{KEY_RANGE}={self._names[index]}") in stored
        ]

    def write(self, df: DataFrame, is_changed: Column) -> None:
        """Write the ranges of `df` that contain changes, splitting any of them that are oversized."""
        range_index = self.place(self._key)
        range_stats = (
            df.groupBy(range_index).agg(F.count("*"), F.bool_or(is_changed)).collect()
        )
        if not (
            changed_ranges := {
                index: count for index, count, has_change in range_stats if has_change
            }
        ):
            return
        estimated_rows = sum(count for _, count, _ in range_stats) + self._aim * (
            len(self._names) - len(range_stats)
        )
        target_rows = min(
            max(estimated_rows // TARGET_RANGE_COUNT, MIN_RANGE_ROWS), MAX_RANGE_ROWS
        )
        oversized = [
            index for index, count in changed_ranges.items() if count > 2 * target_rows
        ]
        split_points = (
            self._cuts(df.where(range_index.isin(oversized)), target_rows)
            if oversized
            else []
        )
        new_ranges = _Ranges(self._draft, self._table, [*self._bounds, *split_points])

        for partition in self.parts(list(changed_ranges)):
            self._draft.withdraw(self._table.name, partition)
        range_name = F.split(F.lit(" ".join(new_ranges._names)), " ")[
            new_ranges.place(self._key)
        ].alias(KEY_RANGE)
        rows = df.where(range_index.isin(list(changed_ranges))).select(
            *self._table.columns, range_name
        )
        self._draft.put_each(
            self._table.name, rows.hint("rebalance", KEY_RANGE), KEY_RANGE
        )
        self._draft.notes.setdefault(METADATA_KEY, {})[self._table.name] = {
            "bounds": new_ranges._bounds,
            "aim": target_rows,
        }

    def _cuts(self, rows: DataFrame, aim: int) -> list:
        """Return split points about `aim` rows apart. Hash-based sampling keeps them deterministic."""
        sampled = rows.where(
            F.pmod(F.xxhash64(self._table.key), F.lit(aim)) < SAMPLES_PER_RANGE
        ).select(self._key)
        keys = sorted(
            key for (key,) in sampled.dropna().collect() if "\0" not in str(key)
        )
        return keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
