"""The snapshot calendar. It has only one row per load, so it is collected to the driver with a row limit check."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.model.tables import CALENDAR, FACTS, Table
from gradmart.operators.rows import collect_or_fail
from gradmart.sources.warehouse import LOAD_PARTITION, NO_LOAD, Warehouse

# Allows for well over a century of daily loads.
MAX_SNAPSHOTS = 50_000

# Key of the warehouse note that maps each snapshot key to the fact tables its load skipped.
PARTIAL_LOADS = "partial_loads"

_SNAPSHOT_TABLES = (CALENDAR, *FACTS)


class Snapshot(NamedTuple):
    """A row of the calendar dimension."""

    key: int
    week: str | None
    month: str | None
    year: str | None
    loaded_on: date | None

    @classmethod
    def of(cls, key: int, loaded_on: date) -> "Snapshot":
        """Build the row for a new load. The week uses the ISO year, which may differ from the calendar year."""
        iso = loaded_on.isocalendar()
        return cls(
            key,
            f"{iso.year}-W{iso.week:02d}",
            f"{loaded_on:%Y-%m}",
            str(loaded_on.year),
            loaded_on,
        )


class Calendar:
    """All snapshots in a warehouse. Keys are not chronological; use `dated` for load date order."""

    def __init__(self, warehouse: Warehouse):
        self.snapshots = [
            Snapshot(*row)
            for row in collect_or_fail(warehouse[CALENDAR], MAX_SNAPSHOTS, "loads")
        ]
        dated = (
            snapshot for snapshot in self.snapshots if snapshot.loaded_on is not None
        )
        self.dated = sorted(
            dated, key=lambda snapshot: (snapshot.loaded_on, snapshot.key)
        )
        self._partial = warehouse.notes.get(PARTIAL_LOADS, {})

    def covers(self, snapshot: Snapshot, fact: Table) -> bool:
        """Return whether the snapshot's load included this fact table. If not, missing rows are not meaningful."""
        return fact.name not in self._partial.get(str(snapshot.key), ())

    @property
    def keys(self) -> list[int]:
        return [snapshot.key for snapshot in self.snapshots]

    @property
    def latest(self) -> Snapshot | None:
        return self.dated[-1] if self.dated else None

    @property
    def refresh_key(self) -> date | None:
        """The date of the latest load. Stored rollups become stale when it changes."""
        return self.latest.loaded_on if self.latest else None

    def of_week(self, week: str | None = None) -> list[Snapshot]:
        """Return all snapshots in `week`, which defaults to the week of the latest load."""
        if week is None and self.latest:
            week = self.latest.week
        return [
            snapshot
            for snapshot in self.snapshots
            if week is not None and snapshot.week == week
        ]


def filter_by_snapshots(df: DataFrame, snapshot_keys: Collection[int]) -> DataFrame:
    """Filter fact rows to the given snapshots. The filter is pushed down to the scan as a list of keys."""
    if LOAD_PARTITION in df.columns:
        df = df.where(
            F.col(LOAD_PARTITION).isin([NO_LOAD, *map(str, sorted(snapshot_keys))])
        )
    return df.where(F.col(CALENDAR.key).isin(sorted(snapshot_keys)))


def at_week(warehouse: Warehouse, df: DataFrame, week: str | None = None) -> DataFrame:
    """Filter fact rows to `week`, which defaults to the week of the latest load."""
    return filter_by_snapshots(
        df, [snapshot.key for snapshot in Calendar(warehouse).of_week(week)]
    )


def exclude_snapshots(
    warehouse: Warehouse, snapshot_keys: Collection[int]
) -> Warehouse:
    """Return a view of the warehouse without the calendar and fact rows of the given snapshots."""
    is_retained = F.col(CALENDAR.key).isNull() | ~F.col(CALENDAR.key).isin(
        sorted(snapshot_keys)
    )
    return warehouse.derived(
        lambda table: (
            warehouse[table].where(is_retained)
            if table in _SNAPSHOT_TABLES
            else warehouse[table]
        )
    )
