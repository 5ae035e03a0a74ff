"""Track the version of each load in a fact table, so that derived datasets can detect changes.

A load's date only shows that it started. It may since have been completed, corrected or rolled back, even with the same
keys and row count. Its version is therefore a digest of its rows, which is independent of row order and
file layout.
"""

from collections.abc import Collection, Iterable
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.functions.digests import row_hash
from gradmart.loading.working_copy import snapshot_part, get_partitioned_snapshots
from gradmart.model.tables import CALENDAR, Table
from gradmart.plans.snapshots import filter_by_snapshots
from gradmart.sources.store import BULK
from gradmart.sources.warehouse import Warehouse

# A snapshot key. Rows that match no known snapshot are treated as one extra load, `ORPHAN_LOAD`.
LoadId = int | None
ORPHAN_LOAD = None


class LoadVersion(NamedTuple):
    """The row count, digest and snapshot key range of one load in one fact table.

    `folders` is a fingerprint of the source folders, set only when they are immutable.
    """

    rows: int = 0
    digest: int = 0
    least_key: int | None = None
    greatest_key: int | None = None
    folders: str | None = None

    def spans(self, key: int) -> bool:
        return self.least_key is not None and self.least_key <= key <= self.greatest_key


LoadVersions = dict[LoadId, LoadVersion]


def load_versions(
    warehouse: Warehouse,
    fact: Table,
    snapshots: Collection[int],
    held: LoadVersions,
    trust_held: bool = False,
) -> LoadVersions:
    """Return the current version of each calendar snapshot and the orphan load, given the previous versions in `held`.

    In a table store, only loads with new folders are read. Any other source may have been modified in place, so it
    needs a full scan, though its rows are not shuffled. With `trust_held`, previously non-empty loads of such a source
    are assumed to be unchanged instead.
    """
    fingerprints = get_folder_fingerprints(warehouse, fact, snapshots)
    unchanged = {
        load: version
        for load, version in held.items()
        if load in fingerprints and version.folders == fingerprints[load]
        if version.folders or trust_held and (version.rows or load is ORPHAN_LOAD)
    }
    if ORPHAN_LOAD in unchanged and _orphans_may_have_changed(held, snapshots):
        del unchanged[ORPHAN_LOAD]
    recomputed = {
        load: LoadVersion(folders=fingerprints[load])
        for load in fingerprints
        if load not in unchanged
    }
    if recomputed:
        rows = rows_of_loads(warehouse[fact], recomputed, snapshots)
        aggregates = [
            F.count("*"),
            F.bit_xor(row_hash(*fact.columns)),
            F.min(CALENDAR.key),
            F.max(CALENDAR.key),
        ]
        for load, *stats in (
            rows.groupBy(load_id_column(snapshots)).agg(*aggregates).collect()
        ):
            recomputed[load] = LoadVersion(*stats, fingerprints[load])
    return unchanged | recomputed


def find_changed_loads(held: LoadVersions, present: LoadVersions) -> set[LoadId]:
    """Return the loads in which rows were inserted, updated or deleted."""

    def get_count_and_digest(versions: LoadVersions, load: LoadId) -> tuple[int, int]:
        return versions.get(load, LoadVersion())[:2]

    return {
        load
        for load in {*held, *present}
        if get_count_and_digest(held, load) != get_count_and_digest(present, load)
    }


def get_non_empty_loads(versions: LoadVersions) -> set[LoadId]:
    return {load for load, version in versions.items() if version.rows}


def load_id_column(snapshots: Collection[int]) -> Column:
    return F.when(
        F.col(CALENDAR.key).isin(sorted(snapshots)), F.col(CALENDAR.key)
    ).alias("load")


def rows_of_loads(
    rows: DataFrame, loads: Iterable[LoadId], snapshots: Collection[int]
) -> DataFrame:
    """Filter fact rows to the given loads. Other loads are pruned from the scan unless `ORPHAN_LOAD` is requested."""
    loads = set(loads)
    if ORPHAN_LOAD not in loads:
        return filter_by_snapshots(rows, loads & set(snapshots))
    return rows.where(
        F.col(CALENDAR.key).isNull()
        | ~F.col(CALENDAR.key).isin(sorted(set(snapshots) - loads))
    )


def get_folder_fingerprints(
    warehouse: Warehouse, fact: Table, snapshots: Collection[int]
) -> dict[LoadId, str | None]:
    """Map each load to a hash of the folder paths that may contain its rows, or to None outside a table store."""
    if not warehouse.edition:
        return dict.fromkeys([*snapshots, ORPHAN_LOAD])
    partitions = warehouse.edition.parts(fact.name)
    mixed = set(partitions) - {
        BULK,
        *map(snapshot_part, get_partitioned_snapshots(partitions)),
    }
    partitions_by_load = {
        key: {snapshot_part(key) if snapshot_part(key) in partitions else BULK, *mixed}
        for key in snapshots
    }
    partitions_by_load[ORPHAN_LOAD] = set(partitions) - set(
        map(snapshot_part, snapshots)
    )
    paths_by_load = {
        load: " ".join(sorted(partitions.get(name, "") for name in names))
        for load, names in partitions_by_load.items()
    }
    return {
        load: sha256(paths.encode()).hexdigest()[:32]
        for load, paths in paths_by_load.items()
    }


def serialize_load_versions(versions: LoadVersions) -> list[list]:
    """Serialize the versions as lists for the store metadata."""
    return [[load, *versions[load]] for load in sorted(versions, key=str)]


def deserialize_load_versions(serialized: Iterable[list]) -> LoadVersions:
    return {load: LoadVersion(*fields) for load, *fields in serialized}


def _orphans_may_have_changed(held: LoadVersions, snapshots: Collection[int]) -> bool:
    """Check whether a new calendar row may match existing orphans, or a deleted one may have orphaned its fact rows."""
    may_match_orphans = any(
        held[ORPHAN_LOAD].spans(key) for key in snapshots if key not in held
    )
    return may_match_orphans or not get_non_empty_loads(held) <= {
        *snapshots,
        ORPHAN_LOAD,
    }
