"""Source version tracking and incremental update planning for stored rollups."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from gradmart.loading.load_versions import (
    ORPHAN_LOAD,
    LoadId,
    LoadVersions,
    serialize_load_versions,
    find_changed_loads,
    deserialize_load_versions,
    get_non_empty_loads,
)
from gradmart.model.tables import CALENDAR
from gradmart.plans.snapshots import Snapshot
from gradmart.rollups.definitions import Rollup

# The label of the week, or other period, that a rollup is partitioned by.
Period = str | None


@dataclass(frozen=True)
class Sources:
    """A rollup's inputs: the calendar rows, the version of each fact load, and the version of each member's labels.

    A standalone build records no versions, so the first incremental refresh rebuilds the rollup.
    """

    snapshots: Sequence[Snapshot] = ()
    loads: LoadVersions = field(default_factory=dict)
    labels: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        rollup: Rollup,
        snapshots: Sequence[Snapshot],
        loads: LoadVersions,
        labels: Mapping,
    ) -> "Sources":
        """Create the sources for `rollup`, keeping only the `labels` it uses."""
        return cls(
            snapshots,
            loads,
            {member: labels[member] for member in rollup.inputs if member in labels},
        )

    @classmethod
    def from_notes(cls, metadata: Mapping) -> "Sources":
        snapshots = [
            Snapshot(*labels, load_date and date.fromisoformat(load_date))
            for *labels, load_date in metadata.get("calendar", ())
        ]
        return cls(
            snapshots,
            deserialize_load_versions(metadata.get("loads", ())),
            metadata.get("labels", {}),
        )

    def as_notes(self) -> dict:
        calendar = [
            [*labels, load_date and load_date.isoformat()]
            for *labels, load_date in sorted(self.snapshots)
        ]
        key = self.refresh_key and self.refresh_key.isoformat()
        return {
            "refresh_key": key,
            "calendar": calendar,
            "loads": serialize_load_versions(self.loads),
            "labels": dict(self.labels),
        }

    @property
    def refresh_key(self) -> date | None:
        return max(
            (snapshot.loaded_on for snapshot in self.snapshots if snapshot.loaded_on),
            default=None,
        )

    @property
    def keys(self) -> list[int]:
        return [snapshot.key for snapshot in self.snapshots]

    def labelled(self, member: str | None) -> dict[LoadId, object]:
        """Map each load to its value in calendar column `member`, or None for the orphan load or if `member` is None."""
        calendar_rows = {
            snapshot.key: dict(zip(CALENDAR.columns, snapshot))
            for snapshot in self.snapshots
        }
        return {ORPHAN_LOAD: None} | {
            load: row.get(member) for load, row in calendar_rows.items()
        }


@dataclass(frozen=True)
class UpdatePlan:
    """The loads to merge in (`added`), the periods to overwrite (`replaced`), and the loads to scan (`read`)."""

    added: set[int]
    replaced: set[Period]
    read: set[LoadId]


def plan_update(
    rollup: Rollup, held: Sources, present: Sources, relabelled: Collection[LoadId]
) -> UpdatePlan:
    """Plan an incremental update. New rows can be merged. Updated, deleted or `relabelled` rows cannot be retracted
    from a min, max or id set, so their whole period is recomputed.
    """
    changed_loads = find_changed_loads(held.loads, present.loads)
    stored_loads = get_non_empty_loads(held.loads)
    stale_loads = {*relabelled, *(changed_loads & {*stored_loads, ORPHAN_LOAD})}
    for member in set(rollup.inputs) & set(CALENDAR.columns):
        old_labels, new_labels = held.labelled(member), present.labelled(member)
        stale_loads |= {
            load for load in stored_loads if old_labels[load] != new_labels.get(load)
        }
    old_labels, new_labels = held.labelled(rollup.period), present.labelled(
        rollup.period
    )
    replaced_periods = {
        periods[load]
        for periods in (old_labels, new_labels)
        for load in stale_loads
        if load in periods
    }
    added_loads = changed_loads - stale_loads
    return UpdatePlan(
        added_loads,
        replaced_periods,
        added_loads
        | {
            load
            for load in get_non_empty_loads(present.loads)
            if new_labels[load] in replaced_periods
        },
    )
