"""Track the label versions used to build rollups and live views, to detect facts affected by dimension changes.

Correcting a cohort, expiring a version or renaming a programme regroups existing facts without modifying them.
"""

from collections.abc import Collection, Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.logic import any_true
from gradmart.loading.load_versions import LoadId, load_id_column, rows_of_loads
from gradmart.model.dimensions import DIMENSIONS, SNAPSHOT, Dimension
from gradmart.model.tables import CALENDAR, Table
from gradmart.operators.joins import lookup
from gradmart.operators.rows import union_all
from gradmart.plans.star import select_dimension_members
from gradmart.sources.scratch import materialize
from gradmart.sources.store import TableStore
from gradmart.sources.warehouse import Warehouse

LABELS = "labels"


class LabelHistory:
    """Stores each distinct version of a member's labels once, as key and hash pairs in `<folder>/labels`."""

    def __init__(self, warehouse: Warehouse, folder: str, snapshots: Collection[int]):
        self._warehouse = warehouse
        self._snapshots = snapshots
        self._store = TableStore(warehouse.spark, f"{folder}/{LABELS}")
        # Memoize these lookups, since rollups on the same fact table mostly repeat the same calls.
        self._changed_keys, self._loads_using = cache(self._changed_keys), cache(
            self._loads_using
        )

    def record(self, members: Iterable[str]) -> dict[str, str]:
        """Store the current labels of members from non-calendar dimensions and return each member's version ID.

        Null labels are treated as missing and are not stored.
        """
        members = list(members)
        dim_members = {
            dim: dim.owned(members)
            for dim in DIMENSIONS
            if dim is not SNAPSHOT and dim.owned(members)
        }
        if not dim_members:
            return {}
        labels = union_all(
            self._labels(dimension, names) for dimension, names in dim_members.items()
        )
        digests = dict(
            labels.groupBy("member")
            .agg(F.hex(F.bit_xor(F.xxhash64("key", "label"))))
            .collect()
        )
        versions = {
            member: f"{member}-{digests.get(member, 0)}"
            for names in dim_members.values()
            for member in names
        }
        with self._store.edit() as draft:
            if unsaved := [
                member
                for member in digests
                if _part(versions[member]) not in draft.parts(LABELS)
            ]:
                version_col = F.map_from_arrays(
                    F.lit(unsaved), F.lit([versions[member] for member in unsaved])
                )[F.col("member")]
                draft.put_each(
                    LABELS,
                    labels.where(F.col("member").isin(unsaved)).withColumn(
                        "version", version_col
                    ),
                    "version",
                )
        return versions

    def relabelled(
        self,
        fact: Table,
        loads: Collection[LoadId],
        held: Mapping[str, str],
        present: Mapping[str, str],
    ) -> set[LoadId]:
        """Return the `loads` containing rows whose labels differ between the `held` and `present` versions.

        Reads nothing if the versions match. Otherwise, scans two fact table columns per changed dimension.
        """
        affected_loads = set()
        for key, versions in _changed_versions(held, present).items():
            if remaining_loads := frozenset(loads) - affected_loads:
                affected_loads |= self._loads_using(
                    fact, remaining_loads, key, versions
                )
        return affected_loads

    def relabelled_rows(
        self, df: DataFrame, held: Mapping[str, str], present: Mapping[str, str]
    ) -> DataFrame:
        """Return the fact rows in `df` whose labels differ between the `held` and `present` versions."""
        flagged, flag_columns = df, []
        for key, versions in _changed_versions(held, present).items():
            flag_columns.append(f"_changed_{key}")
            flagged = lookup(
                flagged,
                self._changed_keys(versions).toDF(key, flag_columns[-1]),
                [key],
                probe=df,
            )
        return flagged.where(any_true(map(F.col, flag_columns))).select(*df.columns)

    def _labels(self, dimension: Dimension, members: list[str]) -> DataFrame:
        df = select_dimension_members(self._warehouse, dimension, members)
        hashes = (
            F.when(F.isnotnull(member), F.xxhash64(member)).alias(member)
            for member in members
        )
        hashed = df.select(F.col(dimension.foreign_key).alias("key"), *hashes)
        return hashed.unpivot("key", members, "member", "label").dropna()

    def _changed_keys(self, versions: frozenset[str]) -> DataFrame:
        store_version = self._store.latest()
        labels = store_version.read(
            LABELS, set(map(_part, versions)) & set(store_version.parts(LABELS))
        )
        label_diff = labels.groupBy("key", "member", "label").count().where("count = 1")
        return materialize(
            label_diff.select("key").distinct().withColumn("changed", F.lit(True)),
            "relabelled-keys",
        )

    def _loads_using(
        self, fact: Table, loads: frozenset[LoadId], key: str, versions: frozenset[str]
    ) -> set[LoadId]:
        df = rows_of_loads(self._warehouse[fact], loads, self._snapshots).select(
            key, CALENDAR.key
        )
        joined = lookup(
            df,
            self._changed_keys(versions).withColumnRenamed("key", key),
            [key],
            probe=df,
        )
        return {
            load
            for (load,) in joined.where("changed")
            .select(load_id_column(self._snapshots))
            .distinct()
            .collect()
        }


def _changed_versions(
    held: Mapping[str, str], present: Mapping[str, str]
) -> dict[str, frozenset[str]]:
    """Map each changed dimension's foreign key to the old and new version IDs of its changed members."""
    changed_members = [member for member in present if held[member] != present[member]]
    return {
        dimension.foreign_key: frozenset(
            versions[member] for member in dim_members for versions in (held, present)
        )
        for dimension in DIMENSIONS
        if (dim_members := dimension.owned(changed_members))
    }


def _part(version: str) -> str:
    return f"version={version}"
