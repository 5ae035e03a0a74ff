"""Change data capture for a fact table and its dimension labels, as a stream of inserts and retractions."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.digests import row_hash
from gradmart.loading.load_versions import (
    LoadId,
    find_changed_loads,
    load_versions,
    rows_of_loads,
    get_non_empty_loads,
)
from gradmart.model.dimensions import SNAPSHOT
from gradmart.model.tables import Table
from gradmart.operators.rows import union_all
from gradmart.operators.sieve import BloomFilter
from gradmart.plans.snapshots import Calendar
from gradmart.plans.star import label
from gradmart.rollups.labels import LabelHistory
from gradmart.rollups.sources import Sources
from gradmart.sources.scratch import materialize
from gradmart.sources.store import TableStore
from gradmart.sources.warehouse import Warehouse
from gradmart.streaming.arrivals import REPLAY_BATCHES, stage_files, read_staged_stream

SIGN = "sign"


def replay_changes(
    warehouse: Warehouse,
    fact: Table,
    staging: str | None = None,
    batches: int = REPLAY_BATCHES,
    members: Sequence[str] = (),
) -> DataFrame:
    """Stream a fact table as inserts (`sign` 1), then the changes between calls with the same `staging` directory.

    Deletes emit a retraction (`sign` -1); updates emit a retraction and an insert. Rows include `members`, which
    must be the same in every call. Retractions use the labels originally emitted, and a row relabelled by a
    dimension change counts as an update. Each call stages its changes as roughly `batches` micro-batches and
    records them in the same commit, so an interruption cannot lose or duplicate changes.

    Changes are detected from load and label versions. New loads are emitted as is, and changed loads are diffed
    against previously emitted rows. For other loads, only rows with a relabelled key are diffed. No historical source
    files are needed, so the source may be overwritten in place or be a database. For a table store with unchanged
    labels, only new directories are read.
    """
    spark = warehouse.spark
    calendar = Calendar(warehouse)
    columns = list(dict.fromkeys([*fact.columns, *members]))

    def to_inserts(df: DataFrame) -> DataFrame:
        return label(warehouse, df, columns).withColumn(SIGN, F.lit(1))

    with TableStore(spark, staging).edit() as txn:
        if txn.notes.setdefault("columns", columns) != columns:
            raise ValueError(
                f"{txn.root} holds a feed with other members; give this one a folder of its own"
            )
        previous, staged_dirs = Sources.from_notes(txn.notes), txn.notes.get(
            "deliveries", []
        )
        history = LabelHistory(warehouse, txn.root, calendar.keys)
        loads = load_versions(warehouse, fact, calendar.keys, previous.loads)
        current = Sources(calendar.snapshots, loads, history.record(members))
        changed_loads = find_changed_loads(previous.loads, loads) | _find_redated_loads(
            previous, current, members
        )
        emitted_loads = get_non_empty_loads(previous.loads)
        inserts_df = to_inserts(
            rows_of_loads(warehouse[fact], changed_loads - emitted_loads, current.keys)
        )

        def diff_loads(
            load_ids: set[LoadId],
            row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        ) -> DataFrame:
            reader = spark.read.schema(inserts_df.schema).option(
                "recursiveFileLookup", True
            )
            emitted_df = reader.parquet(
                *(f"{txn.root}/{staged_dir}" for staged_dir in staged_dirs)
            )
            retractions_df = row_filter(
                rows_of_loads(emitted_df, load_ids, previous.keys)
            ).withColumn(SIGN, -F.col(SIGN))
            changelog_df = to_inserts(
                row_filter(rows_of_loads(warehouse[fact], load_ids, current.keys))
            ).unionByName(retractions_df)
            return net_changes(changelog_df, fact.key)

        change_dfs = [inserts_df]
        if changed_loads & emitted_loads:
            change_dfs.append(diff_loads(changed_loads & emitted_loads))
        if emitted_loads - changed_loads and previous.labels != current.labels:
            filter_relabelled = partial(
                history.relabelled_rows, held=previous.labels, present=current.labels
            )
            change_dfs.append(
                diff_loads(emitted_loads - changed_loads, filter_relabelled)
            )
        is_empty = not changed_loads and len(change_dfs) == 1
        if not is_empty or not staged_dirs:
            staged_dirs = [
                *staged_dirs,
                stage_files(union_all(change_dfs), txn.root, batches, is_empty),
            ]
        txn.notes.update(current.as_notes(), deliveries=staged_dirs)
    return read_staged_stream(spark, inserts_df.schema, txn.root, staged_dirs, batches)


def net_changes(changelog_df: DataFrame, key: str) -> DataFrame:
    """Sum the signs for each distinct row and drop rows that net to zero.

    Most rows cancel out and are shuffled only as their `key` and a 64-bit hash. The rest are then compared in full.
    """

    def consolidate(df: DataFrame) -> DataFrame:
        net_df = df.groupBy(*df.drop(SIGN).columns).agg(
            F.sum(SIGN).cast("int").alias(SIGN)
        )
        return net_df.where(F.col(SIGN) != 0)

    hashed_df = changelog_df.select(
        key, row_hash(*changelog_df.drop(SIGN).columns).alias("_hash"), SIGN
    )
    changed_keys_filter = BloomFilter(
        materialize(consolidate(hashed_df).select(key), "changed-keys")
    )
    return consolidate(changed_keys_filter.candidates(changelog_df))


def _find_redated_loads(
    held: Sources, present: Sources, members: Sequence[str]
) -> set[LoadId]:
    """Return the loads whose week or other calendar member has changed since they were emitted."""
    redated_loads = set()
    for member in SNAPSHOT.owned(members):
        old_labels, new_labels = (
            sources.labelled(SNAPSHOT.members[member]) for sources in (held, present)
        )
        redated_loads |= {
            load
            for load in get_non_empty_loads(held.loads)
            if old_labels[load] != new_labels.get(load)
        }
    return redated_loads
