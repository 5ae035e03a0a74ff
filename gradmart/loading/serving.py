"""A denormalized serving copy of the warehouse that lets dashboard queries skip the graduate dimension join.

Every dashboard filters by cohort, which exists only in the graduate dimension, and that soon gets too large to
broadcast. Each query would then shuffle a whole fact table to look up one year per row. Here the join runs once
per snapshot.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.logic import is_distinct_from
from gradmart.loading.load_versions import (
    ORPHAN_LOAD,
    serialize_load_versions,
    find_changed_loads,
    deserialize_load_versions,
    load_versions,
    rows_of_loads,
    get_non_empty_loads,
)
from gradmart.loading.working_copy import (
    copy_tables,
    replace_fact_partitions,
    snapshot_part,
    get_partitioned_snapshots,
)
from gradmart.model.tables import CALENDAR, FACTS, GRADUATES, WAREHOUSE_TABLES, Table
from gradmart.operators.aggregation import aggregate
from gradmart.operators.filters import equals
from gradmart.operators.joins import lookup
from gradmart.operators.measures import (
    count,
    count_distinct,
    get_required_members,
    total,
)
from gradmart.operators.parallel import run_concurrently
from gradmart.operators.rows import union_by_name
from gradmart.operators.sizing import can_broadcast
from gradmart.plans.requests import summarize
from gradmart.plans.snapshots import Calendar
from gradmart.plans.star import label, with_members
from gradmart.sources.folders import MAX_OPEN_FILES
from gradmart.sources.scratch import materialize
from gradmart.sources.store import BULK, Transaction, StoreVersion, TableStore
from gradmart.sources.warehouse import (
    CORRECTIONS,
    SERVING_VERSION,
    Source,
    Warehouse,
    open_warehouse,
)

DENORMALIZED_MEMBERS = ("tahun_lulus", "label_sumber_biaya")

# The table of graduate attributes denormalized into the facts, and the metadata key for the copied load versions.
DENORMALIZED_MEMBERS_KEY = "carried_members"
COPIED_LOADS_KEY = "copied_loads"

_CONTROL_TOTALS = (
    count("fact_rows"),
    count_distinct("graduates", GRADUATES.key),
    total("pay_total", "take_home_pay"),
    total("rating_sum", "skor"),
    count("written_rows", where=[equals("is_written", True)]),
    count(
        "relabelled_rows",
        where=[equals("is_relabelled", True), equals("was_published", True)],
    ),
)


def publish_serving_copy(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish a copy of the warehouse with each graduate's cohort and tuition funding denormalized into the facts.

    Open `target` like any other warehouse. It returns the same results, and a query or rollup that needs no other
    graduate attributes runs as a scan with a map-side aggregation. Only distinct counts still shuffle graduate IDs.

    Republishing is incremental, as in `refresh_serving_copy`, except that all snapshots are fully refreshed once
    the corrections table is too large to broadcast.

    Returns the copy's row counts by fact, cohort and funding, as control totals.
    """
    version = _publish(
        open_warehouse(spark, source), TableStore(spark, target), may_start_afresh=True
    )
    serving_copy = Warehouse.from_edition(version)
    totals = {
        fact.name: summarize(
            serving_copy, [count("fact_rows")], DENORMALIZED_MEMBERS, over=fact
        )
        for fact in FACTS
    }
    return union_by_name(
        df.select(F.lit(name).alias("fact_table"), "*") for name, df in totals.items()
    )


def refresh_serving_copy(warehouse: Warehouse, target: str) -> DataFrame:
    """Incrementally publish a warehouse to a new or existing serving copy, writing only new or changed loads.

    Graduates whose cohort or funding has changed go to a corrections table, which is applied to earlier facts at
    read time. The previous version stays readable until the new one is committed.

    Returns the copy's control totals by fact, load date, cohort and funding: row and graduate counts, pay and score
    sums, `written_rows` (written by this refresh) and `relabelled_rows` (previously published with other labels).
    """
    store = TableStore(warehouse.spark, target)
    old_version = store.latest()
    new_version = _publish(warehouse, store, may_start_afresh=False)
    serving_copy = Warehouse.from_edition(new_version)
    group_cols = ["tanggal_refresh", *DENORMALIZED_MEMBERS]
    relabelled_df = (
        _find_relabelled_graduates(old_version, new_version)
        if GRADUATES.name in old_version
        else None
    )
    totals = []
    for fact in FACTS:
        flagged_df = _with_change_flags(
            serving_copy[fact], fact, old_version, new_version, relabelled_df
        )
        measures = [
            measure
            for measure in _CONTROL_TOTALS
            if measure.member in (None, *fact.columns)
        ]
        labelled_df = label(
            serving_copy, flagged_df, [*group_cols, *get_required_members(measures)]
        )
        totals.append(
            aggregate(labelled_df, group_cols, measures).withColumn(
                "fact_table", F.lit(fact.name)
            )
        )
    return union_by_name(totals).select(
        "fact_table", *group_cols, *(measure.name for measure in _CONTROL_TOTALS)
    )


def _publish(
    warehouse: Warehouse, store: TableStore, may_start_afresh: bool
) -> StoreVersion:
    snapshots = Calendar(warehouse).keys
    with store.edit() as draft:
        copy_tables(
            warehouse,
            draft,
            [table for table in WAREHOUSE_TABLES if table not in FACTS],
        )
        is_incremental = (
            COPIED_LOADS_KEY in draft.notes
            and draft.notes.get(SERVING_VERSION) == draft.number - 1
        )
        if not is_incremental or not _store_corrections(draft) and may_start_afresh:
            draft.notes[COPIED_LOADS_KEY] = {}
            for name in (
                DENORMALIZED_MEMBERS_KEY,
                CORRECTIONS,
                *(fact.name for fact in FACTS),
            ):
                draft.tables.pop(name, None)
        copy_tasks = [
            partial(_copy_changed_loads, warehouse, draft, fact, snapshots)
            for fact in FACTS
        ]
        denormalized_dfs = run_concurrently(warehouse.spark, copy_tasks) + (
            [draft.read(DENORMALIZED_MEMBERS_KEY)]
            if DENORMALIZED_MEMBERS_KEY in draft
            else []
        )
        draft.replace(
            DENORMALIZED_MEMBERS_KEY,
            union_by_name(denormalized_dfs)
            .select(GRADUATES.key, *DENORMALIZED_MEMBERS)
            .distinct(),
        )
        draft.notes[SERVING_VERSION] = draft.number
    return draft


def _store_corrections(draft: Transaction) -> bool:
    """Write corrections for graduates with stale denormalized values and return whether they can be broadcast."""
    current_df = draft.read(GRADUATES.name).select(GRADUATES.key, *DENORMALIZED_MEMBERS)
    denormalized_df = draft.read(DENORMALIZED_MEMBERS_KEY).select(
        GRADUATES.key, F.struct(*DENORMALIZED_MEMBERS).alias("said")
    )
    joined_df = denormalized_df.join(current_df, GRADUATES.key, "left").withColumn(
        "corrected", F.struct(*DENORMALIZED_MEMBERS)
    )
    stale_df = joined_df.where(
        is_distinct_from(F.col("said"), F.col("corrected"))
    ).select(GRADUATES.key, "corrected")
    return can_broadcast(draft.replace(CORRECTIONS, stale_df.distinct()))


def _copy_changed_loads(
    warehouse: Warehouse, draft: Transaction, fact: Table, snapshots: list[int]
) -> DataFrame:
    """Copy the loads that changed since the last publish and return the written rows."""
    copied_versions = deserialize_load_versions(
        draft.notes[COPIED_LOADS_KEY].get(fact.name, ())
    )
    current_versions = load_versions(warehouse, fact, snapshots, copied_versions)
    draft.notes[COPIED_LOADS_KEY][fact.name] = serialize_load_versions(current_versions)
    partitions = {
        load: BULK if load is ORPHAN_LOAD else snapshot_part(load)
        for load in find_changed_loads(copied_versions, current_versions)
    }
    loads_to_copy = set(partitions) & get_non_empty_loads(current_versions)

    fact_df = rows_of_loads(warehouse[fact], loads_to_copy, snapshots).select(
        *fact.columns
    )
    fact_df = with_members(
        warehouse, fact_df, DENORMALIZED_MEMBERS, probe=fact_df
    ).select(*fact.columns, *DENORMALIZED_MEMBERS)
    if len(loads_to_copy) > MAX_OPEN_FILES:
        # Rebalance by snapshot, since a task writing to this many partitions would have to sort its rows.
        fact_df = fact_df.hint("rebalance", CALENDAR.key)
    draft.declare(fact.name, fact_df.schema)
    for partition in partitions.values():
        draft.withdraw(fact.name, partition)
    return (
        replace_fact_partitions(
            draft,
            fact,
            fact_df,
            [partitions[load] for load in loads_to_copy],
            loads_to_copy - {ORPHAN_LOAD},
        )
        if loads_to_copy
        else fact_df
    )


def _with_change_flags(
    df: DataFrame,
    fact: Table,
    old_version: StoreVersion,
    new_version: StoreVersion,
    relabelled_df: DataFrame | None,
) -> DataFrame:
    """Add the flags `is_written` (in this version), `was_published` (previously) and `is_relabelled` (per graduate)."""
    old_partitions = old_version.parts(fact.name)
    new_partitions = new_version.parts(fact.name)
    snapshot_key = F.col(CALENDAR.key)
    written_partitions = [
        partition
        for partition in new_partitions
        if new_partitions[partition] != old_partitions.get(partition)
    ]
    is_written = F.when(
        snapshot_key.isin(get_partitioned_snapshots(new_partitions)),
        snapshot_key.isin(get_partitioned_snapshots(written_partitions)),
    )
    flagged_df = df.withColumn(
        "is_written", is_written.otherwise(BULK in written_partitions)
    )
    if relabelled_df is None:
        return flagged_df.withColumns(
            {"was_published": F.lit(False), "is_relabelled": F.lit(False)}
        )

    was_published = ~F.col("is_written")
    if replaced_partitions := [
        partition
        for partition in old_partitions
        if new_partitions.get(partition) != old_partitions[partition]
    ]:
        flagged_df = lookup(
            flagged_df,
            old_version.read(fact.name, replaced_partitions).select(
                fact.key, F.lit(True).alias("known")
            ),
            [fact.key],
        )
        was_published |= F.col("known")
    flagged_df = flagged_df.withColumn("was_published", was_published)
    return lookup(
        flagged_df,
        relabelled_df,
        [GRADUATES.key],
        probe=new_version.read(fact.name),
        stored=True,
    )


def _find_relabelled_graduates(
    old_version: StoreVersion, new_version: StoreVersion
) -> DataFrame:
    """Return graduates whose labels differ between two store versions, materialized so joins get an accurate size."""
    old_cols = [f"former_{member}" for member in DENORMALIZED_MEMBERS]
    old_df, new_df = (
        version.read(GRADUATES.name).select(GRADUATES.key, *DENORMALIZED_MEMBERS)
        for version in (old_version, new_version)
    )
    joined_df = old_df.toDF(GRADUATES.key, *old_cols).join(
        new_df, GRADUATES.key, "full"
    )
    changed_df = joined_df.where(
        is_distinct_from(F.array(*old_cols), F.array(*DENORMALIZED_MEMBERS))
    )
    return materialize(
        changed_df.select(GRADUATES.key, F.lit(True).alias("is_relabelled")),
        "relabelled-graduates",
    )
