"""Daily refresh of the stored rollups."""

import logging
from collections import ChainMap
from collections.abc import Sequence
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.functions.logic import is_distinct_from
from gradmart.loading.load_versions import (
    find_changed_loads,
    load_versions,
    rows_of_loads,
    get_non_empty_loads,
)
from gradmart.model.dimensions import GRADUATE, HIERARCHY
from gradmart.model.tables import CALENDAR, PROGRAMMES, Table
from gradmart.operators.aggregation import add_counts
from gradmart.operators.parallel import run_concurrently
from gradmart.operators.rows import union_all, union_by_name
from gradmart.operators.sizing import can_broadcast
from gradmart.plans.snapshots import Calendar
from gradmart.plans.star import (
    get_source_columns,
    select_dimension_members,
    is_colocated_with_graduates,
    get_required_dimensions,
    with_members,
)
from gradmart.rollups.definitions import DASHBOARD_ROLLUPS, WEEK, Rollup
from gradmart.rollups.labels import LabelHistory
from gradmart.rollups.sources import Sources, UpdatePlan, plan_update
from gradmart.rollups.stored import FACT_ROWS, GROUPS, MERGED_ROWS, PERIOD, StoredRollup
from gradmart.sources.scratch import materialize
from gradmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class RefreshStrategy(Enum):
    """How a refresh detects changes. In a table store, RELOAD and CATCH_UP are equivalent and read only new folders."""

    REBUILD = "build every rollup anew"
    BY_DATE = "build a rollup anew if the latest load date has moved; on most days this reads only the calendar"
    RELOAD = "compare every load's rows and labels with what a rollup holds, and write only the weeks that differ"
    CATCH_UP = "like RELOAD, but do not read a load again that had rows, unless its folders or labels have changed"


def refresh_rollups(
    warehouse: Warehouse,
    folder: str,
    rollups: Sequence[Rollup] = DASHBOARD_ROLLUPS,
    force: bool = False,
    incremental: bool = False,
) -> DataFrame:
    """Rebuild the rollups in `folder` that are missing or were built before the latest load.

    On most days this reads the calendar and writes nothing. Each rollup records its refresh key on commit, so an
    interrupted run can be resumed by rerunning it.

    force: rebuild all rollups. Use after a dimension change, which relabels old facts without changing the refresh key.
    incremental: detect changes by load content instead of load date, and write only the changed weeks. This covers
        new, completed, corrected, deleted and relabelled loads, and the result matches a full rebuild.

    Returns one row per rollup with the action taken by `update_rollups`, the refresh key and the current row counts.
    """
    strategy = (
        RefreshStrategy.REBUILD
        if force
        else RefreshStrategy.RELOAD if incremental else RefreshStrategy.BY_DATE
    )
    return union_all(
        _build_refresh_report(*result)
        for result in update_rollups(warehouse, folder, rollups, strategy).items()
    )


def catch_up_rollups(
    warehouse: Warehouse, folder: str, rollups: Sequence[Rollup] = DASHBOARD_ROLLUPS
) -> DataFrame:
    """Merge all missing loads into each rollup in `folder` and return control totals from the store.

    Returns one row per rollup, week and measure, with the measure's `total` over the week's `stored_rows` groups and
    the number of the week's fact rows that were merged incrementally.
    """
    merged_count = add_counts(MERGED_ROWS.name).alias(MERGED_ROWS.name)
    updated = update_rollups(warehouse, folder, rollups, RefreshStrategy.CATCH_UP)
    return union_all(_weekly_totals(item, merged_count) for item in updated)


def reload_rollups(
    warehouse: Warehouse, folder: str, rollups: Sequence[Rollup] = DASHBOARD_ROLLUPS
) -> DataFrame:
    """Update the rollups in `folder` to match a full rebuild after any load changes, and return control totals.

    The totals are the same as in `catch_up_rollups`. `week_changed` flags the weeks written by this run.
    """
    previous_partitions = {
        item.rollup.name: item.store.latest().parts(GROUPS)
        for item in _get_stored_rollups(warehouse, folder, rollups)
    }
    totals = []
    for item in update_rollups(warehouse, folder, rollups, RefreshStrategy.RELOAD):
        written_partitions = (
            item.store.latest().parts(GROUPS).items()
            - previous_partitions[item.rollup.name].items()
        )
        is_written = F.col(PERIOD).isin(
            [
                partition.removeprefix(f"{PERIOD}=")
                for partition, _ in sorted(written_partitions)
            ]
        )
        totals.append(_weekly_totals(item, F.bool_or(is_written).alias("week_changed")))
    return union_all(totals)


def update_rollups(
    warehouse: Warehouse,
    folder: str,
    rollups: Sequence[Rollup] = DASHBOARD_ROLLUPS,
    upkeep: RefreshStrategy = RefreshStrategy.BY_DATE,
) -> dict[StoredRollup, str]:
    """Refresh the rollups concurrently and return the action taken for each.

    The action is 'built' (full rebuild), 'reloaded' (some weeks replaced), 'merged' (new loads added) or 'skipped'.
    """
    calendar = Calendar(warehouse)
    stored_rollups = _get_stored_rollups(warehouse, folder, rollups)
    stored_sources = {
        item: item.sources()
        for item in stored_rollups
        if item.exists() and upkeep is not RefreshStrategy.REBUILD
    }
    with_current_key = [
        item
        for item in stored_sources
        if stored_sources[item].refresh_key == calendar.refresh_key
    ]
    to_refresh = [
        item
        for item in stored_rollups
        if upkeep is not RefreshStrategy.BY_DATE or item not in with_current_key
    ]

    label_history = LabelHistory(warehouse, folder, calendar.keys)
    label_versions = label_history.record(
        member for item in to_refresh for member in item.rollup.inputs
    )

    def update_fact_rollups(fact: Table) -> dict[StoredRollup, str]:
        """Check a fact table once and refresh all its rollups. An unreadable table does not block the others."""
        fact_rollups = [item for item in to_refresh if item.rollup.fact is fact]
        known_loads = max(
            (
                stored_sources[item].loads
                for item in fact_rollups
                if item in stored_sources
            ),
            key=len,
            default={},
        )
        loads = load_versions(
            warehouse,
            fact,
            calendar.keys,
            known_loads,
            trust_held=upkeep is RefreshStrategy.CATCH_UP,
        )
        current_sources = {
            item: Sources.of(item.rollup, calendar.snapshots, loads, label_versions)
            for item in fact_rollups
        }
        updatable = [
            item
            for item in fact_rollups
            if item in stored_sources
            and stored_sources[item].loads
            and upkeep is not RefreshStrategy.BY_DATE
        ]
        update_plans = {
            item: _plan_rollup_update(
                item.rollup, label_history, stored_sources[item], current_sources[item]
            )
            for item in updatable
        }

        loads_to_read = {
            item.rollup: update_plans[item].read if item in update_plans else set(loads)
            for item in fact_rollups
        }
        fact_df = rows_of_loads(
            warehouse[fact], set().union(*loads_to_read.values()), calendar.keys
        )
        fact_df = _prejoin_graduates(
            warehouse,
            fact_df,
            [rollup for rollup in loads_to_read if loads_to_read[rollup]],
        )
        tasks = [
            partial(
                _apply,
                item,
                warehouse,
                fact_df,
                current_sources[item],
                update_plans.get(item),
            )
            for item in fact_rollups
        ]
        return dict(zip(fact_rollups, run_concurrently(warehouse.spark, tasks)))

    facts = {item.rollup.fact for item in to_refresh}
    actions = ChainMap(
        *run_concurrently(
            warehouse.spark, [partial(update_fact_rollups, fact) for fact in facts]
        )
    )
    logger.info(
        "refresh key %s: %s",
        calendar.refresh_key,
        {item.rollup.name: actions[item] for item in actions},
    )
    return {item: actions.get(item, "skipped") for item in stored_rollups}


def rollup_drift(
    warehouse: Warehouse, folder: str, rollups: Sequence[Rollup] = DASHBOARD_ROLLUPS
) -> DataFrame:
    """Return the programmes and weeks where a stored rollup differs from a recomputed one, ignoring the refresh key.

    Late-arriving rows, corrections, same-date reloads and renamed programmes all leave that key unchanged. Groups
    are reported as `missing` from the store, `surplus` in it, or `changed` in row count or any measure; means are
    compared by their exact sums and counts. The check is read-only. Labels that a rollup is not grouped by are null.
    """
    stored_rollups = _get_stored_rollups(warehouse, folder, rollups)
    rollups_by_fact = {
        rollup.fact: [other for other in rollups if other.fact is rollup.fact]
        for rollup in rollups
    }
    fact_dfs = {
        fact: _prejoin_graduates(warehouse, warehouse[fact], fact_rollups)
        for fact, fact_rollups in rollups_by_fact.items()
    }
    labels = [*HIERARCHY, WEEK]
    stored = F.col("stored")
    fresh = F.col("fresh")
    drift_conditions = {
        "missing_groups": stored.isNull(),
        "surplus_groups": fresh.isNull(),
        "changed_groups": stored.isNotNull()
        & fresh.isNotNull()
        & is_distinct_from(stored, fresh),
    }
    counts = drift_conditions | {
        "stored_facts": stored[FACT_ROWS.name],
        "fresh_facts": fresh[FACT_ROWS.name],
    }
    groups_df = union_by_name(
        item.compared_with(warehouse, fact_dfs[item.rollup.fact]).select(
            F.lit(item.rollup.name).alias("rollup_name"),
            *(
                (
                    label
                    if label in item.rollup.members
                    else F.lit(None).cast("string").alias(label)
                )
                for label in labels
            ),
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
        for item in stored_rollups
    )
    totals_df = groups_df.groupBy("rollup_name", *labels).agg(
        *(add_counts(name).alias(name) for name in counts)
    )
    return totals_df.where(F.greatest(*drift_conditions) > 0)


def _get_stored_rollups(
    warehouse: Warehouse, folder: str, rollups: Sequence[Rollup]
) -> list[StoredRollup]:
    return [
        StoredRollup(warehouse.spark, rollup.under(warehouse.policy), folder)
        for rollup in rollups
    ]


def _plan_rollup_update(
    rollup: Rollup, label_history: LabelHistory, held: Sources, present: Sources
) -> UpdatePlan:
    unchanged_loads = get_non_empty_loads(held.loads) - find_changed_loads(
        held.loads, present.loads
    )
    return plan_update(
        rollup,
        held,
        present,
        label_history.relabelled(
            rollup.fact, unchanged_loads, held.labels, present.labels
        ),
    )


def _apply(
    item: StoredRollup,
    warehouse: Warehouse,
    rows: DataFrame,
    present: Sources,
    update: UpdatePlan | None,
) -> str:
    if update is None:
        item.build(warehouse, rows, present)
        return "built"
    item.update(warehouse, rows, present, update)
    return "reloaded" if update.replaced else "merged" if update.added else "skipped"


def _weekly_totals(stored_rollup: StoredRollup, extra_aggregate: Column) -> DataFrame:
    """Return each measure's weekly total, plus `extra_aggregate` computed over the week's groups."""
    measures = [measure.name for measure in stored_rollup.rollup.measures]
    totals = [F.sum(name).cast("double").alias(name) for name in measures]
    weekly_df = (
        stored_rollup.rows(MERGED_ROWS.name, PERIOD)
        .groupBy(WEEK)
        .agg(F.count("*").alias("stored_rows"), extra_aggregate, *totals)
    )
    _, *summary_columns = id_columns = weekly_df.columns[:3]
    name = F.lit(stored_rollup.rollup.name).alias("rollup_name")
    return weekly_df.unpivot(id_columns, measures, "measure", "total").select(
        name, WEEK, "measure", "total", *summary_columns
    )


def _build_refresh_report(stored_rollup: StoredRollup, action: str) -> DataFrame:
    return stored_rollup.rows(FACT_ROWS.name).agg(
        F.lit(stored_rollup.rollup.name).alias("rollup_name"),
        F.lit(action).alias("action"),
        F.lit(stored_rollup.sources().refresh_key).cast("date").alias("refresh_key"),
        F.count("*").alias("stored_rows"),
        add_counts(FACT_ROWS.name).alias("fact_rows"),
    )


def _prejoin_graduates(
    warehouse: Warehouse, rows: DataFrame, rollups: Sequence[Rollup]
) -> DataFrame:
    """Join the fact rows to the graduate dimension once if several rollups would each shuffle them for that join."""
    members = [
        PROGRAMMES.key,
        CALENDAR.key,
        *(member for rollup in rollups for member in rollup.inputs),
    ]
    num_joins = sum(
        GRADUATE in get_required_dimensions(rows, rollup.inputs) for rollup in rollups
    )
    if num_joins < 2 or is_colocated_with_graduates(warehouse, rows):
        return rows
    if can_broadcast(
        select_dimension_members(warehouse, GRADUATE, GRADUATE.owned(members))
    ):
        return rows
    joined_df = with_members(warehouse, rows, GRADUATE.owned(members), probe=rows)
    return materialize(
        joined_df.select(*get_source_columns(joined_df, members)), "cohort-facts"
    )
