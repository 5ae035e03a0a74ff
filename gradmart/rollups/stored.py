"""Build, incrementally update and query stored rollups."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.search import SortedValues
from gradmart.loading.load_versions import (
    get_folder_fingerprints,
    load_id_column,
    rows_of_loads,
)
from gradmart.model.dimensions import GRADUATE
from gradmart.model.measures import resolve_measures
from gradmart.model.tables import CALENDAR, PROGRAMMES, TEXT, build_schema
from gradmart.operators import id_lists
from gradmart.operators.aggregation import compute_measures_from_state, merge_state
from gradmart.operators.filters import Filter, combine_filters, one_of
from gradmart.operators.joins import lookup
from gradmart.operators.measures import (
    DerivedMeasure,
    Measure,
    get_base_aggregates,
    count,
    get_distinct_count_aggregates,
)
from gradmart.operators.rows import explode_entries, union_all, union_by_name
from gradmart.operators.sizing import can_broadcast
from gradmart.plans.requests import sort_result, compute_state_by_keys, summarize
from gradmart.plans.snapshots import Calendar
from gradmart.plans.star import get_required_dimensions
from gradmart.rollups.definitions import DASHBOARD_ROLLUPS, Rollup
from gradmart.rollups.sources import Period, Sources, UpdatePlan
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.store import Transaction, StoreVersion, TableStore
from gradmart.sources.warehouse import Warehouse

GROUPS = "groups"
PERIOD = "period"
SHARES = "shares"

FACT_ROWS = count("fact_rows")
MERGED_ROWS = count("merged_rows")

# Fact rows per id-list shard (lane) within a period. This bounds the size of each list and each task's output.
LANE_FACTS = 1 << 20


class StoredRollup:
    """A rollup stored at `<folder>/<rollup name>`, or at a new location on shared storage if no folder is given.

    The `groups` table is partitioned by week, or by month or year if that is the rollup's finest `period`. Each group
    has one row with its measures and the sums and counts behind each mean. The `shares` column holds the same values
    as partial aggregates, one per programme version referenced by the group's facts. Distinct counts are stored there
    as id lists so they can be merged exactly; in a period of over a million facts, a group then has a row per id shard.
    """

    def __init__(self, spark: SparkSession, rollup: Rollup, folder: str | None = None):
        self.rollup = rollup
        self.store = TableStore(spark, folder and f"{folder}/{rollup.name}")
        self._kept = [*rollup.measures, FACT_ROWS, MERGED_ROWS]
        self._share = list(dict.fromkeys([*rollup.members, PROGRAMMES.key]))

    def exists(self) -> bool:
        """Return whether the rollup exists and was built with the current definition."""
        return self.store.latest().notes.get("definition") == self.rollup.fingerprint

    def sources(self) -> Sources:
        """Return the source versions the rollup was built from. They are committed together with the groups."""
        return Sources.from_notes(self.store.latest().notes)

    def build(
        self,
        warehouse: Warehouse,
        rows: DataFrame | None = None,
        sources: Sources | None = None,
    ) -> "StoredRollup":
        """Build the full rollup from its fact table, or from the given `rows` described by `sources`.

        The previous build stays readable until this one is complete.
        """
        rows = warehouse[self.rollup.fact] if rows is None else rows
        sources = sources or Sources(Calendar(warehouse).snapshots)
        periods = sources.labelled(self.rollup.period)
        num_shards = self._lanes(rows, sources)
        with self.store.edit() as transaction:
            transaction.tables.clear()
            transaction.notes.clear()
            self._write(
                transaction,
                self._state(warehouse, rows, [], num_shards),
                set(periods.values()),
                num_shards,
            )
            transaction.notes.update(
                sources.as_notes(), definition=self.rollup.fingerprint
            )
        return self

    def update(
        self, warehouse: Warehouse, rows: DataFrame, sources: Sources, plan: UpdatePlan
    ) -> None:
        """Rewrite the periods affected by `plan` from the fact `rows`, leaving other partitions untouched.

        If a period only gains a new load, only that load's facts are read.
        """
        periods = sources.labelled(self.rollup.period)
        num_shards = self._lanes(rows, sources)
        periods_to_merge = {periods[load] for load in plan.added} - plan.replaced
        with self.store.edit() as transaction:
            for partition in self._parts(transaction, plan.replaced):
                transaction.withdraw(GROUPS, partition)
            if plan.read:
                state = self._state(
                    warehouse,
                    rows_of_loads(rows, plan.read, sources.keys),
                    plan.added,
                    num_shards,
                )
                if partitions := self._parts(transaction, periods_to_merge):
                    stored_state = self._shares(transaction.read(GROUPS, partitions))
                    state = union_by_name(
                        [
                            state,
                            id_lists.reshard_state(
                                stored_state, self._share, self._kept, num_shards
                            ),
                        ]
                    )
                self._write(
                    transaction, state, periods_to_merge | plan.replaced, num_shards
                )
            transaction.notes.update(sources.as_notes())

    def rows(self, *extra_columns: str) -> DataFrame:
        """Return the stored groups with their measures and any `extra_columns`."""
        measures = (
            measure.value().alias(measure.name) for measure in self.rollup.measures
        )
        return self._totals().select(*self.rollup.members, *measures, *extra_columns)

    def lacks(
        self,
        measures: Sequence[str | Measure],
        by: Sequence[str] = (),
        where: Sequence[Filter] = (),
    ) -> list[str]:
        """Return the requested members and measures that this rollup cannot provide."""
        stored_aggregates = get_base_aggregates(self._kept)
        members = [*by, *(predicate.member for predicate in where)]
        resolved = resolve_measures(measures, self.rollup.policy)
        return [member for member in members if member not in self.rollup.members] + [
            measure.name
            for measure in resolved
            if any(
                aggregate not in stored_aggregates for aggregate in measure.aggregates
            )
        ]

    def answer(
        self,
        measures: Sequence[str | Measure],
        by: Sequence[str] = (),
        where: Sequence[Filter] = (),
        order: Mapping[str, str] | None = None,
        visible: DataFrame | None = None,
    ) -> DataFrame:
        """Run a query against the stored rollup only. The result is identical to querying the fact table.

        Weeks that do not match the filters are pruned. If `visible` is given, only facts for the programme versions in
        its `prodi_sk` column are included. Its other columns, such as the principal, are prepended to the grouping keys.
        """
        resolved = self._answerable(measures, by, where)
        state = self._read(self.store.latest(), where)
        if visible is not None:
            by = [
                *(column for column in visible.columns if column != PROGRAMMES.key),
                *by,
            ]
            state = self._shares(state).join(visible, PROGRAMMES.key)
        elif get_distinct_count_aggregates(resolved):
            state = self._shares(state)
        result_df = (
            compute_measures_from_state(
                id_lists.to_bitmap_state(state, resolved), by, resolved
            )
            if resolved
            else state.select(*by).distinct()
        )
        return sort_result(result_df, by, order)

    def answer_each(
        self, measures: Sequence[str | Measure], grains: Mapping[str, str | None]
    ) -> DataFrame:
        """Compute the measures at several grains in one scan, keyed by `grain` and the `member` value as a string.

        `grains` maps each grain to a member. A grain with no member is the grand total, which always has a row.
        """
        members = [member for member in grains.values() if member]
        resolved = self._answerable(measures, members)
        by = ["grain", "member"]
        state = self._read(self.store.latest())
        if get_distinct_count_aggregates(resolved):
            state = id_lists.to_bitmap_state(self._shares(state), resolved)
        entries = (
            {
                "grain": F.lit(grain),
                "member": (F.col(member) if member else F.lit(None)).cast("string"),
            }
            for grain, member in grains.items()
        )
        totals_df = create_local_dataframe(
            self.store.spark,
            [[grain] for grain in grains if not grains[grain]],
            "grain string",
        )
        return compute_measures_from_state(
            union_by_name([explode_entries(state, state.columns, entries), totals_df]),
            by,
            resolved,
        )

    def compared_with(self, warehouse: Warehouse, rows: DataFrame) -> DataFrame:
        """Return each group's base aggregates as structs: `stored`, and `fresh` from `rows`. A missing side is null."""
        members = self.rollup.members
        aggregates = get_base_aggregates([*self.rollup.measures, FACT_ROWS])
        states = {
            "stored": self._totals(),
            "fresh": summarize(warehouse, aggregates, members, over=rows),
        }
        value_columns = [aggregate.name for aggregate in aggregates]
        combined_df = union_all(
            state.select(*members, *value_columns, F.lit(side).alias("side"))
            for side, state in states.items()
        )

        def build_side_struct(side: str) -> Column:
            fields = (
                F.max(F.when(combined_df.side == side, combined_df[name])).alias(name)
                for name in value_columns
            )
            return F.when(F.bool_or(combined_df.side == side), F.struct(*fields)).alias(
                side
            )

        return combined_df.groupBy(*members).agg(*map(build_side_struct, states))

    def _answerable(
        self,
        measures: Sequence[str | Measure],
        by: Sequence[str],
        where: Sequence[Filter] = (),
    ) -> list[Measure]:
        if missing := self.lacks(measures, by, where):
            raise ValueError(
                f"{self.rollup.name} cannot answer this request: it lacks {', '.join(missing)}"
            )
        return resolve_measures(measures, self.rollup.policy)

    def _read(self, edition: StoreVersion, where: Sequence[Filter] = ()) -> DataFrame:
        if edition.notes.get("definition") != self.rollup.fingerprint:
            raise FileNotFoundError(
                f"{self.rollup.name} has not been built, as now defined, in {edition.root}"
            )
        partitions = None
        if period_filters := [
            predicate for predicate in where if predicate.member == self.rollup.period
        ]:
            periods = Sources.from_notes(edition.notes).labelled(self.rollup.period)
            partitions = self._parts(edition, periods.values(), period_filters)
        groups_df = edition.read(GROUPS, partitions)
        return (
            groups_df.where(combine_filters(where, groups_df.schema))
            if where
            else groups_df
        )

    def _totals(self) -> DataFrame:
        """Return one row per group, with its aggregates merged across shards."""
        store_version = self.store.latest()
        if store_version.notes.get("lanes", 1) == 1:
            return self._read(store_version)
        return merge_state(
            self._read(store_version),
            [*self.rollup.members, PERIOD],
            id_lists.get_cross_shard_aggregates(self._kept),
        )

    def _shares(self, groups_df: DataFrame) -> DataFrame:
        return groups_df.select(
            *(member for member in self.rollup.members if member != PROGRAMMES.key),
            F.inline(SHARES),
        )

    def _parts(
        self,
        edition: StoreVersion,
        periods: Iterable[Period],
        where: Sequence[Filter] = (),
    ) -> list[str]:
        """Return the existing partitions for the periods that match the filters."""
        member = self.rollup.period or PERIOD
        labels = [[period] for period in set(periods)]
        if not labels:
            return []
        periods_df = create_local_dataframe(
            edition.spark, labels, build_schema(**{member: TEXT})
        )
        matching_rows = (
            periods_df.where(combine_filters(where, periods_df.schema))
            .select(_partition_name(F.col(member)))
            .collect()
        )
        return sorted(
            {f"{PERIOD}={name}" for (name,) in matching_rows}
            & set(edition.parts(GROUPS))
        )

    def _lanes(self, rows: DataFrame, sources: Sources) -> int:
        if not get_distinct_count_aggregates(self._kept):
            return 1
        rows_per_load = {load: version.rows for load, version in sources.loads.items()}
        if not rows_per_load and not can_broadcast(rows):
            rows_per_load = dict(
                rows.groupBy(load_id_column(sources.keys)).count().collect()
            )
        rows_per_period = Counter()
        for load, period in sources.labelled(self.rollup.period).items():
            rows_per_period[period] += rows_per_load.get(load, 0)
        return ceil(max(1, *rows_per_period.values()) / LANE_FACTS)

    def _state(
        self,
        warehouse: Warehouse,
        rows: DataFrame,
        added_loads: Iterable[int],
        lanes: int,
    ) -> DataFrame:
        """Compute the partial aggregates. One may span several rows if keys of a small dimension share labels."""
        merged_count = count(
            MERGED_ROWS.name, where=[one_of(CALENDAR.key, sorted(added_loads))]
        )
        measures = [*self.rollup.measures, FACT_ROWS, merged_count]
        accumulate_ids = partial(id_lists.accumulate_lists, lanes=lanes)
        state = compute_state_by_keys(
            warehouse, rows, measures, self._share, accumulate=accumulate_ids
        )
        if PROGRAMMES.key not in self.rollup.members:
            # Facts with an unknown programme version are visible to no principal, so collapse their keys to null.
            known_versions_df = warehouse[PROGRAMMES].select(
                F.col(PROGRAMMES.key).alias("_borne"), PROGRAMMES.key
            )
            state = lookup(
                state.withColumnRenamed(PROGRAMMES.key, "_borne"),
                known_versions_df,
                ["_borne"],
            )
        if any(
            dimension.table.grows and dimension is not GRADUATE
            for dimension in get_required_dimensions(rows, self._share)
        ):
            return id_lists.merge_id_lists(state, self._share, self._kept)
        return state

    def _write(
        self,
        transaction: Transaction,
        state: DataFrame,
        periods: set[Period],
        lanes: int,
    ) -> None:
        """Write the groups. One shuffle by period and shard merges and groups the partials and limits the file count."""
        period, task_columns = self.rollup.period, []
        if period:
            # There are too few periods for hash partitioning to spread evenly, so assign them round-robin.
            num_tasks = min(
                int(transaction.spark.conf.get("spark.sql.shuffle.partitions")),
                len(periods) * lanes,
            )
            period_index = F.coalesce(
                F.array_position(SortedValues(periods, TEXT).array, F.col(period)),
                F.lit(0),
            )
            task_id = (
                sum(
                    map(F.col, id_lists.get_shard_columns(self._kept)),
                    period_index * lanes,
                )
                % num_tasks
            )
            state = state.withColumn("_task", task_id.cast("int")).repartitionById(
                num_tasks, "_task"
            )
            task_columns = ["_task"]
        partial_aggregates = F.collect_list(
            F.struct(
                PROGRAMMES.key,
                *(aggregate.name for aggregate in get_base_aggregates(self._kept)),
            )
        )
        state = id_lists.merge_id_lists(
            state, [*self._share, *task_columns], self._kept
        )
        groups_df = id_lists.count_id_lists(
            state,
            [*self.rollup.members, *task_columns],
            self._kept,
            partial_aggregates.alias(SHARES),
        )
        derived_columns = {
            measure.name: measure.value()
            for measure in self.rollup.measures
            if isinstance(measure, DerivedMeasure)
        }
        partition_value = _partition_name(F.col(period) if period else F.lit(None))
        groups_df = groups_df.withColumns(
            {**derived_columns, PERIOD: partition_value}
        ).drop(*task_columns)
        if GROUPS in transaction:
            groups_df = groups_df.to(transaction.read(GROUPS, []).schema)
        transaction.put_each(
            GROUPS,
            groups_df,
            PERIOD,
            (
                _write_delta_encoded
                if get_distinct_count_aggregates(self._kept)
                else DataFrameWriter.parquet
            ),
        )
        transaction.notes["lanes"] = max(lanes, transaction.notes.get("lanes", 1))


def _partition_name(period: Column) -> Column:
    """Return the period label if it is path-safe, otherwise its hash."""
    label = period.cast("string")
    hashed = F.coalesce(F.concat(F.lit("x"), F.sha1(label)), F.lit("none"))
    return F.when(label.rlike(r"\A[0-9A-Z-]{1,32}\z"), label).otherwise(hashed)


def _write_delta_encoded(writer: DataFrameWriter, path: str) -> None:
    """Write with Parquet v2, which encodes sorted integers as bit-packed deltas."""
    writer.option("parquet.writer.version", "v2").parquet(path)


def find_covering_rollup(
    warehouse: Warehouse,
    folder: str,
    measures: Sequence[str | Measure],
    by: Sequence[str] = (),
    where: Sequence[Filter] = (),
) -> StoredRollup | None:
    """Return the coarsest up-to-date rollup in `folder` that covers the request, if any.

    Returns None for a restricted warehouse; those callers should use `rollups.scoped`.
    """
    coarsest_first = sorted(DASHBOARD_ROLLUPS, key=lambda rollup: len(rollup.members))
    stored_rollups = (
        StoredRollup(warehouse.spark, rollup.under(warehouse.policy), folder)
        for rollup in coarsest_first
    )
    covering = [
        candidate
        for candidate in stored_rollups
        if not candidate.lacks(measures, by, where)
    ]
    if warehouse.restricted or not covering:
        return None
    snapshots = set(Calendar(warehouse).snapshots)

    def is_current(candidate: StoredRollup) -> bool:
        stored_sources = candidate.sources()
        fingerprints = get_folder_fingerprints(
            warehouse, candidate.rollup.fact, stored_sources.keys
        )
        has_rewritten_loads = any(
            version.folders != fingerprints[load]
            for load, version in stored_sources.loads.items()
        )
        return set(stored_sources.snapshots) == snapshots and not has_rewritten_loads

    return next(
        (
            candidate
            for candidate in covering
            if candidate.exists() and is_current(candidate)
        ),
        None,
    )
