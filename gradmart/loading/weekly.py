"""The weekly load: a full new snapshot, in which new submissions replace earlier answers."""

from datetime import date, timedelta
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set
from gradmart.loading.dimensions import (
    graduates_after,
    find_new_options,
    merge_studies,
    upsert_graduates,
    upsert_versions,
    versions_after,
)
from gradmart.loading.facts import fact_rows, with_outcome_keys
from gradmart.loading.keys_in_use import (
    get_max_keys,
    get_key_offsets,
    get_row_counts,
    find_unused_keys,
)
from gradmart.loading.submissions import (
    extract_answers,
    get_latest_submissions,
    without_copies,
)
from gradmart.loading.working_copy import (
    get_partitions_for_snapshots,
    rewrite,
    snapshot_part,
    working_copy,
)
from gradmart.model.policy import Policy
from gradmart.model.tables import (
    BUSINESSES,
    CALENDAR,
    EMPLOYERS,
    FACTS,
    GRADUATES,
    GRAIN,
    OUTCOMES,
    QUARANTINE,
    QUESTIONNAIRE,
    STUDIES,
    SUBMISSIONS,
    Table,
)
from gradmart.operators.free_keys import nth_key
from gradmart.operators.joins import lookup
from gradmart.operators.ordering import assign_keys, number_as_they_lie
from gradmart.operators.parallel import run_concurrently
from gradmart.operators.rows import last_per_key, union_by_name
from gradmart.plans.snapshots import PARTIAL_LOADS, Calendar, Snapshot
from gradmart.plans.star import label
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.scratch import materialize
from gradmart.sources.store import Transaction
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse

LOAD_INTERVAL = timedelta(days=7)
SUBMITTED_DIMENSIONS = (GRADUATES, STUDIES, QUESTIONNAIRE, EMPLOYERS, BUSINESSES)

# The tables that a load adds rows to, and the schema of their row count report.
ROW_COUNT_TABLES = (*FACTS, GRADUATES, CALENDAR, QUARANTINE)
COUNTS_SCHEMA = "table_name string, rows_before long, rows_carried long, rows_new long, rows_after long"


def merge_dimension(
    table: Table, stored: DataFrame, submissions: DataFrame, keys_above: int
) -> DataFrame:
    """Merge submissions into one of the `SUBMITTED_DIMENSIONS` and return the updated dimension.

    New employer and business versions take effect on the day they are reported, so a submission that introduces
    a change also joins to the version it created.
    """
    if table is GRADUATES:
        return graduates_after(stored, submissions)
    if table is STUDIES:
        return merge_studies(stored, submissions, keys_above)
    if table is QUESTIONNAIRE:
        return union_by_name(
            [stored, find_new_options(stored, submissions, keys_above)]
        )
    return versions_after(stored, submissions, keys_above, table)


class SnapshotLoad:
    """Steps for loading one snapshot within a transaction. An existing snapshot with the same date is replaced."""

    def __init__(
        self, draft: Transaction, load_date: date, facts: tuple[Table, ...] = FACTS
    ):
        self._draft = draft
        self._part = f"load-{load_date}"
        self._calendar = Calendar(Warehouse.from_edition(draft))
        self._earlier, replaced_snapshot = _find_previous_and_replaced_snapshots(
            self._calendar, load_date
        )
        loaded_facts = [
            fact
            for fact in FACTS
            if replaced_snapshot and self._calendar.covers(replaced_snapshot, fact)
        ]
        if replaced_snapshot:
            self._withdraw(
                replaced_snapshot, [fact for fact in facts if fact in loaded_facts]
            )
        self.before = Warehouse.from_edition(draft.as_it_stands())
        # Graduates use natural keys, so they need no key offset.
        self._keys_above = get_key_offsets(
            draft, [STUDIES, QUESTIONNAIRE, EMPLOYERS, BUSINESSES, CALENDAR]
        )
        self._highest = get_max_keys(draft, facts)
        self.snapshot = Snapshot.of(
            (
                replaced_snapshot.key
                if replaced_snapshot
                else self._keys_above[CALENDAR] + 1
            ),
            load_date,
        )
        self._left_out = [
            fact.name for fact in FACTS if fact not in (*facts, *loaded_facts)
        ]

    def quarantine(self, submissions: DataFrame) -> None:
        """Quarantine submissions with no graduate ID, skipping those quarantined by an earlier load."""
        rejected_df = without_copies(submissions.where(F.col("id_alumni").isNull()))
        existing_keys_df = self.before[QUARANTINE].select(SUBMISSIONS.key)
        self._draft.put(
            QUARANTINE.name,
            self._part,
            rejected_df.join(existing_keys_df, SUBMISSIONS.key, "left_anti"),
        )

    def update_dimension(self, table: Table, submissions: DataFrame) -> None:
        """Upsert submissions into a dimension. For growing dimensions, only the changed key ranges are written."""
        keys_above = self._keys_above.get(table)
        if table is GRADUATES:
            upsert_graduates(self._draft, submissions)
        elif table.grows:
            upsert_versions(self._draft, table, submissions, keys_above)
        else:
            rewrite(
                self._draft,
                table,
                merge_dimension(table, self.before[table], submissions, keys_above),
            )

    def with_keys(self, answers: DataFrame, policy: Policy) -> DataFrame:
        """Add `answer_no` and foreign keys to the answers, resolved against the dimensions as updated so far."""
        updated_warehouse = Warehouse.from_edition(self._draft).under(policy)
        return materialize(
            assign_keys(
                with_outcome_keys(updated_warehouse, answers),
                "answer_no",
                0,
                ["id_alumni"],
            ),
            "answers",
        )

    def write_fact(self, fact: Table, answers: DataFrame) -> DataFrame:
        """Write the fact's new snapshot and return it with each row's `origin`: 'submitted' or 'carried'.

        Exactly one unused key is allocated per row, regardless of how existing keys are distributed. Carried-forward
        rows make up most of the snapshot and are numbered in place after their only shuffle.
        """
        dfs_by_origin = {
            "submitted": fact_rows(
                fact, answers, self.before[QUESTIONNAIRE]
            ).withColumn(fact.key, F.col("row_no")),
            "carried": self._without_submitters(
                fact, self._previous_rows(fact), answers
            ),
        }
        value_cols = [column for column in fact.columns if column != CALENDAR.key]
        snapshot_df = union_by_name(
            df.select(*value_cols, F.lit(origin).alias("origin"))
            for origin, df in dfs_by_origin.items()
        )
        numbered_df, row_count = number_as_they_lie(
            snapshot_df.sortWithinPartitions(fact.key), fact.key
        )
        unused_keys = find_unused_keys(
            self._draft,
            fact,
            row_count,
            self._highest[fact],
            self.snapshot.loaded_on.toordinal(),
        )
        key_exprs = {
            fact.key: nth_key(F.col(fact.key), unused_keys),
            CALENDAR.key: F.lit(self.snapshot.key).cast("long"),
        }
        keyed_df = numbered_df.withColumns(key_exprs)
        return self._draft.put_each(
            fact.name, keyed_df.select(*fact.columns, "origin"), CALENDAR.key
        )

    def write_calendar_row(self) -> None:
        """Write the calendar row. Must run last, because rollups treat a new calendar date as a completed load."""
        self._draft.put(
            CALENDAR.name,
            self._part,
            create_local_dataframe(self._draft.spark, [self.snapshot], CALENDAR.schema),
        )
        partial_loads = self._draft.notes.get(PARTIAL_LOADS, {}) | {
            str(self.snapshot.key): self._left_out
        }
        self._draft.notes[PARTIAL_LOADS] = {
            key: facts for key, facts in partial_loads.items() if facts
        }

    def _previous_rows(self, fact: Table) -> DataFrame:
        """Return the fact's rows from the most recent prior snapshot that includes this fact."""
        snapshot_keys = [
            snapshot.key
            for snapshot in self._earlier
            if self._calendar.covers(snapshot, fact)
        ]
        return self.before[fact].where(
            F.col(CALENDAR.key).isin(snapshot_keys[-1:]) & all_set(*GRAIN[fact])
        )

    def _without_submitters(
        self, fact: Table, previous_df: DataFrame, answers: DataFrame
    ) -> DataFrame:
        """Return the previous rows of graduates with no new submission, deduplicated on the fact's grain."""
        grain_cols = [column for column in GRAIN[fact] if column != CALENDAR.key]
        joined_df = lookup(
            previous_df,
            answers.select("id_alumni", SUBMISSIONS.key),
            ["id_alumni"],
            probe=previous_df,
        )
        return last_per_key(
            joined_df.where(~all_set(SUBMISSIONS.key)).select(*fact.columns),
            grain_cols,
            [fact.key],
        )

    def _withdraw(self, snapshot: Snapshot, facts: list[Table]) -> None:
        draft = self._draft
        is_other_snapshot = ~F.col(CALENDAR.key).eqNullSafe(snapshot.key)
        if QUARANTINE.name in draft and len(facts) == len(FACTS):
            draft.withdraw(QUARANTINE.name, self._part)
        for fact in facts:
            partitions = get_partitions_for_snapshots(draft, fact, [snapshot.key])
            if partitions == [snapshot_part(snapshot.key)]:
                draft.withdraw(fact.name, *partitions)
            elif partitions:
                rewrite(
                    draft,
                    fact,
                    draft.read(fact.name, partitions).where(is_other_snapshot),
                    partitions,
                )
        if self._part in draft.parts(CALENDAR.name):
            draft.withdraw(CALENDAR.name, self._part)
        else:
            rewrite(draft, CALENDAR, draft.read(CALENDAR.name).where(is_other_snapshot))


def next_load_date(warehouse: Warehouse) -> date:
    """Return the date one week after the latest snapshot."""
    latest_snapshot = Calendar(warehouse).latest
    if latest_snapshot is None:
        raise ValueError("the calendar has no dated snapshot to continue from")
    return latest_snapshot.loaded_on + LOAD_INTERVAL


def load_week(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_date: date | None = None,
    submissions: DataFrame | None = None,
) -> DataFrame:
    """Run the full weekly load on the `target` store, which is initialized as a copy of `source`.

    1. Quarantine submissions (by default read from `source`) that have no graduate ID.
    2. Upsert the rest into the graduate, place of study, answer option, employer and business dimensions.
    3. For each graduate's latest submission, resolve the keys as of its submission date and compute its wage flag.
    4. Write those answers as a new snapshot of all three facts. Graduates with no new submission are carried
       forward, for each fact from the latest snapshot that includes it.
    5. Write the calendar row for `load_date`, which defaults to one week after the latest snapshot of `source`.

    The load is published atomically and is idempotent for a given date. Returns the before and after row counts
    of each table that the load adds to. Counts are taken from the written files, so the report also serves as a
    reconciliation check for lost rows.
    """
    warehouse = open_warehouse(spark, source)
    submissions = warehouse[SUBMISSIONS] if submissions is None else submissions
    accepted_df = submissions.where(all_set("id_alumni"))
    with working_copy(warehouse, target) as draft:
        draft.declare(QUARANTINE.name, QUARANTINE.schema)
        load = SnapshotLoad(draft, load_date or next_load_date(warehouse))
        counts_before = get_row_counts(draft, ROW_COUNT_TABLES)
        update_tasks = [
            partial(load.update_dimension, table, accepted_df)
            for table in SUBMITTED_DIMENSIONS
        ]
        latest_df, *_ = run_concurrently(
            spark,
            [
                partial(_get_latest_answers, accepted_df),
                partial(load.quarantine, submissions),
                *update_tasks,
            ],
        )
        answers = load.with_keys(latest_df, warehouse.policy)
        snapshot_dfs = run_concurrently(
            spark, [partial(load.write_fact, fact, answers) for fact in FACTS]
        )
        load.write_calendar_row()
        counts_after = get_row_counts(draft, ROW_COUNT_TABLES)
    carried_counts = run_concurrently(
        spark, [df.where(F.col("origin") == "carried").count for df in snapshot_dfs]
    )
    report_rows = [
        (
            table.name,
            counts_before[table],
            carried_count,
            counts_after[table] - counts_before[table] - carried_count,
            counts_after[table],
        )
        for table, carried_count in zip_longest(
            ROW_COUNT_TABLES, carried_counts, fillvalue=0
        )
    ]
    return create_local_dataframe(spark, report_rows, COUNTS_SCHEMA)


def load_outcome_snapshot(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Load the next snapshot of the outcomes fact only, plus any new answer options, and return the written rows.

    Use this when absorption figures are needed before the dimensions are updated. Each graduate has one row, with
    an `origin` of 'submitted' or 'carried'. Rerunning the same date replaces that snapshot. The store marks it as a
    partial load without ratings and choices, so the next full load carries those forward from an earlier snapshot.
    """
    warehouse = open_warehouse(spark, source)
    accepted_df = warehouse[SUBMISSIONS].where(all_set("id_alumni"))
    with working_copy(warehouse, target) as draft:
        load = SnapshotLoad(
            draft, load_date or next_load_date(warehouse), facts=(OUTCOMES,)
        )
        latest_df, _ = run_concurrently(
            spark,
            [
                partial(_get_latest_answers, accepted_df),
                partial(load.update_dimension, QUESTIONNAIRE, accepted_df),
            ],
        )
        snapshot_df = load.write_fact(
            OUTCOMES, load.with_keys(latest_df, warehouse.policy)
        )
        load.write_calendar_row()
    answer_cols = [
        "id_alumni",
        "origin",
        "status_key",
        "masa_tunggu_bekerja",
        "take_home_pay",
    ]
    date_cols = [
        "tanggal_refresh",
        "minggu_snapshot",
        "bulan_snapshot",
        "tahun_snapshot",
    ]
    return label(Warehouse.from_edition(draft), snapshot_df, [*answer_cols, *date_cols])


def _find_previous_and_replaced_snapshots(
    calendar: Calendar, load_date: date
) -> tuple[list[Snapshot], Snapshot | None]:
    """Return the snapshots before `load_date` and the existing snapshot to replace on that date, if any."""
    previous_snapshots = list(calendar.dated)
    if previous_snapshots and previous_snapshots[-1].loaded_on > load_date:
        raise ValueError(
            f"cannot load {load_date}: the snapshot of {previous_snapshots[-1].loaded_on} is later"
        )
    replaced_snapshot = (
        previous_snapshots.pop()
        if previous_snapshots and previous_snapshots[-1].loaded_on == load_date
        else None
    )
    if not previous_snapshots:
        raise ValueError(
            f"there is no snapshot dated before {load_date} to continue from"
        )
    return previous_snapshots, replaced_snapshot


def _get_latest_answers(submissions: DataFrame) -> DataFrame:
    return materialize(
        get_latest_submissions(extract_answers(submissions), ["id_alumni"]),
        "last-answers",
    )
