"""Full rebuild of the warehouse from the submission history, backfilling all snapshots in one pass."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from gradmart.functions.logic import all_set
from gradmart.functions.search import SortedValues
from gradmart.loading.facts import fact_rows, with_outcome_keys
from gradmart.loading.rekeying import renumber_keys
from gradmart.loading.submissions import (
    extract_answers,
    get_latest_submissions,
    without_copies,
)
from gradmart.loading.weekly import LOAD_INTERVAL, SUBMITTED_DIMENSIONS, merge_dimension
from gradmart.loading.working_copy import rewrite
from gradmart.model.tables import (
    CALENDAR,
    FACTS,
    PROGRAMMES,
    QUARANTINE,
    QUESTIONNAIRE,
    SUBMISSIONS,
    WAGES,
    Table,
)
from gradmart.operators.measures import total
from gradmart.operators.ordering import assign_keys
from gradmart.operators.parallel import run_concurrently
from gradmart.plans.requests import summarize_across
from gradmart.plans.snapshots import MAX_SNAPSHOTS, PARTIAL_LOADS, Calendar, Snapshot
from gradmart.plans.star import Versions
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.scratch import materialize
from gradmart.sources.store import Transaction, TableStore
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse

INTERIM_LOAD_DATES = ("2026-02-04", "2026-02-06")

# Manually maintained dimensions (not derived from submissions) and the sort order used to assign their new keys.
MASTER_DATA_SORT_KEYS = {
    PROGRAMMES: ("id_prodi", "valid_from"),
    QUESTIONNAIRE: ("jenis", "kode_field"),
    WAGES: ("tahun", "nama_provinsi"),
}


def rebuild_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    further_loads: Sequence[date] = (),
) -> DataFrame:
    """Rebuild every table in the `target` store from the submissions, calendar and master data of `source`.

    Load dates come from the calendar, extended weekly past the latest received date, plus any `further_loads`. As
    in incremental loading, a submission belongs to the first load after its received date, regardless of its
    submission date, and supersedes the graduate's answers from earlier loads. Within a load, the latest submission
    is kept. All surrogate keys are regenerated, and all tables are published atomically.

    Returns the result of `compute_control_totals` for the rebuilt tables.
    """
    warehouse = open_warehouse(spark, source)
    submissions = warehouse[SUBMISSIONS]
    accepted_df = submissions.where(all_set("id_alumni"))
    load_dates = sorted({*_get_weekly_load_dates(warehouse), *further_loads})
    calendar = [Snapshot.of(key, day) for key, day in enumerate(load_dates, start=1)]

    with TableStore(spark, target).edit() as draft:
        dimensions = dict.fromkeys([*SUBMITTED_DIMENSIONS, *MASTER_DATA_SORT_KEYS])
        answer_ranges_df, *_ = run_concurrently(
            spark,
            [
                partial(
                    materialize,
                    _get_answer_snapshot_ranges(
                        extract_answers(accepted_df), load_dates
                    ),
                    "answer-spans",
                ),
                *(
                    partial(_rebuild_dimension, draft, table, warehouse, accepted_df)
                    for table in dimensions
                ),
                partial(
                    rewrite,
                    draft,
                    QUARANTINE,
                    without_copies(submissions.where(~all_set("id_alumni"))),
                ),
            ],
        )
        keyed_df = materialize(
            with_outcome_keys(
                Warehouse.from_edition(draft).under(warehouse.policy), answer_ranges_df
            ),
            "answers",
        )
        run_concurrently(
            spark,
            [
                partial(_rebuild_fact, draft, fact, keyed_df, len(calendar))
                for fact in FACTS
            ],
        )
        rewrite(
            draft,
            CALENDAR,
            create_local_dataframe(spark, calendar, CALENDAR.schema).coalesce(1),
        )
        draft.notes.pop(PARTIAL_LOADS, None)
    return compute_control_totals(Warehouse.from_edition(draft).under(warehouse.policy))


def rebuild_with_interim_loads(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dates: Sequence[str] = INTERIM_LOAD_DATES,
) -> DataFrame:
    """Rebuild the warehouse from all submissions, with extra snapshots to track progress during a campaign week.

    With empty `dates`, this is equivalent to `rebuild_warehouse`.
    """
    return rebuild_warehouse(
        spark, source, target, [date.fromisoformat(day) for day in dates]
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate all three facts by load and programme. Totals use no surrogate keys, so builds are comparable."""
    outcome_measures = [
        "responses",
        "absorbed",
        "wage_above",
        total("pay_total", "take_home_pay"),
    ]
    group_cols = ["tanggal_refresh", "jenjang", "nama_prodi"]
    measures_per_fact = (
        outcome_measures,
        ["rating_count", "rating_sum"],
        ["choice_count"],
    )
    totals_df = summarize_across(
        warehouse, measures_per_fact, group_cols, Versions.AS_ANSWERED
    )
    return totals_df.withColumn("pay_total", F.col("pay_total").cast("decimal(28,2)"))


def _get_weekly_load_dates(warehouse: Warehouse) -> list[date]:
    dates = [snapshot.loaded_on for snapshot in Calendar(warehouse).dated]
    if not dates:
        raise ValueError("the calendar has no dated snapshot to rebuild")
    (max_received_date,) = (
        extract_answers(warehouse[SUBMISSIONS]).agg(F.max("received_on")).first()
    )
    while max_received_date and dates[-1] <= max_received_date:
        if len(dates) >= MAX_SNAPSHOTS:
            raise ValueError(
                f"a receipt on {max_received_date} would need more than {MAX_SNAPSHOTS:,} loads"
            )
        dates.append(dates[-1] + LOAD_INTERVAL)
    return dates


def _get_answer_snapshot_ranges(
    answers: DataFrame, load_dates: list[date]
) -> DataFrame:
    """Return the answers that appear in any snapshot, with an `answer_no` and their first and last snapshot."""
    prior_load_count = SortedValues(load_dates, DateType()).rank(F.col("received_on"))
    latest_df = get_latest_submissions(
        answers.withColumn("first_load", prior_load_count + 1),
        ["id_alumni", "first_load"],
    )
    superseding_load = F.lead("first_load").over(
        Window.partitionBy("id_alumni").orderBy("first_load")
    )
    answer_ranges_df = latest_df.withColumn(
        "last_load", F.coalesce(superseding_load - 1, F.lit(len(load_dates)))
    )
    return assign_keys(
        answer_ranges_df, "answer_no", 0, ["id_alumni"], then_by=["first_load"]
    )


def _rebuild_dimension(
    draft: Transaction, table: Table, source: Warehouse, submissions: DataFrame
) -> None:
    """Seed a dimension with master data rekeyed from 1, or start it empty, then merge in any submitted values."""
    if table in MASTER_DATA_SORT_KEYS:
        dimension_df = renumber_keys(
            source[table], table, MASTER_DATA_SORT_KEYS[table]
        ).drop("old_sk")
    else:
        dimension_df = create_local_dataframe(draft.spark, [], table.schema)
    if table in SUBMITTED_DIMENSIONS:
        dimension_df = merge_dimension(
            table, dimension_df, submissions, keys_above=dimension_df.count()
        )
    rewrite(draft, table, dimension_df)


def _rebuild_fact(
    draft: Transaction, fact: Table, answers: DataFrame, loads: int
) -> None:
    """Explode each answer across its snapshots. Keys are computed arithmetically to avoid shuffling large facts."""
    fact_df = fact_rows(
        fact, answers, draft.read(QUESTIONNAIRE.name), ["first_load", "last_load"]
    )
    snapshots = F.sequence(
        F.col("first_load").cast("long"), F.col("last_load").cast("long")
    )
    fact_df = fact_df.withColumn(CALENDAR.key, F.explode(snapshots))
    keyed_df = fact_df.withColumn(
        fact.key, F.col("row_no") * loads + F.col(CALENDAR.key)
    ).select(*fact.columns)
    draft.tables.pop(fact.name, None)
    draft.declare(fact.name, fact.schema)
    draft.put_each(fact.name, keyed_df, CALENDAR.key)
