"""Tests for rollups partitioned by week: change detection, incremental refresh and row-level security."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gradmart import (
    TableStore,
    compare,
    equals,
    none_of,
    one_of,
    open_warehouse,
    scoped,
    summarize,
    tables,
)
from gradmart.loading import load_versions as versions
from gradmart.loading.load_versions import (
    LoadVersion,
    find_changed_loads,
    load_versions,
)
from gradmart.loading.weekly import load_outcome_snapshot, load_week
from gradmart.loading.working_copy import rewrite, working_copy
from gradmart.operators.measures import count_distinct
from gradmart.operators.parallel import run_concurrently
from gradmart.plans.snapshots import Snapshot, exclude_snapshots
from gradmart.rollups import definitions, stored
from gradmart.rollups.refresh import RefreshStrategy, update_rollups
from gradmart.rollups.scoped import query_authorized_rollup
from gradmart.rollups.sources import Sources, UpdatePlan, plan_update
from gradmart.rollups.stored import GROUPS, StoredRollup, find_covering_rollup
from tests.comparing import assert_rows_equal, assert_results_equal
from tests.test_loading_snapshots import ROWS
from tests.warehouses import make_calendar_rows

# Two loads in one week and one in the next. All test data in this module is synthetic.
LOADS = make_calendar_rows("2026-01-26", "2026-01-28", "2026-02-02")


def assert_matches_rebuild(warehouse, rollups) -> None:
    def check_rollup(stored_rollup: StoredRollup) -> None:
        assert_results_equal(
            stored_rollup.rows(),
            summarize(
                warehouse,
                stored_rollup.rollup.measures,
                stored_rollup.rollup.members,
                over=stored_rollup.rollup.fact,
            ),
        )

    run_concurrently(
        warehouse.spark,
        [partial(check_rollup, stored_rollup) for stored_rollup in rollups],
    )


def weeks_read(df) -> set[str]:
    return {
        Path(path).parent.name for path in df.inputFiles() if "dim_prodi" not in path
    }


def test_load_version_depends_on_row_content_not_order(spark, folder_of):
    def compute_versions(*outcomes: dict):
        return load_versions(
            open_warehouse(spark, folder_of({tables.OUTCOMES: outcomes})),
            tables.OUTCOMES,
            [1, 2],
            {},
        )

    first = {"id_fact": 1, "id_waktu": 1, "prodi_sk": 5}
    second = {"id_fact": 2, "id_waktu": 1}
    orphan = {"id_fact": 3, "id_waktu": 9}
    baseline = compute_versions(first, second, orphan)
    assert {load: version.rows for load, version in baseline.items()} == {
        1: 2,
        2: 0,
        None: 1,
    }
    assert not find_changed_loads(baseline, compute_versions(orphan, second, first))
    assert find_changed_loads(
        baseline,
        compute_versions(first | {"prodi_sk": None, "status_alumni_sk": 5}, second),
    ) == {1, None}


def test_load_versions_scans_only_rewritten_store_partitions(
    spark, folder_of, target, monkeypatch
):
    source = folder_of(
        {
            tables.CALENDAR: LOADS,
            tables.CHOICES: [{"id_waktu": key} for key in (1, 2, 2, 3, None)],
        }
    )
    with working_copy(open_warehouse(spark, source), target) as transaction:
        rewrite(transaction, tables.CHOICES, transaction.read(tables.CHOICES.name))
    baseline = load_versions(
        open_warehouse(spark, target), tables.CHOICES, [1, 2, 3], {}
    )
    with TableStore(spark, target).edit() as transaction:
        rewrite(
            transaction,
            tables.CHOICES,
            transaction.read(tables.CHOICES.name).where("id_multi_select = 2"),
            ["id_waktu=2"],
        )

    rows_of_loads = versions.rows_of_loads
    scanned_loads = []
    monkeypatch.setattr(
        versions,
        "rows_of_loads",
        lambda *args: scanned_loads.extend(args[1]) or rows_of_loads(*args),
    )
    assert find_changed_loads(
        baseline,
        load_versions(
            open_warehouse(spark, target), tables.CHOICES, [1, 2, 3], baseline
        ),
    ) == {2}
    assert scanned_loads == [2]


@pytest.mark.parametrize(
    "rows, days, relabelled, expected",
    [
        ({1: 5, 2: 0, 3: 7}, (26, 28, 33), [], UpdatePlan(set(), set(), set())),
        ({1: 5, 2: 4, 3: 7}, (26, 28, 33), [], UpdatePlan({2}, set(), {2})),
        ({1: 6, 2: 4, 3: 7}, (26, 28, 33), [], UpdatePlan({2}, {"2026-W05"}, {1, 2})),
        ({1: 5, 2: 0}, (26, 28), [], UpdatePlan(set(), {"2026-W06"}, set())),
        (
            {1: 5, 2: 0, 3: 7},
            (26, 28, 29),
            [],
            UpdatePlan(set(), {"2026-W05", "2026-W06"}, {1, 3}),
        ),
        ({1: 5, 2: 0, 3: 7}, (27, 28, 33), [3], UpdatePlan(set(), {"2026-W06"}, {3})),
    ],
    ids=[
        "unchanged",
        "completed",
        "corrected",
        "withdrawn",
        "moved to another week",
        "relabelled",
    ],
)
def test_update_plan_for_each_change_type(rows, days, relabelled, expected):
    def make_sources(row_counts: dict, days_of_year: tuple) -> Sources:
        dates = (
            date.fromordinal(date(2025, 12, 31).toordinal() + day)
            for day in days_of_year
        )
        loads = {
            load: LoadVersion(count, digest=count) for load, count in row_counts.items()
        }
        return Sources(
            [Snapshot.of(key, day) for key, day in enumerate(dates, start=1)], loads
        )

    baseline = Sources.from_notes(
        make_sources({1: 5, 2: 0, 3: 7}, (26, 28, 33)).as_notes()
    )
    assert (
        plan_update(
            definitions.PAY_ROLLUP, baseline, make_sources(rows, days), relabelled
        )
        == expected
    )


def test_rewrites_only_weeks_with_changed_facts_or_dimensions(spark, folder_of, target):
    def reload_changed_weeks(
        pay: int = 10, cohort: str = "2024", loads: int = 3
    ) -> set[str]:
        outcomes = [
            {"id_waktu": 1, "take_home_pay": pay},
            {"id_waktu": 2},
            {"id_waktu": 3, "id_alumni": 1},
            {},
        ]
        rows = {
            tables.CALENDAR: LOADS[:loads],
            tables.GRADUATES: [{"tahun_lulus": cohort}],
            tables.OUTCOMES: outcomes,
        }
        warehouse = open_warehouse(spark, folder_of(rows))
        before = rollup.store.latest().parts(GROUPS)
        assert_matches_rebuild(
            warehouse,
            update_rollups(
                warehouse, target, [definitions.PAY_ROLLUP], RefreshStrategy.RELOAD
            ),
        )
        after = rollup.store.latest().parts(GROUPS)
        return {
            partition.removeprefix("period=")
            for partition, _ in before.items() ^ after.items()
        }

    rollup = StoredRollup(spark, definitions.PAY_ROLLUP, target)
    assert reload_changed_weeks() == {"2026-W05", "2026-W06", "none"}
    files = set(Path(target).rglob("*"))
    assert not reload_changed_weeks() and set(Path(target).rglob("*")) == files
    assert reload_changed_weeks(pay=11) == {"2026-W05"}
    assert reload_changed_weeks(pay=11, cohort="2025") == {"2026-W06"}
    assert reload_changed_weeks(pay=11, cohort="2025", loads=2) == {"2026-W06", "none"}


def test_catch_up_handles_completed_load_and_late_arriving_calendar_row(
    spark, folder_of, target
):
    for num_loads, load_keys in ((2, [1, 3]), (3, [1, 3, 2])):
        choices = [{"id_waktu": key, "id_alumni": 7} for key in load_keys]
        warehouse = open_warehouse(
            spark,
            folder_of({tables.CALENDAR: LOADS[:num_loads], tables.CHOICES: choices}),
        )
        (rollup,) = update_rollups(
            warehouse, target, [definitions.REASONS], RefreshStrategy.CATCH_UP
        )
    weekly_df = rollup.rows().select(
        "minggu_snapshot", "choice_count", "choice_respondents"
    )
    assert_rows_equal(weekly_df, [("2026-W05", 2, 1), ("2026-W06", 1, 1)])


def test_all_rollups_match_rebuild_after_completed_and_corrected_loads(
    spark, folder_of, target, tmp_path
):
    def catch_up():
        all_rollups = [*definitions.DASHBOARD_ROLLUPS, definitions.YEARLY_SCORES]
        return update_rollups(
            open_warehouse(spark, target),
            rollup_dir,
            all_rollups,
            RefreshStrategy.CATCH_UP,
        )

    source = folder_of(ROWS)
    rollup_dir = str(tmp_path / "rollups")
    load_outcome_snapshot(spark, source, target)
    catch_up()
    submissions_df = open_warehouse(spark, source)[tables.SUBMISSIONS]
    for batch_df in (submissions_df, submissions_df.withColumn("r1", F.lit(2))):
        load_week(spark, source, target, submissions=batch_df)
        assert (
            find_covering_rollup(
                open_warehouse(spark, target), rollup_dir, ["rating_count"]
            )
            is None
        )
        assert_matches_rebuild(open_warehouse(spark, target), catch_up())


def test_query_filters_prune_week_partitions(spark, dirty):
    rollup = StoredRollup(spark, definitions.REASONS).build(dirty)
    week_column = definitions.WEEK
    all_weeks = {row[week_column] for row in rollup.rows().collect()}
    assert len(weeks_read(rollup.rows())) == len(all_weeks)
    for selected_weeks in [*([week] for week in all_weeks), ["no such week"]]:
        query = (
            ["choice_count", "choice_respondents"],
            [week_column],
            [one_of(week_column, selected_weeks)],
        )
        assert len(weeks_read(rollup.answer(*query))) == len(
            all_weeks & set(selected_weeks)
        )
        assert_results_equal(rollup.answer(*query), summarize(dirty, *query))
    assert len(
        weeks_read(rollup.answer(["choice_count"], where=[none_of(week_column, [])]))
    ) == len(all_weeks - {None})


def test_sparse_ids_use_one_row_per_group_and_bucket_and_counts_stay_exact_as_buckets_increase(
    spark, folder_of, target, monkeypatch
):
    monkeypatch.setattr(stored, "LANE_FACTS", 10_000)
    graduate_id = F.when(F.col("id") % 50 > 0, F.xxhash64(F.col("id") % 7_001))
    choices_df = spark.range(30_000).select(
        "id", graduate_id, F.col("id") % 2, F.col("id") % 3 + 1, F.col("id") % 5
    )
    warehouse = open_warehouse(spark, folder_of({tables.CALENDAR: LOADS}))
    warehouse = warehouse.with_tables(
        {tables.CHOICES: choices_df.toDF(*tables.CHOICES.columns)}
    )
    early_respondents = count_distinct(
        "early", "id_alumni", where=[compare("id_multi_select", "<", 900)]
    )
    measures = ["choice_count", "choice_respondents", early_respondents]
    rollup = definitions.define_rollup(
        "own", tables.CHOICES, [definitions.WEEK, "id_indikator_evaluasi"], measures
    )

    for excluded_keys, expected_row_count in (([2], 5 + 5), ([], 2 * 5 + 5)):
        filtered_warehouse = exclude_snapshots(warehouse, excluded_keys)
        (stored_rollup,) = update_rollups(
            filtered_warehouse, target, [rollup], RefreshStrategy.CATCH_UP
        )
        assert stored_rollup.store.read(GROUPS).count() == expected_row_count
        assert_matches_rebuild(filtered_warehouse, [stored_rollup])
    assert_results_equal(stored_rollup.answer(measures), summarize(warehouse, measures))


def test_authorized_rollup_query_matches_scoped_fact_query(spark, dirty, target):
    grants = {"head": [("id_prodi", 503), ("kode_prodi", "P08")], "guest": []}

    def check_query(
        rollup, principal: str, group_by: list[str], week: str | None
    ) -> None:
        result_df = query_authorized_rollup(
            dirty,
            target,
            grants,
            principal,
            rollup.name,
            rollup.measures,
            group_by,
            week,
        )
        filters = [equals(definitions.WEEK, week)] if week else []
        assert not any("fact_" in Path(path).name for path in result_df.inputFiles())
        assert not week or weeks_read(result_df) == {f"period={week}"}
        assert_results_equal(
            result_df,
            summarize(
                scoped(dirty, grants, principal), rollup.measures, group_by, filters
            ),
        )

    rollups = [definitions.PAY_ROLLUP, definitions.REASONS]
    update_rollups(dirty, target, rollups)
    queries = [
        ("head", ["nama_prodi"], None),
        ("head", ["tahun_lulus"], "2025-W50"),
        ("guest", [], None),
    ]
    run_concurrently(
        spark,
        [
            partial(check_query, rollup, *query)
            for rollup in rollups
            for query in queries
        ],
    )
    with pytest.raises(ValueError, match="unknown rollup"):
        query_authorized_rollup(
            dirty, target, grants, "head", "rollup_of_secrets", ["responses"]
        )


def test_query_excludes_unauthorized_programme_with_identical_attributes(
    spark, folder_of, target
):
    programmes = [
        {"id_prodi": key, "nama_prodi": "Twin", "flag_prodi": is_current}
        for is_current in (True, False)
        for key in (1, 2)
    ]
    outcomes = [{"prodi_sk": key, "take_home_pay": 10**key} for key in (1, 2, 3, 4, 5)]
    warehouse = open_warehouse(
        spark, folder_of({tables.PROGRAMMES: programmes, tables.OUTCOMES: outcomes})
    )
    assert (
        StoredRollup(spark, definitions.PAY_ROLLUP, target)
        .build(warehouse)
        .rows()
        .count()
        == 2
    )
    for granted_id, expected in (
        (1, [("Twin", 1, 10), (None, 1, 1_000)]),
        (2, [("Twin", 1, 100), (None, 1, 10_000)]),
    ):
        query = ("head", "rollup_pay", ["responses", "pay_max"], ["nama_prodi"])
        assert_rows_equal(
            query_authorized_rollup(
                warehouse, target, {"head": [("id_prodi", granted_id)]}, *query
            ),
            expected,
        )
