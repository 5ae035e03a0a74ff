"""Tests that stored rollups match fact table queries, and that refreshes are idempotent and safe to interrupt."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gradmart import Policy, equals, measure, none_of, open_warehouse, summarize, tables
from gradmart.plans.snapshots import Calendar, exclude_snapshots
from gradmart.rollups import definitions, jobs
from gradmart.rollups.policy import change_policy
from gradmart.rollups.refresh import (
    RefreshStrategy,
    catch_up_rollups,
    refresh_rollups,
    rollup_drift,
    update_rollups,
)
from gradmart.rollups.sketches import estimate_graduates, sketch_graduates
from gradmart.rollups.stored import StoredRollup, find_covering_rollup
from gradmart.sources.files import SharedPath
from gradmart.sql_files import get_job_sql
from tests.comparing import (
    assert_rows_equal,
    assert_results_equal,
    sorted_rows,
    run_sql,
)

SAMPLE_ROLLUPS = (
    definitions.JOB_WAIT_ROLLUP,
    definitions.FURTHER_STUDY,
    definitions.REASONS,
)


def get_refresh_actions(report_df) -> list[str]:
    actions_by_name = {row.rollup_name: row.action for row in report_df.collect()}
    return [actions_by_name[rollup.name] for rollup in SAMPLE_ROLLUPS]


def list_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))


def without_loads(warehouse, snapshots):
    return exclude_snapshots(warehouse, [snapshot.key for snapshot in snapshots])


def advance_calendar_one_week(warehouse):
    shifted_calendar_df = warehouse[tables.CALENDAR].withColumn(
        "tanggal_refresh", F.date_add("tanggal_refresh", 7)
    )
    return warehouse.with_tables({tables.CALENDAR: shifted_calendar_df})


@pytest.mark.parametrize(
    "rollup", definitions.DASHBOARD_ROLLUPS, ids=lambda rollup: rollup.name
)
def test_filtered_query_at_coarser_grain_matches_fact_table(spark, dirty, rollup):
    stored_rollup = StoredRollup(spark, rollup).build(dirty)
    query_args = (
        rollup.measures,
        ["jenjang", rollup.members[-1]],
        [none_of("tahun_lulus", ["2020"])],
    )
    result_df = stored_rollup.answer(*query_args)
    assert all(stored_rollup.store.root in path for path in result_df.inputFiles())
    assert_results_equal(result_df, summarize(dirty, *query_args))


def test_rollup_serves_rates_totals_and_empty_selections(spark, dirty):
    stored_rollup = StoredRollup(spark, definitions.MAIN_ROLLUP).build(dirty)
    measures = ["absorption_rate", "responses", "pay_avg"]
    for filters in ([], [equals("jenjang", "no such level")]):
        assert_results_equal(
            stored_rollup.answer(measures, where=filters),
            summarize(dirty, measures, where=filters),
        )


@pytest.mark.parametrize(
    "arguments, lacking",
    [
        ({"measures": ["pay_min"]}, "pay_min"),
        ({"measures": ["graduates"]}, "graduates"),
        ({"measures": [measure("absorbed", Policy(absorbed=("1",)))]}, "absorbed"),
        ({"measures": ["responses"], "by": ["jabatan"]}, "jabatan"),
        ({"measures": ["responses"], "where": [equals("nim", "1")]}, "nim"),
    ],
)
def test_rejects_query_not_covered_by_rollup(spark, arguments, lacking):
    with pytest.raises(ValueError, match=f"lacks {lacking}"):
        StoredRollup(spark, definitions.MAIN_ROLLUP).answer(**arguments)


def test_refresh_rebuilds_only_when_key_changes_or_forced(dirty, target):
    assert (
        get_refresh_actions(refresh_rollups(dirty, target, SAMPLE_ROLLUPS))
        == ["built"] * 3
    )
    files_before = list_files(target)
    assert (
        get_refresh_actions(refresh_rollups(dirty, target, SAMPLE_ROLLUPS))
        == ["skipped"] * 3
    )
    assert list_files(target) == files_before

    assert (
        get_refresh_actions(refresh_rollups(dirty, target, SAMPLE_ROLLUPS, force=True))
        == ["built"] * 3
    )
    next_week_warehouse = advance_calendar_one_week(dirty)
    report_df = refresh_rollups(next_week_warehouse, target, SAMPLE_ROLLUPS)
    assert get_refresh_actions(report_df) == ["built"] * 3
    assert {row.refresh_key for row in report_df.collect()} == {
        Calendar(next_week_warehouse).refresh_key
    }
    assert sorted(row.fact_rows for row in report_df.collect()) == [500, 500, 1200]


def test_failed_refresh_keeps_old_data_and_retry_rebuilds_only_failed_rollup(
    spark, dirty, target
):
    refresh_rollups(dirty, target, SAMPLE_ROLLUPS)
    reasons_rollup = StoredRollup(spark, definitions.REASONS, target)
    rows_before = sorted_rows(reasons_rollup.rows())

    next_week_warehouse = advance_calendar_one_week(dirty)
    failing_expr = F.when(
        F.col("id_multi_select") == 7, F.raise_error("disk lost")
    ).otherwise(F.col("id_alumni"))
    failing_warehouse = next_week_warehouse.with_tables(
        {
            tables.CHOICES: next_week_warehouse[tables.CHOICES].withColumn(
                "id_alumni", failing_expr
            )
        }
    )
    with pytest.raises(Exception, match="disk lost"):
        refresh_rollups(failing_warehouse, target, SAMPLE_ROLLUPS)

    assert (
        sorted_rows(reasons_rollup.rows()) == rows_before
        and reasons_rollup.sources().refresh_key == Calendar(dirty).refresh_key
    )
    assert get_refresh_actions(
        refresh_rollups(next_week_warehouse, target, SAMPLE_ROLLUPS)
    ) == ["skipped", "skipped", "built"]


def test_incremental_refresh_merges_new_loads_without_history_and_removes_deleted_loads(
    spark, dirty, target
):
    calendar = Calendar(dirty)
    latest_keys = [
        snapshot.key
        for snapshot in calendar.dated
        if snapshot.loaded_on == calendar.refresh_key
    ]
    is_new = F.col("id_waktu").isin(latest_keys).eqNullSafe(True)
    previous_warehouse = dirty.with_tables(
        {
            table: dirty[table].where(~is_new)
            for table in (tables.CALENDAR, *tables.FACTS)
        }
    )
    new_facts_warehouse = dirty.with_tables(
        {fact: dirty[fact].where(is_new) for fact in tables.FACTS}
    )

    assert (
        get_refresh_actions(
            refresh_rollups(
                previous_warehouse, target, SAMPLE_ROLLUPS, incremental=True
            )
        )
        == ["built"] * 3
    )
    assert (
        list(
            update_rollups(
                new_facts_warehouse, target, SAMPLE_ROLLUPS, RefreshStrategy.CATCH_UP
            ).values()
        )
        == ["merged"] * 3
    )
    for rollup in SAMPLE_ROLLUPS:
        expected_df = summarize(
            dirty, rollup.measures, rollup.members, over=rollup.fact
        )
        assert_results_equal(StoredRollup(spark, rollup, target).rows(), expected_df)
    assert (
        get_refresh_actions(
            refresh_rollups(dirty, target, SAMPLE_ROLLUPS, incremental=True)
        )
        == ["skipped"] * 3
    )
    assert (
        get_refresh_actions(
            refresh_rollups(
                previous_warehouse, target, SAMPLE_ROLLUPS, incremental=True
            )
        )
        == ["reloaded"] * 3
    )
    assert rollup_drift(previous_warehouse, target, SAMPLE_ROLLUPS).isEmpty()


def test_drift_detects_late_rows_and_renamed_programmes(spark, folder_of, target):
    def make_warehouse(programme: str, num_choices: int):
        fact_row = {"prodi_sk": 1, "id_waktu": 1}
        rows_by_table = {
            tables.CALENDAR: [{"minggu_snapshot": "W"}],
            tables.PROGRAMMES: [{"nama_prodi": programme, "flag_prodi": True}],
            tables.OUTCOMES: [fact_row, {}],
            tables.CHOICES: [{"id_waktu": 1}] * num_choices,
        }
        return open_warehouse(spark, folder_of(rows_by_table))

    rollups = SAMPLE_ROLLUPS[1:]
    refresh_rollups(make_warehouse("old", num_choices=1), target, rollups)
    assert rollup_drift(make_warehouse("old", num_choices=1), target, rollups).isEmpty()
    assert_rows_equal(
        rollup_drift(make_warehouse("new", num_choices=3), target, rollups).drop(
            "jenjang", "jurusan"
        ),
        [
            ("rollup_further_study", "old", "W", 0, 1, 0, 1, 0),
            ("rollup_further_study", "new", "W", 1, 0, 0, 0, 1),
            ("rollup_choices", None, "W", 0, 0, 1, 1, 3),
        ],
    )


def test_null_refresh_key_skips_rebuild_unless_definition_changes(
    spark, folder_of, target
):
    warehouse = open_warehouse(spark, folder_of({tables.OUTCOMES: [{}]}))
    default_rollup = definitions.define_rollup(
        "own", tables.OUTCOMES, ["jenjang"], ["absorbed"]
    )
    strict_rollup = definitions.define_rollup(
        "own", tables.OUTCOMES, ["jenjang"], ["absorbed"], Policy(absorbed=("1",))
    )
    reports = [
        refresh_rollups(warehouse, target, [rollup]).first()
        for rollup in (default_rollup, default_rollup, strict_rollup)
    ]
    assert [(row.action, row.refresh_key) for row in reports] == [
        ("built", None),
        ("skipped", None),
        ("built", None),
    ]


def test_shared_graduate_join_does_not_change_rollup_results(
    spark, dirty, target, as_if_large
):
    refresh_rollups(dirty, target, SAMPLE_ROLLUPS)
    for rollup in SAMPLE_ROLLUPS:
        expected_df = summarize(
            dirty, rollup.measures, rollup.members, over=rollup.fact
        )
        assert_results_equal(StoredRollup(spark, rollup, target).rows(), expected_df)


def test_loads_merge_exactly_once_after_failure(spark, dirty, target, monkeypatch):
    rollup = definitions.define_rollup(
        "own", tables.OUTCOMES, ["jenjang"], ["graduates", "pay_avg", "pay_min"]
    )
    snapshots = Calendar(dirty).snapshots
    stored_rollup = StoredRollup(spark, rollup, target)

    def catch_up(withheld: int) -> str:
        filtered_warehouse = without_loads(dirty, snapshots[:withheld])
        (action,) = update_rollups(
            filtered_warehouse, target, [rollup], RefreshStrategy.CATCH_UP
        ).values()
        return action

    def raise_connection_error(path, text):
        raise ConnectionError

    assert catch_up(withheld=2) == "built"
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SharedPath, "create_text", raise_connection_error)
        catch_up(withheld=1)

    assert [catch_up(withheld) for withheld in (1, 1, 0, 0)] == [
        "merged",
        "skipped",
        "merged",
        "skipped",
    ]
    assert_results_equal(
        stored_rollup.rows(),
        summarize(dirty, rollup.measures, rollup.members, over=rollup.fact),
    )
    is_late_load = F.col("id_waktu").isin([snapshot.key for snapshot in snapshots[:2]])
    merged_row_count = sum(
        row.merged_rows for row in stored_rollup.rows("merged_rows").collect()
    )
    assert merged_row_count == dirty[tables.OUTCOMES].where(is_late_load).count()
    assert stored_rollup.sources().refresh_key == Calendar(dirty).refresh_key


def test_merge_latest_ratings_is_idempotent(spark, dirty, target):
    rows_before = sorted_rows(jobs.merge_latest_ratings(spark, dirty, target))
    files_before = list_files(target)
    assert (
        sorted_rows(jobs.merge_latest_ratings(spark, dirty, target)) == rows_before
        and list_files(target) == files_before
    )


@pytest.mark.parametrize("folder", ["sample_folder", "dirty_folder"])
def test_sketch_respondent_estimates_are_within_five_percent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact_rows = sorted_rows(
        run_sql(
            folder,
            get_job_sql(jobs.respondents_from_sketches, "exact_respondents_per_grain"),
        )
    )
    estimated_rows = sorted_rows(jobs.respondents_from_sketches(spark, folder))
    assert [row[:3] for row in estimated_rows] == [row[:3] for row in exact_rows]
    assert [row[3] for row in estimated_rows] == pytest.approx(
        [row[3] for row in exact_rows], rel=0.05, abs=2
    )


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark, dirty):
    df = spark.range(900_000).select(
        (F.col("id") % 300_007).alias("id_alumni"), (F.col("id") % 5).alias("prodi_sk")
    )
    sketches_df = sketch_graduates(dirty, df, ["prodi_sk", "jenjang"])
    assert max(len(row.sketch) for row in sketches_df.collect()) < 17_000
    assert estimate_graduates(sketches_df, []).first() == (
        900_000,
        pytest.approx(300_007, rel=0.03),
    )


def test_drift_detects_changed_values_with_same_row_count(spark, folder_of, target):
    def make_warehouse(*pay_amounts: int):
        return open_warehouse(
            spark,
            folder_of(
                {tables.OUTCOMES: [{"take_home_pay": amount} for amount in pay_amounts]}
            ),
        )

    rollups = [
        definitions.PAY_ROLLUP,
        definitions.JOB_FIT,
        definitions.define_rollup("own", tables.OUTCOMES, [], ["pay_avg"]),
    ]
    refresh_rollups(make_warehouse(1, 5, 9), target, rollups)
    drift_df = rollup_drift(make_warehouse(1, 6, 9), target, rollups)
    assert_rows_equal(
        drift_df,
        [
            (name, None, None, None, None, 0, 0, 1, 3, 3)
            for name in ("rollup_pay", "own")
        ],
    )


def test_merge_latest_ratings_merges_all_pending_loads(spark, dirty, target):
    jobs.merge_latest_ratings(
        spark, without_loads(dirty, Calendar(dirty).dated[-3:]), target
    )
    rollup = definitions.YEARLY_SCORES
    merged_df = jobs.merge_latest_ratings(spark, dirty, target)
    assert_results_equal(
        merged_df.drop("merged_rows"), summarize(dirty, rollup.measures, rollup.members)
    )


def test_backfilled_load_is_merged_when_refresh_key_is_unchanged(spark, dirty, target):
    refresh_rollups(
        without_loads(dirty, Calendar(dirty).dated[:1]), target, SAMPLE_ROLLUPS
    )
    assert find_covering_rollup(dirty, target, ["choice_count"]) is None
    totals = sorted_rows(catch_up_rollups(dirty, target, SAMPLE_ROLLUPS))
    assert rollup_drift(
        dirty, target, SAMPLE_ROLLUPS
    ).isEmpty() and find_covering_rollup(dirty, target, ["choice_count"])
    files_before = list_files(target)
    assert_rows_equal(catch_up_rollups(dirty, target, SAMPLE_ROLLUPS), totals)
    assert list_files(target) == files_before


def test_policy_change_rebuilds_only_affected_rollups_and_applies_to_all_query_paths(
    spark, folder_of, target
):
    rows_by_table = {
        tables.QUESTIONNAIRE: [{"kode_field": "1:f8:1"}, {"kode_field": "1:f8:8"}],
        tables.OUTCOMES: [
            {"status_alumni_sk": 1, "masa_tunggu_bekerja": 7},
            {"status_alumni_sk": 2},
        ],
    }
    metrics_df = change_policy(
        spark,
        folder_of(rows_by_table),
        target,
        Policy(absorbed=("1", "8"), long_wait_months=7),
    )
    query_paths = ("request", "drill", "subtotals", "rollup", "live")
    assert_rows_equal(
        metrics_df,
        [(query_path, None, 2, 2, 0, 0, 0, 1, 0) for query_path in query_paths],
    )
    stored_rollups = [
        StoredRollup(spark, rollup, target) for rollup in definitions.DASHBOARD_ROLLUPS
    ]
    assert [
        stored.rollup.name
        for stored in stored_rollups
        if stored.store.latest().number > 1
    ] == ["rollup_main", "rollup_job_wait"]
    with pytest.raises(FileNotFoundError, match="as now defined"):
        stored_rollups[0].answer(["absorbed"])
