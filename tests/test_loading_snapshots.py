"""Tests for the weekly snapshot load and the full rebuild."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gradmart import TableStore, Versions, label, open_warehouse, summarize, tables
from gradmart.loading import weekly
from gradmart.loading.keys_in_use import get_max_keys
from gradmart.loading.rebuild import compute_control_totals, rebuild_warehouse
from gradmart.loading.serving import publish_serving_copy
from gradmart.loading.wages import restate_wage_flags
from gradmart.loading.weekly import SnapshotLoad, load_outcome_snapshot, load_week
from gradmart.loading.working_copy import import_warehouse, rewrite, working_copy
from gradmart.plans.snapshots import Calendar, Snapshot
from gradmart.quality.grain import check_fact_grain
from gradmart.quality.histories import check_version_history
from gradmart.quality.keys import check_star_keys
from gradmart.sources.store import Transaction
from tests.comparing import assert_rows_equal, assert_results_equal, sorted_rows
from tests.warehouses import (
    make_calendar_rows,
    parse_utc_timestamp,
    make_submission,
    write_warehouse,
)

LOAD_DATE = date(2026, 2, 9)

# The graduates, employer and survey responses are synthetic test data.
EMPLOYER = {"id_perusahaan": "E", "company_name": "Maju", "nama_provinsi": "Barat"}
ROWS = {
    tables.CALENDAR: make_calendar_rows("2026-02-02", "2026-01-26"),
    tables.GRADUATES: [
        {"nama": "Ani", "tahun_lulus": "2024"},
        {"nama": "Budi"},
        {"nama": "Citra"},
    ],
    tables.PROGRAMMES: [
        {
            "id_prodi": 501,
            "nama_prodi": "old",
            "valid_from": date(2020, 1, 1),
            "valid_to": date(2026, 1, 1),
        },
        {
            "id_prodi": 501,
            "nama_prodi": "new",
            "valid_from": date(2026, 1, 1),
            "flag_prodi": True,
        },
    ],
    tables.EMPLOYERS: [
        {**EMPLOYER, "valid_from": date(2020, 1, 1), "flag_perusahaan": True}
    ],
    tables.WAGES: [{"tahun": "2024", "nama_provinsi": "Barat", "nilai_ump": 2_000_000}],
    tables.QUESTIONNAIRE: [
        {"jenis": "indikator", "kode_field": "r1"},
        {"jenis": "indikator", "kode_field": "r2"},
        {"jenis": "indikator", "kode_field": "f1601"},
        {"jenis": "status", "kode_field": "1:f8:1", "label": "working"},
        {"jenis": "status", "kode_field": "1:f8:5", "label": "searching"},
    ],
    tables.OUTCOMES: [
        {"id_alumni": 1, "id_waktu": 1, "status_alumni_sk": 5},
        {"id_alumni": 2, "id_waktu": 1, "status_alumni_sk": 4},
        {"id_alumni": 2, "id_waktu": 1, "status_alumni_sk": 5},
        {"id_alumni": 3, "id_waktu": 2, "status_alumni_sk": 4},
        {"id_alumni": None, "id_waktu": 1},
        {"id_alumni": 3, "id_waktu": 3},
    ],
    tables.RATINGS: [
        {"id_alumni": 1, "id_waktu": 1, "id_indikator_evaluasi": 2, "skor": 1},
        {"id_alumni": 2, "id_waktu": 1, "id_indikator_evaluasi": 2, "skor": 2},
        {"id_alumni": 2, "id_waktu": 1, "id_indikator_evaluasi": 2, "skor": None},
        {"id_alumni": 2, "id_waktu": 1, "id_indikator_evaluasi": None, "skor": 3},
    ],
    tables.CHOICES: [{"id_alumni": 1, "id_waktu": 1, "id_indikator_evaluasi": 3}],
    tables.SUBMISSIONS: [
        make_submission(2, 1, "2026-02-03 07:00", r2=3, f1601=1),
        *[
            make_submission(
                1,
                1,
                id_prodi=501,
                tahun_lulus="2024",
                f8={"kode": "1", "label": "reworded"},
                take_home_pay=2_400_000,
                perusahaan=EMPLOYER | {"company_name": "Maju Jaya"},
                r1=5,
                r2=9,
                f1601=0,
            )
        ]
        * 2,
        make_submission(
            3,
            4,
            "2025-12-31 23:59",
            nama="Dewi",
            id_prodi=501,
            f8={"kode": "7", "label": "studying and trading"},
            perusahaan=EMPLOYER,
            wirausaha={"id_wirausaha": "W", "jabatan": "Pendiri"},
            studi_lanjut={"perguruan_tinggi": "Univ", "program_studi": "Seni"},
            f1601=1,
        ),
        *[make_submission(4, None, perusahaan={"id_perusahaan": "reported by nobody"})]
        * 2,
    ],
}


def collect_warehouse_rows(spark, folder: str) -> dict[str, list]:
    warehouse = open_warehouse(spark, folder)
    return {
        table.name: sorted_rows(warehouse[table])
        for table in (*tables.WAREHOUSE_TABLES, tables.QUARANTINE)
    }


def select_snapshot(warehouse, fact, columns, snapshot_date: date = LOAD_DATE):
    labelled_df = label(
        warehouse,
        warehouse[fact],
        [*columns, "tanggal_refresh"],
        versions=Versions.AS_ANSWERED,
    )
    return labelled_df.where(F.col("tanggal_refresh") == snapshot_date).select(*columns)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("source"), ROWS)


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory) -> str:
    source_contents = {path: path.read_bytes() for path in Path(source).iterdir()}
    store_path = str(tmp_path_factory.mktemp("loaded"))
    load_week(spark, source, store_path)
    assert {
        path: path.read_bytes() for path in Path(source).iterdir()
    } == source_contents
    return store_path


def test_new_outcomes_reference_dimension_versions_valid_at_response_time(
    spark, loaded
):
    columns = [
        "id_alumni",
        "nama",
        "status_label",
        "nama_prodi",
        "company_name",
        "jabatan",
        "program_studi",
    ]
    assert_rows_equal(
        select_snapshot(
            open_warehouse(spark, loaded), tables.OUTCOMES, [*columns, "flag_above_ump"]
        ),
        [
            (1, "Ani", "working", "new", "Maju Jaya", None, None, 1),
            (2, "Budi", "searching", None, None, None, None, None),
            (4, "Dewi", "studying and trading", "old", "Maju", "Pendiri", "Seni", None),
        ],
    )


def test_submission_replaces_all_previous_ratings_and_choices(spark, loaded):
    warehouse = open_warehouse(spark, loaded)
    ratings_df = select_snapshot(
        warehouse, tables.RATINGS, ["id_alumni", "kode_field", "skor", "nama_prodi"]
    )
    assert_rows_equal(ratings_df, [(1, "r1", 5, "new"), (2, "r2", None, None)])
    assert_rows_equal(
        select_snapshot(warehouse, tables.CHOICES, ["id_alumni", "kode_field"]),
        [(4, "f1601")],
    )


def test_load_preserves_existing_rows_and_does_not_reuse_orphan_keys(
    spark, source, loaded
):
    before = open_warehouse(spark, source)
    after = open_warehouse(spark, loaded)
    new_snapshot = Calendar(after).latest
    assert new_snapshot == Snapshot(4, "2026-W07", "2026-02", "2026", LOAD_DATE)
    for fact in tables.FACTS:
        assert_results_equal(
            after[fact].where(F.col("id_waktu") != new_snapshot.key), before[fact]
        )
        assert after[fact].select(fact.key).distinct().count() == after[fact].count()


def test_load_writes_snapshot_to_its_own_partition(spark, loaded):
    ratings_df = open_warehouse(spark, loaded)[tables.RATINGS]
    assert {
        Path(path).parent.name for path in ratings_df.inputFiles() if loaded in path
    } == {"id_waktu=4"}


def test_submission_without_graduate_id_is_quarantined_and_not_loaded(spark, loaded):
    warehouse = open_warehouse(spark, loaded)
    assert_rows_equal(warehouse[tables.QUARANTINE].select("id_respons"), [(4,)])
    assert_rows_equal(
        warehouse[tables.EMPLOYERS].select("id_perusahaan"), [("E",), ("E",)]
    )


def test_load_is_atomic_and_idempotent(spark, source, loaded, target, monkeypatch):
    def raise_connection_error(load):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SnapshotLoad, "write_calendar_row", raise_connection_error)
        load_week(spark, source, target)
    assert not TableStore(spark, target).latest().tables

    expected = collect_warehouse_rows(spark, loaded)
    for _ in range(2):
        load_week(spark, source, target, LOAD_DATE)
        assert collect_warehouse_rows(spark, target) == expected


def test_next_load_carries_rows_forward_and_rejects_earlier_date(
    spark, source, loaded, target
):
    redelivered_df = open_warehouse(spark, source)[tables.SUBMISSIONS].where(
        "id_alumni IS NULL"
    )
    report = {
        row.table_name: row[1:]
        for row in load_week(
            spark, loaded, target, submissions=redelivered_df
        ).collect()
    }
    assert report["fact_outcome"] == (9, 3, 0, 12) and report["quarantine"] == (
        1,
        0,
        0,
        1,
    )

    warehouse = open_warehouse(spark, target)
    for fact in tables.FACTS:
        columns = [column for column in fact.columns[1:] if column != "id_waktu"]
        assert_results_equal(
            select_snapshot(warehouse, fact, columns, date(2026, 2, 16)),
            select_snapshot(warehouse, fact, columns),
        )
    with pytest.raises(ValueError, match="2026-02-16 is later"):
        load_week(spark, source, target, LOAD_DATE)


def test_get_max_keys_scans_only_new_parts(spark, source, target, monkeypatch):
    with working_copy(open_warehouse(spark, source), target) as txn:
        assert get_max_keys(txn, [tables.OUTCOMES, tables.CALENDAR]) == {
            tables.OUTCOMES: 6,
            tables.CALENDAR: 3,
        }
        txn.put(
            tables.OUTCOMES.name,
            "more",
            txn.read(tables.OUTCOMES.name).replace(6, 60, "id_fact"),
        )

    original_read, parts_read = Transaction.read, []
    monkeypatch.setattr(
        Transaction,
        "read",
        lambda txn, table, parts: parts_read.extend(parts)
        or original_read(txn, table, parts),
    )
    with TableStore(spark, target).edit() as txn:
        assert get_max_keys(txn, [tables.OUTCOMES, tables.CALENDAR]) == {
            tables.OUTCOMES: 60,
            tables.CALENDAR: 3,
        }
    assert parts_read == ["more"]


def test_rerun_overwrites_snapshot_after_fact_table_rewrite(spark, source, target):
    load_outcome_snapshot(spark, source, target)
    restate_wage_flags(spark, source, target)
    warehouse = open_warehouse(spark, source)
    corrected = warehouse.with_tables(
        {tables.SUBMISSIONS: warehouse[tables.SUBMISSIONS].where("id_alumni = 4")}
    )
    snapshot_df = load_outcome_snapshot(spark, corrected, target)
    assert_rows_equal(
        snapshot_df.select("id_alumni", "origin"),
        [(1, "carried"), (2, "carried"), (4, "submitted")],
    )

    target_warehouse = open_warehouse(spark, target)
    assert (
        target_warehouse[tables.CALENDAR].count(),
        target_warehouse[tables.OUTCOMES].count(),
    ) == (3, 9)


@pytest.mark.parametrize("job", [load_week, load_outcome_snapshot, rebuild_warehouse])
def test_load_requires_dated_snapshot(spark, folder_of, job):
    with pytest.raises(ValueError, match="no dated snapshot"):
        job(spark, folder_of({tables.CALENDAR: [{"minggu_snapshot": "2026-W06"}]}))


def test_snapshot_uses_iso_week_at_year_boundary():
    assert Snapshot.of(1, date(2025, 12, 29))[1:4] == ("2026-W01", "2025-12", "2025")


def test_rebuilt_warehouse_passes_quality_checks_after_incremental_load(
    spark, sample_folder, target
):
    rebuild_warehouse(spark, sample_folder, target)
    submissions_df = open_warehouse(spark, sample_folder)[tables.SUBMISSIONS]
    load_week(spark, target, target, submissions=submissions_df)

    warehouse = open_warehouse(spark, target)
    assert not any(
        row.orphan_rows or row.repeated_keys
        for row in check_star_keys(spark, warehouse).collect()
    )
    assert check_fact_grain(spark, warehouse).isEmpty()
    assert (
        check_version_history(spark, warehouse)
        .where("table_name <> 'dim_prodi'")
        .isEmpty()
    )
    for fact in tables.FACTS:
        assert (
            warehouse[fact].select(fact.key).distinct().count()
            == warehouse[fact].count()
        )
        # Reloading the same submissions must reproduce the last rebuilt snapshot.
        columns = [column for column in fact.columns[1:] if column != "id_waktu"]
        assert_results_equal(
            select_snapshot(warehouse, fact, columns, date(2026, 2, 16)),
            select_snapshot(warehouse, fact, columns),
        )


def files_by_snapshot(spark, folder: str, fact) -> dict[str, str]:
    return TableStore(spark, folder).latest().parts(fact.name)


@pytest.mark.parametrize("into", ["the same store", "another store"])
def test_weekly_load_after_outcome_only_load_carries_forward_ratings_and_choices(
    spark, source, loaded, target, tmp_path, into
):
    empty_df = open_warehouse(spark, source)[tables.SUBMISSIONS].limit(0)
    load_outcome_snapshot(
        spark,
        open_warehouse(spark, loaded).with_tables({tables.SUBMISSIONS: empty_df}),
        target,
    )
    final_target = target if into == "the same store" else str(tmp_path / "other")
    report_df = load_week(spark, target, final_target, submissions=empty_df)
    carried_counts = {row.table_name: row.rows_carried for row in report_df.collect()}
    assert [carried_counts[fact.name] for fact in tables.FACTS] == [3, 2, 1]
    ratings_df = select_snapshot(
        open_warehouse(spark, final_target),
        tables.RATINGS,
        ["id_alumni", "skor"],
        date(2026, 2, 23),
    )
    assert_rows_equal(ratings_df, [(1, 5), (2, None)])


def test_carried_forward_rows_are_shuffled_once(
    spark, source, target, as_if_large, monkeypatch
):
    original_numbering = weekly.number_as_they_lie
    plans = {}

    def capture_plan(df, key):
        plans[key] = df._jdf.queryExecution().executedPlan().toString()
        return original_numbering(df, key)

    monkeypatch.setattr(weekly, "number_as_they_lie", capture_plan)
    load_week(spark, source, target)
    # The second exchange shuffles the submitter IDs.
    assert [
        plan.count("Exchange hashpartitioning(id_alumni") for plan in plans.values()
    ] == [2, 2, 2]
    assert plans[tables.OUTCOMES.key].count("Exchange") == 2 and not any(
        "Window" in plan for plan in plans.values()
    )


def test_restatement_rewrites_only_changed_partitions_and_is_idempotent(
    spark, folder_of, target
):
    outcomes = [
        {"id_waktu": 1},
        {"id_waktu": 2},
        {"id_waktu": 2, "flag_above_ump": 1},
        {"id_waktu": 9},
        {},
    ]
    source = folder_of(
        {
            tables.CALENDAR: make_calendar_rows("2026-01-26", "2026-02-02"),
            tables.OUTCOMES: outcomes,
        }
    )
    import_warehouse(open_warehouse(spark, source), TableStore(spark, target))
    before = files_by_snapshot(spark, target, tables.OUTCOMES)

    assert_rows_equal(
        restate_wage_flags(spark, target, target), [(3, None, None, 1, None)]
    )
    after = files_by_snapshot(spark, target, tables.OUTCOMES)
    written_paths = set(Path(target).rglob("*"))
    assert [part for part in before if after[part] != before[part]] == ["id_waktu=2"]
    restated_df = open_warehouse(spark, target)[tables.OUTCOMES].select(
        "id_fact", "id_waktu", "flag_above_ump"
    )
    assert_rows_equal(
        restated_df,
        [(1, 1, None), (2, 2, None), (3, 2, None), (4, 9, None), (5, None, None)],
    )
    assert (
        restate_wage_flags(spark, target, target).isEmpty()
        and set(Path(target).rglob("*")) == written_paths
    )


def test_serving_copy_publishes_incrementally_and_reflects_graduate_updates(
    spark, source, target, tmp_path, settings
):
    def assert_serving_matches_target():
        for measure in ("responses", "rating_count", "choice_respondents"):
            assert_results_equal(
                *(
                    summarize(open_warehouse(spark, path), [measure], ["tahun_lulus"])
                    for path in (serving_path, target)
                )
            )

    serving_path = str(tmp_path / "serving")
    import_warehouse(open_warehouse(spark, source), TableStore(spark, target))
    publish_serving_copy(spark, target, serving_path)
    before = files_by_snapshot(spark, serving_path, tables.RATINGS)

    load_week(spark, source, target)
    with TableStore(spark, target).edit() as txn:
        cohort_expr = F.when(F.col("id_alumni") == 2, "2025")
        rewrite(
            txn,
            tables.GRADUATES,
            txn.read(tables.GRADUATES.name).withColumn("tahun_lulus", cohort_expr),
        )
    publish_serving_copy(spark, target, serving_path)
    assert (
        before.items() < files_by_snapshot(spark, serving_path, tables.RATINGS).items()
    )
    assert_serving_matches_target()

    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        publish_serving_copy(spark, target, serving_path)
    assert (
        not before.items()
        & files_by_snapshot(spark, serving_path, tables.RATINGS).items()
    )
    assert_serving_matches_target()


def test_rebuild_matches_incremental_loads_with_late_and_misdated_submissions(
    spark, folder_of, target
):
    def build_submission(
        response_id: int,
        graduate_id: int,
        answered_at: str,
        received_at: str,
        status_code: str,
        score: int,
    ) -> dict:
        answers = {
            "id_prodi": 501,
            "f8": {"kode": status_code},
            "take_home_pay": 10 * response_id,
            "r1": score,
            "f1601": response_id % 2,
        }
        return make_submission(
            response_id,
            graduate_id,
            answered_at,
            received_at=parse_utc_timestamp(received_at),
            **answers,
        )

    history = [
        build_submission(1, 1, "2026-02-03 08:00", "2026-02-03 09:00", "1", 5),
        build_submission(2, 2, "2062-02-03 08:00", "2026-02-08 23:59", "1", 4),
        build_submission(3, 1, "2025-11-01 08:00", "2026-02-09 00:00", "5", 1),
    ]
    source = folder_of(
        {table: rows for table, rows in ROWS.items() if not table.grows}
        | {tables.SUBMISSIONS: history}
    )
    submissions_df = open_warehouse(spark, source)[tables.SUBMISSIONS]
    load_week(spark, source, target, LOAD_DATE, submissions_df.where("id_respons < 3"))
    load_week(
        spark, source, target, date(2026, 2, 16), submissions_df.where("id_respons = 3")
    )

    expected = [
        (LOAD_DATE, None, "new", 2, 2, 0, 30, 2, 9, 1),
        (date(2026, 2, 16), None, "new", 1, 1, 0, 20, 1, 4, 0),
        (date(2026, 2, 16), None, "old", 1, 0, 0, 30, 1, 1, 1),
    ]
    assert_rows_equal(rebuild_warehouse(spark, source), expected)
    assert_rows_equal(compute_control_totals(open_warehouse(spark, target)), expected)
