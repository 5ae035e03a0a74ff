"""Live views retract corrected, deleted or relabelled facts. All test data is synthetic."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gradmart import TableStore, open_warehouse, summarize, tables
from gradmart.loading.wages import restate_wage_flags
from gradmart.loading.working_copy import working_copy
from gradmart.operators.filters import compare
from gradmart.operators.measures import count_distinct, total
from gradmart.operators.parallel import run_concurrently
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.parquet import table_path
from gradmart.streaming import jobs
from gradmart.streaming.change_feed import replay_changes
from gradmart.streaming.live_table import LIVE_ROWS, LiveTable
from gradmart.streaming.views import LiveChoices, LiveOutcomes, LivePay, LiveRatings
from tests.comparing import assert_rows_equal, assert_results_equal
from tests.warehouses import make_calendar_rows, generate_dirty_rows, write_table


def test_view_resumes_after_restatement_and_matches_batch(
    spark, dirty, target, tmp_path
):
    with working_copy(dirty, target):
        views_path = str(tmp_path / "views")
    jobs.live_outcomes(spark, target, views_path)
    restated_count = restate_wage_flags(spark, target, target).count()
    resumed_df = jobs.live_outcomes(spark, target, views_path)
    view = LiveOutcomes(open_warehouse(spark, target), views_path)
    assert_results_equal(
        resumed_df, summarize(view.warehouse, view.measures, view.keys)
    )
    assert (
        sum(row.taken_back for row in view.table.read().collect()) == restated_count > 0
    )
    version = view.table.store.latest().number
    view.fill()
    assert view.table.store.latest().number == version


def test_retracted_values_are_removed_from_aggregates(spark, dirty, target, tmp_path):
    measures = [
        "responses",
        "pay_min",
        "pay_max",
        "job_wait_max",
        total("pay_total", "take_home_pay"),
    ]
    view = LiveOutcomes(dirty, target, measures, by=["id_waktu"])
    input_path = str(tmp_path / "inbox")
    schema = "id_waktu long, take_home_pay long, masa_tunggu_bekerja long, sign int"
    batches = [
        (
            [
                (None, 1, 7, 1),
                (None, 1, 2, 1),
                (None, 5, 3, 1),
                (None, 9, 1, 1),
                (2, 4, 4, 1),
            ],
            [(None, 4, 1, 9, 7, 16)],
        ),
        (
            [(None, 1, 7, -1), (None, 9, 1, -1), (None, 0, 0, 1), (None, 0, 0, -1)],
            [(None, 2, 1, 5, 3, 6)],
        ),
        (
            [(None, 1, 2, -1), (None, 5, 3, -1), (None, None, 1, 1)],
            [(None, 1, None, None, 1, None)],
        ),
        ([(None, None, 1, -1)], []),
    ]
    for changes, expected in batches:
        create_local_dataframe(spark, changes, schema).coalesce(1).write.mode(
            "append"
        ).parquet(input_path)
        assert_rows_equal(
            view.catch_up(spark.readStream.schema(schema).parquet(input_path)),
            [*expected, (2, 1, 4, 4, 4, 4)],
        )


def test_distinct_counts_stay_exact_when_retraction_precedes_insert(
    spark, dirty, target, tmp_path
):
    well_paid = count_distinct(
        "well_paid", "id_alumni", [compare("take_home_pay", ">", 4)]
    )
    view = LiveOutcomes(
        dirty, target, ["graduates", well_paid, "pay_max"], ["id_waktu"]
    )
    input_path = str(tmp_path / "in")
    schema = "id_waktu long, id_alumni long, take_home_pay long, sign int"
    batches = [
        (
            [(None, 7, 5, 1), (None, 7, 1, 1), (None, None, 2, 1), (2, 8, 9, 1)],
            [(None, 1, 1, 5), (2, 1, 1, 9)],
        ),
        ([(None, 7, 5, -1), (None, 2**62, 1, 1), (2, 6, 3, -1)], [(None, 2, 0, 2)]),
        (
            [(None, 7, 1, -1), (None, 2**62, 1, 1), (2, 6, 3, 1)],
            [(None, 1, 0, 2), (2, 1, 1, 9)],
        ),
        ([(None, 7, 5, 1), (2, 8, 9, 1)], [(None, 2, 1, 5), (2, 1, 1, 9)]),
    ]
    for changes, expected in batches:
        create_local_dataframe(spark, changes, schema).coalesce(1).write.mode(
            "append"
        ).parquet(input_path)
        assert_rows_equal(
            view.catch_up(spark.readStream.schema(schema).parquet(input_path)), expected
        )


def test_append_only_stream_does_not_read_stored_graduates(dirty, target, monkeypatch):
    original_read, tables_read = LiveTable.read, set()

    def record_read(table, *args, **kwargs):
        tables_read.add(table.name)
        return original_read(table, *args, **kwargs)

    monkeypatch.setattr(LiveTable, "read", record_read)
    view = LiveChoices(dirty, target)
    assert_results_equal(view.fill(), summarize(dirty, view.measures, view.keys))
    assert tables_read == {view.table.name}


def test_all_fact_views_match_batch_after_fact_and_dimension_changes(
    spark, dirty, folder_of, target
):
    rows = generate_dirty_rows(seed=1)
    other_rows = generate_dirty_rows(seed=2)
    updated_rows = rows | {
        table: other_rows[table]
        for table in (tables.PROGRAMMES, tables.GRADUATES, tables.QUESTIONNAIRE)
    }
    new_labels = {"minggu_snapshot": "2030-W01", "bulan_snapshot": "2030-01"}
    calendar_rows = [
        load | new_labels if load["id_waktu"] == 2 else load
        for load in rows[tables.CALENDAR]
        if load["id_waktu"] != 3
    ]
    updated_rows[tables.CALENDAR] = [*calendar_rows, {"id_waktu": 9, **new_labels}]
    for fact in tables.FACTS:
        updated_rows[fact] = [
            row for row in rows[fact] if row["id_waktu"] != 1 or row[fact.key] % 2
        ]
    updated_warehouse = open_warehouse(spark, folder_of(updated_rows))

    def assert_view_matches_batch(view_cls) -> None:
        for warehouse in (dirty, updated_warehouse):
            view = view_cls(warehouse, target, by=[*view_cls.keys, "tahun_lulus"])
            result_df = view.fill()
        assert_results_equal(
            result_df, summarize(updated_warehouse, view.measures, view.keys)
        )

    run_concurrently(
        spark,
        [
            partial(assert_view_matches_batch, view_cls)
            for view_cls in (LiveOutcomes, LiveRatings, LiveChoices)
        ],
    )


def test_change_feed_reemits_only_relabelled_rows_and_retracts_old_labels(
    spark, folder_of, target
):
    outcomes = [
        {"id_waktu": load_id, "id_alumni": graduate_id}
        for load_id in (1, 2)
        for graduate_id in (1, 2)
    ]
    base_rows = {
        tables.CALENDAR: make_calendar_rows("2026-01-26", "2026-02-02"),
        tables.OUTCOMES: outcomes,
    }

    def emit_changes(*cohorts: str | None):
        source = open_warehouse(
            spark,
            folder_of(
                base_rows | {tables.GRADUATES: [{"tahun_lulus": c} for c in cohorts]}
            ),
        )
        stream = replay_changes(
            source, tables.OUTCOMES, target, members=["tahun_lulus"]
        )
        latest_batch = TableStore(spark, target).latest().notes["deliveries"][-1]
        return (
            spark.read.schema(stream.schema)
            .parquet(f"{target}/{latest_batch}")
            .select("id_fact", "tahun_lulus", "sign")
        )

    assert emit_changes("2020", "2021", "2022").count() == 4
    assert_rows_equal(
        emit_changes("2020", None, "2022"),
        [(2, "2021", -1), (4, "2021", -1), (2, None, 1), (4, None, 1)],
    )
    assert_rows_equal(emit_changes("2020", None, "2023"), [])
    with pytest.raises(ValueError, match="other members"):
        replay_changes(
            open_warehouse(spark, folder_of(base_rows)),
            tables.OUTCOMES,
            target,
            members=["jenjang"],
        )


def test_in_place_file_correction_is_applied_after_failure_and_restart(
    spark, folder_of, target, monkeypatch
):
    outcomes = [{"id_waktu": 1, "take_home_pay": 900}, {"id_waktu": 2}]
    source = folder_of(
        {
            tables.CALENDAR: make_calendar_rows("2026-01-26", "2026-02-02"),
            tables.OUTCOMES: outcomes,
        }
    )
    LivePay(open_warehouse(spark, source), target).fill()
    write_table(
        table_path(source, tables.OUTCOMES),
        tables.OUTCOMES,
        [{"id_waktu": 1, "take_home_pay": 9}],
    )

    original_upsert = LiveTable.upsert

    def fail_on_second_batch(table, transaction, changes, batch_id):
        if batch_id == 3:
            raise ConnectionError
        return original_upsert(table, transaction, changes, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveTable, "upsert", fail_on_second_batch)
        LivePay(open_warehouse(spark, source), target).fill()
    result_df = LivePay(open_warehouse(spark, source), target).fill()
    assert_rows_equal(
        result_df.select("minggu_snapshot", "responses", "pay_max", "taken_back"),
        [("2026-W05", 1, 9, 1)],
    )


def test_deleted_key_stays_deleted_and_is_purged_by_full_compaction(spark, target):
    table = LiveTable(spark, target, "groups", ["id"], compact_after=2)
    for batch_id, (key_count, row_count) in enumerate([(3, 1), (2, 0), (1, 4)]):
        with table.store.edit() as transaction:
            table.upsert(
                transaction,
                spark.range(key_count, numPartitions=1).withColumn(
                    LIVE_ROWS, F.lit(row_count)
                ),
                batch_id,
            )
    assert_rows_equal(table.read(), [(0, 4), (2, 1)])
    assert table.store.read("groups").count() == 2
