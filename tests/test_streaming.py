"""Streaming views match the batch result regardless of arrival order or where the stream fails."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gradmart import Policy, TableStore, open_warehouse, tables
from gradmart.operators.parallel import run_concurrently
from gradmart.sources.files import SharedPath
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.parquet import table_path
from gradmart.sql_files import get_job_sql
from gradmart.streaming import jobs, views
from gradmart.streaming.arrivals import (
    STATE_BUCKETS,
    UntrackedSourceError,
    read_file_stream,
    replay,
)
from gradmart.streaming.live_table import STATE_SETTINGS, LiveTable
from tests.comparing import assert_rows_equal, assert_results_equal, run_sql
from tests.warehouses import generate_dirty_rows, make_submission, write_table

VIEWS = {
    views.LiveOutcomes: jobs.live_outcomes,
    views.LiveChoices: jobs.live_choices,
    views.LiveSubmissionCounts: jobs.live_submission_counts,
    views.LiveAnswers: jobs.live_answers,
    views.LiveAbsorption: jobs.live_absorption,
}


@pytest.fixture
def inbox(tmp_path) -> Path:
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


def write_input_batch(input_dir: Path, table, rows: list[dict]) -> None:
    write_table(input_dir / f"{len(list(input_dir.iterdir()))}.parquet", table, rows)


def catch_up(view, input_dir: Path):
    return view.catch_up(
        read_file_stream(
            view.warehouse.spark, str(input_dir), view.feeds_on, files_per_batch=1
        )
    )


@pytest.mark.parametrize("view", VIEWS, ids=lambda view: view.name)
def test_processes_exactly_once_despite_failures_before_and_after_commit(
    view, dirty, dirty_folder, inbox, target, monkeypatch
):
    original_create_text = SharedPath.create_text

    def fail_before_commit(path, text):
        raise ConnectionError

    def fail_after_commit(path, text):
        original_create_text(path, text)
        raise ConnectionError

    rows = generate_dirty_rows(seed=1)[view.feeds_on]
    for batch_rows, failing_commit in (
        (rows[0::3], fail_after_commit),
        (rows[1::3], fail_before_commit),
    ):
        write_input_batch(inbox, view.feeds_on, batch_rows)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(SharedPath, "create_text", failing_commit)
            catch_up(view(dirty, target), inbox)
    write_input_batch(inbox, view.feeds_on, rows[2::3])
    assert_results_equal(
        catch_up(view(dirty, target), inbox),
        run_sql(dirty_folder, get_job_sql(VIEWS[view])),
    )


def test_newer_submission_retracts_previous_and_stale_submission_is_ignored(
    dirty, inbox, target
):
    view = views.LiveAbsorption(dirty, target)
    first = make_submission(
        1, 7, "2026-02-03 08:00", id_prodi=501, f8={"kode": "1"}, take_home_pay=100
    )
    steps = [
        ([first], [(501, 1, 1, 1.0, 100.0)]),
        (
            [make_submission(2, 7, "2026-02-04 08:00", id_prodi=502, f8={"kode": "5"})],
            [(502, 1, 0, 0.0, None)],
        ),
        (
            [first, make_submission(3, 7, "2025-11-01 08:00", id_prodi=503)],
            [(502, 1, 0, 0.0, None)],
        ),
    ]
    for batch_rows, expected in steps:
        write_input_batch(inbox, tables.SUBMISSIONS, batch_rows)
        assert_rows_equal(catch_up(view, inbox), expected)


def test_submissions_without_a_graduate_are_quarantined_once(dirty, inbox, target):
    view = views.LiveAnswers(dirty, target)
    for _ in range(2):
        write_input_batch(
            inbox,
            tables.SUBMISSIONS,
            [make_submission(1, None, komentar="whole"), make_submission(2, 7)] * 2,
        )
    assert_rows_equal(
        catch_up(view, inbox).select("id_alumni", "submissions"), [(7, 1)]
    )
    assert_rows_equal(
        view.quarantine.read().select("id_respons", "komentar"), [(1, "whole")]
    )
    assert not any(dirty.spark.conf.get(setting, None) for setting in STATE_SETTINGS)


def test_upserts_survive_compaction(spark, target):
    table = LiveTable(spark, target, "latest", ["id"], compact_after=2)
    for batch_id in range(6):
        with table.store.edit() as transaction:
            table.upsert(
                transaction,
                spark.range(batch_id, batch_id + 3).withColumn(
                    "value", F.lit(batch_id)
                ),
                batch_id,
            )
        assert len(table.store.latest().parts("latest")) <= 2
        assert_rows_equal(
            table.read(), [(key, min(key, batch_id)) for key in range(batch_id + 3)]
        )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_splits_table_into_micro_batches(spark, dirty, tmp_path, files):
    dirty[tables.SUBMISSIONS].repartition(files).write.parquet(
        table_path(str(tmp_path), tables.SUBMISSIONS)
    )
    warehouse = open_warehouse(spark, str(tmp_path))
    (query,) = views.LiveSubmissionCounts(warehouse).follow(
        replay(warehouse, tables.SUBMISSIONS, batches=3)
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (
        len(batch_sizes) == 3 and sum(batch_sizes) == dirty[tables.SUBMISSIONS].count()
    )


def test_failed_replay_resumes_from_checkpoint(
    spark, dirty, dirty_folder, target, monkeypatch
):
    original_upsert = LiveTable.upsert
    attempted_batch_ids = []

    def fail_once(table, transaction, changes_df, batch_id):
        attempted_batch_ids.append(batch_id)
        if attempted_batch_ids == [0, 1]:
            raise ConnectionError
        return original_upsert(table, transaction, changes_df, batch_id)

    monkeypatch.setattr(LiveTable, "upsert", fail_once)
    with pytest.raises(StreamingQueryException):
        jobs.live_outcomes(spark, dirty, target)
    assert_results_equal(
        jobs.live_outcomes(spark, dirty, target),
        run_sql(dirty_folder, get_job_sql(jobs.live_outcomes)),
    )
    assert attempted_batch_ids == [0, 1, 1, 2]


def test_local_mode_state_partitions_match_core_count_unless_configured(
    spark, dirty_folder, inbox
):
    write_input_batch(inbox, tables.OUTCOMES, [{}])
    default_session = spark.newSession()
    configured_session = spark.newSession()
    default_session.conf.unset("spark.sql.shuffle.partitions")
    configured_session.conf.set("spark.sql.shuffle.partitions", "3")
    for session, expected in (
        (default_session, spark.sparkContext.defaultParallelism),
        (configured_session, 3),
    ):
        view = views.LiveOutcomes(open_warehouse(session, dirty_folder))
        (query,) = view.follow(read_file_stream(session, str(inbox), tables.OUTCOMES))
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numShufflePartitions == expected


@pytest.mark.parametrize("view", VIEWS, ids=lambda view: view.name)
def test_view_ingests_new_file_regardless_of_source_file_count(
    spark, view, dirty_folder, tmp_path
):
    def run_append_and_rerun(num_files: int):
        source_dir = tmp_path / f"{num_files} files"
        rows = generate_dirty_rows(seed=1)[view.feeds_on]
        (input_dir := Path(table_path(str(source_dir), view.feeds_on))).mkdir(
            parents=True
        )
        for table in set(Path(dirty_folder).iterdir()) - {
            Path(dirty_folder) / input_dir.name
        }:
            (source_dir / table.name).symlink_to(table)
        for file_index in range(num_files):
            write_input_batch(
                input_dir, view.feeds_on, rows[file_index :: num_files + 1]
            )
        VIEWS[view](spark, str(source_dir), str(source_dir / "views"))
        write_input_batch(input_dir, view.feeds_on, rows[num_files :: num_files + 1])
        return VIEWS[view](spark, str(source_dir), str(source_dir / "views"))

    for result_df in run_concurrently(
        spark, [partial(run_append_and_rerun, num_files) for num_files in (1, 2, 3)]
    ):
        assert_results_equal(result_df, run_sql(dirty_folder, get_job_sql(VIEWS[view])))


def test_view_ingests_new_store_part_and_rejects_overwritten_table(
    spark, dirty, tmp_path, target
):
    store = TableStore(spark, str(tmp_path / "source"))
    table_name = tables.SUBMISSIONS.name
    for part, expected in enumerate([30, 60]):
        with store.edit() as transaction:
            transaction.put(
                table_name,
                str(part),
                dirty[tables.SUBMISSIONS].where(F.col("id_respons") % 2 == part),
            )
        counts_df = jobs.live_submission_counts(spark, store.root, target)
        assert sum(row.submissions for row in counts_df.collect()) == expected
    with store.edit() as transaction:
        transaction.replace(table_name, transaction.read(table_name))
    with pytest.raises(UntrackedSourceError, match="changed or gone"):
        jobs.live_submission_counts(spark, store.root, target)


def test_in_memory_source_can_be_replayed_only_once(spark, dirty, target):
    in_memory = dirty.with_tables(
        {
            tables.CHOICES: create_local_dataframe(
                spark, [(1,) * 5], tables.CHOICES.schema
            )
        }
    )
    replay(in_memory, tables.CHOICES, target)
    with pytest.raises(UntrackedSourceError, match="not made of files"):
        replay(in_memory, tables.CHOICES, target)


def test_small_batch_updates_only_affected_graduates_regardless_of_file_age(
    dirty, inbox, target
):
    view = views.LiveAbsorption(dirty, target)
    programme_id = 2**60 + 1
    write_input_batch(
        inbox,
        tables.SUBMISSIONS,
        [
            make_submission(key, key, id_prodi=programme_id if key else None)
            for key in range(50)
        ],
    )
    catch_up(view, inbox)
    write_input_batch(
        inbox, tables.SUBMISSIONS, [make_submission(99, 7, f8={"kode": "1"})]
    )
    os.utime(inbox / "1.parquet", (10**9, 10**9))
    (query,) = view.follow(
        read_file_stream(dirty.spark, str(inbox), tables.SUBMISSIONS)
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated, view.table.read().count()) == (
        50,
        1,
        2,
    )
    assert_rows_equal(
        view.read(), [(programme_id, 48, 0, 0.0, None), (None, 2, 1, 0.5, None)]
    )
    with pytest.raises(FileNotFoundError):
        views.LiveAbsorption(dirty.under(Policy(absorbed=("4",))), target).read()


def test_graduates_in_same_state_bucket_are_updated_independently(dirty, inbox, target):
    view = views.LiveAbsorption(dirty, target)
    id_a, id_b, id_c, id_d = (5 + step * STATE_BUCKETS for step in (-1, 0, 1, 2**48))
    write_input_batch(
        inbox,
        tables.SUBMISSIONS,
        [
            make_submission(*ids, id_prodi=1)
            for ids in enumerate([id_a, id_b, id_c], 11)
        ],
    )
    catch_up(view, inbox)
    newer, stale, inserted = (
        make_submission(*ids, id_prodi=2, f8={"kode": "1"})
        for ids in ((21, id_a), (1, id_b), (22, id_d))
    )
    write_input_batch(
        inbox,
        tables.SUBMISSIONS,
        [newer, stale, inserted, make_submission(13, id_c, id_prodi=1)],
    )
    (query,) = view.follow(
        read_file_stream(dirty.spark, str(inbox), tables.SUBMISSIONS)
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (1, 1)
    assert_rows_equal(view.read(), [(1, 2, 0, 0.0, None), (2, 2, 2, 1.0, None)])


def test_compaction_skips_large_parts(spark, target):
    table = LiveTable(spark, target, "latest", ["id"], compact_after=2)
    for batch_id, num_rows in enumerate([50_000, 1, 2, 1]):
        with table.store.edit() as transaction:
            table.upsert(
                transaction,
                spark.range(num_rows, numPartitions=1).withColumn(
                    "value", F.lit(batch_id)
                ),
                batch_id,
            )
        if not batch_id:
            large_part_files = set(table.read().inputFiles())
    assert large_part_files < set(table.read().inputFiles())
    assert_rows_equal(table.read().where("id < 3"), [(0, 3), (1, 2), (2, 0)])
