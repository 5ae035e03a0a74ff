"""Tests for warehouse sources (Parquet, database and catalog) and the table store."""

from pathlib import Path
from shutil import copytree
from types import SimpleNamespace
from urllib.parse import urlparse
from zipfile import ZipFile

import pytest
from pyspark.sql import functions as F

from gradmart import TableStore, Warehouse, open_warehouse, tables
from gradmart.reports.exports import export_choices, read_week
from gradmart.sources.parquet import read_parquet
from gradmart.sources.schema_check import SchemaDriftError
from gradmart.sources.scratch import shared_folder
from gradmart.sources.shipping import ship_library
from tests.comparing import assert_rows_equal, assert_results_equal


@pytest.mark.parametrize(
    "table, drift, complaint",
    [
        (
            tables.OUTCOMES,
            lambda df: df.drop("take_home_pay"),
            "fact_outcome.take_home_pay is missing",
        ),
        (
            tables.GRADUATES,
            lambda df: df.withColumn("nim", F.lit(7)),
            "dim_alumni.nim is int but is declared",
        ),
        (
            tables.SUBMISSIONS,
            lambda df: df.withColumn("f8", df["f8"].dropFields("kode")),
            "raw_responses.f8.kode is missing",
        ),
    ],
)
def test_schema_drift_error_includes_table_and_column(
    spark, dirty, target, table, drift, complaint
):
    drift(dirty[table]).write.parquet(target)
    with pytest.raises(SchemaDriftError, match=complaint):
        read_parquet(spark, target, table)


def test_detects_schema_drift_after_table_overwrite(spark, dirty, target):
    dirty[tables.WAGES].write.parquet(target)
    read_parquet(spark, target, tables.WAGES)
    dirty[tables.WAGES].drop("tahun").write.mode("overwrite").parquet(target)
    with pytest.raises(SchemaDriftError):
        read_parquet(spark, target, tables.WAGES)


def test_schema_validation_allows_extra_columns_and_partitioned_tables(
    spark, dirty, target
):
    outcomes_df = dirty[tables.OUTCOMES].where("id_waktu < 4 OR id_waktu IS NULL")
    outcomes_df.withColumn("loaded_by", F.lit("night job")).write.partitionBy(
        "id_waktu"
    ).parquet(target)
    result_df = read_parquet(spark, target, tables.OUTCOMES)
    assert result_df.schema == tables.OUTCOMES.schema
    assert_results_equal(result_df, outcomes_df)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dim_ump"):
        open_warehouse(spark, str(tmp_path))[tables.WAGES]


def test_sql_resolves_tables_without_modifying_session_views(spark, dirty):
    statement = "WITH loads AS (SELECT * FROM DIM_WAKTU) SELECT '{x}' AS text, count(*) FROM loads -- all of them"
    assert_rows_equal(dirty.sql(statement), [("{x}", 8)])
    assert_rows_equal(dirty.sql("SELECT 1;"), [(1,)])
    assert not spark.catalog.tableExists("dim_waktu")


def test_reads_warehouse_from_catalog(spark, dirty):
    dirty[tables.WAGES].withColumn("note", F.lit(1)).createOrReplaceGlobalTempView(
        tables.WAGES.name
    )
    assert_results_equal(
        Warehouse.from_catalog(spark, "global_temp")[tables.WAGES], dirty[tables.WAGES]
    )


def test_store_commits_are_atomic(spark, target):
    store = TableStore(spark, target)
    with store.edit() as transaction:
        transaction.replace("left", spark.range(1))
    first_version = store.latest()

    with pytest.raises(ConnectionError), store.edit() as transaction:
        transaction.replace("left", spark.range(2))
        transaction.notes["step"] = "stopped"
        raise ConnectionError
    assert store.read("left").count() == 1 and not store.latest().notes

    with store.edit() as transaction:
        transaction.replace("left", spark.range(3))
        transaction.replace("right", spark.range(3))
        assert transaction.read("left").count() == 3
        assert store.read("left").count() == 1 and "right" not in store.latest()
    assert store.read("left").count() == store.read("right").count() == 3
    assert first_version.read("left").count() == 1


def test_put_overwrites_only_matching_partition_and_store_can_be_copied(
    spark, target, tmp_path
):
    store = TableStore(spark, target)
    for partition, value in [("monday", 1), ("tuesday", 2), ("monday", 3)]:
        with store.edit() as transaction:
            transaction.put("numbers", partition, spark.range(value, value + 1))
    assert_rows_equal(
        TableStore(spark, copytree(target, tmp_path / "copy")).read("numbers"),
        [(2,), (3,)],
    )


def test_store_finds_latest_version_and_skips_no_op_commits(spark, target):
    store = TableStore(spark, target)
    for version in [*range(1, 20), 19]:
        with store.edit() as transaction:
            transaction.notes["number"] = version
        assert (store.latest().number, store.latest().notes) == (
            version,
            {"number": version},
        )


def test_rejects_conflicting_concurrent_commit(spark, target):
    store = TableStore(spark, target)
    with pytest.raises(FileExistsError), store.edit() as slow_writer:
        with store.edit() as fast_writer:
            fast_writer.notes["writer"] = "fast"
        slow_writer.notes["writer"] = "slow"
    assert store.latest().notes == {"writer": "fast"}


def test_read_week_scans_only_matching_export_partition(spark, sample_folder, target):
    exported_df = export_choices(spark, sample_folder, target)
    week_df = read_week(TableStore(spark, target), "choices", "2025-W50")
    assert_results_equal(week_df, exported_df.where("minggu_snapshot = '2025-W50'"))
    scanned_files = week_df.select(F.input_file_name()).distinct().collect()
    assert {Path(path).parent.name for (path,) in scanned_files} == {"week=2025-W50"}


def test_export_round_trips_weeks_that_are_invalid_directory_names(
    spark, folder_of, target
):
    weeks = ["", "x" * 400, "minggu ke-５"]
    rows = {
        tables.CALENDAR: [{"minggu_snapshot": week} for week in weeks],
        tables.CHOICES: [{"id_waktu": key} for key in (1, 2, 3, None)],
    }
    assert export_choices(spark, folder_of(rows), target).count() == 4
    for key, week in enumerate(weeks, start=1):
        assert_rows_equal(
            read_week(TableStore(spark, target), "choices", week).select(
                "id_multi_select"
            ),
            [(key,)],
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session({}))


def test_ships_library_to_executors_once(spark):
    for session in (spark, spark.newSession()):
        ship_library(session)
    (archive_uri,) = [
        file for file in spark.sparkContext.listFiles if "/library-" in file
    ]
    with ZipFile(urlparse(archive_uri).path) as archive:
        assert "gradmart/sources/shipping.py" in archive.namelist()
