"""Tests that bucketed and serving copies match their source, and that warehouses are compared by content."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from gradmart import (
    TableStore,
    equals,
    label,
    open_warehouse,
    scoped,
    summarize,
    tables,
)
from gradmart.loading.bucketed import publish_bucketed_copy
from gradmart.loading.serving import refresh_serving_copy
from gradmart.loading.weekly import load_week
from gradmart.model.dimensions import get_joinable_dimensions
from gradmart.operators.parallel import run_concurrently
from gradmart.quality.comparison import compare_warehouses
from gradmart.reports.exports import export_ratings
from gradmart.rollups import definitions
from gradmart.rollups.refresh import update_rollups
from gradmart.sources.files import SharedPath
from tests.comparing import assert_rows_equal, assert_results_equal
from tests.test_plans import max_partition_fraction, get_query_plan
from tests.warehouses import LARGE_DATA_SETTINGS, make_calendar_rows

# All rows written by these tests are synthetic.
LOADS = make_calendar_rows("2026-01-26", "2026-02-02")
FIRST, SECOND = (load["tanggal_refresh"] for load in LOADS)


@pytest.fixture(scope="module")
def bucketed(spark, dirty_folder, tmp_path_factory):
    """Publish a bucketed copy and open it in a new session with broadcast joins disabled."""
    folder = str(tmp_path_factory.mktemp("copies") / "it's bucketed")
    session = spark.newSession()
    publish_bucketed_copy(open_warehouse(spark, dirty_folder), folder, buckets=3)
    for key, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(key, value)
    return open_warehouse(session, folder)


def get_shuffle_keys(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(r"hashpartitioning\((.*)\)", get_query_plan(df))),
        )
    )


def test_cohort_query_shuffles_only_on_grouping_key(bucketed, dirty):
    request = (
        ["rating_avg", "rating_count"],
        ["tahun_lulus"],
        [equals("minggu_snapshot", "2025-W50")],
    )
    result_df = summarize(bucketed, *request)
    assert get_shuffle_keys(result_df) == {
        "tahun_lulus"
    } and "Broadcast" not in get_query_plan(result_df)
    assert re.search(
        r"PartitionFilters: \[load_folder#\d+ IN", get_query_plan(result_df)
    )
    assert not get_shuffle_keys(
        label(bucketed, bucketed[tables.RATINGS], ["skor", "nim", "graduate_sk"])
    )
    assert_results_equal(result_df, summarize(dirty, *request))


def test_bucketed_copy_matches_source_for_rollups_exports_and_scoped_queries(
    bucketed, dirty, target
):
    def query_as_principal(warehouse):
        return summarize(
            scoped(warehouse, {"head": [("jenjang", "D3")]}, "head"),
            ["graduates"],
            ["nama"],
        )

    def query_without_graduates(warehouse):
        without_graduates = warehouse.with_tables(
            {tables.GRADUATES: warehouse[tables.GRADUATES].limit(0)}
        )
        return summarize(without_graduates, ["choice_count"], ["tahun_lulus"])

    def build_scores_rollup(warehouse):
        (rollup,) = update_rollups(
            warehouse, f"{target}/{id(warehouse)}", [definitions.SCORES]
        )
        return rollup.rows()

    def run_export(warehouse):
        return export_ratings(warehouse.spark, warehouse)

    def assert_matches_source(query) -> None:
        assert_results_equal(query(bucketed), query(dirty))

    queries = [
        query_as_principal,
        query_without_graduates,
        build_scores_rollup,
        run_export,
        lambda warehouse: warehouse[tables.GRADUATES],
    ]
    run_concurrently(
        dirty.spark, [partial(assert_matches_source, query) for query in queries]
    )
    with pytest.raises(ValueError, match="bucketed copy"):
        load_week(dirty.spark, dirty, bucketed.edition.root)


def test_distributes_skewed_and_null_keys_and_rebuckets_only_changed_loads(
    spark, folder_of, target
):
    def make_source(cohort: str, score: int):
        graduate_id = F.expr("CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END")
        load_id = F.when(F.col("id") < 60_000, 1).otherwise(2).cast("long")
        ratings_df = spark.range(60_010).select(
            "id", "id", graduate_id, load_id, "id", F.when(load_id == 2, score)
        )
        folder = folder_of(
            {tables.CALENDAR: LOADS, tables.GRADUATES: [{"tahun_lulus": cohort}]}
        )
        return open_warehouse(spark, folder).with_tables(
            {tables.RATINGS: ratings_df.toDF(*tables.RATINGS.columns)}
        )

    first_copy, second_copy = (
        publish_bucketed_copy(make_source(*args), target)
        for args in (("2024", 1), ("2025", 5))
    )
    before, after = (
        copy.edition.parts(tables.RATINGS.name) for copy in (first_copy, second_copy)
    )
    assert [
        partition for partition in after if after[partition] != before[partition]
    ] == ["load_folder=2"]
    assert (
        max_partition_fraction(
            label(second_copy, second_copy[tables.RATINGS], ["tahun_lulus"])
        )
        < 1 / 4
    )
    totals_df = summarize(second_copy, ["rating_count", "rating_sum"], ["tahun_lulus"])
    assert_rows_equal(totals_df, [("2025", 20_004, 20), (None, 40_006, 30)])
    assert summarize(second_copy, ["responses"], ["tahun_lulus"]).isEmpty()


def test_serving_refresh_writes_only_changed_loads_and_counts_relabelled_rows(
    spark, folder_of, target, monkeypatch
):
    def publish(cohort: str, outcomes: list[dict]):
        rows = {
            tables.CALENDAR: LOADS,
            tables.GRADUATES: [{"tahun_lulus": cohort}],
            tables.OUTCOMES: outcomes,
        }
        totals_df = refresh_serving_copy(open_warehouse(spark, folder_of(rows)), target)
        return totals_df.select(
            "tanggal_refresh",
            "tahun_lulus",
            "fact_rows",
            "written_rows",
            "relabelled_rows",
        )

    def raise_connection_error(path, text):
        raise ConnectionError

    week1_row = {"id_alumni": 1, "id_waktu": 1}
    week2_row = {"id_alumni": 1, "id_waktu": 2}
    assert_rows_equal(
        publish("2024", [week1_row, week2_row]),
        [(FIRST, "2024", 1, 1, 0), (SECOND, "2024", 1, 1, 0)],
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SharedPath, "create_text", raise_connection_error)
        publish("2025", [week1_row, week2_row, week2_row])
    assert_rows_equal(
        summarize(open_warehouse(spark, target), ["responses"], ["tahun_lulus"]),
        [("2024", 2)],
    )

    assert_rows_equal(
        publish("2025", [week1_row, week2_row, week2_row]),
        [(FIRST, "2025", 1, 0, 1), (SECOND, "2025", 2, 2, 1)],
    )
    partitions = TableStore(spark, target).latest().parts(tables.OUTCOMES.name)
    assert_rows_equal(publish("2025", [week1_row]), [(FIRST, "2025", 1, 0, 0)])
    assert (
        TableStore(spark, target).latest().parts(tables.OUTCOMES.name).items()
        < partitions.items()
    )
    result_df = summarize(open_warehouse(spark, target), ["responses"], ["tahun_lulus"])
    assert not any(tables.GRADUATES.name in path for path in result_df.inputFiles())


def test_comparison_ignores_renumbered_surrogate_keys(dirty):
    def renumber_keys(table):
        foreign_keys = (
            [
                dimension.foreign_key
                for dimension in get_joinable_dimensions(table.columns)
            ]
            if table in tables.FACTS
            else []
        )
        return dirty[table].withColumns(
            {key: 7 - F.col(key) for key in {table.key, *foreign_keys} - {"id_alumni"}}
        )

    assert compare_warehouses(dirty, dirty.derived(renumber_keys)).isEmpty()


def test_comparison_distinguishes_difference_types(spark, folder_of):
    def make_warehouse(programmes: list[str | None], ratings: list[tuple]):
        rows = [
            dict(zip(["id_alumni", "prodi_sk", "skor"], rating), id_waktu=1)
            for rating in ratings
        ]
        dimensions = {
            tables.CALENDAR: LOADS,
            tables.PROGRAMMES: [{"nama_prodi": name} for name in programmes],
        }
        return open_warehouse(spark, folder_of(dimensions | {tables.RATINGS: rows}))

    stored_ratings = [
        (1, 1, 5),
        (1, 1, 5),
        (2, 1, 4),
        (3, 1, 1),
        (3, 2, 2),
        (4, 3, 1),
        (None, 1, 1),
    ]
    stored = make_warehouse(["A", "B", None], stored_ratings)
    rebuilt = make_warehouse(
        ["B", "A", "A"], [(1, 3, 5), (2, 1, None), (3, 2, 2), (3, 1, 1), (4, 99, 1)]
    )
    assert_rows_equal(
        compare_warehouses(stored, rebuilt).drop("fact_table"),
        [
            (FIRST, 1, 1, 1, 0, ""),
            (FIRST, 2, 0, 1, 1, "prodi_sk,skor"),
            (FIRST, 3, 0, 2, 2, ""),
            (
                FIRST,
                None,
                0,
                1,
                0,
                "id_alumni,id_indikator_evaluasi,id_waktu,prodi_sk,skor",
            ),
        ],
    )
