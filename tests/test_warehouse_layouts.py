"""Alternative warehouse layouts (split questionnaire and serving copy) return the same query results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gradmart import Export, Warehouse, label, open_warehouse, scoped, summarize, tables
from gradmart.loading.dimensions import load_graduates
from gradmart.loading.serving import publish_serving_copy
from gradmart.quality.links import summarize_questionnaire_references
from gradmart.rollups.definitions import BY_EMPLOYER, MAIN_ROLLUP, REASONS, SCORES
from gradmart.sources.parquet import table_path
from gradmart.sources.schema_check import SchemaDriftError
from gradmart.sources.split_questionnaire import SPLIT_TABLES, with_merged_questionnaire
from tests.comparing import assert_rows_equal, assert_results_equal, sorted_rows
from tests.warehouses import write_table


def test_merges_split_questionnaire_tables_with_overlapping_keys(spark, folder_of):
    outcome = {
        "status_alumni_sk": 1,
        "kesesuaian_bidang_sk": 1,
        "kesesuaian_level_sk": 1,
    }
    orphan = {
        "status_alumni_sk": 2,
        "kesesuaian_bidang_sk": 0,
        "kesesuaian_level_sk": -1,
    }
    warehouse_dir = folder_of(
        {
            tables.OUTCOMES: [outcome, orphan, {}],
            tables.RATINGS: [{"id_indikator_evaluasi": 1}],
        }
    )
    items = {
        "status": (1, "1:f8:1", "working"),
        "bidang": (1, "1:f14:2", "close"),
        "level": (1, "1:f15:1", "equal"),
        "indikator": (1, "r1", "Ethics", "Kompetensi_A", "range", "ethics"),
    }
    for kind, table in SPLIT_TABLES.items():
        write_table(
            table_path(warehouse_dir, table),
            table,
            [dict(zip(table.columns, items[kind]))],
        )

    warehouse = with_merged_questionnaire(open_warehouse(spark, warehouse_dir))
    assert (
        warehouse[tables.QUESTIONNAIRE].dtypes
        == open_warehouse(spark, warehouse_dir)[tables.QUESTIONNAIRE].dtypes
    )
    assert_rows_equal(
        summarize(
            warehouse,
            ["responses", "field_match"],
            ["status_label", "field_fit_label", "level_fit_label"],
        ),
        [("working", "close", "equal", 1, 1), (None, None, None, 2, 0)],
    )
    ratings_df = label(
        warehouse,
        warehouse[tables.RATINGS],
        ["kode_field", "label_pertanyaan", "jenis_skala", "grup_gap"],
    )
    assert_rows_equal(ratings_df, [("r1", "Ethics", "range", "ethics")])
    assert_rows_equal(
        summarize_questionnaire_references(warehouse)
        .where("label is not null")
        .drop("tanggal_refresh", "rating_avg"),
        [
            ("status", "1:f8:1", "working", 1, 1, 1),
            ("field_fit", "1:f14:2", "close", 1, 1, 1),
            ("level_fit", "1:f15:1", "equal", 1, 1, 1),
            ("rating", "r1", "Ethics", 1, None, None),
        ],
    )


@pytest.mark.parametrize(
    "loaded",
    ["TIMESTAMP '2026-02-02 23:30:00Z'", "TIMESTAMP_NTZ '2026-02-02 23:30:00'"],
)
def test_from_export_applies_name_mappings_and_casts_timestamps_to_dates(
    spark, tmp_path, settings, loaded
):
    string_columns = [
        F.lit("x").alias(column) for column in tables.CALENDAR.columns[1:4]
    ]
    spark.sql(f"SELECT 7 AS `load.id`, {loaded} AS loaded").select(
        "*", *string_columns
    ).write.parquet(f"{tmp_path}/t.parquet")

    def open_export(**column_mapping: str) -> Warehouse:
        return Warehouse.from_export(
            spark,
            Export(str(tmp_path), {"dim_waktu": "t"}, {"dim_waktu": column_mapping}),
        )

    with settings({"spark.sql.session.timeZone": "Asia/Jakarta"}):
        calendar_df = open_export(id_waktu="load.id", tanggal_refresh="loaded")[
            tables.CALENDAR
        ]
        assert_rows_equal(calendar_df, [(7, "x", "x", "x", date(2026, 2, 2))])
    with pytest.raises(SchemaDriftError, match="^t.refreshed is missing$"):
        open_export(id_waktu="load.id", tanggal_refresh="refreshed")[tables.CALENDAR]


@pytest.fixture(scope="module")
def serving_copy(spark, dirty_folder, tmp_path_factory) -> Warehouse:
    serving_dir = str(tmp_path_factory.mktemp("serving"))
    publish_serving_copy(spark, dirty_folder, serving_dir)
    return open_warehouse(spark, serving_dir)


@pytest.mark.parametrize(
    "rollup",
    [MAIN_ROLLUP, BY_EMPLOYER, SCORES, REASONS],
    ids=lambda rollup: rollup.name,
)
def test_serving_copy_matches_source_without_scanning_graduate_dimension(
    serving_copy, dirty, rollup
):
    result_df = summarize(serving_copy, rollup.measures, rollup.members)
    assert not any(tables.GRADUATES.name in path for path in result_df.inputFiles())
    assert_results_equal(result_df, summarize(dirty, rollup.measures, rollup.members))


def test_scoped_serving_copy_can_join_graduate_dimension(serving_copy, dirty):
    grants = {"head": [("kode_prodi", "P01")]}
    request = (["responses"], ["tahun_lulus", "nim"])
    assert_results_equal(
        *(
            summarize(scoped(warehouse, grants, "head"), *request)
            for warehouse in (serving_copy, dirty)
        )
    )


def test_modified_serving_copy_ignores_stale_denormalized_cohorts(spark, dirty, target):
    publish_serving_copy(spark, dirty, target)
    graduates_df = load_graduates(spark, dirty, target)
    request = (["responses"], ["tahun_lulus"])
    result_df = summarize(open_warehouse(spark, target), *request)
    assert_results_equal(
        result_df,
        summarize(dirty.with_tables({tables.GRADUATES: graduates_df}), *request),
    )
    assert sorted_rows(result_df) != sorted_rows(summarize(dirty, *request))
