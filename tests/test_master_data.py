"""Tests for loading programme and minimum wage master data."""

from datetime import date
from decimal import Decimal

import pytest

from gradmart import open_warehouse, tables
from gradmart.cli import main
from gradmart.loading.master_data import load_programme_history, load_programmes
from gradmart.loading.wages import restate_wage_flags
from gradmart.sources.inline import create_local_dataframe
from tests.comparing import assert_rows_equal, sorted_rows
from tests.warehouses import write_table

FOUNDED = date(2020, 1, 1)
CHANGED = date(2026, 8, 1)


def test_scd2_load_handles_new_renamed_and_removed_programmes(
    spark, folder_of, target, tmp_path
):
    existing_rows = [
        {"id_prodi": key, "nama_prodi": name, "valid_from": FOUNDED, "flag_prodi": True}
        for key, name in {501: "same", 502: "old", 503: "gone"}.items()
    ]
    folder = folder_of(
        {tables.PROGRAMMES: existing_rows, tables.CHOICES: [{"prodi_sk": 10**9}]}
    )
    incoming_rows = [
        {"id_prodi": key, "nama_prodi": name}
        for key, name in {501: "same", 502: "renamed", 504: "new"}.items()
    ]
    write_table(tmp_path / "list", tables.PROGRAMME_LIST, incoming_rows)

    for _ in range(2):
        main(
            [
                "programmes",
                folder,
                "--target",
                target,
                "--list",
                str(tmp_path / "list"),
                "--date",
                str(CHANGED),
            ]
        )
        versions_df = open_warehouse(spark, target)[tables.PROGRAMMES]
        assert_rows_equal(
            versions_df.selectExpr(
                "nama_prodi", "valid_from", "valid_to", "flag_prodi", "prodi_sk > 1e9"
            ),
            [
                ("same", FOUNDED, None, True, False),
                ("old", FOUNDED, CHANGED, False, False),
                ("gone", FOUNDED, CHANGED, False, False),
                ("renamed", CHANGED, None, True, True),
                ("new", CHANGED, None, True, True),
            ],
        )


@pytest.mark.parametrize(
    "keys, complaint",
    [([], "empty list"), ([501, 501], "repeated"), ([None], "incomplete")],
)
def test_rejects_invalid_programme_list(spark, dirty, target, keys, complaint):
    incoming_df = create_local_dataframe(
        spark,
        [(key, None, None, None, None) for key in keys],
        tables.PROGRAMME_LIST.schema,
    )
    with pytest.raises(ValueError, match=complaint):
        load_programmes(dirty, incoming_df, target, CHANGED)


def test_wage_revision_is_inserted_once_and_used_to_restate_facts(
    spark, folder_of, target, tmp_path
):
    def make_wage(province: str, amount: int | None) -> dict:
        return {"tahun": "2024", "nama_provinsi": province, "nilai_ump": amount}

    rows = {
        tables.WAGES: [make_wage("Barat", 100), make_wage("Timur", 100)],
        tables.GRADUATES: [{"tahun_lulus": "2024"}],
        tables.EMPLOYERS: [{"nama_provinsi": "Barat"}],
        tables.OUTCOMES: [
            {
                "id_alumni": 1,
                "perusahaan_sk": 1,
                "take_home_pay": 120,
                "ump_sk": 1,
                "flag_above_ump": 1,
            }
        ],
    }
    write_table(
        tmp_path / "list",
        tables.WAGE_LIST,
        [make_wage("Barat", 101), make_wage("Timur", 100), make_wage("Utara", None)],
    )
    for _ in range(2):
        main(
            [
                "wages",
                folder_of(rows),
                "--target",
                target,
                "--list",
                str(tmp_path / "list"),
            ]
        )

    (revision,) = (
        open_warehouse(spark, target)[tables.WAGES].where("ump_sk > 2").collect()
    )
    assert (revision.nama_provinsi, revision.nilai_ump) == ("Barat", Decimal(101))
    assert_rows_equal(
        restate_wage_flags(spark, target, target), [(1, 1, revision.ump_sk, 1, 0)]
    )


def reference_history(existing_rows: list, extract_rows: list) -> list[tuple]:
    versions = [row.asDict() for row in sorted(existing_rows)]
    attributes = tables.PROGRAMMES.attributes
    for extract_date in sorted({row.extracted_on for row in extract_rows}):
        incoming = {
            row.id_prodi: row
            for row in sorted(extract_rows)
            if row.extracted_on == extract_date
        }
        for key in {*incoming, *(version["id_prodi"] for version in versions)} - {None}:
            bounds = [
                bound
                for row in existing_rows
                if row.id_prodi == key
                for bound in (row.valid_from, row.valid_to)
                if bound
            ]
            if bounds and extract_date <= max(bounds):
                continue
            current = [
                version
                for version in versions
                if version["id_prodi"] == key and version["flag_prodi"]
            ]
            if (
                current
                and key in incoming
                and all(current[-1][name] == incoming[key][name] for name in attributes)
            ):
                continue
            for version in current:
                version.update(valid_to=extract_date, flag_prodi=False)
            if key in incoming:
                versions.append(
                    dict(
                        zip(
                            tables.PROGRAMMES.columns,
                            [None, *incoming[key][2:], extract_date, None, True],
                        )
                    )
                )
    return [tuple(version.values()) for version in versions]


@pytest.mark.parametrize("folder", ["sample_folder", "dirty_folder"])
def test_programme_history_matches_applying_extracts_sequentially(
    spark, request, folder, target
):
    warehouse = open_warehouse(spark, request.getfixturevalue(folder))
    existing_rows, extract_rows = (
        warehouse[table].collect()
        for table in (tables.PROGRAMMES, tables.PROGRAMME_EXTRACTS)
    )
    versions_df = load_programme_history(spark, warehouse, target)
    assert_rows_equal(
        versions_df.drop("prodi_sk"), reference_history(existing_rows, extract_rows)
    )
    assert (
        versions_df.select("prodi_sk").distinct().count()
        == versions_df.count()
        > len(existing_rows)
    )
    assert sorted_rows(
        load_programme_history(spark, warehouse, target).drop("old_sk")
    ) == sorted_rows(versions_df.drop("old_sk"))


def test_programmes_stay_current_when_there_are_no_extracts(spark, folder_of):
    folder = folder_of({tables.PROGRAMMES: [{"id_prodi": 501, "flag_prodi": True}]})
    assert_rows_equal(
        load_programme_history(spark, folder).select("old_sk", "flag_prodi"),
        [(1, True)],
    )
