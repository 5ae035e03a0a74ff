"""Check reports against manually calculated results on a small synthetic warehouse.

The three load keys are not chronological: in date order they are 2, 1, 3. Each graduate's status per load:

    graduate 1   searching | employed at A, unrelated job | unchanged, under the next questionnaire version
    graduate 2   employed at A | absent | duplicate rows: employed at B, then searching (latest row)
    graduate 3   absent | employed at B and running a business, unrelated job | absent
    graduate 4   never responded
"""

from datetime import date

import pytest

from gradmart import tables
from gradmart.reports import (
    absorption,
    history,
    participation,
    ratings,
    reasons,
    selections,
    workplaces,
)
from tests.comparing import assert_rows_equal
from tests.warehouses import make_calendar_rows, write_warehouse

FIRST = date(2025, 12, 22)
SECOND = date(2026, 1, 5)
THIRD = date(2026, 1, 12)
EMPLOYED, SEARCHING, EMPLOYED_AGAIN, UNRELATED, ETHICS, ENGLISH, PAY, DISTANCE = range(
    1, 9
)


def to_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


ROWS = {
    tables.CALENDAR: make_calendar_rows(str(SECOND), str(FIRST), str(THIRD)),
    tables.GRADUATES: to_records(
        "tahun_lulus nama", ("2024", "Ani"), ("2024", "Budi"), ("2023",), ("2023",)
    ),
    tables.PROGRAMMES: to_records(
        "id_prodi jenjang jurusan nama_prodi flag_prodi",
        (501, "D4", "Sistem Digital", "Aplikasi", True),
        (502, "D3", "Niaga", "Gudang", True),
    ),
    tables.QUESTIONNAIRE: to_records(
        "kode_field label jenis_skala",
        *[
            ("1:f8:1", "employed"),
            ("1:f8:5", "searching"),
            ("2:f8:1", "employed"),
            ("1:f14:5", "unrelated"),
        ],
        *[("r1", None, "range"), ("r2", None, "range")],
        *[("f1601", None, "multi_select"), ("f1602", None, "multi_select")],
    ),
    tables.EMPLOYERS: to_records(
        "id_perusahaan company_name nama_provinsi nama_kota flag_perusahaan",
        ("A", "Old A", "Barat", "Kota", False),
        ("B", "B", "Barat", "Kota", True),
        ("A", "New A", "Timur", "Kota", True),
    ),
    tables.BUSINESSES: to_records(
        "jabatan nama_provinsi nama_kota flag_wirausaha",
        ("Pendiri", "Barat", "Kota", True),
    ),
    tables.OUTCOMES: to_records(
        "id_alumni id_waktu prodi_sk status_alumni_sk perusahaan_sk kesesuaian_bidang_sk wirausaha_sk",
        (1, 2, 1, SEARCHING),
        (1, 1, 1, EMPLOYED, 3, UNRELATED),
        (1, 3, 1, EMPLOYED_AGAIN, 3, UNRELATED),
        (2, 2, 1, EMPLOYED, 1),
        (2, 3, 2, EMPLOYED, 2, UNRELATED),
        (2, 3, 2, SEARCHING),
        (3, 1, 1, EMPLOYED, 2, UNRELATED, 1),
    ),
    tables.RATINGS: to_records(
        "id_alumni id_waktu id_indikator_evaluasi skor",
        *[(1, 2, ETHICS, 1), (1, 2, ENGLISH, 1), (1, 1, ETHICS, 2), (1, 1, ENGLISH, 3)],
        *[
            (2, 3, ETHICS, 3),
            (2, 3, ENGLISH, 5),
            (2, 3, ENGLISH, 2),
            (2, 1, ETHICS, 9),
            (3, 1, ETHICS, None),
        ],
    ),
    tables.CHOICES: to_records(
        "id_alumni id_waktu id_indikator_evaluasi",
        (1, 1, PAY),
        (1, 1, PAY),
        (2, 3, DISTANCE),
    ),
}

EXPECTED = {
    history.snapshot_trend: [
        (2, FIRST, 2, 2, 0, 2, 0.5, None),
        (1, SECOND, 2, 1, 1, 3, 1.0, 0.5),
        (3, THIRD, 2, 0, 1, 3, 0.5, -0.5),
    ],
    history.snapshot_diff: [
        (1, 1, "changed", "status_alumni_sk,perusahaan_sk", 1, 2),
        (1, 2, "removed", None, 4, None),
        (1, 3, "added", None, None, 7),
        (3, 1, "changed", "status_alumni_sk", 2, 3),
        (3, 2, "added", None, None, 6),
        (3, 3, "removed", None, 7, None),
    ],
    history.status_transitions: [
        ("5", "1", 1, 1, 1.0),
        ("1", "1", 1, 1, 0.5),
        ("1", "5", 1, 1, 0.5),
    ],
    history.status_spells: [
        (1, 1, "5", FIRST, FIRST, 1, False),
        (1, 2, "1", SECOND, THIRD, 2, True),
        (2, 1, "1", FIRST, FIRST, 1, False),
        (2, 2, "5", THIRD, THIRD, 1, True),
        (3, 1, "1", SECOND, SECOND, 1, False),
    ],
    selections.filter_options: [
        ("jenjang", "D4", 4, 2),
        ("jenjang", "D3", 2, 1),
        ("jurusan", "Sistem Digital", 4, 2),
        ("nama_prodi", "Aplikasi", 4, 2),
        ("tahun_lulus", "2024", 4, 2),
        ("tahun_lulus", "2023", 1, 1),
        ("minggu_snapshot", "2025-W52", 2, 2),
        ("minggu_snapshot", "2026-W02", 1, 1),
        ("minggu_snapshot", "2026-W03", 1, 1),
    ],
    selections.dashboard_tiles: [
        *[("status", "employed", 4, 0.8), ("status", "searching", 1, 0.2)],
        *[("field_fit", "unrelated", 4, 0.8), ("field_fit", None, 1, 0.2)],
        *[
            ("employer_province", "Timur", 2, 0.4),
            ("employer_province", "Barat", 2, 0.4),
        ],
        *[
            ("employer_province", None, 1, 0.2),
            ("business_position", "Pendiri", 1, 0.2),
        ],
        *[("business_position", None, 4, 0.8), ("level_fit", None, 5, 1.0)],
        *[("employer_kind", None, 5, 1.0), ("study_funding", None, 5, 1.0)],
    ],
    absorption.follow_up_list: [(2, None, "Budi", "2024", "Gudang", "5", THIRD, THIRD)],
    reasons.mismatch_reasons: [
        (1, PAY, "f1601", 2, 1, 0.5),
        (1, DISTANCE, "f1602", 2, 0, 0.0),
        (3, PAY, "f1601", 1, 0, 0.0),
        (3, DISTANCE, "f1602", 1, 0, 0.0),
    ],
    ratings.ratings_by_outcome: [
        ("absorbed", "r1", 2, 2.0),
        ("absorbed", "r2", 1, 3.0),
        ("not_absorbed", "r1", 2, 2.0),
        ("not_absorbed", "r2", 3, 8 / 3),
        ("no_outcome", "r1", 1, 9.0),
    ],
    ratings.rating_correlations: [(ETHICS, ENGLISH, 3, 0.5)],
    workplaces.top_employers: [
        (501, "A", "New A", 2, 1),
        (501, "B", "B", 1, 2),
        (502, "B", "B", 1, 1),
    ],
    workplaces.workplaces_by_place: [
        ("Timur", "Kota", "2024", 2, 0, 2, 1),
        ("Barat", "Kota", "2024", 1, 0, 1, 1),
        ("Barat", "Kota", "2023", 1, 1, 2, 1),
    ],
    participation.response_rate: [
        ("2024", None, 2, 2, 2, 2, 0, 1.0),
        ("2023", None, 2, 1, 0, 0, 1, 0.5),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("by-hand"), ROWS)


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_manually_calculated_results(spark, folder, report):
    assert_rows_equal(report(spark, folder), EXPECTED[report])
