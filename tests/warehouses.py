"""Helpers for building small test warehouses. All names, numbers and survey answers are synthetic."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gradmart.model import tables
from gradmart.model.tables import Table
from gradmart.plans.snapshots import Snapshot
from gradmart.sources.parquet import table_path

Rows = Mapping[Table, list[dict]]

# Simulate cluster-scale query plans, where nothing is small enough to broadcast or coalesce into one partition.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_calendar_rows(*load_dates: str) -> list[dict]:
    """Return calendar rows for the given load dates, with sequential keys starting at 1."""
    snapshots = [
        Snapshot.of(key, date.fromisoformat(load_date))
        for key, load_date in enumerate(load_dates, start=1)
    ]
    return [dict(zip(tables.CALENDAR.columns, snapshot)) for snapshot in snapshots]


def make_submission(
    key: int,
    graduate_id: int | None,
    submission_time: str = "2026-02-03 08:00",
    **overrides,
) -> dict:
    defaults = {
        "received_at": parse_utc_timestamp("2026-02-08 12:00"),
        "questionnaire_id": "1",
    }
    return {
        "id_respons": key,
        "id_alumni": graduate_id,
        "submitted_at": parse_utc_timestamp(submission_time),
        **defaults,
        **overrides,
    }


def write_table(path: str | Path, table: Table, rows: list[dict]) -> None:
    """Write rows to a single Parquet file. A missing key defaults to the row's 1-based index."""
    keyed_rows = [
        {table.key: row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]
    assert all(set(row) <= set(table.columns) for row in keyed_rows)
    pq.write_table(
        pa.Table.from_pylist(keyed_rows, to_arrow_schema(table.schema)), path
    )


def write_warehouse(warehouse_dir: Path, rows_by_table: Rows) -> str:
    for table in (
        *tables.WAREHOUSE_TABLES,
        tables.SUBMISSIONS,
        tables.PROGRAMME_EXTRACTS,
    ):
        write_table(
            table_path(str(warehouse_dir), table), table, rows_by_table.get(table, [])
        )
    return str(warehouse_dir)


def _decimals(*values: str) -> list[Decimal]:
    return [Decimal(value) for value in values]


_ORPHAN_KEY = 9_000_000_001
_DAYS = [
    date(2026, 1, 26) + timedelta(days=offset)
    for offset in (-400, -30, 0, 1, 3, 6, 7, 9, 20)
]
_CODES = ["0", "1", "1", "2", "3", "4", "5", "6", "6", "7", "8", "01", " 1", ""]
_MONTHS = _decimals("-1", "0", "0.01", "2.99", "3", "4", "6", "6.01", "12", "24", "999")
_PROVINCES = ["Barat", "Barat", "Timur", "barat "]
_GRADUATES = [*range(-3, 26), 63, 64, -64, -65, 2**40]
_OPTIONS = list(range(101, 141))

# Keep cardinality low so ties, duplicates and edge cases are common. Any of these columns may also be null.
_VALUES_BY_COLUMN = {
    "id_alumni": [*_GRADUATES, 70, 71, _ORPHAN_KEY],
    "id_waktu": [*range(1, 9), 9, _ORPHAN_KEY],
    "prodi_sk": [*range(1, 17), _ORPHAN_KEY],
    "perusahaan_sk": [*range(1, 43), *[1] * 12],
    "wirausaha_sk": list(range(1, 18)),
    "id_studi_lanjut": list(range(1, 12)),
    "ump_sk": list(range(1, 16)),
    "status_alumni_sk": [*_OPTIONS, 3, 141],
    "kesesuaian_bidang_sk": [*_OPTIONS, _ORPHAN_KEY],
    "kesesuaian_level_sk": _OPTIONS[:5],
    "id_indikator_evaluasi": [
        1,
        2,
        3,
        4,
        8,
        9,
        10,
        22,
        23,
        24,
        25,
        26,
        101,
        _ORPHAN_KEY,
    ],
    **dict.fromkeys(tables.AMOUNT_FIELDS, _MONTHS),
    "take_home_pay": _decimals(
        "-5",
        "0",
        "1000000",
        "2000000",
        "2399999.99",
        "2400000",
        "2500000",
        "5e6",
        "1e10",
    ),
    "flag_above_ump": [0, 0, 1, 2],
    **dict.fromkeys(["skor", *tables.SCORE_FIELDS], [*[1, 2, 3, 4, 5] * 8, 0, 9]),
    **dict.fromkeys(tables.MULTI_SELECT_FIELDS, [*[0, 1] * 20, 2]),
    "nama": ["Ani", "ani ", "Budi"],
    "nim": ["1", "2", ""],
    "tahun_lulus": ["2020", "2022", "2023 ", "2024", "2024", "2021/2022"],
    "label_sumber_biaya": ["Beasiswa", "Sendiri", "ｚ", "\U0001f393"],
    "id_prodi": list(range(501, 509)),
    "jenjang": ["D3", "D3", "D4", "D4", "S1"],
    "jurusan": ["Sistem Digital", "Sistem Digital", "Niaga Terapan"],
    "nama_prodi": ["Aplikasi", "Jejaring", "Gudang"],
    "kode_prodi": ["P01", "P03", "P08", "P13", "P20"],
    "id_perusahaan": [*(f"E{number}" for number in range(12)), "e1", ""],
    "company_name": [
        "PT. Maju",
        "pt maju",
        "CAFÉ Kita",
        "Café Kita",
        "100% Lepas",
        "100 Lepas",
        "PTx A",
        "--",
    ],
    "label_jenis_perusahaan": ["Swasta", "Swasta", "swasta", "BUMN"],
    "label_tingkat_instansi": ["Lokal", "Nasional"],
    "nama_kota": ["Kota"],
    "nama_provinsi": _PROVINCES,
    "id_wirausaha": [f"W{number}" for number in range(8)],
    "jabatan": ["Pendiri", "Staf"],
    "valid_from": _DAYS,
    "valid_to": [*_DAYS, None, None, None, None],
    **dict.fromkeys(
        ["flag_prodi", "flag_perusahaan", "flag_wirausaha"], [True, True, True, False]
    ),
    "minggu_snapshot": ["2025-W50", "2025-W50", "2026-W01", "2026-W05", "", "a/b=%"],
    "bulan_snapshot": ["2025-12", "2026-01"],
    "tahun_snapshot": ["2025", "2026", "2026"],
    "tanggal_refresh": _DAYS[:7],
    "perguruan_tinggi": ["Univ A", "univ a", "Univ B"],
    "program_studi": ["Hukum", "Seni", "Seni "],
    "sumber_biaya": ["Beasiswa", "Sendiri"],
    "id_ump": [1, 2],
    "tahun": ["2020", "2022", "2024"],
    "nilai_ump": _decimals("0", "2000000", "2000000", "2083333.33"),
    "questionnaire_id": ["1", "2", "3"],
    "kode": _CODES,
    "label": ["Bekerja", "Belum BEKERJA", "Kuliah", "Usaha"],
    "jenis": ["indikator"] * 6 + ["status"],
    "kategori_pertanyaan": ["Kompetensi_A", "Kompetensi_B", "MetodePembelajaran"],
    "grup_gap": ["Bahasa", "Etika"],
    "komentar": ["", 'two\n"lines" \U0001f393'],
    "submitted_at": [
        parse_utc_timestamp(f"{day} {time}")
        for day in _DAYS[1:8]
        for time in ("00:00:00", "23:59:59")
    ],
}
_DELAYS = [
    timedelta(0),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
    timedelta(days=90),
]
_ROW_COUNTS = {
    tables.OUTCOMES: 500,
    tables.RATINGS: 2500,
    tables.CHOICES: 1200,
    tables.CALENDAR: 8,
    tables.PROGRAMMES: 16,
    tables.EMPLOYERS: 40,
    tables.BUSINESSES: 16,
    tables.STUDIES: 10,
    tables.WAGES: 14,
}


def generate_dirty_rows(seed: int) -> Rows:
    """Generate random warehouse rows where only primary keys are reliable: non-null and unique except for exact duplicates."""
    rng = Random(seed)

    def generate_value(field: StructField):
        if rng.random() < 0.08:
            return None
        return (
            generate_row(field.dataType)
            if isinstance(field.dataType, StructType)
            else rng.choice(_VALUES_BY_COLUMN[field.name])
        )

    def generate_row(schema: StructType, **overrides) -> dict:
        return {
            field.name: (
                overrides[field.name]
                if field.name in overrides
                else generate_value(field)
            )
            for field in schema
        }

    def generate_item(
        key: int, field_code: str | None, scale_type: str | None = None
    ) -> dict:
        return generate_row(
            tables.QUESTIONNAIRE.schema,
            item_sk=key,
            kode_field=field_code,
            jenis_skala=scale_type,
        )

    def generate_submission(key: int) -> dict:
        submitted_at = rng.choice(_VALUES_BY_COLUMN["submitted_at"])
        return generate_row(
            tables.SUBMISSIONS.schema,
            id_respons=key,
            submitted_at=submitted_at,
            received_at=submitted_at + rng.choice(_DELAYS),
        )

    rows_by_table = {
        table: [
            generate_row(table.schema, **{table.key: key})
            for key in range(1, num_rows + 1)
        ]
        for table, num_rows in _ROW_COUNTS.items()
    }
    rows_by_table[tables.GRADUATES] = [
        generate_row(tables.GRADUATES.schema, id_alumni=key)
        for key in [*_GRADUATES, *range(80, 90)]
    ]
    option_keys = [
        *(
            f"{questionnaire_id}:f8:{code}"
            for questionnaire_id in "12"
            for code in _CODES
        ),
        "1:f14:4",
        "1:f14:5",
        "1",
        None,
    ]
    rows_by_table[tables.QUESTIONNAIRE] = [
        *(
            generate_item(key, field, "range")
            for key, field in enumerate([*tables.SCORE_FIELDS[:-1], "r1"], start=1)
        ),
        *(
            generate_item(key, field, "multi_select")
            for key, field in enumerate(
                [None, "f1602", *tables.MULTI_SELECT_FIELDS], start=22
            )
        ),
        *(generate_item(key, rng.choice(option_keys)) for key in _OPTIONS),
    ]
    submissions = [generate_submission(key) for key in range(1, 61)]
    rows_by_table[tables.SUBMISSIONS] = submissions + rng.choices(submissions, k=25)
    for table_rows in rows_by_table.values():
        rng.shuffle(table_rows)
    programme_rows = [
        generate_row(tables.PROGRAMME_LIST.schema) | {"id_prodi": key}
        for key in [None, *range(501, 511), 501, 510]
    ]
    extract_dates = [
        _DAYS[-1] + timedelta(days=offset) for offset in (-12, 0, 1, 2, 5, 8, 9, 30)
    ]
    rows_by_table[tables.PROGRAMME_EXTRACTS] = [
        row | {"extracted_on": day}
        for day in extract_dates
        for row in rng.sample(programme_rows, 9)
    ]
    return rows_by_table
