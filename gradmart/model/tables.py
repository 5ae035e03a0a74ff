"""Schemas of the warehouse tables and their source submissions.

The first column of a warehouse table is its primary key, non-null and unique. No other constraints are assumed:
foreign keys may be null or orphaned, and business keys may be duplicated.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
FLAG = BooleanType()
MONTHS = DecimalType(6, 2)
MONEY = DecimalType(18, 2)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema. `grows` indicates whether its size scales with the number of graduates."""

    name: str
    schema: StructType
    grows: bool = True

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


@dataclass(frozen=True, eq=False)
class VersionedTable(Table):
    """An SCD Type 2 dimension: surrogate key, business key, attributes, valid_from, valid_to and current flag."""

    @property
    def business_key(self) -> str:
        return self.columns[1]

    @property
    def attributes(self) -> list[str]:
        return self.columns[2:-3]

    @property
    def flag(self) -> str:
        return self.columns[-1]


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _columns_of_type(data_type: DataType, *names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, data_type)


# Submission columns for scores and multi-select checkboxes. Each name is the kode_field of an indicator.
SCORE_FIELDS = tuple(f"r{number}" for number in range(1, 22))
MULTI_SELECT_FIELDS = tuple(f"f{number}" for number in range(1601, 1614))

AMOUNT_FIELDS = {
    "masa_tunggu_bekerja": MONTHS,
    "bulan_sebelum_lulus": MONTHS,
    "bulan_sesudah_lulus": MONTHS,
    "masa_tunggu_wirausaha": MONTHS,
    "take_home_pay": MONEY,
}

_GRADUATE_FIELDS = _columns_of_type(
    TEXT, "nama", "nim", "tahun_lulus", "label_sumber_biaya"
)
_WORKPLACE_FIELDS = _columns_of_type(
    TEXT, "label_tingkat_instansi", "nama_kota", "nama_provinsi"
)
_EMPLOYER_FIELDS = (
    _columns_of_type(TEXT, "id_perusahaan", "company_name", "label_jenis_perusahaan")
    | _WORKPLACE_FIELDS
)
_BUSINESS_FIELDS = _columns_of_type(TEXT, "id_wirausaha", "jabatan") | _WORKPLACE_FIELDS
_STUDY_FIELDS = _columns_of_type(
    TEXT, "perguruan_tinggi", "program_studi", "sumber_biaya"
)
_VALIDITY_FIELDS = _columns_of_type(DATE, "valid_from", "valid_to")

OUTCOMES = Table(
    "fact_outcome",
    build_schema(
        **_columns_of_type(KEY, "id_fact", "id_alumni", "id_waktu", "prodi_sk"),
        **_columns_of_type(
            KEY, "status_alumni_sk", "kesesuaian_bidang_sk", "kesesuaian_level_sk"
        ),
        **_columns_of_type(
            KEY, "perusahaan_sk", "id_studi_lanjut", "wirausaha_sk", "ump_sk"
        ),
        **AMOUNT_FIELDS,
        flag_above_ump=INT,
    ),
)
RATINGS = Table(
    "fact_range_evaluasi",
    build_schema(
        **_columns_of_type(
            KEY,
            "id_range_evaluasi",
            "prodi_sk",
            "id_alumni",
            "id_waktu",
            "id_indikator_evaluasi",
        ),
        skor=INT,
    ),
)
CHOICES = Table(
    "fact_multi_select",
    build_schema(
        **_columns_of_type(
            KEY,
            "id_multi_select",
            "id_alumni",
            "prodi_sk",
            "id_waktu",
            "id_indikator_evaluasi",
        )
    ),
)

GRADUATES = Table("dim_alumni", build_schema(id_alumni=KEY, **_GRADUATE_FIELDS))
EMPLOYERS = VersionedTable(
    "dim_perusahaan",
    build_schema(
        perusahaan_sk=KEY, **_EMPLOYER_FIELDS, **_VALIDITY_FIELDS, flag_perusahaan=FLAG
    ),
)
BUSINESSES = VersionedTable(
    "dim_wirausaha",
    build_schema(
        wirausaha_sk=KEY, **_BUSINESS_FIELDS, **_VALIDITY_FIELDS, flag_wirausaha=FLAG
    ),
)
PROGRAMMES = VersionedTable(
    "dim_prodi",
    build_schema(
        **_columns_of_type(KEY, "prodi_sk", "id_prodi"),
        **_columns_of_type(TEXT, "jenjang", "jurusan", "nama_prodi", "kode_prodi"),
        **_VALIDITY_FIELDS,
        flag_prodi=FLAG,
    ),
    grows=False,
)
CALENDAR = Table(
    "dim_waktu",
    build_schema(
        id_waktu=KEY,
        **_columns_of_type(TEXT, "minggu_snapshot", "bulan_snapshot", "tahun_snapshot"),
        tanggal_refresh=DATE,
    ),
    grows=False,
)
QUESTIONNAIRE = Table(
    "dim_kuesioner",
    build_schema(
        item_sk=KEY,
        **_columns_of_type(
            TEXT,
            "jenis",
            "kode_field",
            "label",
            "kategori_pertanyaan",
            "jenis_skala",
            "grup_gap",
        ),
    ),
    grows=False,
)
STUDIES = Table(
    "dim_studi_lanjut", build_schema(id_studi_lanjut=KEY, **_STUDY_FIELDS), grows=False
)
WAGES = Table(
    "dim_ump",
    build_schema(
        ump_sk=KEY, id_ump=KEY, tahun=TEXT, nama_provinsi=TEXT, nilai_ump=MONEY
    ),
    grows=False,
)

SUBMISSIONS = Table(
    "raw_responses",
    build_schema(
        id_respons=KEY,
        submitted_at=TIMESTAMP,
        received_at=TIMESTAMP,
        questionnaire_id=TEXT,
        id_alumni=KEY,
        id_prodi=KEY,
        **_GRADUATE_FIELDS,
        **_columns_of_type(build_schema(kode=TEXT, label=TEXT), "f8", "f14", "f15"),
        **AMOUNT_FIELDS,
        perusahaan=build_schema(**_EMPLOYER_FIELDS),
        wirausaha=build_schema(**_BUSINESS_FIELDS),
        studi_lanjut=build_schema(**_STUDY_FIELDS),
        **_columns_of_type(INT, *SCORE_FIELDS, *MULTI_SELECT_FIELDS),
        komentar=TEXT,
    ),
)
QUARANTINE = Table("quarantine", SUBMISSIONS.schema)

# Reference data used to update the programme and minimum wage dimensions.
PROGRAMME_LIST = Table(
    "programme_list",
    build_schema(id_prodi=KEY, **_columns_of_type(TEXT, *PROGRAMMES.attributes)),
    grows=False,
)
PROGRAMME_EXTRACTS = Table(
    "raw_programmes",
    StructType([*build_schema(id_row=KEY, extracted_on=DATE), *PROGRAMME_LIST.schema]),
    grows=False,
)
WAGE_LIST = Table(
    "wage_list",
    build_schema(id_ump=KEY, tahun=TEXT, nama_provinsi=TEXT, nilai_ump=MONEY),
    grows=False,
)

FACTS = (OUTCOMES, RATINGS, CHOICES)
VERSIONED = (PROGRAMMES, EMPLOYERS, BUSINESSES)
WAREHOUSE_TABLES = (
    *FACTS,
    GRADUATES,
    CALENDAR,
    QUESTIONNAIRE,
    *VERSIONED,
    STUDIES,
    WAGES,
)

# Columns that should uniquely identify a row in each fact table.
GRAIN = {
    OUTCOMES: ("id_alumni", "id_waktu"),
    RATINGS: ("id_alumni", "id_waktu", "id_indikator_evaluasi"),
    CHOICES: ("id_alumni", "id_waktu", "id_indikator_evaluasi"),
}
