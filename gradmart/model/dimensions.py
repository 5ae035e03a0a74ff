"""Star schema dimensions and the members they expose.

A member is a name that queries group, filter and sort by. A column keeps its own name unless it appears in
several dimensions, in which case it gets a role prefix, as in `employer_province` and `business_province`.
Dimensions are joined by foreign key, so any DataFrame with that key can be enriched like a fact table.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from gradmart.model import tables
from gradmart.model.tables import Table, VersionedTable

# Not stored in the questionnaire table, but derived from an option's kode_field.
OPTION_CODE = "option_code"


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table in a specific role. `members` maps member names to table columns."""

    role: str
    table: Table
    foreign_key: str
    members: Mapping[str, str]

    def owned(self, members: Iterable[str]) -> list[str]:
        return [member for member in dict.fromkeys(members) if member in self.members]


def _define_dimension(
    role: str, table: Table, foreign_key: str, *columns: str, **aliases: str
) -> Dimension:
    """Define a dimension. `<role>_sk` is the key of the matched dimension row, so it is null for orphan rows."""
    members = {
        f"{role}_sk": table.key,
        **{column: column for column in columns},
        **aliases,
    }
    if isinstance(table, VersionedTable):
        members |= {f"{role}_valid_from": "valid_from", f"{role}_valid_to": "valid_to"}
        members |= {table.business_key: table.business_key, table.flag: table.flag}
    return Dimension(role, table, foreign_key, members)


def _define_option_dimension(role: str, foreign_key: str) -> Dimension:
    members = {
        f"{role}_key": "kode_field",
        f"{role}_code": OPTION_CODE,
        f"{role}_label": "label",
    }
    return _define_dimension(role, tables.QUESTIONNAIRE, foreign_key, **members)


GRADUATE = _define_dimension(
    "graduate", tables.GRADUATES, "id_alumni", *tables.GRADUATES.columns[1:]
)
SNAPSHOT = _define_dimension(
    "snapshot", tables.CALENDAR, "id_waktu", *tables.CALENDAR.columns[1:]
)
STUDY = _define_dimension(
    "study", tables.STUDIES, "id_studi_lanjut", *tables.STUDIES.columns[1:]
)
PROGRAMME = _define_dimension(
    "programme", tables.PROGRAMMES, "prodi_sk", *tables.PROGRAMMES.attributes
)
STATUS = _define_option_dimension("status", "status_alumni_sk")
FIELD_FIT = _define_option_dimension("field_fit", "kesesuaian_bidang_sk")
LEVEL_FIT = _define_option_dimension("level_fit", "kesesuaian_level_sk")
EMPLOYER = _define_dimension(
    "employer",
    tables.EMPLOYERS,
    "perusahaan_sk",
    "company_name",
    "label_jenis_perusahaan",
    employer_reach="label_tingkat_instansi",
    employer_city="nama_kota",
    employer_province="nama_provinsi",
)
BUSINESS = _define_dimension(
    "business",
    tables.BUSINESSES,
    "wirausaha_sk",
    "jabatan",
    business_reach="label_tingkat_instansi",
    business_city="nama_kota",
    business_province="nama_provinsi",
)
INDICATOR = _define_dimension(
    "indicator",
    tables.QUESTIONNAIRE,
    "id_indikator_evaluasi",
    "kode_field",
    "kategori_pertanyaan",
    "jenis_skala",
    "grup_gap",
    label_pertanyaan="label",
)
WAGE = _define_dimension(
    "wage",
    tables.WAGES,
    "ump_sk",
    "id_ump",
    "nilai_ump",
    wage_year="tahun",
    wage_province="nama_provinsi",
)

# Dimensions that describe a survey response. The minimum wage is reference data, looked up later in the load.
STAR_DIMENSIONS = (
    GRADUATE,
    SNAPSHOT,
    PROGRAMME,
    STATUS,
    FIELD_FIT,
    LEVEL_FIT,
    EMPLOYER,
    STUDY,
    BUSINESS,
    INDICATOR,
)
DIMENSIONS = (*STAR_DIMENSIONS, WAGE)

# Drill-down order: degree level, department, programme.
HIERARCHY = ("jenjang", "jurusan", "nama_prodi")


def get_joinable_dimensions(
    columns: Iterable[str], candidates: Iterable[Dimension] = DIMENSIONS
) -> list[Dimension]:
    """Return the dimensions whose foreign key is in `columns`."""
    available_columns = set(columns)
    return [
        dimension
        for dimension in candidates
        if dimension.foreign_key in available_columns
    ]
