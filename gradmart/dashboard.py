"""Parse and execute dashboard requests, given as a mapping of measures, dimensions, filters and sort order.

    {"measures": ["fact_range_evaluasi.avg_skor"],
     "dimensions": ["dim_prodi.jurusan"],
     "filters": [{"member": "dim_alumni.tahun_lulus", "operator": "equals", "values": ["2024"]}],
     "order": {"fact_range_evaluasi.avg_skor": "desc"}}

Each name is either a canonical library name or a table-qualified column or measure. Table names may be
snake_case or CamelCase. Result columns always use the canonical names.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from gradmart.model import dimensions
from gradmart.model.dimensions import Dimension
from gradmart.model.measures import fact_of
from gradmart.model.tables import FACTS, Table
from gradmart.operators import filters
from gradmart.operators.filters import Filter
from gradmart.plans.requests import summarize
from gradmart.plans.star import select_dimension_members
from gradmart.rollups.stored import find_covering_rollup
from gradmart.sources.warehouse import Warehouse

TablesByName = Mapping[str, Table | Dimension]

# Fact and dimension tables, keyed by the names used in dashboard requests.
TABLE_NAMES: TablesByName = {
    **{fact.name: fact for fact in FACTS},
    "dim_alumni": dimensions.GRADUATE,
    "dim_waktu": dimensions.SNAPSHOT,
    "dim_prodi": dimensions.PROGRAMME,
    "dim_status_alumni": dimensions.STATUS,
    "dim_kesesuaian_bidang": dimensions.FIELD_FIT,
    "dim_kesesuaian_level": dimensions.LEVEL_FIT,
    "dim_perusahaan": dimensions.EMPLOYER,
    "dim_studi_lanjut": dimensions.STUDY,
    "dim_wirausaha": dimensions.BUSINESS,
    "dim_indikator_evaluasi": dimensions.INDICATOR,
    "dim_ump": dimensions.WAGE,
}

# Indonesian aliases that dashboards use for the standard measures.
MEASURE_NAMES = {
    "count_alumni": "responses",
    "avg_masa_tunggu_bekerja": "job_wait_avg",
    "min_masa_tunggu_bekerja": "job_wait_min",
    "max_masa_tunggu_bekerja": "job_wait_max",
    "avg_masa_tunggu_wirausaha": "business_wait_avg",
    "min_masa_tunggu_wirausaha": "business_wait_min",
    "max_masa_tunggu_wirausaha": "business_wait_max",
    "avg_bulan_sebelum_lulus": "search_lead_avg",
    "avg_bulan_sesudah_lulus": "hire_lag_avg",
    "avg_take_home_pay": "pay_avg",
    "min_take_home_pay": "pay_min",
    "max_take_home_pay": "pay_max",
    "count_above_ump": "wage_above",
    "count_below_ump": "wage_below",
    "count_dengan_data_ump": "wage_comparable",
    "count_terserap": "absorbed",
    "count_tidak_terserap": "not_absorbed",
    "count_masa_tunggu_cepat": "fast_placement",
    "count_tunggu_0_3_bulan": "wait_under_3",
    "count_tunggu_3_6_bulan": "wait_3_to_6",
    "count_tunggu_lebih_6_bulan": "wait_over_6",
    "count_sesuai_bidang": "field_match",
    "count_tidak_sesuai_bidang": "field_mismatch",
    "count": "rating_count",
    "avg_skor": "rating_avg",
    "min_skor": "rating_min",
    "max_skor": "rating_max",
    "sum_skor": "rating_sum",
    "count_pilihan": "choice_count",
    "count_alumni_unik": "choice_respondents",
}

# Aliases that dashboards use for the business keys of answer options.
OPTION_KEY_NAMES = {
    "status_key": ("id_status_alumni",),
    "field_fit_key": ("id_kesesuaian_bidang", "id_kesesuaian_level"),
    "level_fit_key": ("id_kesesuaian_level",),
}

OPERATORS = {
    "equals": filters.one_of,
    "notEquals": filters.none_of,
    "contains": filters.contains,
    "gt": lambda member, values: filters.compare(member, ">", *values),
    "gte": lambda member, values: filters.compare(member, ">=", *values),
    "lt": lambda member, values: filters.compare(member, "<", *values),
    "lte": lambda member, values: filters.compare(member, "<=", *values),
    "set": lambda member, values: filters.is_set(member),
    "notSet": lambda member, values: filters.equals(member, None),
}


def answer_request(
    warehouse: Warehouse,
    request: Mapping,
    rollup_dir: str | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Execute a dashboard request, using an up-to-date rollup from `rollup_dir` if one covers the query.

    `aliases` maps a dashboard's custom table names to those in `TABLE_NAMES`.
    """
    if unknown_keys := set(request) - {"measures", "dimensions", "filters", "order"}:
        raise ValueError(f"a request cannot have {sorted(unknown_keys)}")
    tables = _build_table_lookup(aliases or {})
    measures = {
        name: _resolve_measure(name, tables) for name in request.get("measures", ())
    }
    members = {
        name: _resolve_member(name, tables) for name in request.get("dimensions", ())
    }
    predicates = [
        _parse_filter(condition, tables) for condition in request.get("filters", ())
    ]
    order = {
        (measures | members).get(key, key): direction
        for key, direction in dict(request.get("order", {})).items()
    }
    query_args = (list(measures.values()), list(members.values()), predicates)

    if not measures:
        return summarize(
            warehouse,
            *query_args,
            order,
            over=_get_detail_rows(warehouse, members, tables),
        )
    if rollup_dir and (
        rollup := find_covering_rollup(warehouse, rollup_dir, *query_args)
    ):
        return rollup.answer(*query_args, order)
    return summarize(warehouse, *query_args, order)


def _build_table_lookup(aliases: Mapping[str, str]) -> TablesByName:
    if unknown_tables := set(aliases.values()) - set(TABLE_NAMES):
        raise ValueError(f"unknown table in aliases: {sorted(unknown_tables)}")
    camel_case = {name.title().replace("_", ""): name for name in TABLE_NAMES}
    return {
        **TABLE_NAMES,
        **{
            alias: TABLE_NAMES[name]
            for alias, name in {**camel_case, **aliases}.items()
        },
    }


def _parse_qualified_name(
    name: str, tables: TablesByName
) -> tuple[Table | Dimension | None, str]:
    """Split `table.field` into its fact or dimension (None if unqualified) and the field name."""
    qualifier, _, field_name = name.rpartition(".")
    if qualifier and qualifier not in tables:
        raise ValueError(f"unknown table in {name!r}")
    return tables.get(qualifier), field_name


def _resolve_measure(name: str, tables: TablesByName) -> str:
    table, field_name = _parse_qualified_name(name, tables)
    measure = MEASURE_NAMES.get(field_name, field_name)
    if table not in (None, fact_of(measure)):
        raise ValueError(f"unknown measure {name!r}")
    return measure


def _resolve_member(name: str, tables: TablesByName) -> str:
    table, field_name = _parse_qualified_name(name, tables)
    if table is None:
        return field_name
    if isinstance(table, Table):
        member_lookup = {"id_fact": table.key} | {
            column: column for column in table.columns
        }
    else:
        member_lookup = {table.foreign_key: f"{table.role}_sk"}
        for member, column in table.members.items():
            member_lookup |= dict.fromkeys(
                [member, column, *OPTION_KEY_NAMES.get(member, ())], member
            )
    if field_name not in member_lookup:
        raise ValueError(f"unknown member {name!r}")
    return member_lookup[field_name]


def _parse_filter(condition: Mapping, tables: TablesByName) -> Filter:
    if condition["operator"] not in OPERATORS:
        raise ValueError(
            f"unknown operator {condition['operator']!r}; use one of {', '.join(OPERATORS)}"
        )
    member = _resolve_member(condition.get("member") or condition["dimension"], tables)
    return OPERATORS[condition["operator"]](member, condition.get("values", ()))


def _get_detail_rows(
    warehouse: Warehouse, names: Iterable[str], tables: TablesByName
) -> DataFrame:
    """The rows behind a request without measures: the one fact that it names, or else its one dimension."""
    referenced_tables = {_parse_qualified_name(name, tables)[0] for name in names} - {
        None
    }
    candidates = referenced_tables.intersection(FACTS) or referenced_tables
    if len(candidates) != 1:
        raise ValueError(
            "a request without measures must name columns of one fact, or of one dimension only"
        )
    (table,) = candidates
    return (
        warehouse[table]
        if table in FACTS
        else select_dimension_members(warehouse, table, table.members)
    )
