"""Dashboard queries scoped by week, access grants, filters or search terms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set, any_true
from gradmart.model.dimensions import HIERARCHY
from gradmart.model.policy import STANDARD_POLICY
from gradmart.model.tables import OUTCOMES
from gradmart.operators.filters import (
    Filter,
    combine_filters,
    compare,
    contains,
    equals,
    is_set,
    none_of,
    one_of,
)
from gradmart.operators.joins import lookup
from gradmart.operators.rows import explode_entries, union_by_name, with_share
from gradmart.plans.access import Grants, get_granted_programmes, scoped
from gradmart.plans.requests import summarize
from gradmart.plans.snapshots import at_week
from gradmart.plans.star import (
    Versions,
    select_dimension_members,
    label,
    get_required_dimensions,
)
from gradmart.sources.warehouse import Source, open_warehouse

# Graduates employed outside the public sector after a long job search and paid below the wage threshold.
UNDERPAID_AFTER_LONG_SEARCH = (
    compare("masa_tunggu_bekerja", ">", 3),
    compare("masa_tunggu_bekerja", "<=", 24),
    compare("take_home_pay", ">=", 1_000_000),
    compare("take_home_pay", "<", 5_000_000),
    equals("flag_above_ump", 0),
    one_of("status_code", STANDARD_POLICY.employed),
    none_of("label_jenis_perusahaan", ["Pemerintah", "BUMN"]),
    compare("tahun_lulus", "!=", "2020"),
    is_set("nim"),
)
RECENT_COHORTS_THIS_YEAR = (
    equals("tahun_snapshot", "2026"),
    one_of("tahun_lulus", ["2022", "2023", "2024", "2025"]),
)
DEFAULT_SELECTION = {
    "jenjang": "D4",
    "jurusan": "Sistem Digital",
    "tahun_lulus": "2024",
}
DEFAULT_GRANTS: Grants = {
    "head_a": [("kode_prodi", "P01")],
    "head_b": [("kode_prodi", "P03"), ("kode_prodi", "P08")],
    "dean": [("kode_prodi", "P13"), ("jurusan", "Niaga Terapan")],
    "guest": [],
}

FILTER_BAR_MEMBERS = (*HIERARCHY, "tahun_lulus", "minggu_snapshot")
TILES = {
    "status": "status_label",
    "field_fit": "field_fit_label",
    "level_fit": "level_fit_label",
    "employer_kind": "label_jenis_perusahaan",
    "employer_province": "employer_province",
    "business_position": "jabatan",
    "study_funding": "sumber_biaya",
}


def facts_behind_chart(
    spark: SparkSession,
    source: Source,
    where: Sequence[Filter] = UNDERPAID_AFTER_LONG_SEARCH,
) -> DataFrame:
    """Return the outcome rows that match all the given filters.

    Used for chart drill-through. By default, returns graduates who had a long job search and are paid below the
    wage threshold outside the public sector.
    """
    warehouse = open_warehouse(spark, source)
    labels = [
        "nim",
        "tahun_lulus",
        "status_label",
        "company_name",
        "label_jenis_perusahaan",
    ]
    members = ["id_fact", *labels, "masa_tunggu_bekerja", "take_home_pay"]
    return label(warehouse, warehouse[OUTCOMES], members, where)


def employer_search(
    spark: SparkSession,
    source: Source,
    fragments: Sequence[str] = ("café", "100%", "pt. "),
) -> DataFrame:
    """Count responses and graduates for employers whose current name contains any of the `fragments`.

    Matching is case-insensitive in all Unicode scripts. Fragments are literal, so '%' and '.' are not wildcards.
    """
    return summarize(
        open_warehouse(spark, source),
        ["responses", "graduates"],
        by=["id_perusahaan", "company_name"],
        where=[contains("company_name", fragments)],
    )


def week_against_latest(
    spark: SparkSession, source: Source, week: str | None = "2025-W50"
) -> DataFrame:
    """Compare status counts per degree level between `week` and the latest week, reading only those snapshots.

    The `selection` column is 'named' or 'latest'. A week that was loaded twice includes both loads, so
    `responses` exceeds `graduates`.
    """
    warehouse = open_warehouse(spark, source)
    outcomes = warehouse[OUTCOMES]
    selections = {
        "named": at_week(warehouse, outcomes, week),
        "latest": at_week(warehouse, outcomes),
    }
    selected = union_by_name(
        df.withColumn("selection", F.lit(name)) for name, df in selections.items()
    )
    by = ["selection", "minggu_snapshot", "jenjang", "status_label"]
    return summarize(warehouse, ["responses", "graduates"], by, over=selected)


def outcomes_per_principal(
    spark: SparkSession, source: Source, grants: Grants = DEFAULT_GRANTS
) -> DataFrame:
    """Return absorption and pay per programme and cohort, restricted to each principal's grants.

    Each programme is aggregated once, regardless of how many principals can access it.
    """
    warehouse = open_warehouse(spark, source)
    metrics = summarize(
        scoped(warehouse, grants, principals=grants),
        ["responses", "absorbed", "pay_avg"],
        by=["id_prodi", "tahun_lulus"],
        versions=Versions.AS_ANSWERED,
    )
    return metrics.join(get_granted_programmes(warehouse, grants), "id_prodi").select(
        "principal", *metrics.columns
    )


def filter_options(
    spark: SparkSession,
    source: Source,
    selection: Mapping[str, str] = DEFAULT_SELECTION,
) -> DataFrame:
    """Return the available values and their counts for each dashboard filter, given the current selection.

    Filters cascade: each is restricted by all selected values except its own and those below it in the hierarchy.
    """
    warehouse = open_warehouse(spark, source)
    df = label(
        warehouse, warehouse[OUTCOMES], ["id_alumni", *FILTER_BAR_MEMBERS, *selection]
    )
    conditions = {
        member: combine_filters(_build_cascading_filters(member, selection), df.schema)
        for member in FILTER_BAR_MEMBERS
    }
    options = explode_entries(
        df.where(any_true(conditions.values())),
        ["id_alumni"],
        (
            {"member": F.lit(member), "member_value": F.when(cond, F.col(member))}
            for member, cond in conditions.items()
        ),
    )
    available_options = options.where(all_set("member_value"))
    return summarize(
        warehouse,
        ["responses", "graduates"],
        ["member", "member_value"],
        over=available_options,
    )


def _build_cascading_filters(member: str, selection: Mapping[str, str]) -> list[Filter]:
    ignored = HIERARCHY[HIERARCHY.index(member) :] if member in HIERARCHY else (member,)
    return [
        equals(name, value) for name, value in selection.items() if name not in ignored
    ]


def dashboard_tiles(
    spark: SparkSession,
    source: Source,
    where: Sequence[Filter] = RECENT_COHORTS_THIS_YEAR,
    tiles: Mapping[str, str] = TILES,
) -> DataFrame:
    """Compute every chart's distribution under one global filter. `tiles` maps each chart to its dimension member.

    A single scan counts rows per tile and foreign key. Only the aggregated counts are joined to the dimensions.
    """
    warehouse = open_warehouse(spark, source)
    outcomes = warehouse[OUTCOMES]
    dimensions = {
        tile: get_required_dimensions(outcomes, [member])[0]
        for tile, member in tiles.items()
    }
    filtered = label(
        warehouse,
        outcomes,
        [dimension.foreign_key for dimension in dimensions.values()],
        where,
    )
    tile_keys = (
        {"tile": F.lit(tile), "key": F.col(dimension.foreign_key)}
        for tile, dimension in dimensions.items()
    )
    counts = explode_entries(filtered, [], tile_keys).groupBy("tile", "key").count()
    labels = union_by_name(
        select_dimension_members(warehouse, dimension, [tiles[tile]])
        .toDF("key", "label")
        .select(F.lit(tile).alias("tile"), "key", F.col("label").cast("string"))
        for tile, dimension in dimensions.items()
    )
    charts = (
        lookup(counts, labels, ["tile", "key"])
        .groupBy("tile", "label")
        .agg(F.sum("count").alias("responses"))
    )
    return with_share(charts, "responses", within=["tile"])
