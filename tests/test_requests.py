"""Tests for query members, filters, sorting, dimension versions, hierarchies and access control."""

from datetime import date
from decimal import Decimal

import pytest

from gradmart import (
    Versions,
    at_week,
    compare,
    contains,
    count,
    drill,
    drill_trail,
    equals,
    is_set,
    label,
    none_of,
    one_of,
    open_warehouse,
    scoped,
    subtotals,
    summarize,
    summarize_across,
    tables,
    total,
)
from gradmart.model.dimensions import STAR_DIMENSIONS, get_joinable_dimensions
from gradmart.operators.filters import combine_filters
from gradmart.operators.rows import union_all
from gradmart.sources.inline import create_local_dataframe
from tests.comparing import assert_rows_equal, assert_results_equal, sorted_rows
from tests.warehouses import make_calendar_rows

FILTERED_SCHEMA = "id int, text string, amount decimal(6,2), day date, flag boolean"
FILTERED_ROWS = [
    (1, "2021/2022", Decimal("3.00"), date(2026, 1, 1), True),
    (2, "2024", Decimal("3.01"), date(2026, 1, 2), False),
    (3, "PT. CAFÉ 100%", Decimal("-1"), None, None),
    (4, r"PTx Cafe 1000 \E(", Decimal("999"), None, None),
    (5, None, None, None, None),
]


@pytest.mark.parametrize(
    "filters, kept",
    [
        ([], [1, 2, 3, 4, 5]),
        ([equals("text", 2024)], [2]),
        ([equals("text", None)], [5]),
        ([one_of("text", "2024")], [2]),
        ([one_of("text", ["2024", None])], [2, 5]),
        ([one_of("text", [])], []),
        ([none_of("text", ["2024"])], [1, 3, 4]),
        ([none_of("text", [])], [1, 2, 3, 4]),
        ([compare("text", "!=", "2024")], [1, 3, 4]),
        ([contains("text", ["café"])], [3]),
        ([contains("text", ["pt. ", "100%"])], [3]),
        ([contains("text", [r"\e("])], [4]),
        ([is_set("day")], [1, 2]),
        ([compare("amount", ">", "3.004")], [2, 4]),
        ([compare("amount", ">=", 3.004), compare("amount", "<", 10**9)], [2, 4]),
        ([compare("id", "<", "2.5")], [1, 2]),
        ([compare("day", ">", "2026-01-01")], [2]),
        ([equals("flag", "true")], [1]),
    ],
)
def test_filters(spark, filters, kept):
    df = create_local_dataframe(spark, FILTERED_ROWS, FILTERED_SCHEMA)
    assert [
        row.id for row in df.where(combine_filters(filters, df.schema)).collect()
    ] == kept


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ({"measures": ["happiness"]}, "unknown measure 'happiness'"),
        (
            {"measures": ["responses"], "by": ["shoe_size"]},
            "unknown member 'shoe_size'",
        ),
        (
            {"measures": ["rating_avg"], "by": ["status_label"]},
            "'status_label' cannot be reached",
        ),
        (
            {"measures": ["responses"], "where": [is_set("grup_gap")]},
            "'grup_gap' cannot be reached",
        ),
        ({"measures": ["responses", "rating_avg"]}, "one fact"),
        ({"measures": ["responses"], "over": tables.CHOICES}, "one fact"),
        ({"measures": [count("rows")]}, "which table"),
        ({"measures": ["responses"], "order": {"pay_avg": "desc"}}, "cannot sort by"),
        (
            {"measures": ["responses"], "order": {"responses": "up"}},
            "unknown sort direction",
        ),
        (
            {"measures": ["responses", count("jenjang")], "by": ["jenjang"]},
            "more than one column",
        ),
        (
            {"measures": ["responses"], "where": [equals("take_home_pay", "a lot")]},
            "is a number",
        ),
    ],
)
def test_rejects_invalid_queries(dirty, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        summarize(dirty, **arguments)


def test_joinable_dimension_count_per_fact_table():
    assert [
        len(get_joinable_dimensions(fact.columns, STAR_DIMENSIONS))
        for fact in tables.FACTS
    ] == [9, 4, 4]


@pytest.mark.parametrize("versions", Versions)
def test_dimension_joins_do_not_drop_or_duplicate_fact_rows(dirty, versions):
    for fact in tables.FACTS:
        members = [
            member
            for dimension in get_joinable_dimensions(fact.columns)
            for member in dimension.members
        ]
        joined_df = label(
            dirty, dirty[fact], [*fact.columns, *members], versions=versions
        )
        assert_results_equal(dirty[fact], joined_df.toArrow().select(fact.columns))


@pytest.fixture
def renamed(spark, folder_of):
    """Return a warehouse where programme 501 was renamed, 502 is closed and one fact row has no programme."""
    programmes = [
        {"id_prodi": 501, "nama_prodi": "old", "kode_prodi": "A", "flag_prodi": False},
        {"id_prodi": 501, "nama_prodi": "new", "kode_prodi": "B", "flag_prodi": True},
        {
            "id_prodi": 502,
            "nama_prodi": "closed",
            "kode_prodi": "C",
            "flag_prodi": None,
        },
    ]
    facts = [{"prodi_sk": key} for key in (1, 2, 2, 3, None)]
    return open_warehouse(
        spark,
        folder_of(
            {tables.PROGRAMMES: programmes, **dict.fromkeys(tables.FACTS, facts)}
        ),
    )


@pytest.mark.parametrize(
    "versions, expected",
    [
        (Versions.CURRENT, [("new", 2), (None, 3)]),
        (Versions.AS_ANSWERED, [("old", 1), ("new", 2), ("closed", 1), (None, 1)]),
        (Versions.RESTATED, [("new", 3), (None, 2)]),
    ],
)
def test_version_mode_selects_dimension_version(renamed, versions, expected):
    assert_rows_equal(
        summarize(renamed, ["responses"], ["nama_prodi"], versions=versions), expected
    )


def test_dimension_only_query_returns_current_versions(renamed):
    assert_rows_equal(
        summarize(renamed, [], ["nama_prodi"], over=tables.PROGRAMMES), [("new",)]
    )


@pytest.mark.parametrize(
    "principal, visible", [("head", 3), ("dean", 4), ("guest", 0), ("stranger", 0)]
)
def test_grants_cover_all_programme_versions_without_duplicates(
    renamed, principal, visible
):
    grants = {
        "head": [("kode_prodi", "A")],
        "dean": [("kode_prodi", "A"), ("nama_prodi", "new"), ("id_prodi", 502)],
        "guest": [],
    }
    assert [
        scoped(renamed, grants, principal)[fact].count() for fact in tables.FACTS
    ] == [visible] * 3


def test_rejects_grant_on_unknown_column(renamed):
    with pytest.raises(ValueError, match="cannot grant by"):
        scoped(renamed, {"head": [("tahun_lulus", "2024")]}, "head")


@pytest.mark.parametrize(
    "direction, expected",
    [("asc", ["Z", "a", "é", None]), ("desc", [None, "é", "a", "Z"])],
)
def test_strings_sort_by_code_point_with_null_largest(
    spark, dirty, direction, expected
):
    df = create_local_dataframe(spark, [("a",), (None,), ("é",), ("Z",)], "name string")
    result_df = summarize(
        dirty, [count("rows")], ["name"], order={"name": direction}, over=df
    )
    assert [row.name for row in result_df.collect()] == expected


def test_position_column_matches_sort_order(dirty, as_if_large):
    rows = summarize(
        dirty,
        ["responses"],
        ["id_alumni"],
        order={"responses": "desc"},
        position="place",
    ).collect()
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(
        rows, key=lambda row: (-row.responses, row.id_alumni is None, row.id_alumni)
    )


def test_aggregating_union_of_literal_rows_includes_duplicates(spark, dirty):
    grants_df = create_local_dataframe(
        spark,
        [("travel", 40), ("travel", 40), ("books", 15)],
        "purpose string, amount int",
    )
    result_df = summarize(
        dirty,
        [count("grants"), total("spent", "amount")],
        ["purpose"],
        over=union_all([grants_df] * 2),
    )
    assert_rows_equal(result_df, [("travel", 4, 160), ("books", 2, 30)])


@pytest.mark.parametrize(
    "week, facts", [(None, [2]), ("2025-W50", [1, 3]), ("1999-W01", [])]
)
def test_at_week_includes_all_loads_in_week_and_defaults_to_latest_by_date(
    spark, folder_of, week, facts
):
    rows = {
        tables.CALENDAR: make_calendar_rows("2025-12-08", "2025-12-29", "2025-12-11"),
        tables.OUTCOMES: [{"id_waktu": key} for key in (1, 2, 3, 4, None)],
    }
    warehouse = open_warehouse(spark, folder_of(rows))
    assert (
        sorted(
            row.id_fact
            for row in at_week(warehouse, warehouse[tables.OUTCOMES], week).collect()
        )
        == facts
    )


def test_null_week_filter_matches_facts_without_snapshot(dirty):
    responses_by_week = dict(
        sorted_rows(summarize(dirty, ["responses"], ["minggu_snapshot"]))
    )
    assert_rows_equal(
        summarize(dirty, ["responses"], where=[equals("minggu_snapshot", None)]),
        [(responses_by_week[None],)],
    )


@pytest.mark.parametrize("path", [(), (None,), ("D3", "Sistem Digital"), (None, None)])
def test_drill_trail_matches_individual_drill_downs(dirty, path):
    measures = ["responses", "graduates", "pay_avg"]
    rows_by_level = [
        sorted_rows(drill(dirty, measures, path[:depth]))
        for depth in range(len(path) + 1)
    ]
    assert all(rows_by_level)
    expected = [
        (depth, *row)
        for depth, rows in enumerate(rows_by_level, start=1)
        for row in rows
    ]
    assert_rows_equal(drill_trail(dirty, measures, path), expected)


def test_rejects_drill_down_below_programme_level(dirty):
    with pytest.raises(ValueError, match="below nama_prodi"):
        drill(dirty, ["responses"], ["D3", "Sistem Digital", "Aplikasi"])


def test_subtotals_support_any_fact_table_and_hierarchy(dirty):
    measures = ["choice_count", "choice_respondents"]
    levels = ["tahun_snapshot", "bulan_snapshot"]
    subtotals_df = subtotals(dirty, measures, levels=levels)
    for depth in range(3):
        level_df = subtotals_df.where(f"depth = {depth}").select(
            *levels[:depth], *measures
        )
        assert_results_equal(level_df, summarize(dirty, measures, levels[:depth]))


def test_summarize_across_facts_avoids_join_fan_out(spark, folder_of):
    rows = {
        tables.OUTCOMES: [{"prodi_sk": 1}, {"prodi_sk": 1}, {}],
        tables.RATINGS: [{"prodi_sk": 2, "skor": 5}, {"skor": 1}, {"skor": 2}],
    }
    measures_per_fact = (["responses"], ["rating_count", "rating_avg"])
    result_df = summarize_across(
        open_warehouse(spark, folder_of(rows)), measures_per_fact, ["prodi_sk"]
    )
    assert_rows_equal(result_df, [(1, 2, 0, None), (2, 0, 1, 5.0), (None, 1, 2, 1.5)])
