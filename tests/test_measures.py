"""Tests for the standard measures on edge cases and boundary values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gradmart import (
    Policy,
    count,
    count_distinct,
    equals,
    mean,
    measure,
    open_warehouse,
    summarize,
    tables,
)
from gradmart.model.measures import measures_of
from gradmart.operators.aggregation import (
    accumulate,
    aggregate,
    compute_measures_from_state,
)
from tests.comparing import assert_rows_equal, assert_results_equal

STATUSES = [
    {"item_sk": key, "kode_field": f"{1 + key // 8}:f8:{key % 8}"} for key in range(16)
]
FITS = [{"item_sk": 100 + code, "kode_field": f"1:f14:{code}"} for code in range(6)]
ITEM_WITHOUT_THIRD_FIELD = {"item_sk": 16, "kode_field": "1"}

EDGE_COLUMNS = (
    "status_alumni_sk",
    "kesesuaian_bidang_sk",
    "masa_tunggu_bekerja",
    "take_home_pay",
    "flag_above_ump",
)
EDGE_ROWS = [
    (1, 101, 0, 2_400_000, 1),  # zero wait: in the first band, but not a fast placement
    (
        9,
        102,
        Decimal("2.5"),
        2_000_000,
        0,
    ),  # same status code in a later questionnaire version
    (1, 103, 3, 5_000_000, 1),  # middle band; neither a field match nor a mismatch
    (6, 104, 6, 3_000_000, None),  # middle band; still a fast placement
    (
        3,
        101,
        Decimal("6.5"),
        None,
        None,
    ),  # self-employed: in a wait band, but field match does not apply
    (7, 105, None, None, None),
    (
        4,
        None,
        2,
        None,
        None,
    ),  # studying: included in the mean wait, excluded from the bands
    (2, None, None, None, None),
    (5, None, None, None, None),
    (0, None, None, None, None),
    (16, None, None, None, None),  # an empty status code counts as not absorbed
    (17, 101, 1, None, None),  # orphan status key
    (None, 101, None, None, None),
    (1, 105, -1, 0, 0),  # negative wait: included in the mean, excluded from the bands
]


@pytest.fixture
def edges(spark, folder_of):
    outcomes = [dict(zip(EDGE_COLUMNS, row)) for row in EDGE_ROWS]
    options = [*STATUSES, *FITS, ITEM_WITHOUT_THIRD_FIELD]
    return open_warehouse(
        spark, folder_of({tables.OUTCOMES: outcomes, tables.QUESTIONNAIRE: options})
    )


def test_outcome_measures_handle_edge_cases(edges):
    expected = {
        "responses": 14,
        "absorbed": 8,
        "not_absorbed": 3,
        "unclassified": 3,
        "absorption_rate": 8 / 14,
        "fast_placement": 3,
        "wait_under_3": 2,
        "wait_3_to_6": 2,
        "wait_over_6": 1,
        "field_match": 2,
        "field_mismatch": 2,
        "wage_above": 2,
        "wage_below": 2,
        "wage_comparable": 4,
        "wage_above_rate": 0.5,
        "wage_coverage_rate": 4 / 14,
        "job_wait_avg": 2.5,
        "job_wait_min": -1,
        "job_wait_max": 6.5,
        "pay_avg": 2_480_000,
        "pay_min": 0,
        "pay_max": 5_000_000,
    }
    assert summarize(edges, list(expected)).first().asDict() == expected


def test_policy_overrides_codes_and_thresholds(edges):
    policy = Policy(
        field_match=("1", "2", "3"), fast_placement_months=7, absorbed=("1",)
    )
    assert_rows_equal(
        summarize(edges, ["field_match", "fast_placement", "absorbed"], policy=policy),
        [(3, 4, 4)],
    )


def test_computes_two_variants_of_a_rate_in_one_query(edges):
    strict_rate = measure("absorption_rate", Policy(absorbed=("1",))).named(
        "strict_rate"
    )
    assert_rows_equal(
        summarize(edges, ["absorption_rate", strict_rate]), [(8 / 14, 4 / 14)]
    )


def test_rejects_conflicting_measures_with_same_name(edges):
    with pytest.raises(ValueError, match="both named 'absorbed'"):
        summarize(
            edges, ["absorption_rate", measure("absorbed", Policy(absorbed=("1",)))]
        )


@pytest.mark.parametrize("fact", tables.FACTS, ids=lambda fact: fact.name)
def test_empty_input_returns_zero_for_counts_and_null_for_other_measures(dirty, fact):
    measures = measures_of(fact)
    result = summarize(
        dirty, list(measures), where=[equals("jenjang", "no such level")]
    ).first()
    for name, definition in measures.items():
        assert result[name] == (
            0 if getattr(definition, "function", "").startswith("count") else None
        )


def test_measures_are_independent_of_option_surrogate_keys(dirty):
    keys = ["status_alumni_sk", "kesesuaian_bidang_sk"]
    rekeyed = dirty.with_tables(
        {
            tables.OUTCOMES: dirty[tables.OUTCOMES].withColumns(
                {key: 500 - F.col(key) for key in keys}
            ),
            tables.QUESTIONNAIRE: dirty[tables.QUESTIONNAIRE].withColumn(
                "item_sk", 500 - F.col("item_sk")
            ),
        }
    )
    measures = list(measures_of(tables.OUTCOMES))
    assert_results_equal(
        summarize(rekeyed, measures, ["jenjang"]),
        summarize(dirty, measures, ["jenjang"]),
    )


def test_merged_state_equals_direct_aggregation(dirty):
    """Cover graduate IDs that are negative, very large, or on either side of a block boundary."""
    measures = [
        count("rows"),
        mean("pay", "take_home_pay"),
        count_distinct("people", "id_alumni"),
        count_distinct("well_paid", "id_alumni", where=[equals("flag_above_ump", 1)]),
    ]
    outcomes_df = dirty[tables.OUTCOMES]
    state_df = accumulate(outcomes_df, ["prodi_sk", "id_waktu"], measures)
    for group_by in (["id_waktu"], []):
        assert_results_equal(
            compute_measures_from_state(state_df, group_by, measures),
            aggregate(outcomes_df, group_by, measures),
        )


def test_count_distinct_on_strings_is_supported_but_not_mergeable(dirty):
    measures = [count_distinct("names", "nama")]
    assert_rows_equal(summarize(dirty, measures, over=tables.OUTCOMES), [(3,)])
    with pytest.raises(ValueError, match="one integer member"):
        accumulate(dirty[tables.GRADUATES], [], measures)
