"""Tests for dashboard query requests."""

import pytest

from gradmart import scoped, tables
from gradmart.dashboard import MEASURE_NAMES, answer_request
from gradmart.model.measures import fact_of
from gradmart.plans.snapshots import Calendar
from gradmart.reports import overview
from gradmart.rollups import definitions
from gradmart.rollups.stored import StoredRollup
from tests.comparing import assert_rows_equal, assert_results_equal, run_sql

JOB_WAIT_REQUEST = {
    "measures": ["FactOutcome.avg_masa_tunggu_bekerja"],
    "dimensions": ["dim_prodi.nama_prodi"],
    "filters": [
        {
            "member": "dim_status_alumni.label",
            "operator": "contains",
            "values": ["Bekerja"],
        }
    ],
}


def reads_fact(df) -> bool:
    return any(tables.OUTCOMES.name in path for path in df.inputFiles())


def test_each_dashboard_name_maps_to_a_distinct_measure():
    assert all(map(fact_of, MEASURE_NAMES.values()))
    assert len(set(MEASURE_NAMES.values())) == len(MEASURE_NAMES)


def test_request_result_matches_report(spark, dirty):
    assert_results_equal(
        answer_request(dirty, JOB_WAIT_REQUEST),
        overview.job_wait_by_programme(spark, dirty),
    )


def test_request_supports_table_aliases(dirty):
    request = {"measures": ["Lulusan.count_alumni"]}
    assert_rows_equal(
        answer_request(dirty, request, aliases={"Lulusan": "fact_outcome"}), [(500,)]
    )
    with pytest.raises(ValueError, match="unknown table in aliases"):
        answer_request(dirty, request, aliases={"Lulusan": "fact_lulusan"})


def test_request_applies_ordering_and_all_filter_types(dirty, dirty_folder):
    request = {
        "measures": ["fact_outcome.count_alumni"],
        "dimensions": [
            "dim_status_alumni.id_status_alumni",
            "dim_wirausaha.nama_provinsi",
        ],
        "filters": [
            {
                "dimension": "dim_waktu.tahun_snapshot",
                "operator": "equals",
                "values": [2025, "2026"],
            },
            {
                "member": "dim_perusahaan.nama_provinsi",
                "operator": "notEquals",
                "values": ["Timur"],
            },
            {
                "member": "fact_outcome.take_home_pay",
                "operator": "gte",
                "values": ["1000000"],
            },
            {"member": "masa_tunggu_bekerja", "operator": "lt", "values": ["24"]},
            {"member": "dim_alumni.id_alumni", "operator": "set"},
        ],
        "order": {"fact_outcome.count_alumni": "desc"},
    }
    expected_sql = """
        SELECT kode_field AS status_key, o.nama_provinsi AS business_province, count(*) AS responses
        FROM fact_outcome f
        JOIN dim_waktu USING (id_waktu) JOIN dim_alumni USING (id_alumni) JOIN dim_perusahaan e USING (perusahaan_sk)
        LEFT JOIN dim_kuesioner ON item_sk = status_alumni_sk
        LEFT JOIN dim_wirausaha o ON o.wirausaha_sk = f.wirausaha_sk AND flag_wirausaha
        WHERE tahun_snapshot IN ('2025', '2026') AND flag_perusahaan AND e.nama_provinsi <> 'Timur'
          AND take_home_pay >= 1000000 AND masa_tunggu_bekerja < 24
        GROUP BY ALL
    """
    result_df = answer_request(dirty, request)
    assert_results_equal(result_df, run_sql(dirty_folder, expected_sql))
    counts = [row.responses for row in result_df.collect()]
    assert len(set(counts)) > 1 and counts == sorted(counts, reverse=True)


def test_dimension_can_be_listed_without_measures(dirty):
    years = {(row.tahun,) for row in dirty[tables.WAGES].collect()}
    assert_rows_equal(
        answer_request(dirty, {"dimensions": ["dim_ump.tahun"]}), list(years)
    )


@pytest.mark.parametrize(
    "sent, complaint",
    [
        ({"measures": ["fact_multi_select.count_alumni"]}, "unknown measure"),
        (
            {"measures": ["responses"], "dimensions": ["dim_prodi.nim"]},
            "unknown member",
        ),
        (
            {"measures": ["responses"], "dimensions": ["dim_hobby.name"]},
            "unknown table",
        ),
        (
            {
                "measures": ["responses"],
                "filters": [{"member": "nim", "operator": "near"}],
            },
            "unknown operator",
        ),
        ({"measures": ["responses"], "segments": []}, "cannot have"),
        ({"dimensions": ["dim_prodi.jenjang", "dim_alumni.nim"]}, "without measures"),
    ],
)
def test_invalid_requests_are_rejected(dirty, sent, complaint):
    with pytest.raises(ValueError, match=complaint):
        answer_request(dirty, sent)


def test_rollup_is_used_only_when_fresh_and_covering_request(spark, dirty, target):
    assert reads_fact(answer_request(dirty, JOB_WAIT_REQUEST, target))

    StoredRollup(spark, definitions.MAIN_ROLLUP, target).build(dirty)
    rollup_result_df = answer_request(dirty, JOB_WAIT_REQUEST, target)
    assert not reads_fact(rollup_result_df)
    assert_results_equal(rollup_result_df, answer_request(dirty, JOB_WAIT_REQUEST))
    assert reads_fact(
        answer_request(dirty, JOB_WAIT_REQUEST | {"dimensions": ["nim"]}, target)
    )
    assert answer_request(
        scoped(dirty, {}, "guest"), JOB_WAIT_REQUEST, target
    ).isEmpty()

    earlier_loads_df = dirty[tables.CALENDAR].where(
        f"tanggal_refresh < '{Calendar(dirty).refresh_key}'"
    )
    assert reads_fact(
        answer_request(
            dirty.with_tables({tables.CALENDAR: earlier_loads_df}),
            JOB_WAIT_REQUEST,
            target,
        )
    )
