"""Brute-force checks for reports with no SQL equivalent, plus edge cases missing from the sample data."""

from bisect import bisect_left, bisect_right
from collections import Counter

from gradmart import open_warehouse, tables
from gradmart.reports.participation import nonresponse_weights, weighted_absorption
from gradmart.reports.pay import estimated_pay_quantiles
from gradmart.reports.reasons import reason_sets
from gradmart.sql_files import get_job_sql
from tests.comparing import assert_rows_equal, sorted_rows, run_sql


def test_estimated_quantiles_are_within_one_percent_rank_error(
    spark, data_root, dirty_folder
):
    for folder in (str(data_root / "sf0.1"), dirty_folder):
        reference_rows = sorted_rows(
            run_sql(
                folder, get_job_sql(estimated_pay_quantiles, "sorted_pay_per_cohort")
            )
        )
        pay_by_group = {
            (level, cohort): values for level, cohort, values in reference_rows
        }
        estimates = estimated_pay_quantiles(spark, folder).collect()
        assert len(estimates) == 5 * len(pay_by_group)
        for level, cohort, percentile, size, estimate in estimates:
            values = pay_by_group[level, cohort]
            assert size == len(values) and values[0] <= estimate <= values[-1]
            assert bisect_left(values, estimate) <= (percentile + 1) * size / 100 + 1
            assert bisect_right(values, estimate) >= (percentile - 1) * size / 100 - 1


def test_nonresponse_weights_match_row_level_raking(spark, sample_folder, dirty_folder):
    for folder in (sample_folder, dirty_folder):
        warehouse = open_warehouse(spark, folder)
        graduates = (
            warehouse[tables.GRADUATES]
            .select("id_alumni", "tahun_lulus", "label_sumber_biaya")
            .collect()
        )
        respondent_ids = {
            row.id_alumni
            for row in warehouse[tables.OUTCOMES].select("id_alumni").collect()
        }
        weights = {
            graduate: 1.0
            for graduate in graduates
            if graduate.id_alumni in respondent_ids
        }
        for margin in ["tahun_lulus", "label_sumber_biaya"] * 20:
            population_totals, weighted_totals = (
                Counter(graduate[margin] for graduate in graduates),
                Counter(),
            )
            for graduate, weight in weights.items():
                weighted_totals[graduate[margin]] += weight
            weights = {
                g: weight * population_totals[g[margin]] / weighted_totals[g[margin]]
                for g, weight in weights.items()
            }
        assert_rows_equal(
            nonresponse_weights(spark, folder),
            [(*graduate, weight) for graduate, weight in weights.items()],
        )


def test_weighted_absorption_upweights_low_response_cohort(spark, folder_of):
    """In one cohort, both graduates responded and are employed. In the other, one of six responded and is seeking work."""
    responses = [(1, 2), (1, 1), (2, 1), (3, 2), (None, 1), (99, 1)]
    rows = {
        tables.QUESTIONNAIRE: [{"kode_field": "1:f8:1"}, {"kode_field": "1:f8:5"}],
        tables.GRADUATES: [{"tahun_lulus": "2023"}] * 2 + [{}] * 6,
        tables.OUTCOMES: [
            {"id_alumni": graduate_id, "status_alumni_sk": status}
            for graduate_id, status in responses
        ],
    }
    effective_sample_size = (1 + 1 + 6) ** 2 / (1 + 1 + 6**2)
    expected = (
        None,
        None,
        3,
        2 / 3,
        2 / 8,
        effective_sample_size,
        1.96 * (2 / 8 * 6 / 8 / effective_sample_size) ** 0.5,
    )
    assert_rows_equal(weighted_absorption(spark, folder_of(rows)), [expected])


def test_reason_set_at_exact_minimum_support_is_included(spark, folder_of):
    """In floating point, one percent of 700 is slightly more than 7."""
    choices = [(graduate_id, 1) for graduate_id in range(700)] + [
        (graduate_id, 2) for graduate_id in range(7)
    ]
    choices += [(graduate_id, 3) for graduate_id in range(6)] * 2
    rows = {
        tables.QUESTIONNAIRE: [
            {"kode_field": field, "jenis_skala": "multi_select"} for field in "abc"
        ],
        tables.CHOICES: [
            {"id_alumni": graduate_id, "id_waktu": 1, "id_indikator_evaluasi": item_id}
            for graduate_id, item_id in choices
        ],
    }
    assert_rows_equal(
        reason_sets(spark, folder_of(rows)),
        [("a", 1, 700, 1.0), ("b", 1, 7, 0.01), ("a,b", 2, 7, 0.01)],
    )


def test_distributed_raking_weights_sum_to_cohort_sizes(spark, folder_of):
    rows = {
        tables.GRADUATES: [{"tahun_lulus": "2023"}] * 2 + [{}] * 6,
        tables.OUTCOMES: [{"id_alumni": graduate_id} for graduate_id in (1, 2, 3)],
    }
    weights_df = nonresponse_weights(spark, folder_of(rows), passes=1, local_limit=1)
    assert_rows_equal(
        weights_df.select("id_alumni", "weight"), [(1, 1.0), (2, 1.0), (3, 6.0)]
    )
