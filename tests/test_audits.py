"""Tests for persisted audit output and for data quality issues that cannot occur in the sample warehouses."""

from gradmart import open_warehouse, tables
from gradmart.quality.duplicates import graduate_duplicates
from gradmart.quality.grain import check_fact_grain
from gradmart.quality.keys import check_star_keys
from gradmart.quality.values import check_fact_values
from gradmart.reports.pay import pay_outliers
from tests.comparing import assert_rows_equal


def test_fact_deduplication_keeps_latest_row_per_grain_and_all_null_key_rows(
    spark, dirty, target
):
    check_fact_grain(spark, dirty, target)
    for fact, grain in tables.GRAIN.items():
        latest_by_key = {}
        for row in sorted(dirty[fact].collect()):
            grain_key = tuple(row[column] for column in grain)
            latest_by_key[row[0] if None in grain_key else grain_key] = row
        assert_rows_equal(
            open_warehouse(spark, target)[fact], list(latest_by_key.values())
        )


def test_reports_duplicate_dimension_keys_without_join_fanout(spark, dirty):
    studies_df = dirty[tables.STUDIES]
    warehouse_with_duplicates = dirty.with_tables(
        {tables.STUDIES: studies_df.union(studies_df.where("id_studi_lanjut <= 2"))}
    )
    findings_df = check_star_keys(spark, warehouse_with_duplicates).where(
        "repeated_keys > 0"
    )
    assert_rows_equal(
        findings_df.select("key_column", "fact_rows", "repeated_keys"),
        [("id_studi_lanjut", 500, 2)],
    )


def test_pay_outliers_group_expired_versions_by_programme(spark, folder_of):
    """Median pay is 100 for programme 1 and 5,000 for programme 2. Their expired SCD versions have keys 2 and 4."""
    versions = [
        (1, "new", True),
        (1, "old", False),
        (2, "other", True),
        (2, "former", False),
    ]
    pay = [(1, 100), (1, 100), (1, 100), (2, 5_000), (3, 5_000), (4, 5_000), (4, 5_000)]
    rows = {
        tables.PROGRAMMES: [
            {"id_prodi": key, "nama_prodi": name, "flag_prodi": is_current}
            for key, name, is_current in versions
        ],
        tables.OUTCOMES: [
            {"prodi_sk": programme_sk, "take_home_pay": amount}
            for programme_sk, amount in pay
        ],
    }
    outliers_df = pay_outliers(spark, folder_of(rows)).select(
        "id_fact", "nama_prodi", "pay_median", "magnitude"
    )
    assert_rows_equal(outliers_df, [(4, "old", 100.0, 2)])


def test_reports_invalid_month_counts_unknown_flags_and_non_question_answers(
    spark, folder_of
):
    month_columns = [
        "masa_tunggu_bekerja",
        "masa_tunggu_wirausaha",
        "bulan_sebelum_lulus",
        "bulan_sesudah_lulus",
    ]
    outcomes = [
        {column: value}
        for count, column in enumerate(month_columns, 1)
        for value in [-1, *[999] * count, 0, 120]
    ]
    rows = {
        tables.QUESTIONNAIRE: [{"jenis": "status"}, {"jenis_skala": "range"}],
        tables.OUTCOMES: outcomes
        + [{"flag_above_ump": flag, "take_home_pay": 1} for flag in (0, 1, 2)],
        tables.RATINGS: [
            {"id_indikator_evaluasi": item_id} for item_id in (1, 2, 99, None)
        ],
        tables.CHOICES: [{"id_indikator_evaluasi": 1}],
    }
    findings_df = check_fact_values(spark, folder_of(rows)).where("offending_rows > 0")
    assert_rows_equal(
        findings_df.select("rule_name", "offending_rows"),
        [
            *[("negative_wait", 1), ("placeholder_wait", 1)],
            *[("negative_business_wait", 1), ("placeholder_business_wait", 2)],
            *[("negative_search_lead", 1), ("placeholder_search_lead", 3)],
            *[("negative_hire_lag", 1), ("placeholder_hire_lag", 4)],
            *[("unknown_wage_flag", 1), ("not_a_question", 1), ("not_a_question", 1)],
        ],
    )


def test_name_matching_ignores_composed_and_decomposed_accents(spark, folder_of):
    # These graduate records are synthetic.
    names = {
        "1": ["Ren\u00e9 A.", "rene\u0301  a", "RENE A"],
        "2": ["Ren\u00e9", "Ren"],
        "3": ["李明", "李 明"],
    }
    rows = {
        tables.GRADUATES: [
            {"nim": student_id, "nama": name}
            for student_id, variants in names.items()
            for name in variants
        ]
    }
    duplicates_df = (
        graduate_duplicates(spark, folder_of(rows))
        .select("nim", "same_name")
        .distinct()
    )
    assert_rows_equal(duplicates_df, [("1", True), ("2", False), ("3", True)])
