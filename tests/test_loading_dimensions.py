"""Tests for dimension loads: persisted state, surrogate keys and idempotency."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gradmart import TableStore, Versions, label, open_warehouse, tables
from gradmart.loading import dimensions, facts, validation
from gradmart.loading.rekeying import rebuild_employer_keys, rekey_dimension
from gradmart.loading.wages import restate_wage_flags
from gradmart.loading.working_copy import working_copy
from gradmart.sql_files import get_job_sql
from tests.comparing import (
    assert_rows_equal,
    assert_results_equal,
    sorted_rows,
    run_sql,
)
from tests.warehouses import make_submission

KEYED_LOADS = [
    (dimensions.load_further_study, tables.STUDIES, "further_study_without_new_keys"),
    (dimensions.load_employers, tables.EMPLOYERS, "employer_versions_without_new_keys"),
    (
        dimensions.load_businesses,
        tables.BUSINESSES,
        "business_versions_without_new_keys",
    ),
    (dimensions.load_new_options, tables.QUESTIONNAIRE, "new_options_without_keys"),
]


@pytest.mark.parametrize("folder", ["sample_folder", "dirty_folder"])
@pytest.mark.parametrize(
    "job, table, statement",
    KEYED_LOADS,
    ids=[job.__name__ for job, _, _ in KEYED_LOADS],
)
def test_load_matches_reference_sql_and_assigns_unused_keys(
    spark, request, target, folder, job, table, statement
):
    folder = request.getfixturevalue(folder)
    result_df = job(spark, folder, target)
    assert_results_equal(
        result_df.drop(table.key), run_sql(folder, get_job_sql(job, statement))
    )

    keys_before = {row[0] for row in open_warehouse(spark, folder)[table].collect()}
    keys_after = [row[0] for row in open_warehouse(spark, target)[table].collect()]
    assert len(set(keys_after)) == len(keys_after) and set(keys_after) > keys_before
    for row in result_df.collect():
        stored_key = row[1] if result_df.columns[1].startswith("old_") else None
        assert (
            row[0] == stored_key
            if stored_key is not None
            else row[0] not in keys_before
        )


@pytest.mark.parametrize(
    "job, stored_as",
    [
        *((job, table.name) for job, table, _ in KEYED_LOADS),
        (dimensions.load_graduates, tables.GRADUATES.name),
        (facts.load_ratings, "submitted_ratings"),
        (facts.load_choices, "submitted_choices"),
    ],
)
def test_load_is_idempotent(spark, dirty, target, job, stored_as):
    job(spark, dirty, target)
    first_run_rows = sorted_rows(TableStore(spark, target).read(stored_as))
    job(spark, dirty, target)
    assert sorted_rows(TableStore(spark, target).read(stored_as)) == first_run_rows


def test_loading_new_options_preserves_existing_options(spark, dirty, target):
    appended_df = dimensions.load_new_options(spark, dirty, target)
    stored_df = open_warehouse(spark, target)[tables.QUESTIONNAIRE]
    assert_results_equal(
        stored_df.join(appended_df, "item_sk", "left_anti"), dirty[tables.QUESTIONNAIRE]
    )
    assert dimensions.load_new_options(spark, dirty, target).isEmpty()


def test_employer_scd2_history_tracks_city_change_and_reversion(spark, folder_of):
    def make_employer_submission(key: int, submitted_at: str, city: str | None) -> dict:
        return make_submission(
            key, 1, submitted_at, perusahaan={"id_perusahaan": "E", "nama_kota": city}
        )

    existing_version = {
        "id_perusahaan": "E",
        "nama_kota": "A",
        "valid_from": date(2026, 1, 10),
        "flag_perusahaan": True,
    }
    submissions = [
        make_employer_submission(1, "2026-01-10 23:59", "too early to count"),
        make_employer_submission(2, "2026-01-11 09:00", "A"),
        make_employer_submission(3, "2026-01-12 09:00", "corrected within the second"),
        make_employer_submission(4, "2026-01-12 09:00", "B"),
        make_employer_submission(5, "2026-01-13 09:00", "B"),
        make_employer_submission(6, "2026-01-14 09:00", "A"),
        make_employer_submission(7, "2026-01-15 09:00", None),
    ]
    versions_df = dimensions.load_employers(
        spark,
        folder_of(
            {tables.EMPLOYERS: [existing_version], tables.SUBMISSIONS: submissions}
        ),
    )
    assert_rows_equal(
        versions_df.select(
            "old_sk",
            "nama_kota",
            F.day("valid_from"),
            F.day("valid_to"),
            "flag_perusahaan",
        ),
        [
            (1, "A", 10, 12, False),
            (None, "B", 12, 14, False),
            (None, "A", 14, 15, False),
            (None, None, 15, None, True),
        ],
    )


def test_validation_stores_each_submission_once_with_all_columns(spark, dirty, target):
    violations_df = validation.validate_submissions(spark, dirty, target)
    store = TableStore(spark, target)
    clean_df = store.read(validation.CLEAN_TABLE)
    rejected_df = store.read(validation.REJECTED_TABLE)
    assert not clean_df.isEmpty()
    assert_results_equal(
        clean_df.unionByName(rejected_df.drop("broken_rules")),
        dirty[tables.SUBMISSIONS].distinct(),
    )
    assert_results_equal(
        rejected_df.select("id_respons"), violations_df.select("id_respons").distinct()
    )


def test_wage_restatement_applies_only_reported_corrections(spark, dirty, target):
    corrections = {
        row.id_fact: row for row in restate_wage_flags(spark, dirty, target).collect()
    }
    expected = []
    for row in dirty[tables.OUTCOMES].collect():
        correction = corrections.get(row.id_fact)
        updates = (
            {"ump_sk": correction.new_ump_sk, "flag_above_ump": correction.new_flag}
            if correction
            else {}
        )
        expected.append(tuple((row.asDict() | updates).values()))
    assert corrections
    assert_rows_equal(TableStore(spark, target).read(tables.OUTCOMES.name), expected)
    assert restate_wage_flags(spark, target).isEmpty()


def test_employer_rekeying_preserves_labels_and_commits_one_version(
    spark, dirty, target
):
    rebuild_employer_keys(spark, dirty, target)
    rekeyed = open_warehouse(spark, target)
    members = [
        "id_fact",
        "take_home_pay",
        "id_perusahaan",
        "company_name",
        "employer_valid_from",
        "flag_perusahaan",
    ]
    before_df, after_df = (
        label(w, w[tables.OUTCOMES], members, versions=Versions.AS_ANSWERED)
        for w in (dirty, rekeyed)
    )
    assert_results_equal(after_df, before_df)
    assert TableStore(spark, target).latest().number == 1


def test_rekeying_role_playing_dimension_updates_all_foreign_keys(spark, dirty, target):
    with working_copy(dirty, target) as transaction:
        rekey_dimension(transaction, tables.QUESTIONNAIRE, ["kode_field"])
    rekeyed = open_warehouse(spark, target)
    members_by_fact = {
        tables.OUTCOMES: ["status_key", "field_fit_key", "level_fit_key"],
        tables.RATINGS: ["kode_field"],
    }
    for fact, members in members_by_fact.items():
        assert_results_equal(
            *(
                label(warehouse, warehouse[fact], [fact.key, *members])
                for warehouse in (rekeyed, dirty)
            )
        )
