"""Common dashboard queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradmart.model.dimensions import HIERARCHY
from gradmart.model.measures import measure, measures_of
from gradmart.model.policy import STANDARD_POLICY, Policy
from gradmart.model.tables import CHOICES, OUTCOMES, RATINGS
from gradmart.operators.filters import compare, contains, equals, one_of
from gradmart.operators.measures import Measure, count, mean
from gradmart.plans.requests import summarize
from gradmart.sources.warehouse import Source, open_warehouse

LENIENT_POLICY = Policy(field_match=("1", "2", "3"), fast_placement_months=12)
OWNER_PAY = mean(
    "owner_pay_avg",
    "take_home_pay",
    where=[
        one_of("status_code", STANDARD_POLICY.self_employed),
        compare("take_home_pay", ">", 0),
    ],
)

GRADUATE_HISTORIES_SQL = """
    SELECT id_alumni, count(DISTINCT id_waktu) AS snapshots, max(take_home_pay) AS best_pay
    FROM fact_outcome
    WHERE id_alumni IS NOT NULL
    GROUP BY id_alumni
"""


def responses_by_programme_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count responses per programme and snapshot year, sorted by descending count.

    A response is an outcome row, so a graduate is counted in every snapshot they appear in. Programmes with the same
    name are grouped together, and `position` is the 1-based row number.
    """
    return summarize(
        open_warehouse(spark, source),
        ["responses"],
        by=["nama_prodi", "tahun_snapshot"],
        order={"responses": "desc"},
        position="position",
    )


def job_wait_by_programme(
    spark: SparkSession, source: Source, status_words: str = "Bekerja"
) -> DataFrame:
    """Return the mean months to a first job per programme, for statuses whose label contains `status_words`.

    Negated labels such as 'Belum dapat bekerja' also match, which is why the indicators filter on status codes.
    """
    warehouse = open_warehouse(spark, source)
    return summarize(
        warehouse,
        ["job_wait_avg"],
        ["nama_prodi"],
        [contains("status_label", [status_words])],
    )


def rating_by_indicator(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean score of each rating question, sorted by category.

    Out-of-range scores are included; use `check_fact_values` to count them.
    """
    return summarize(
        open_warehouse(spark, source),
        ["rating_avg"],
        by=["label_pertanyaan", "kategori_pertanyaan"],
        where=[equals("jenis_skala", "range")],
        order={"kategori_pertanyaan": "asc"},
        position="position",
    )


def absorption_for_year(
    spark: SparkSession, source: Source, year: str = "2026"
) -> DataFrame:
    """Count absorbed responses per programme in the snapshots of one calendar year.

    Only that year's snapshots are read. A programme that has responses, none of them absorbed, has a count of 0.
    """
    return summarize(
        open_warehouse(spark, source),
        ["absorbed"],
        ["nama_prodi"],
        [equals("tahun_snapshot", year)],
    )


def outcomes_by_funding_and_employer(
    spark: SparkSession,
    source: Source,
    degree_levels: Sequence[str] = ("D3", "D4"),
    cohorts: Sequence[str] = ("2022", "2023", "2024"),
) -> DataFrame:
    """Return absorption and pay for the given degree levels and cohorts, by department, funding and employer type.

    Demonstrates the features of `summarize`: measures, members from three dimensions, filters on members that are
    not in the output, and sorting. Call `summarize` directly for other combinations.
    """
    return summarize(
        open_warehouse(spark, source),
        ["responses", "absorbed", "pay_avg"],
        by=["jurusan", "label_sumber_biaya", "label_jenis_perusahaan"],
        where=[one_of("jenjang", degree_levels), one_of("tahun_lulus", cohorts)],
        order={"responses": "desc"},
        position="position",
    )


def outcome_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return all standard outcome measures per programme and cohort, for accreditation reporting."""
    return summarize(
        open_warehouse(spark, source),
        list(measures_of(OUTCOMES)),
        [*HIERARCHY, "tahun_lulus"],
    )


def rating_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return all standard rating measures per department and question category."""
    return summarize(
        open_warehouse(spark, source),
        list(measures_of(RATINGS)),
        ["jurusan", "kategori_pertanyaan"],
    )


def choice_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Count selections and distinct graduates per cohort and reason for working outside the field of study."""
    return summarize(
        open_warehouse(spark, source),
        list(measures_of(CHOICES)),
        ["tahun_lulus", "kode_field"],
    )


def policy_comparison(
    spark: SparkSession,
    source: Source,
    policy: Policy = LENIENT_POLICY,
    added: Sequence[Measure] = (OWNER_PAY,),
) -> DataFrame:
    """Return field match and fast placement under the standard policy and `policy`, plus the measures in `added`.

    Previews the effect of changing code lists or thresholds on each degree level and cohort.
    All variants are computed in a single scan.
    """
    measures = [
        "field_match",
        measure("field_match", policy).named("field_match_wide"),
        "fast_placement",
        measure("fast_placement", policy).named(
            f"fast_placement_{policy.fast_placement_months}"
        ),
        *added,
    ]
    return summarize(
        open_warehouse(spark, source), measures, by=["jenjang", "tahun_lulus"]
    )


def best_pay_by_participation(
    spark: SparkSession, source: Source, relation: str = GRADUATE_HISTORIES_SQL
) -> DataFrame:
    """Count graduates and average their highest pay, by cohort and number of snapshots they appear in.

    `relation` is a SQL query that defines each graduate's `snapshots` and `best_pay`. Its result is aggregated like
    a fact table, with the cohort joined on `id_alumni`.
    """
    warehouse = open_warehouse(spark, source)
    measures = [count("graduates"), mean("best_pay_avg", "best_pay")]
    return summarize(
        warehouse,
        measures,
        by=["tahun_lulus", "snapshots"],
        over=warehouse.sql(relation),
    )
