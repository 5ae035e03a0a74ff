"""Reports on absorption: the share of graduates who are employed, self-employed or in further study."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set
from gradmart.model.dimensions import HIERARCHY
from gradmart.model.measures import JOB_WAIT, measure
from gradmart.model.tables import OUTCOMES
from gradmart.operators.filters import equals, is_set, one_of
from gradmart.operators.measures import count, difference, ratio
from gradmart.operators.rows import with_share
from gradmart.plans.answers import RECENCY_ORDER, get_latest_outcomes, classify_outcome
from gradmart.plans.hierarchy import Path, drill_trail, subtotals
from gradmart.plans.requests import summarize, summarize_across
from gradmart.plans.star import Versions, label, with_members
from gradmart.sources.warehouse import Source, open_warehouse


def absorption_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Count absorbed, not absorbed and unclassified responses per programme, cohort and week.

    The three counts sum to `responses`. A missing status is unclassified, while a code that is not in the policy
    counts as not absorbed. `absorption_rate` is the absorbed share of all responses.
    """
    measures = [
        "responses",
        "absorbed",
        "not_absorbed",
        "unclassified",
        "absorption_rate",
    ]
    return summarize(
        open_warehouse(spark, source),
        measures,
        [*HIERARCHY, "tahun_lulus", "minggu_snapshot"],
    )


def drill_down(
    spark: SparkSession, source: Source, path: Path = ("D3", "Sistem Digital")
) -> DataFrame:
    """Return absorption at each step of a drill-down from degree level to department to programme.

    `path` holds the selected labels, with None for the null group. Rows at `depth` 1 are the degree levels; each
    subsequent depth breaks down the selected parent `member`.
    """
    return drill_trail(
        open_warehouse(spark, source),
        ["responses", "absorbed", "absorption_rate"],
        path,
    )


def hierarchy_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly totals with subtotals per degree level, department and programme.

    Lets a dashboard expand any branch without another query. `depth` ranges from 0 for the total to 3 for a
    programme, and distinguishes subtotal nulls from missing labels.
    """
    measures = ["responses", "graduates", "absorbed", "absorption_rate", "pay_avg"]
    return subtotals(
        open_warehouse(spark, source), measures, within=["minggu_snapshot"]
    )


def status_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of each status label per department and week. New labels appear automatically."""
    group_columns = ["jenjang", "jurusan", "minggu_snapshot"]
    counts = summarize(
        open_warehouse(spark, source), ["responses"], [*group_columns, "status_label"]
    )
    return with_share(counts, "responses", within=group_columns)


def cohort_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the main indicators per week and graduation year. `position` orders the cohorts within a week."""
    measures = ["responses", "absorption_rate", "job_wait_avg", "pay_avg"]
    cohorts = summarize(
        open_warehouse(spark, source), measures, ["minggu_snapshot", "tahun_lulus"]
    )
    cohort_window = Window.partitionBy("minggu_snapshot").orderBy(
        F.asc_nulls_last("tahun_lulus")
    )
    return cohorts.withColumn(
        "position", F.row_number().over(cohort_window).cast("long")
    )


def job_search_timing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean months from the start of the job search to graduation, and from graduation to finding a job.

    One row per programme, cohort and tuition funding source. Graduates may skip either question, so each mean is
    reported with its non-null count.
    """
    measures = [
        "search_lead_avg",
        count("search_lead_count", "bulan_sebelum_lulus"),
        "hire_lag_avg",
        count("hire_lag_count", "bulan_sesudah_lulus"),
    ]
    group_columns = ["jenjang", "nama_prodi", "tahun_lulus", "label_sumber_biaya"]
    return summarize(open_warehouse(spark, source), measures, group_columns)


def job_wait_curve(spark: SparkSession, source: Source, months: int = 24) -> DataFrame:
    """Return the cumulative placement share of working graduates per degree level, cohort and month since graduation.

    The three wait bands are points on this curve, which helps evaluate alternative thresholds. Uses each
    graduate's latest outcome, and includes only working graduates with a non-negative wait.
    """
    warehouse = open_warehouse(spark, source)
    group_columns = ["jenjang", "tahun_lulus"]
    placed_by_month = F.array(
        *(F.count_if(F.col(JOB_WAIT) <= month) for month in range(months + 1))
    )
    return (
        get_latest_outcomes(warehouse, [*group_columns, "status_code", JOB_WAIT])
        .where(
            F.col("status_code").isin(*warehouse.policy.working)
            & (F.col(JOB_WAIT) >= 0)
        )
        .groupBy(*group_columns)
        .agg(F.count("*").alias("working"), placed_by_month.alias("placed_by_month"))
        .select(
            *group_columns,
            F.posexplode("placed_by_month").alias("month", "placed"),
            "working",
        )
        .withColumn("share", F.col("placed") / F.col("working"))
    )


def degree_level_comparison(
    spark: SparkSession, source: Source, levels: Sequence[str] = ("D3", "D4")
) -> DataFrame:
    """Return the absorption rates of two degree levels and their difference (second minus first).

    One row per department, cohort and week. If a level has no responses, its rate and the difference are null.
    """
    warehouse = open_warehouse(spark, source)
    response_counts, rates = [], []
    for level in levels:
        prefix = level.lower()
        level_filter = equals("jenjang", level)
        absorbed = count(
            f"{prefix}_absorbed",
            where=[level_filter, *measure("absorbed", warehouse.policy).where],
        )
        response_counts.append(count(f"{prefix}_responses", where=[level_filter]))
        rates.append(ratio(f"{prefix}_rate", absorbed, response_counts[-1]))
    first_rate, second_rate = rates
    return summarize(
        warehouse,
        [
            *response_counts,
            *rates,
            difference("rate_difference", second_rate, first_rate),
        ],
        by=["jurusan", "tahun_lulus", "minggu_snapshot"],
        where=[one_of("jenjang", levels)],
        over=OUTCOMES,
    )


def programme_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return measures from all three fact tables per current programme and week, ranked by absorption.

    Each fact table is aggregated independently. Tied rates share a rank, and the rank is null for a programme with
    ratings or choices but no outcomes that week.
    """
    warehouse = open_warehouse(spark, source)
    fact_measures = (
        ["responses", "absorption_rate"],
        ["rating_count", "rating_avg"],
        ["choice_respondents"],
    )
    summary = summarize_across(
        warehouse, fact_measures, ["prodi_sk", "minggu_snapshot"]
    ).where(all_set("minggu_snapshot"))
    enriched = with_members(warehouse, summary, ["programme_sk", "nama_prodi"])
    current = enriched.where(all_set("programme_sk")).select(
        "prodi_sk", "nama_prodi", *summary.columns[1:]
    )
    rank = F.rank().over(
        Window.partitionBy("minggu_snapshot").orderBy(
            F.desc_nulls_last("absorption_rate")
        )
    )
    return current.withColumn(
        "absorption_rank", F.when(all_set("absorption_rate"), rank).cast("long")
    )


def follow_up_list(spark: SparkSession, source: Source) -> DataFrame:
    """List graduates whose latest outcome is not absorbed, for the career office to contact.

    `last_absorbed` is the date of the latest snapshot in which they were absorbed, if any.
    """
    warehouse = open_warehouse(spark, source)
    outcome_columns = [*RECENCY_ORDER, "status_code", "prodi_sk"]
    outcome = classify_outcome(F.col("status_code"), warehouse.policy)
    not_absorbed = (
        label(
            warehouse,
            warehouse[OUTCOMES],
            ["id_alumni", *outcome_columns],
            [is_set("id_alumni")],
        )
        .groupBy("id_alumni")
        .agg(
            F.max(F.struct(*outcome_columns)).alias("latest"),
            F.max(F.when(outcome == "absorbed", F.col("tanggal_refresh"))).alias(
                "last_absorbed"
            ),
        )
        .select("id_alumni", "latest.*", "last_absorbed")
        .where(outcome == "not_absorbed")
        .withColumnRenamed("tanggal_refresh", "last_seen")
    )
    contact_columns = ["id_alumni", "nim", "nama", "tahun_lulus", "nama_prodi"]
    enriched = with_members(
        warehouse, not_absorbed, contact_columns, Versions.AS_ANSWERED
    )
    return enriched.select(
        *contact_columns, "status_code", "last_seen", "last_absorbed"
    )
