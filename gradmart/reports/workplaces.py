"""Reports on where graduates work, using historical or current dimension labels."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set, any_true
from gradmart.model.dimensions import (
    BUSINESS,
    EMPLOYER,
    HIERARCHY,
    PROGRAMME,
    Dimension,
)
from gradmart.model.tables import EMPLOYERS, OUTCOMES
from gradmart.operators.aggregation import add_counts
from gradmart.operators.filters import is_set, one_of
from gradmart.operators.rows import explode_entries, last_per_key
from gradmart.plans.requests import summarize
from gradmart.plans.star import Versions, with_members
from gradmart.sources.scratch import checkpoint
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse


def outcomes_as_answered(spark: SparkSession, source: Source) -> DataFrame:
    """Count responses by the programme, employer and business labels in effect at response time.

    `on_expired` counts responses that reference an expired dimension version, which other reports leave unlabelled.
    """
    dimensions = [PROGRAMME, EMPLOYER, BUSINESS]
    is_expired = any_true(
        all_set(f"{dimension.role}_sk") & ~F.col(dimension.table.flag).eqNullSafe(True)
        for dimension in dimensions
    )
    by = ["jurusan", "nama_prodi", "label_jenis_perusahaan", "jabatan"]
    return _count_responses_by_version(
        open_warehouse(spark, source),
        dimensions,
        Versions.AS_ANSWERED,
        by,
        on_expired=is_expired,
    )


def outcomes_restated(spark: SparkSession, source: Source) -> DataFrame:
    """Count all responses by current programme and employer labels. `restated` counts the remapped responses.

    A fact that references an expired version is mapped to the current one by business key, so a renamed programme
    keeps a continuous history. Labels are null only when there is no current version.
    """
    dimensions = [PROGRAMME, EMPLOYER]
    is_restated = any_true(
        F.col(f"{dimension.role}_sk") != F.col(dimension.foreign_key)
        for dimension in dimensions
    )
    by = [*HIERARCHY, "employer_province"]
    restated = _count_responses_by_version(
        open_warehouse(spark, source),
        dimensions,
        Versions.RESTATED,
        by,
        restated=is_restated,
    )
    return restated.withColumnRenamed("employer_province", "nama_provinsi")


def _count_responses_by_version(
    warehouse: Warehouse,
    dimensions: Sequence[Dimension],
    versions: Versions,
    by: Sequence[str],
    **conditions: Column,
) -> DataFrame:
    """Count responses by label, with a conditional count for each condition on the matched dimension versions."""
    key_counts = (
        warehouse[OUTCOMES]
        .groupBy(*(dimension.foreign_key for dimension in dimensions))
        .count()
    )
    version_members = [
        member
        for dimension in dimensions
        for member in (f"{dimension.role}_sk", dimension.table.flag)
    ]
    conditional_counts = [
        add_counts(F.when(cond, F.col("count"))).alias(name)
        for name, cond in conditions.items()
    ]
    labelled = with_members(warehouse, key_counts, [*by, *version_members], versions)
    return labelled.groupBy(*by).agg(
        add_counts("count").alias("responses"), *conditional_counts
    )


def workplaces_by_place(spark: SparkSession, source: Source) -> DataFrame:
    """Count workplaces (jobs and graduate-owned businesses) by province, city and cohort.

    Graduates report the same workplace in successive weekly snapshots, so rows are pre-aggregated before any join.
    """
    warehouse = open_warehouse(spark, source)
    kinds = {"jobs": EMPLOYER, "businesses": BUSINESS}
    foreign_keys = [dimension.foreign_key for dimension in kinds.values()]
    with_workplace = warehouse[OUTCOMES].where(any_true(map(all_set, foreign_keys)))
    members = [
        f"{dimension.role}_{suffix}"
        for dimension in kinds.values()
        for suffix in ("sk", "province", "city")
    ]
    response_counts = with_workplace.groupBy("id_alumni", *foreign_keys).count()
    entries = (
        {
            "kind": F.when(all_set(f"{dimension.role}_sk"), kind),
            "nama_provinsi": F.col(f"{dimension.role}_province"),
            "nama_kota": F.col(f"{dimension.role}_city"),
        }
        for kind, dimension in kinds.items()
    )
    labelled = with_members(
        warehouse, response_counts, ["tahun_lulus", *members], probe=with_workplace
    )
    return (
        explode_entries(labelled, ["id_alumni", "tahun_lulus", "count"], entries)
        .where(all_set("kind"))
        .groupBy("nama_provinsi", "nama_kota", "tahun_lulus")
        .agg(
            *(
                add_counts(F.when(F.col("kind") == kind, F.col("count"))).alias(kind)
                for kind in kinds
            ),
            add_counts("count").alias("workplaces"),
            F.count_distinct("id_alumni").alias("graduates"),
        )
    )


def top_employers(spark: SparkSession, source: Source, places: int = 10) -> DataFrame:
    """Return each programme's top `places` employers by graduates hired, grouping by business key to span renames.

    An employed graduate is counted once per employer across all snapshots. Ties are broken by ascending business
    key, and each employer is shown with its latest name.
    """
    warehouse = open_warehouse(spark, source)
    business_keys = ["id_prodi", "id_perusahaan"]
    filters = [
        one_of("status_code", warehouse.policy.employed),
        *map(is_set, ["id_alumni", *business_keys]),
    ]
    hires = summarize(
        warehouse, ["graduates"], business_keys, filters, versions=Versions.AS_ANSWERED
    )
    # Spark also applies the rank filter before the shuffle, so each task emits at most `places` rows per programme.
    rank_window = Window.partitionBy("id_prodi").orderBy(
        F.desc("graduates"), "id_perusahaan"
    )
    top_ranked = hires.withColumn("position", F.row_number().over(rank_window)).where(
        F.col("position") <= places
    )
    versions = warehouse[EMPLOYERS].select(
        "id_perusahaan", EMPLOYERS.key, "company_name"
    )
    latest_names = last_per_key(versions, ["id_perusahaan"], [EMPLOYERS.key])
    labelled = top_ranked.join(latest_names, "id_perusahaan")
    return labelled.select(
        *business_keys, "company_name", "graduates", F.col("position").cast("long")
    )


def frequent_employers(
    spark: SparkSession, source: Source, share: Decimal = Decimal("0.005")
) -> DataFrame:
    """Return employers that account for at least `share` of all responses with an employer.

    Callers may treat the counts as estimates, but they are exact. A sketch would need business keys, which means
    joining every fact row; pre-aggregating by dimension version means only the counts are joined.
    """
    warehouse = open_warehouse(spark, source)
    per_employer = summarize(
        warehouse, ["responses"], ["id_perusahaan"], versions=Versions.AS_ANSWERED
    )
    counts = checkpoint(per_employer.where(all_set("id_perusahaan")))
    (total_responses,) = counts.agg(add_counts("responses")).first()
    return counts.where(
        F.col("responses") >= Decimal(str(share)) * total_responses
    ).select(
        "id_perusahaan",
        F.col("responses").alias("responses_estimate"),
        F.lit(total_responses).cast("long").alias("total_responses"),
    )
