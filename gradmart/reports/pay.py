"""Reports on pay distribution and pay relative to the provincial minimum wage."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.model.tables import OUTCOMES
from gradmart.operators.bands import aggregate_by_band
from gradmart.operators.filters import compare
from gradmart.operators.joins import lookup_null_safe
from gradmart.operators.measures import count, total
from gradmart.operators.quantiles import exact_quantiles
from gradmart.operators.rows import explode_entries
from gradmart.plans.requests import summarize
from gradmart.plans.star import Versions, label
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.scratch import materialize
from gradmart.sources.warehouse import Source, open_warehouse

PAY = "take_home_pay"
IS_PAID = compare(PAY, ">", 0)

PAY_BAND_SCHEMA = "band string, lower_bound bigint, upper_bound bigint"
PAY_BANDS = (
    ("low", 0, 2_500_000),
    ("middle", 2_500_000, 5_000_000),
    ("high", 5_000_000, 10_000_000),
    ("top", 10_000_000, None),
    ("implausible", 10_000_000_000, None),
)
PERCENTILES = {
    "pay_p25": Fraction(1, 4),
    "pay_median": Fraction(1, 2),
    "pay_p75": Fraction(3, 4),
    "pay_p90": Fraction(9, 10),
}

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def wage_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of responses paid at or above the wage threshold, and the coverage of that comparison.

    One row per department, cohort and week. `wage_above_rate` only considers responses that have both pay and a
    minimum wage, so it should be read together with `wage_coverage_rate`.
    """
    measures = [
        "responses",
        "wage_comparable",
        "wage_above",
        "wage_above_rate",
        "wage_coverage_rate",
    ]
    group_columns = ["jenjang", "jurusan", "tahun_lulus", "minggu_snapshot"]
    return summarize(open_warehouse(spark, source), measures, group_columns)


def pay_to_wage_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ratio of pay to minimum wage per province and wage year. Thresholds are compared as decimals."""
    warehouse = open_warehouse(spark, source)
    members = ["wage_province", "wage_year", PAY, "nilai_ump"]
    pay, wage = F.col(PAY), F.col("nilai_ump")
    threshold = wage * warehouse.policy.wage_factor
    return (
        label(
            warehouse,
            warehouse[OUTCOMES],
            members,
            [IS_PAID, compare("nilai_ump", ">", 0)],
        )
        .groupBy(
            F.col("wage_province").alias("nama_provinsi"),
            F.col("wage_year").alias("tahun"),
        )
        .agg(
            F.count("*").alias("responses"),
            F.avg(pay.cast("double") / wage.cast("double")).alias("ratio_avg"),
            F.count_if(pay < wage).alias("under_wage"),
            F.count_if((pay >= wage) & (pay < threshold)).alias("near_wage"),
            F.count_if(pay >= threshold).alias("above_threshold"),
        )
    )


def pay_bands(
    spark: SparkSession,
    source: Source,
    bands: Sequence[Sequence] = PAY_BANDS,
    schema: str = PAY_BAND_SCHEMA,
) -> DataFrame:
    """Return the response count and total pay for each (name, lower bound, upper bound) row in `bands`.

    Lower bounds are inclusive, upper bounds are exclusive, and null means unbounded. Bands may overlap, and empty
    bands are included in the result.
    """
    outcomes = open_warehouse(spark, source)[OUTCOMES]
    measures = [count("responses"), total("pay_total", PAY)]
    totals = aggregate_by_band(
        outcomes, PAY, create_local_dataframe(spark, bands, schema), measures
    )
    return totals.withColumn("pay_total", F.col("pay_total").cast("decimal(28,2)"))


def pay_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact pay quartiles and the 90th percentile per programme and week.

    Only positive pay is included, and percentiles are interpolated between adjacent values. Unlike the mean, they
    are robust to mistyped amounts.
    """
    warehouse = open_warehouse(spark, source)
    group_columns = ["jenjang", "nama_prodi", "minggu_snapshot"]
    paid_outcomes = label(
        warehouse, warehouse[OUTCOMES], [*group_columns, PAY], [IS_PAID]
    )
    return exact_quantiles(
        paid_outcomes, group_columns, PAY, PERCENTILES, size="pay_count"
    )


def pay_outliers(spark: SparkSession, source: Source, factor: int = 10) -> DataFrame:
    """Return outcomes with pay above `median * factor` or below `median / factor` for their programme.

    These are mostly amounts entered in millions or with extra zeros, and a few can heavily distort `pay_avg`.
    `magnitude` is the deviation from the median in orders of magnitude. The median is computed across all versions
    of a programme, while each row shows the programme name as of the response.
    """
    warehouse = open_warehouse(spark, source)
    group_columns = ["id_prodi"]
    members = ["id_fact", "id_alumni", *group_columns, "jenjang", "nama_prodi", PAY]
    paid_outcomes = label(
        warehouse, warehouse[OUTCOMES], members, [IS_PAID], Versions.AS_ANSWERED
    )
    medians = exact_quantiles(
        paid_outcomes,
        group_columns,
        PAY,
        {"pay_median": PERCENTILES["pay_median"]},
        size="pay_count",
    )
    pay = F.col(PAY).cast("double")
    median = F.col("pay_median")
    return (
        lookup_null_safe(
            paid_outcomes,
            materialize(medians.drop("pay_count"), "median-pay"),
            group_columns,
            probe=paid_outcomes,
        )
        .where((pay > median * factor) | (pay * factor < median))
        .withColumn("magnitude", F.round(F.log10(pay / median)).cast("int"))
    )


def estimated_pay_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Approximate pay quantiles per degree level and cohort in one pass, using a mergeable sketch of bounded size.

    One row per group and percentile, over positive pay only. The relative rank error is at most 0.1%, which is
    sufficient for charts; use `pay_percentiles` for exact values.
    """
    warehouse = open_warehouse(spark, source)
    group_columns = ["jenjang", "tahun_lulus"]
    fractions = [percent / 100 for percent in percents]
    quantiles = (
        label(warehouse, warehouse[OUTCOMES], [*group_columns, PAY], [IS_PAID])
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("pay_count"),
            F.percentile_approx(
                F.col(PAY).cast("double"), fractions, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    entries = (
        {
            "pct": F.lit(percent),
            "pay_count": F.col("pay_count"),
            "pay_estimate": F.col("estimates")[index],
        }
        for index, percent in enumerate(percents)
    )
    return explode_entries(quantiles, group_columns, entries)
