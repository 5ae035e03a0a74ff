"""Survey response rates and nonresponse weighting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set
from gradmart.model.tables import CHOICES, GRADUATES, OUTCOMES, RATINGS
from gradmart.operators.joins import lookup_null_safe
from gradmart.operators.raking import MAX_LOCAL_CELLS, rake
from gradmart.operators.rows import union_by_name
from gradmart.plans.answers import get_latest_outcomes
from gradmart.sources.scratch import checkpoint
from gradmart.sources.warehouse import Source, open_warehouse

STRATA = ("tahun_lulus", "label_sumber_biaya")

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def response_rate(
    spark: SparkSession, source: Source, by: Sequence[str] = STRATA
) -> DataFrame:
    """Count the registered graduates who answered each questionnaire section, and those who answered none.

    By default, one row per cohort and tuition funding source, across all snapshots. Shows how representative an
    indicator is for each group, and where reminders are needed.
    """
    warehouse = open_warehouse(spark, source)
    sections = {
        "with_outcome": (OUTCOMES, F.lit(True)),
        "with_ratings": (RATINGS, all_set("skor")),
        "with_choices": (CHOICES, F.lit(True)),
    }
    flags = [
        warehouse[fact].select("id_alumni", answered.alias(name))
        for name, (fact, answered) in sections.items()
    ]
    respondents = (
        union_by_name(flags)
        .groupBy("id_alumni")
        .agg(
            F.lit(True).alias("heard"),
            *(F.bool_or(name).alias(name) for name in sections),
        )
    )
    return (
        warehouse[GRADUATES]
        .join(respondents, "id_alumni", "left")
        .groupBy(*by)
        .agg(
            F.count("*").alias("graduates"),
            *(F.count_if(name).alias(name) for name in sections),
            F.count_if(F.col("heard").isNull()).alias("silent"),
        )
        .withColumn("response_rate", F.col("with_outcome") / F.col("graduates"))
    )


def nonresponse_weights(
    spark: SparkSession,
    source: Source,
    margins: Sequence[str] = STRATA,
    passes: int = 20,
    local_limit: int = MAX_LOCAL_CELLS,
) -> DataFrame:
    """Compute respondent weights that sum to the number of registered graduates on each margin.

    Response rates vary by cohort and funding source. Weights are raked to each margin in turn, using cell counts
    (one cell per combination of margin values) rather than individual rows, and are not trimmed. With more than
    `local_limit` cells, raking is distributed instead of running on the driver.
    """
    warehouse = open_warehouse(spark, source)
    respondents = (
        warehouse[OUTCOMES]
        .select("id_alumni")
        .distinct()
        .withColumn("responded", F.lit(True))
    )
    graduates = checkpoint(
        warehouse[GRADUATES]
        .select("id_alumni", *margins)
        .join(respondents, "id_alumni", "left")
    )
    cells = graduates.groupBy(*margins).agg(
        F.count("*").alias("population"), F.count("responded").alias("sample")
    )
    weights = rake(cells, margins, passes, local_limit)
    weighted = lookup_null_safe(
        graduates.where("responded"), weights, margins, probe=graduates
    )
    return weighted.select("id_alumni", *margins, "weight")


def weighted_absorption(
    spark: SparkSession, source: Source, by: Sequence[str] = ("jenjang", "jurusan")
) -> DataFrame:
    """Return the nonresponse-adjusted absorption rate alongside the unweighted rate among respondents.

    Each respondent is counted once, using their latest outcome and their weight from `nonresponse_weights`.
    `margin_of_error` is the half-width of the weighted rate's 95% confidence interval, based on Kish's effective
    sample size.
    """
    warehouse = open_warehouse(spark, source)
    weights = nonresponse_weights(spark, warehouse).select("id_alumni", "weight")
    absorbed = F.when(
        F.col("status_code").isin(*warehouse.policy.absorbed), 1.0
    ).otherwise(0.0)
    weight = F.col("weight")
    rate = F.col("weighted_rate")
    return (
        get_latest_outcomes(warehouse, [*by, "status_code"])
        .join(weights, "id_alumni")
        .groupBy(*by)
        .agg(
            F.count("*").alias("respondents"),
            F.avg(absorbed).alias("absorption_rate"),
            (F.sum(weight * absorbed) / F.sum(weight)).alias("weighted_rate"),
            (F.sum(weight) ** 2 / F.sum(weight * weight)).alias(
                "effective_respondents"
            ),
        )
        .withColumn(
            "margin_of_error",
            Z_95 * F.sqrt(rate * (1 - rate) / F.col("effective_respondents")),
        )
    )
