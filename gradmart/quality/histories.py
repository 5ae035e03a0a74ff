"""Validate the version histories of the SCD Type 2 dimensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set
from gradmart.model.tables import VERSIONED
from gradmart.operators.joins import lookup_null_safe
from gradmart.operators.rows import union_by_name
from gradmart.sources.warehouse import Source, open_warehouse

HISTORY_KEY = ("table_name", "business_key")


def check_version_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per version and problem: overlaps, gaps, invalid dates, and missing or multiple current versions.

    A history is the versions of one business key, ordered by start date and then surrogate key. An invalid history
    leaves facts with null labels, or assigns the wrong version to a submission. The problem codes are:

    no_key: the business key is null, so all other checks are skipped.
    no_start, empty_span: the version has no start date, or ends on or before its start date.
    overlap, gap: the version ends after, or before, the start of the next version.
    several_current: the version is one of multiple current versions.
    no_current: the version is the last in a history with no current version.
    """
    warehouse = open_warehouse(spark, source)
    versions_df = union_by_name(
        warehouse[table].select(
            F.lit(table.name).alias("table_name"),
            F.col(table.business_key).cast("string").alias("business_key"),
            F.col(table.key).alias("version_sk"),
            "valid_from",
            "valid_to",
            F.col(table.flag).eqNullSafe(True).alias("current"),
        )
        for table in VERSIONED
    )
    start = F.col("valid_from")
    end = F.col("valid_to")
    is_last_for_date = F.col("version_sk") == F.col("last_sk")
    next_start = F.when(is_last_for_date, F.col("next_day")).otherwise(start)
    checks = {
        "no_start": start.isNull(),
        "empty_span": end <= start,
        "overlap": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "gap": end < next_start,
        "several_current": F.col("current") & (F.col("current_versions") > 1),
        "no_current": is_last_for_date
        & F.col("next_day").isNull()
        & (F.col("current_versions") == 0),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    problems = F.when(all_set("business_key"), failed_checks).otherwise(
        F.array(F.lit("no_key"))
    )
    joined_df = lookup_null_safe(
        versions_df,
        _group_by_start_date(versions_df),
        [*HISTORY_KEY, "valid_from"],
        probe=versions_df,
    )
    return joined_df.select(
        "table_name", "version_sk", F.explode(problems).alias("problem")
    )


def _group_by_start_date(versions_df: DataFrame) -> DataFrame:
    """Aggregate per history and start date, so that window partitions are bounded by dates rather than versions."""
    history_window = Window.partitionBy(*HISTORY_KEY)
    return (
        versions_df.groupBy(*HISTORY_KEY, "valid_from")
        .agg(
            F.max("version_sk").alias("last_sk"),
            F.count_if("current").alias("current_versions"),
        )
        .withColumns(
            {
                "next_day": F.lead("valid_from").over(
                    history_window.orderBy(F.asc_nulls_first("valid_from"))
                ),
                "current_versions": F.sum("current_versions").over(history_window),
            }
        )
    )
