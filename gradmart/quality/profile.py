"""Profile the warehouse for completeness and freshness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.options import option_code
from gradmart.model.dimensions import FIELD_FIT, LEVEL_FIT, STATUS
from gradmart.model.tables import (
    CALENDAR,
    FACTS,
    OUTCOMES,
    QUESTIONNAIRE,
    VERSIONED,
    WAREHOUSE_TABLES,
    Table,
)
from gradmart.operators.rows import explode_entries, union_by_name
from gradmart.plans.snapshots import Calendar
from gradmart.plans.star import get_table_rows
from gradmart.sources.warehouse import Source, open_warehouse


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return row and null counts for every declared column. Schema drift raises an error naming the table and column.

    Run this after changing the warehouse, and before exposing a member as a filter.
    """
    warehouse = open_warehouse(spark, source)

    def profile_table(table: Table) -> DataFrame:
        non_null_counts = F.map_from_arrays(
            F.lit(table.columns), F.array(*map(F.count, table.columns))
        )
        counts_df = warehouse[table].agg(
            F.count("*").alias("row_count"), non_null_counts.alias("filled")
        )
        return counts_df.withColumn("table_name", F.lit(table.name))

    profiles_df = union_by_name(map(profile_table, WAREHOUSE_TABLES))
    column_stats_df = profiles_df.select(
        "*", F.explode("filled").alias("column_name", "values")
    )
    null_count = F.col("row_count") - F.col("values")
    return column_stats_df.select(
        "table_name", "column_name", "row_count", null_count.alias("null_count")
    )


def freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Return the refresh key and each fact table's row counts: total, in the latest load, and with no dated load."""
    warehouse = open_warehouse(spark, source)
    calendar = Calendar(warehouse)
    snapshot_key = F.col(CALENDAR.key)
    return union_by_name(
        warehouse[fact].agg(
            F.lit(fact.name).alias("fact_table"),
            F.lit(calendar.refresh_key).cast("date").alias("refresh_key"),
            F.count("*").alias("fact_rows"),
            F.count_if(
                snapshot_key.isin([snapshot.key for snapshot in calendar.dated[-1:]])
            ).alias("latest_rows"),
            (
                F.count("*")
                - F.count_if(
                    snapshot_key.isin([snapshot.key for snapshot in calendar.dated])
                )
            ).alias("undated_rows"),
        )
        for fact in FACTS
    )


def current_version_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current programme, employer and business versions, which are the ones available to label facts."""
    warehouse = open_warehouse(spark, source)
    return union_by_name(
        get_table_rows(warehouse, table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("version_sk"),
            F.col(table.business_key).cast("string").alias("business_key"),
            "valid_from",
            "valid_to",
        )
        for table in VERSIONED
    )


def option_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count responses per option code across all questionnaire editions, to show which codes a policy must classify."""
    warehouse = open_warehouse(spark, source)
    question_entries = (
        {
            "question": F.lit(dimension.role),
            QUESTIONNAIRE.key: F.col(dimension.foreign_key),
        }
        for dimension in (STATUS, FIELD_FIT, LEVEL_FIT)
    )
    option_counts_df = (
        explode_entries(warehouse[OUTCOMES], [], question_entries)
        .groupBy("question", QUESTIONNAIRE.key)
        .count()
    )
    return (
        option_counts_df.join(warehouse[QUESTIONNAIRE], QUESTIONNAIRE.key)
        .groupBy("question", option_code("kode_field").alias("code"))
        .agg(F.count("*").alias("options"), F.sum("count").alias("responses"))
    )
