"""Referential integrity checks for the fact tables, whose foreign keys are not enforced."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set
from gradmart.model.dimensions import STAR_DIMENSIONS, get_joinable_dimensions
from gradmart.model.tables import FACTS, Table, VersionedTable
from gradmart.operators.aggregation import add_counts
from gradmart.operators.rows import union_by_name
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse

FACT_DIMENSION_PAIRS = [
    (fact, dimension)
    for fact in FACTS
    for dimension in get_joinable_dimensions(fact.columns, STAR_DIMENSIONS)
]
RELATIONSHIP_COLUMNS = ["fact_table", "key_column"]


def check_star_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count null keys, orphans, expired versions and duplicate keys for each fact-to-dimension relationship.

    The first three explain a chart's unlabelled group, and a duplicate dimension key would cause join fan-out.
    Each fact table is read once and aggregated to a count per key before any join, which avoids key skew.
    """
    warehouse = open_warehouse(spark, source)
    relationships_df = create_local_dataframe(
        spark,
        [
            (fact.name, dimension.foreign_key, dimension.table.name)
            for fact, dimension in FACT_DIMENSION_PAIRS
        ],
        "fact_table string, key_column string, dimension string",
    )
    dimension_keys_df = _count_dimension_keys(warehouse)
    duplicates_df = dimension_keys_df.groupBy("dimension").agg(
        F.count_if(F.col("copies") > 1).alias("repeated_keys")
    )
    is_orphan = all_set("key") & F.col("copies").isNull()

    def count_rows_where(condition: Column) -> Column:
        return add_counts(F.when(condition, F.col("count")))

    metrics_df = (
        union_by_name(_count_foreign_keys(warehouse, fact) for fact in FACTS)
        .join(relationships_df, RELATIONSHIP_COLUMNS)
        .join(dimension_keys_df, ["dimension", "key"], "left")
        .groupBy(*RELATIONSHIP_COLUMNS)
        .agg(
            add_counts("count").alias("fact_rows"),
            count_rows_where(F.col("key").isNull()).alias("null_rows"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            count_rows_where(F.col("expired")).alias("expired_rows"),
        )
    )
    return (
        relationships_df.join(metrics_df, RELATIONSHIP_COLUMNS, "left")
        .join(duplicates_df, "dimension", "left")
        .drop("dimension")
        .fillna(0)
    )


def _count_foreign_keys(warehouse: Warehouse, fact: Table) -> DataFrame:
    """Count the fact rows for each value of each foreign key."""
    foreign_keys = [
        dimension.foreign_key
        for fact_table, dimension in FACT_DIMENSION_PAIRS
        if fact_table is fact
    ]
    counts_df = (
        warehouse[fact]
        .unpivot([], foreign_keys, "key_column", "key")
        .groupBy("key_column", "key")
        .count()
    )
    return counts_df.withColumn("fact_table", F.lit(fact.name))


def _count_dimension_keys(warehouse: Warehouse) -> DataFrame:
    """Return each dimension key with its row count (`copies`) and whether it is an `expired` version."""

    def select_keys(table: Table) -> DataFrame:
        is_expired = (
            ~F.col(table.flag).eqNullSafe(True)
            if isinstance(table, VersionedTable)
            else F.lit(False)
        )
        return (
            warehouse[table]
            .select(F.lit(table.name), table.key, is_expired)
            .toDF("dimension", "key", "expired")
        )

    tables = dict.fromkeys(dimension.table for dimension in STAR_DIMENSIONS)
    grouped = union_by_name(map(select_keys, tables)).groupBy("dimension", "key")
    return grouped.agg(
        F.count("*").alias("copies"), F.bool_or("expired").alias("expired")
    )
