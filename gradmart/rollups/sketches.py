"""Approximate distinct counts using bounded-size sketches.

Exact id sets grow with the number of graduates. A HyperLogLog sketch takes at most 16 KB per group regardless of
cardinality, can be merged across groups, and has an average error of 0.8%.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.operators.aggregation import add_counts
from gradmart.plans.star import get_source_columns, with_members
from gradmart.sources.warehouse import Warehouse

LOG2_REGISTERS = 14


def sketch_graduates(
    warehouse: Warehouse, df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the exact `row_count` and an HLL `sketch` of graduate ids for each group."""
    per_key_df = df.groupBy(*get_source_columns(df, by)).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("id_alumni", LOG2_REGISTERS).alias("sketch"),
    )
    return merge_sketches(with_members(warehouse, per_key_df, by), by)


def merge_sketches(sketches_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge row counts and sketches to a coarser grain."""
    aggregates = [
        add_counts("row_count").alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]
    return sketches_df.groupBy(*by).agg(*aggregates)


def estimate_graduates(sketches_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact `row_count` and an `estimate` of the distinct graduate count for each group."""
    estimate = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("estimate")
    return merge_sketches(sketches_df, by).select(*by, "row_count", estimate)
