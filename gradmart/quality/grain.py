"""Check that each fact table is unique at its grain. Duplicate rows inflate every count and mean."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.idsets import id_block
from gradmart.functions.logic import all_set, is_distinct_from, any_true
from gradmart.loading.working_copy import rewrite, working_copy
from gradmart.model.tables import FACTS, GRAIN, RATINGS, Table
from gradmart.operators.aggregation import ID_BLOCK, accumulate
from gradmart.operators.measures import count, count_distinct
from gradmart.operators.parallel import run_concurrently
from gradmart.operators.repeats import deduplicate_candidates
from gradmart.operators.rows import union_by_name
from gradmart.sources.store import Transaction
from gradmart.sources.warehouse import Source, open_warehouse


def check_fact_grain(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate and write the three fact tables, and return the grain keys that had duplicates.

    The grain is graduate and snapshot, plus indicator for ratings and choices. Each result row has the number of
    `copies`, the `kept_key` (the highest key), and a `conflicting` flag set if the duplicates differed in any value.
    """
    with working_copy(open_warehouse(spark, source), target, FACTS) as draft:
        duplicate_dfs = run_concurrently(
            spark, [partial(_deduplicate_fact, draft, fact) for fact in FACTS]
        )
    return union_by_name(duplicate_dfs).select(
        "fact_table", *GRAIN[RATINGS], "copies", "kept_key", "conflicting"
    )


def deduplicate_to_grain(rows: DataFrame, fact: Table) -> DataFrame:
    """Keep the row with the highest surrogate key for each grain key, adding `copies` and `conflicting`.

    Duplicates are detected by comparing the row count with the distinct id count in each id block of the last grain
    column. A response's ratings fit in one block, so they are shuffled as a single row.
    """
    *group_keys, id_column = GRAIN[fact]
    blocks_df = accumulate(
        rows.where(all_set(*GRAIN[fact])),
        group_keys,
        [count("rows"), count_distinct("ids", id_column)],
    )
    duplicate_blocks_df = blocks_df.where(F.col("rows") > F.bit_count("ids")).select(
        *group_keys, ID_BLOCK
    )
    deduped_df = deduplicate_candidates(
        rows.withColumn(ID_BLOCK, id_block(F.col(id_column))),
        duplicate_blocks_df,
        partial(_group_by_grain, fact=fact),
    )
    return deduped_df.fillna({"copies": 1, "conflicting": False})


def _deduplicate_fact(draft: Transaction, fact: Table) -> DataFrame:
    stored_df = rewrite(draft, fact, deduplicate_to_grain(draft.read(fact.name), fact))
    return stored_df.where(F.col("copies") > 1).withColumns(
        {"fact_table": F.lit(fact.name), "kept_key": F.col(fact.key)}
    )


def _group_by_grain(rows: DataFrame, fact: Table) -> DataFrame:
    """Aggregate to one row per grain key. Rows with a null grain column are never treated as duplicates."""
    grain = GRAIN[fact]
    value_columns = [column for column in fact.columns[1:] if column not in grain]
    conflicts = (
        is_distinct_from(F.min(column), F.max(column))
        | ~F.count(column).isin(0, F.count("*"))
        for column in value_columns
    )
    return (
        rows.groupBy(*grain, F.when(~all_set(*grain), F.col(fact.key)).alias("alone"))
        .agg(
            F.max(fact.key).alias(fact.key),
            *(F.max_by(column, fact.key).alias(column) for column in value_columns),
            F.count("*").alias("copies"),
            any_true(conflicts).alias("conflicting"),
        )
        .select(*fact.columns, "copies", "conflicting")
    )
