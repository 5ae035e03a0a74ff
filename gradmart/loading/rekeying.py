"""Renumber the surrogate keys of a dimension without changing any measure."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.loading.working_copy import rewrite, working_copy
from gradmart.model.dimensions import get_joinable_dimensions
from gradmart.model.tables import EMPLOYERS, FACTS, OUTCOMES, Table
from gradmart.operators.joins import lookup
from gradmart.operators.ordering import number_rows, build_sort_columns
from gradmart.operators.parallel import run_concurrently
from gradmart.sources.store import Transaction
from gradmart.sources.warehouse import Source, open_warehouse


def renumber_keys(df: DataFrame, table: Table, sort_cols: Sequence[str]) -> DataFrame:
    """Assign consecutive surrogate keys from 1 in `sort_cols` order, keeping the previous keys as `old_sk`."""
    numbered_df = number_rows(
        df.withColumnRenamed(table.key, "old_sk"),
        build_sort_columns({}, [*sort_cols, "old_sk"]),
        table.key,
    )
    return numbered_df.select(*table.columns, "old_sk")


def rekey_dimension(
    draft: Transaction, table: Table, sort_cols: Sequence[str]
) -> DataFrame:
    """Rekey a dimension and remap the facts' foreign keys in one transaction. Returns `old_sk` and `new_sk`.

    Orphaned foreign keys are set to null, because they could otherwise collide with a new key.
    """
    renumbered_df = rewrite(
        draft, table, renumber_keys(draft.read(table.name), table, sort_cols)
    )
    mapping = renumbered_df.select("old_sk", F.col(table.key).alias("new_sk"))
    foreign_keys_by_fact = {
        fact: [
            dim.foreign_key
            for dim in get_joinable_dimensions(fact.columns)
            if dim.table is table
        ]
        for fact in FACTS
    }
    run_concurrently(
        draft.spark,
        [
            partial(_remap_foreign_keys, draft, fact, keys, mapping)
            for fact, keys in foreign_keys_by_fact.items()
            if keys
        ],
    )
    return mapping


def _remap_foreign_keys(
    draft: Transaction, fact: Table, foreign_keys: Sequence[str], mapping: DataFrame
) -> None:
    fact_df = stored_df = draft.read(fact.name)
    for key in foreign_keys:
        joined_df = lookup(
            fact_df, mapping.withColumnRenamed("old_sk", key), [key], probe=stored_df
        )
        fact_df = joined_df.withColumn(key, F.col("new_sk")).select(*fact.columns)
    rewrite(draft, fact, fact_df)


def rebuild_employer_keys(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rekey the employer versions, remap the outcomes, and return the old-to-new key mapping with fact row counts.

    Weekly loads leave gaps between keys. New keys start at 1, ordered by employer and start date. The dimension
    and fact are published atomically, so readers never see a mix of old and new keys and no measure changes.
    """
    with working_copy(
        open_warehouse(spark, source), target, [EMPLOYERS, OUTCOMES]
    ) as draft:
        mapping = rekey_dimension(
            draft, EMPLOYERS, [EMPLOYERS.business_key, "valid_from"]
        )
    outcomes_by_key = draft.read(OUTCOMES.name).groupBy(
        F.col(EMPLOYERS.key).alias("new_sk")
    )
    return mapping.join(
        outcomes_by_key.agg(F.count("*").alias("fact_rows")), "new_sk", "left"
    ).select("old_sk", "new_sk", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))
