"""Reconcile the facts of two warehouses, ignoring surrogate keys. Run before switching to a rebuilt warehouse."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.functions.digests import content_id, row_hash
from gradmart.functions.logic import is_distinct_from, any_true
from gradmart.model.dimensions import GRADUATE, get_joinable_dimensions
from gradmart.model.tables import CALENDAR, FACTS, GRADUATES, Table
from gradmart.operators.joins import lookup, lookup_null_safe
from gradmart.operators.parallel import run_concurrently
from gradmart.operators.rows import explode_entries, union_all
from gradmart.operators.sieve import BloomFilter
from gradmart.sources.scratch import materialize
from gradmart.sources.warehouse import Warehouse

LOAD_DATE = "tanggal_refresh"
COMPARISON_KEY = (LOAD_DATE, GRADUATES.key)
STORED, REBUILT = 1, -1


def compare_warehouses(stored: Warehouse, rebuilt: Warehouse) -> DataFrame:
    """Return one row per `fact_table`, load date and graduate where the warehouses differ. Neither is modified.

    Fact rows are compared on all columns except their surrogate key. Every foreign key except the graduate's is
    replaced by a digest of the referenced dimension row, current or not, so no key mapping between the warehouses is
    needed. The comparison is null-safe, and orphan keys are treated as null. Equal rows are matched one to one:
    `paired_rows` counts the matches, and `only_stored` and `only_rebuilt` count the unmatched rows. `differing_columns`
    lists the columns whose distinct values differ; it is empty if, for example, one side only has a duplicate row.

    Rows are first compared by a checksum per graduate and load date (the sum of their 64-bit hashes), which is
    shuffled as one row. Only groups with mismatched checksums are read again, filtered before any join can
    shuffle them, and compared row by row.
    """
    return union_all(
        run_concurrently(
            stored.spark,
            [partial(_compare_fact, stored, rebuilt, fact) for fact in FACTS],
        )
    )


def _compare_fact(stored: Warehouse, rebuilt: Warehouse, fact: Table) -> DataFrame:
    columns, side = fact.columns[1:], F.col("side")

    def union_sides(
        digest_fn: Callable[..., Column], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return union_all(
            _replace_keys_with_digests(
                warehouse, filter_fn(_with_load_date(warehouse, fact)), digest_fn
            ).withColumn("side", F.lit(sign))
            for warehouse, sign in ((stored, STORED), (rebuilt, REBUILT))
        )

    combined_df = union_sides(_content_hash, lambda df: df)
    hash_col = row_hash(*columns)
    checksum_parts = {
        "rows": F.lit(1),
        "high": F.shiftright(hash_col, 32),
        "low": hash_col.bitwiseAND((1 << 32) - 1),
    }
    deltas_df = combined_df.groupBy(*COMPARISON_KEY).agg(
        *(F.try_sum(side * part).alias(name) for name, part in checksum_parts.items())
    )
    mismatched_df = deltas_df.where(
        any_true(is_distinct_from(F.col(name), F.lit(0)) for name in checksum_parts)
    )
    mismatched_keys_df = materialize(
        mismatched_df.select(*COMPARISON_KEY, F.lit(True).alias("suspect")),
        "unbalanced-sheets",
    )

    # Bloom filter false positives are harmless: the whole group passes, so all of its rows match below.
    bloom_filter = BloomFilter(mismatched_keys_df.select(*COMPARISON_KEY))
    candidates_df = union_sides(content_id, bloom_filter.candidates)
    if bloom_filter.is_open:
        candidates_df = lookup_null_safe(
            candidates_df, mismatched_keys_df, COMPARISON_KEY, probe=candidates_df
        ).where("suspect")
    row_counts_df = candidates_df.groupBy(LOAD_DATE, *columns).agg(
        F.count_if(side == STORED).alias("stored"),
        F.count_if(side == REBUILT).alias("rebuilt"),
    )
    count_columns = ["stored", "rebuilt", "paired"]
    entries = (
        {"column": F.lit(name), "value": F.col(name).cast("string")} for name in columns
    )
    values_df = explode_entries(
        row_counts_df.withColumn("paired", F.least("stored", "rebuilt")),
        [*COMPARISON_KEY, *count_columns],
        entries,
    )
    values_df = values_df.groupBy(*COMPARISON_KEY, "column", "value").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )

    # Each row is counted once per column, so any single column gives the totals.
    totals = (
        F.sum(F.when(F.col("column") == columns[0], F.col(name))).alias(name)
        for name in count_columns
    )
    diff_columns = F.collect_set(
        F.when(F.least("stored", "rebuilt") == 0, F.col("column"))
    )
    summary_df = values_df.groupBy(*COMPARISON_KEY).agg(
        *totals,
        F.array_join(F.sort_array(diff_columns), ",").alias("differing_columns"),
    )
    return summary_df.where("greatest(stored, rebuilt) > paired").select(
        F.lit(fact.name).alias("fact_table"),
        *COMPARISON_KEY,
        F.col("paired").alias("paired_rows"),
        (F.col("stored") - F.col("paired")).alias("only_stored"),
        (F.col("rebuilt") - F.col("paired")).alias("only_rebuilt"),
        "differing_columns",
    )


def _with_load_date(warehouse: Warehouse, fact: Table) -> DataFrame:
    fact_df = warehouse[fact].select(*fact.columns[1:])
    return lookup(
        fact_df,
        warehouse[CALENDAR].select(CALENDAR.key, LOAD_DATE),
        [CALENDAR.key],
        probe=fact_df,
    )


def _replace_keys_with_digests(
    warehouse: Warehouse, fact_df: DataFrame, digest_fn: Callable[..., Column]
) -> DataFrame:
    """Replace each foreign key except the graduate's with a digest of the referenced dimension row."""
    df = fact_df
    for dimension in get_joinable_dimensions(fact_df.columns):
        if dimension is not GRADUATE:
            table = dimension.table
            join_key = dimension.foreign_key
            digests_df = warehouse[table].select(
                F.col(table.key).alias(join_key),
                digest_fn(*table.columns[1:]).alias("content"),
            )
            df = lookup(df, digests_df, [join_key], probe=fact_df, stored=True)
            df = df.withColumn(join_key, F.col("content")).drop("content")
    return df.select(*fact_df.columns)


def _content_hash(*columns: str) -> Column:
    """Return a 64-bit equivalent of `content_id`, which is sufficient for checksums."""
    return F.when(any_true(map(F.isnotnull, columns)), row_hash(*columns))
