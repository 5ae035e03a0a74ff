"""Deduplication that avoids a full shuffle when only a few rows are duplicated."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.operators.rows import union_by_name
from gradmart.operators.sieve import BloomFilter
from gradmart.operators.sizing import can_broadcast
from gradmart.sources.scratch import materialize


def deduplicate_candidates(
    df: DataFrame, keys_df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `deduplicate` to the candidate rows. Every duplicate must match a row of `keys_df` on its columns.

    Only matching rows are shuffled, plus a few Bloom filter false positives if `keys_df` is too large to broadcast.
    Other rows pass through unchanged, with nulls in any column that `deduplicate` adds. If broadcast joins are
    disabled, all rows go through `deduplicate`.
    """
    keys_df = materialize(keys_df, "repeats")
    if can_broadcast(keys_df, to=df):
        broadcast_df = F.broadcast(keys_df)
        candidates_df, unique_df = (
            df.join(broadcast_df, keys_df.columns, how)
            for how in ("left_semi", "left_anti")
        )
    elif (bloom_filter := BloomFilter(keys_df)).is_open:
        return deduplicate(df)
    else:
        candidates_df = bloom_filter.candidates(df)
        unique_df = bloom_filter.others(df)
    deduplicated_df = deduplicate(candidates_df)
    return union_by_name([deduplicated_df, unique_df]).select(*deduplicated_df.columns)
