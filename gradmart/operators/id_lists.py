"""Mergeable aggregation state in its storage format, where each distinct count is a sorted list of IDs.

The bitmap blocks in `aggregation` use one row per 64 consecutive IDs, which is nearly one row per ID when a group's
IDs are sparse. A list uses one row regardless of distribution, and Parquet's delta encoding stores only the gaps.
To keep each list small enough for a task, IDs are hashed into `lanes` shards. An ID always maps to the same shard,
so the sizes of a group's lists sum to its distinct count.

If the measures include no distinct count, the state is identical to that of `aggregation`.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.functions.idsets import id_bit, id_block
from gradmart.operators.aggregation import (
    DIRECT_AGGS,
    ID_BLOCK,
    MERGE_AGGS,
    get_distinct_count_member,
    build_row_aggregates,
    build_state_aggregates,
)
from gradmart.operators.measures import (
    DISTINCT,
    Aggregate,
    Measure,
    get_base_aggregates,
    get_distinct_count_aggregates,
)

ID_SHARD = "id_lane"

_ID = "_id"


def _collect_sorted_ids(ids: Column | str) -> Column:
    return F.sort_array(F.collect_set(ids))


def _union_id_lists(list_col: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(list_col)))


def accumulate_lists(
    rows: DataFrame, by: Sequence[str], measures: Sequence[Measure], lanes: int
) -> DataFrame:
    """Aggregate input rows into state with one row per group and shard."""
    if distinct_col := get_distinct_count_member(rows, measures):
        rows = rows.withColumn(ID_SHARD, _lane(distinct_col, lanes))
    return rows.groupBy(*by, *get_shard_columns(measures)).agg(
        *build_row_aggregates(
            DIRECT_AGGS | {DISTINCT: _collect_sorted_ids}, rows, measures
        )
    )


def merge_id_lists(
    state_df: DataFrame, by: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Merge state into one row per `by` group and shard. All input state must use the same shard count."""
    agg_functions = MERGE_AGGS | {
        DISTINCT: lambda list_col: F.sort_array(_union_id_lists(list_col))
    }
    return state_df.groupBy(*by, *get_shard_columns(measures)).agg(
        *build_state_aggregates(agg_functions, measures)
    )


def count_id_lists(
    state_df: DataFrame,
    by: Sequence[str],
    measures: Sequence[Measure],
    *extra_aggs: Column,
) -> DataFrame:
    """Merge state like `merge_id_lists`, but replace each list with its size and also compute `extra_aggs`."""
    agg_functions = MERGE_AGGS | {
        DISTINCT: lambda list_col: F.size(_union_id_lists(list_col)).cast("long")
    }
    return state_df.groupBy(*by, *get_shard_columns(measures)).agg(
        *build_state_aggregates(agg_functions, measures), *extra_aggs
    )


def get_cross_shard_aggregates(measures: Sequence[Measure]) -> list[Aggregate]:
    """Return the aggregates used to merge a group's shards. Distinct counts are additive across shards."""
    return [
        replace(agg, function="count") if agg.function == DISTINCT else agg
        for agg in get_base_aggregates(measures)
    ]


def reshard_state(
    state_df: DataFrame, by: Sequence[str], measures: Sequence[Measure], lanes: int
) -> DataFrame:
    """Redistribute the state across `lanes` shards."""
    if not get_distinct_count_aggregates(measures):
        return state_df
    exploded_df = _explode_id_lists(state_df, measures).withColumn(
        ID_SHARD, _lane(_ID, lanes)
    )
    return exploded_df.groupBy(*by, ID_SHARD).agg(
        *build_state_aggregates(MERGE_AGGS | {DISTINCT: _collect_sorted_ids}, measures)
    )


def to_bitmap_state(state_df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Convert state to the bitmap format of `aggregation`, which suits the few, dense ID sets at a coarse grain."""
    if not get_distinct_count_aggregates(measures):
        return state_df
    bit_exprs = {
        agg.name: id_bit(F.col(agg.name))
        for agg in get_distinct_count_aggregates(measures)
    }
    return (
        _explode_id_lists(state_df, measures)
        .withColumns({**bit_exprs, ID_BLOCK: id_block(F.col(_ID))})
        .drop(_ID)
    )


def get_shard_columns(measures: Sequence[Measure]) -> list[str]:
    return [ID_SHARD] if get_distinct_count_aggregates(measures) else []


def _lane(ids: str, lanes: int) -> Column:
    """Assign shards by ID block, so neighbouring IDs stay together and dense sets keep their small deltas."""
    return F.pmod(F.xxhash64(id_block(F.col(ids))), F.lit(lanes)).cast("int")


def _explode_id_lists(state_df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Explode to one row per ID, held in its list's column. Only the first row keeps the other aggregates."""
    list_cols = [agg.name for agg in get_distinct_count_aggregates(measures)]
    pos = F.col("_place")
    end_offsets_df = state_df.withColumns(
        {
            "_ids": F.concat(*list_cols),
            **dict(zip(list_cols, accumulate(map(F.size, list_cols)))),
        }
    )
    exploded_df = end_offsets_df.select(
        "*", F.posexplode_outer("_ids").alias("_place", _ID)
    )
    value_exprs = {
        agg.name: F.when(pos.isNull() | (pos == 0), agg.value())
        for agg in get_base_aggregates(measures)
    }
    for start, name in zip([F.lit(0), *map(F.col, list_cols)], list_cols):
        value_exprs[name] = F.when((start <= pos) & (pos < F.col(name)), F.col(_ID))
    return exploded_df.withColumns(value_exprs).drop("_ids", "_place")
