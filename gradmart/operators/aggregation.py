"""Aggregate measures directly or through mergeable intermediate state.

`aggregate` computes measures from rows in one step. The other functions split that computation into stages, so
the intermediate state can be stored, relabelled or updated incrementally:

    rows --accumulate--> state --merge_state--> coarser state --finalize_state--> totals --evaluate_measures--> measures

State has one column per base aggregate. A distinct count is stored as an exact id bitmap, which splits each group
into one row per `ID_BLOCK`; `finalize_state` reduces those rows to a count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gradmart.functions.idsets import id_bit, id_block
from gradmart.operators.measures import (
    DISTINCT,
    Measure,
    get_base_aggregates,
    get_distinct_count_aggregates,
)

ID_BLOCK = "id_block"


def add_counts(counts: Column | str) -> Column:
    """Sum counts, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(counts), F.lit(0))


DIRECT_AGGS = {
    "count": F.count,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    DISTINCT: F.count_distinct,
}
_PARTIAL_AGGS = DIRECT_AGGS | {DISTINCT: lambda ids: F.bit_or(id_bit(ids))}
MERGE_AGGS = DIRECT_AGGS | {"count": add_counts, DISTINCT: F.bit_or}
_FINAL_AGGS = MERGE_AGGS | {DISTINCT: lambda bitmap: add_counts(F.bit_count(bitmap))}


def build_row_aggregates(
    agg_functions: dict, rows: DataFrame, measures: Sequence[Measure]
) -> list[Column]:
    return [
        agg_functions[agg.function](agg.argument(rows.schema)).alias(agg.name)
        for agg in get_base_aggregates(measures)
    ]


def build_state_aggregates(
    agg_functions: dict, measures: Sequence[Measure]
) -> list[Column]:
    return [
        agg_functions[agg.function](agg.name).alias(agg.name)
        for agg in get_base_aggregates(measures)
    ]


def _blocks(measures: Sequence[Measure]) -> list[str]:
    return [ID_BLOCK] if get_distinct_count_aggregates(measures) else []


def get_distinct_count_member(
    rows: DataFrame, measures: Sequence[Measure]
) -> str | None:
    """Return the member used by the distinct-count measures, or None if there are none."""
    members = sorted({agg.member for agg in get_distinct_count_aggregates(measures)})
    if len(members) > 1 or not all(
        isinstance(rows.schema[name].dataType, IntegralType) for name in members
    ):
        raise ValueError(
            f"distinct counts can be merged for one integer member only, not for {members}"
        )
    return next(iter(members), None)


def _with_id_block(rows: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    id_col = get_distinct_count_member(rows, measures)
    return rows.withColumn(ID_BLOCK, id_block(F.col(id_col))) if id_col else rows


def _aggregate_grouping_sets(
    rows: DataFrame,
    group_cols: Sequence[str],
    levels: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    grouping_sets = [[*group_cols, *levels[:depth]] for depth in range(len(levels) + 1)]
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    return rows.groupingSets(grouping_sets, *group_cols, *levels).agg(
        depth, *aggregates
    )


def aggregate(
    rows: DataFrame, by: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Compute the measures for each group, or return the distinct groups if no measures are given."""
    if not measures:
        return rows.select(*by).distinct()
    return evaluate_measures(
        rows.groupBy(*by).agg(*build_row_aggregates(DIRECT_AGGS, rows, measures)),
        by,
        measures,
    )


def accumulate(
    rows: DataFrame, by: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Partially aggregate rows into mergeable state for the measures."""
    grouped = _with_id_block(rows, measures).groupBy(*by, *_blocks(measures))
    return grouped.agg(*build_row_aggregates(_PARTIAL_AGGS, rows, measures))


def merge_state(
    state_df: DataFrame, by: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Merge state from a finer grain or from multiple loads to the grain of `by`."""
    return state_df.groupBy(*by, *_blocks(measures)).agg(
        *build_state_aggregates(MERGE_AGGS, measures)
    )


def accumulate_levels(
    rows: DataFrame,
    group_cols: Sequence[str],
    levels: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Aggregate rows into state at every hierarchy level. `depth` distinguishes subtotals from null labels."""
    state_keys = [*group_cols, *_blocks(measures)]
    return _aggregate_grouping_sets(
        _with_id_block(rows, measures),
        state_keys,
        levels,
        build_row_aggregates(_PARTIAL_AGGS, rows, measures),
    )


def merge_levels(
    state_df: DataFrame,
    group_cols: Sequence[str],
    levels: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Roll up leaf-level state to every hierarchy level, as `accumulate_levels` does for rows."""
    return _aggregate_grouping_sets(
        state_df,
        [*group_cols, *_blocks(measures)],
        levels,
        build_state_aggregates(MERGE_AGGS, measures),
    )


def finalize_state(
    state_df: DataFrame, by: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Return one row per group, replacing id bitmaps with counts. The state must already be merged to `by`."""
    if not get_distinct_count_aggregates(measures):
        return state_df
    return state_df.groupBy(*by).agg(*build_state_aggregates(_FINAL_AGGS, measures))


def evaluate_measures(
    totals_df: DataFrame, by: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Compute measure values from finalized state."""
    return totals_df.select(
        *by, *(measure.value().alias(measure.name) for measure in measures)
    )


def compute_measures_from_state(
    state_df: DataFrame, by: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Compute measures at the grain of `by` from state at the same or a finer grain."""
    return evaluate_measures(
        finalize_state(merge_state(state_df, by, measures), by, measures), by, measures
    )
