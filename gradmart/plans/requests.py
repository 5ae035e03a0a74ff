"""Main query entry point: aggregate a fact table's measures, grouped and filtered by dimension members."""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.model.dimensions import GRADUATE, Dimension
from gradmart.model.measures import get_fact_tables, resolve_measures
from gradmart.model.policy import Policy
from gradmart.model.tables import Table
from gradmart.operators.aggregation import (
    accumulate,
    aggregate,
    evaluate_measures,
    merge_state,
)
from gradmart.operators.filters import Filter
from gradmart.operators.measures import (
    Measure,
    get_base_aggregates,
    get_distinct_count_aggregates,
    is_count,
    get_required_members,
)
from gradmart.operators.ordering import number_rows, build_sort_columns
from gradmart.operators.rows import union_by_name
from gradmart.plans.star import (
    Versions,
    label,
    get_required_dimensions,
    get_table_rows,
    with_members,
)
from gradmart.sources.warehouse import Warehouse


def summarize(
    warehouse: Warehouse,
    measures: Sequence[str | Measure],
    by: Sequence[str] = (),
    where: Sequence[Filter] = (),
    order: Mapping[str, str] | None = None,
    *,
    position: str | None = None,
    over: Table | DataFrame | None = None,
    versions: Versions = Versions.CURRENT,
    policy: Policy | None = None,
) -> DataFrame:
    """Compute the measures, returning one row per combination of the `by` members. No row limit is applied.

    measures: standard measure names, all from one fact table, plus any custom measures.
    where: filters on any members reachable from the fact table, whether or not they are in the output.
    order: {output column: 'asc' or 'desc'}. Null sorts as the largest value and `by` breaks ties.
    position: name of an output column holding the 1-based row number after sorting.
    over: table or DataFrame to aggregate. Defaults to the fact table of the named measures.
    policy: code lists and thresholds used by the named measures. Defaults to the warehouse's policy.
    """
    source_df = get_source_rows(warehouse, measures, over, versions)
    resolved = resolve_measures(measures, policy or warehouse.policy)
    _check_name_collisions(by, resolved)
    if resolved and not get_distinct_count_aggregates(resolved):
        result_df = evaluate_measures(
            compute_measure_state(warehouse, source_df, resolved, by, where, versions),
            by,
            resolved,
        )
    else:
        result_df = aggregate(
            label(
                warehouse,
                source_df,
                [*by, *get_required_members(resolved)],
                where,
                versions,
            ),
            by,
            resolved,
        )
    return sort_result(result_df, by, order, position)


def summarize_across(
    warehouse: Warehouse,
    measures: Sequence[Sequence[str | Measure]],
    by: Sequence[str],
    versions: Versions = Versions.CURRENT,
) -> DataFrame:
    """Drill across several fact tables, grouping by shared members. `measures` holds one list per fact table.

    Each fact table is aggregated separately before the results are combined, which avoids join fan-out. If a fact
    table has no rows in a group, its counts are 0 and its other measures are null.
    """
    result_dfs = [
        summarize(warehouse, fact_measures, by, versions=versions)
        for fact_measures in measures
    ]
    return combine_results(
        result_dfs, by, resolve_measures(chain.from_iterable(measures))
    )


def combine_results(
    result_dfs: Sequence[DataFrame], by: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Merge results that each hold a subset of the measures into one row per group."""
    combined_df = (
        union_by_name(result_dfs)
        .groupBy(*by)
        .agg(*(F.max(measure.name).alias(measure.name) for measure in measures))
    )
    return combined_df.fillna(
        0, [measure.name for measure in measures if is_count(measure)]
    )


def compute_measure_state(
    warehouse: Warehouse,
    df: DataFrame,
    measures: Sequence[Measure],
    by: Sequence[str],
    where: Sequence[Filter] = (),
    versions: Versions = Versions.CURRENT,
) -> DataFrame:
    """Compute the measures' mergeable aggregation state for each combination of the `by` members."""
    state_df = compute_state_by_keys(warehouse, df, measures, by, where, versions)
    if _get_deferred_dimensions(df, measures, by, where):
        return merge_state(state_df, by, measures)
    return state_df


def compute_state_by_keys(
    warehouse: Warehouse,
    df: DataFrame,
    measures: Sequence[Measure],
    by: Sequence[str],
    where: Sequence[Filter] = (),
    versions: Versions = Versions.CURRENT,
    accumulate: Callable[
        [DataFrame, Sequence[str], Sequence[Measure]], DataFrame
    ] = accumulate,
) -> DataFrame:
    """Compute aggregation state grouped by the keys underlying the `by` members, then add those members.

    A dimension used only for grouping is joined after pre-aggregating on its foreign key. The fact table is
    then grouped on a few integers instead of wide strings, and a skewed or null employer key is reduced to a
    few rows before the join. This only helps when the aggregation reduces the row count, so the graduate
    dimension is always joined first.
    """
    deferred_dimensions = _get_deferred_dimensions(df, measures, by, where)
    input_columns = set(df.columns)
    deferred_members = [
        member
        for dim in deferred_dimensions
        for member in dim.owned(by)
        if member not in input_columns
    ]
    eager_members = [member for member in by if member not in deferred_members]
    group_keys = list(
        dict.fromkeys(
            [*eager_members, *(dim.foreign_key for dim in deferred_dimensions)]
        )
    )
    keyed_df = label(
        warehouse, df, [*group_keys, *get_required_members(measures)], where, versions
    )
    return with_members(
        warehouse,
        accumulate(keyed_df, group_keys, measures),
        deferred_members,
        versions,
    )


def get_source_rows(
    warehouse: Warehouse,
    measures: Sequence[str | Measure],
    over: Table | DataFrame | None = None,
    versions: Versions = Versions.CURRENT,
) -> DataFrame:
    """Return the rows to aggregate. Multiple fact tables are rejected because joining them would cause fan-out."""
    tables = get_fact_tables(measures)
    if isinstance(over, Table):
        tables.add(over)
    if len(tables) > 1:
        names = " and ".join(sorted(table.name for table in tables))
        raise ValueError(
            f"a request measures one fact, not {names}; use summarize_across for several"
        )
    if isinstance(over, DataFrame):
        return over
    if not tables:
        raise ValueError(
            "name a standard measure, or say with `over` which table to measure"
        )
    return get_table_rows(warehouse, tables.pop(), versions)


def sort_result(
    result_df: DataFrame,
    by: Sequence[str],
    order: Mapping[str, str] | None,
    position: str | None = None,
) -> DataFrame:
    """Sort a result and add a row number column if `position` is given."""
    if not order and not position:
        return result_df
    if unknown_columns := [
        column for column in order or {} if column not in result_df.columns
    ]:
        raise ValueError(
            f"cannot sort by {unknown_columns}: not among the requested members and measures"
        )
    sort_columns = build_sort_columns(order or {}, ties=by or result_df.columns)
    return (
        number_rows(result_df, sort_columns, position)
        if position
        else result_df.orderBy(*sort_columns)
    )


def _get_deferred_dimensions(
    df: DataFrame,
    measures: Sequence[Measure],
    by: Sequence[str],
    where: Sequence[Filter],
) -> list[Dimension]:
    eager_dimensions = [
        GRADUATE,
        *get_required_dimensions(
            df, [*get_required_members(measures), *(f.member for f in where)]
        ),
    ]
    return [
        dimension
        for dimension in get_required_dimensions(df, by)
        if dimension not in eager_dimensions
    ]


def _check_name_collisions(by: Sequence[str], measures: Sequence[Measure]) -> None:
    names = [*by, *(measure.name for measure in measures)]
    if not names:
        raise ValueError("a request needs at least one measure or member")
    duplicates = {name for name in names if names.count(name) > 1}
    if collisions := duplicates | (
        {agg.name for agg in get_base_aggregates(measures)} & set(by)
    ):
        raise ValueError(f"{sorted(collisions)} would name more than one column")
