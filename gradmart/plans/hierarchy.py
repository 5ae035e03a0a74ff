"""Drill-down and subtotal queries over a hierarchy of members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.logic import any_true
from gradmart.model.dimensions import HIERARCHY
from gradmart.model.measures import resolve_measures
from gradmart.model.tables import Table
from gradmart.operators.aggregation import (
    accumulate_levels,
    evaluate_measures,
    merge_levels,
    finalize_state,
)
from gradmart.operators.filters import Filter, combine_filters, equals
from gradmart.operators.measures import (
    Measure,
    get_distinct_count_aggregates,
    get_required_members,
)
from gradmart.plans.requests import compute_measure_state, get_source_rows, summarize
from gradmart.plans.star import label
from gradmart.sources.warehouse import Warehouse

Path = Sequence[str | None]


def drill(
    warehouse: Warehouse,
    measures: Sequence[str | Measure],
    path: Path = (),
    where: Sequence[Filter] = (),
    *,
    levels: Sequence[str] = HIERARCHY,
    over: Table | DataFrame | None = None,
) -> DataFrame:
    """Drill down by filtering the upper levels to `path` and grouping by the next. `None` matches a null label."""
    path_filters = _build_path_filters(path, levels)
    return summarize(
        warehouse, measures, [levels[len(path)]], [*where, *path_filters], over=over
    )


def drill_trail(
    warehouse: Warehouse,
    measures: Sequence[str | Measure],
    path: Path = (),
    where: Sequence[Filter] = (),
    *,
    levels: Sequence[str] = HIERARCHY,
    over: Table | DataFrame | None = None,
) -> DataFrame:
    """Compute every drill-down along `path` in one scan. `depth` 1 is the top level; `member` is the row's label."""
    path_filters = _build_path_filters(path, levels)
    path_levels = levels[: len(path) + 1]
    rollup_df = subtotals(
        warehouse, measures, where=where, levels=path_levels, over=over
    )
    is_on_path = any_true(
        (F.col("depth") == i + 1) & combine_filters(path_filters[:i], rollup_df.schema)
        for i in range(len(path_levels))
    )
    member = F.element_at(
        F.array(*(F.col(level).cast("string") for level in path_levels)), F.col("depth")
    )
    measure_names = [measure.name for measure in resolve_measures(measures)]
    return rollup_df.where(is_on_path).select(
        "depth", member.alias("member"), *measure_names
    )


def subtotals(
    warehouse: Warehouse,
    measures: Sequence[str | Measure],
    within: Sequence[str] = (),
    where: Sequence[Filter] = (),
    *,
    levels: Sequence[str] = HIERARCHY,
    over: Table | DataFrame | None = None,
) -> DataFrame:
    """Compute subtotals at every hierarchy level for each combination of `within`. `depth` 0 is the total.

    The fact table is read once, and means and distinct counts are exact at every level. Sums are rolled up from
    the lowest level. ID sets barely shrink when pre-aggregated, so they are built for all levels in one step.
    """
    resolved = resolve_measures(measures, warehouse.policy)
    df = get_source_rows(warehouse, measures, over)
    leaf_grain = [*within, *levels]
    if get_distinct_count_aggregates(resolved):
        labelled_df = label(
            warehouse, df, [*leaf_grain, *get_required_members(resolved)], where
        )
        state_df = accumulate_levels(labelled_df, within, levels, resolved)
    else:
        state_df = merge_levels(
            compute_measure_state(warehouse, df, resolved, leaf_grain, where),
            within,
            levels,
            resolved,
        )
    group_cols = [*within, "depth", *levels]
    return evaluate_measures(
        finalize_state(state_df, group_cols, resolved), group_cols, resolved
    )


def _build_path_filters(path: Path, levels: Sequence[str]) -> list[Filter]:
    if len(path) >= len(levels):
        raise ValueError(f"cannot drill below {levels[-1]}")
    return [equals(level, value) for level, value in zip(levels, path)]
