"""Helpers for selecting, unioning and collecting rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when ordered by `order_by`, with nulls sorting first.

    This uses an aggregation rather than a window to handle skew: partial aggregation shuffles one candidate per
    key from each task, so a key with a third of all rows costs no more than any other.
    """
    return _select_per_key(F.max_by, df, keys, order_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key when ordered by `order_by`."""
    return _select_per_key(F.min_by, df, keys, order_by)


def _select_per_key(
    agg_fn: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    if len(order_by) == 1:
        # One aggregate per column lets Spark use hash aggregation for numeric columns; a struct would force a sort.
        return df.groupBy(*keys).agg(
            *(agg_fn(column, order_by[0]).alias(column) for column in value_cols)
        )
    selected_row = agg_fn(F.struct(*value_cols), F.struct(*order_by)).alias("_picked")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_picked.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates. Column names come from the first DataFrame."""
    dfs = list(dfs)
    column_counts = [len(df.columns) for df in dfs]
    if len(set(column_counts)) != 1:
        raise ValueError(
            f"need one or more relations with the same number of columns, not {column_counts}"
        )
    return reduce(lambda left, right: left.union(right), dfs)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_entries(
    df: DataFrame, keep_cols: Sequence[str], entries: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Explode each row into one row per entry, so that one scan can feed several groupings."""
    structs = [
        F.struct(*(value.alias(name) for name, value in entry.items()))
        for entry in entries
    ]
    return df.select(*keep_cols, F.inline(F.array(*structs)))


def with_share(
    df: DataFrame, value_col: str, within: Sequence[str], output_col: str = "share"
) -> DataFrame:
    """Add each aggregated row's share of the `value_col` total, partitioned by `within`."""
    group_total = F.sum(value_col).over(Window.partitionBy(*within))
    return df.withColumn(output_col, F.try_divide(F.col(value_col), group_total))


def collect_up_to(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def collect_or_fail(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect an inherently small table, such as the calendar. Raise rather than truncate if it exceeds `limit`."""
    rows = collect_up_to(df, limit)
    if rows is None:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows
