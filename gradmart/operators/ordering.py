"""Distributed sorting and row numbering that avoid moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradmart.sources.scratch import checkpoint, materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33

KEY_BUCKETS = 1 << 16


def build_sort_columns(
    order_by: Mapping[str, str], ties: Sequence[str] = ()
) -> list[Column]:
    """Build sort expressions from {column: 'asc' or 'desc'}, then `ties` ascending. Nulls sort as the largest value."""
    sort_functions = {"asc": F.asc_nulls_last, "desc": F.desc_nulls_first}
    if unknown := set(order_by.values()) - set(sort_functions):
        raise ValueError(
            f"unknown sort direction {sorted(unknown)}; use 'asc' or 'desc'"
        )
    full_order = {
        **order_by,
        **{column: "asc" for column in ties if column not in order_by},
    }
    return [
        sort_functions[direction](column) for column, direction in full_order.items()
    ]


def number_rows(rows: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at 1.

    Each range partition is numbered independently and offset by the row counts of the preceding partitions. The
    sorted rows are checkpointed, so partition boundaries stay fixed across task retries.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    )
    if sorted_df.rdd.getNumPartitions() <= 1:
        return sorted_df.withColumn(name, F.col(name) + 1)
    return _close_gaps(sorted_df, name, first=1)[0]


def number_as_they_lie(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Return the rows numbered consecutively from 0 in partition order, along with the row count.

    The rows are not shuffled. They are materialized first, so the numbers are stable across task retries.
    """
    return _close_gaps(
        materialize(rows.withColumn(name, F.monotonically_increasing_id()), "numbered"),
        name,
        first=0,
    )


def _close_gaps(rows: DataFrame, name: str, first: int) -> tuple[DataFrame, int]:
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    counts = dict(rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(index, 0) for index in range(max(counts, default=0))), initial=first
    )
    # Use one JSON literal: a list literal would add a child expression for each of thousands of partitions.
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[partition_id]
    return rows.withColumn(
        name, offset + F.col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    ), sum(counts.values())


def assign_keys(
    rows: DataFrame,
    name: str,
    high_water_mark: int,
    natural_key: Sequence[str],
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Assign each row a unique surrogate key above `high_water_mark`. The same input always gets the same keys.

    Rows are hashed by `natural_key` into buckets with interleaved key sequences, which avoids a global sort or
    count at the cost of a few gaps. Rows with the same natural key share a bucket and are ordered by `then_by`.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(KEY_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key, *then_by))
        .cast("long")
        - 1
    )
    return rows.withColumn(
        name, row_index * KEY_BUCKETS + bucket + (high_water_mark + 1)
    )
