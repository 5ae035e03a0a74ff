"""Helpers for building and combining boolean column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def every(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true for empty input."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_true(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false for empty input."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true, treating null as false."""
    return reduce(
        add, (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def all_set(*columns: str) -> Column:
    """Check whether all columns are non-null."""
    return every(map(F.isnotnull, columns))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Check for null-safe inequality, like SQL's `IS DISTINCT FROM`. Never returns null."""
    return ~left.eqNullSafe(right)
