"""Measures: named aggregates that can be evaluated at any grain.

A measure is a base `Aggregate` or a `DerivedMeasure` over other measures. A mean is derived as sum / count, so
it can be recomputed exactly at a coarser grain from stored sums and counts. A measure's filters apply to
that measure alone and never remove a group.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradmart.operators.filters import Filter, combine_filters

DISTINCT = "count_distinct"


@dataclass(frozen=True)
class Aggregate:
    """A count, sum, min, max or distinct count of a member, over the rows that match `where`."""

    name: str
    function: str
    member: str | None = None
    where: tuple[Filter, ...] = ()

    @property
    def aggregates(self) -> tuple[Aggregate, ...]:
        return (self,)

    def named(self, name: str) -> Aggregate:
        return replace(self, name=name)

    def argument(self, schema: StructType) -> Column:
        """Return the aggregate's input expression, which is null for rows that do not match the filters."""
        value = F.col(self.member) if self.member else F.lit(1)
        return (
            F.when(combine_filters(self.where, schema), value) if self.where else value
        )

    def value(self) -> Column:
        return F.col(self.name)


@dataclass(frozen=True)
class DerivedMeasure:
    """The ratio or difference of two measures, computed after aggregation."""

    name: str
    operator: str
    left: Measure
    right: Measure

    @property
    def aggregates(self) -> tuple[Aggregate, ...]:
        return self.left.aggregates + self.right.aggregates

    def named(self, name: str) -> DerivedMeasure:
        """Rename the measure and its operands, so that variants can be used together without name collisions."""
        left = self.left.named(f"{name}_left")
        right = self.right.named(f"{name}_right")
        return DerivedMeasure(name, self.operator, left, right)

    def value(self) -> Column:
        left = self.left.value()
        right = self.right.value()
        if self.operator == "-":
            return left - right
        return F.try_divide(left.cast("double"), right.cast("double"))


Measure = Aggregate | DerivedMeasure


def count(
    name: str, member: str | None = None, where: Iterable[Filter] = ()
) -> Aggregate:
    """Define a count of rows, or of non-null values if `member` is given. Never null."""
    return Aggregate(name, "count", member, tuple(where))


def count_distinct(name: str, member: str, where: Iterable[Filter] = ()) -> Aggregate:
    """Define an exact count of distinct non-null values. Never null."""
    return Aggregate(name, DISTINCT, member, tuple(where))


def total(name: str, member: str, where: Iterable[Filter] = ()) -> Aggregate:
    """Define the exact sum of the non-null values; null if there are none."""
    return Aggregate(name, "sum", member, tuple(where))


def least(name: str, member: str, where: Iterable[Filter] = ()) -> Aggregate:
    """Define the minimum of the non-null values; null if there are none."""
    return Aggregate(name, "min", member, tuple(where))


def greatest(name: str, member: str, where: Iterable[Filter] = ()) -> Aggregate:
    """Define the maximum of the non-null values; null if there are none."""
    return Aggregate(name, "max", member, tuple(where))


def mean(name: str, member: str, where: Iterable[Filter] = ()) -> DerivedMeasure:
    """Define the mean of the non-null values as a double; null if there are none."""
    where = tuple(where)
    return ratio(
        name, total(f"{name}_sum", member, where), count(f"{name}_count", member, where)
    )


def ratio(name: str, numerator: Measure, denominator: Measure) -> DerivedMeasure:
    """Define the ratio of two measures; null if the denominator is zero."""
    return DerivedMeasure(name, "/", numerator, denominator)


def difference(name: str, left: Measure, right: Measure) -> DerivedMeasure:
    """Define the difference `left - right`; null if either operand is null."""
    return DerivedMeasure(name, "-", left, right)


def get_base_aggregates(measures: Iterable[Measure]) -> list[Aggregate]:
    """Return the distinct base aggregates that the measures depend on."""
    aggregates_by_name: dict[str, Aggregate] = {}
    for measure in measures:
        for aggregate in measure.aggregates:
            if aggregates_by_name.setdefault(aggregate.name, aggregate) != aggregate:
                raise ValueError(
                    f"two different measures are both named {aggregate.name!r}"
                )
    return list(aggregates_by_name.values())


def get_required_members(measures: Iterable[Measure]) -> list[str]:
    """Return the distinct members that the measures aggregate or filter on."""
    members = []
    for aggregate in get_base_aggregates(measures):
        members += [
            aggregate.member,
            *(predicate.member for predicate in aggregate.where),
        ]
    return [member for member in dict.fromkeys(members) if member]


def is_count(measure: Measure) -> bool:
    """Return whether the measure is a count, which evaluates to 0 rather than null on empty input."""
    return isinstance(measure, Aggregate) and measure.function in ("count", DISTINCT)


def get_distinct_count_aggregates(measures: Iterable[Measure]) -> list[Aggregate]:
    """Return the distinct count aggregates, which are non-additive across groups."""
    return [
        aggregate
        for aggregate in get_base_aggregates(measures)
        if aggregate.function == DISTINCT
    ]
