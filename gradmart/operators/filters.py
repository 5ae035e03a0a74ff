"""Row filters that declare the member they reference, so a query joins only the tables it needs.

Values within a filter are combined with OR, and filters in a list with AND. A null member never matches a
filter, even a negated one, unless `None` is passed to `one_of` or `equals`.
"""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from gradmart.functions.logic import every, any_true
from gradmart.functions.text import contains_ignore_case

COMPARISON_OPERATORS = {
    "=": operator.eq,
    "!=": operator.ne,
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}


@dataclass(frozen=True)
class Filter:
    """A predicate on one member. Create instances with this module's factory functions."""

    member: str
    test: str
    values: tuple = ()

    @property
    def accepts_null(self) -> bool:
        return self.test == "in" and None in self.values

    def condition(self, schema: StructType) -> Column:
        column = F.col(self.member)
        data_type = schema[self.member].dataType
        values = [
            self._literal(value, data_type)
            for value in self.values
            if value is not None
        ]
        match self.test:
            case "in":
                return (
                    column.isin(values) | column.isNull()
                    if self.accepts_null
                    else column.isin(values)
                )
            case "not in":
                return column.isNotNull() & ~column.isin(values)
            case "contains":
                return any_true(
                    contains_ignore_case(column, str(value))
                    for value in self.values
                    if value is not None
                )
            case "set":
                return column.isNotNull()
        return any_true(
            COMPARISON_OPERATORS[self.test](column, value) for value in values
        )

    def _literal(self, value: object, data_type: DataType) -> Column:
        """Cast the literal rather than the column, since a year such as '2021/2022' cannot be parsed as a number."""
        if isinstance(data_type, StringType) and isinstance(value, str):
            return F.lit(value)
        if not isinstance(data_type, NumericType):
            return F.lit(value).cast(data_type)
        try:
            return F.lit(value if isinstance(value, int) else Decimal(str(value)))
        except InvalidOperation:
            raise ValueError(
                f"{self.member} is a number and cannot be compared with {value!r}"
            ) from None


def _as_tuple(values: Iterable) -> tuple:
    return (values,) if isinstance(values, str) else tuple(values)


def equals(member: str, value: object) -> Filter:
    """Match rows where the member equals `value`."""
    return one_of(member, [value])


def one_of(member: str, values: Iterable) -> Filter:
    """Match rows where the member is in `values`."""
    return Filter(member, "in", _as_tuple(values))


def none_of(member: str, values: Iterable) -> Filter:
    """Match rows where the member is non-null and not in `values`."""
    return Filter(member, "not in", _as_tuple(values))


def contains(member: str, fragments: Iterable[str]) -> Filter:
    """Match rows where the member contains any of the given substrings (case-insensitive, no wildcards)."""
    return Filter(member, "contains", _as_tuple(fragments))


def is_set(member: str) -> Filter:
    """Match rows where the member is not null."""
    return Filter(member, "set")


def compare(member: str, comparison: str, value: object) -> Filter:
    """Match rows by comparing the member to `value` with =, !=, >, >=, < or <=."""
    if comparison not in COMPARISON_OPERATORS:
        raise ValueError(
            f"unknown comparison {comparison!r}; use one of {', '.join(COMPARISON_OPERATORS)}"
        )
    return Filter(member, comparison, (value,))


def combine_filters(filters: Iterable[Filter], schema: StructType) -> Column:
    """Combine the filters with AND into a single condition for the given schema."""
    return every(row_filter.condition(schema) for row_filter in filters)
