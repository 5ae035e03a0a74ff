"""Binary search over a small sorted list of literals, such as bin edges or load dates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


class SortedValues:
    """Distinct numbers, dates or strings of type `kind`, sorted ascending in a single `array` expression."""

    def __init__(self, values: Iterable, kind: DataType):
        sorted_values = sorted(set(values) - {None})
        self.count = len(sorted_values)
        # Use a single string literal, because a list literal would add one expression tree node per value.
        string_array = F.split(F.lit("\0".join(map(str, sorted_values))), "\0")
        self.array = F.slice(string_array, 1, self.count).cast(ArrayType(kind))

    def rank(self, value: Column) -> Column:
        """Count the elements less than or equal to `value` using binary search. Returns 0 if `value` is null."""
        steps = F.lit(
            [1 << bit for bit in reversed(range(max(self.count.bit_length(), 1)))]
        )

        def advance(rank: Column, step: Column) -> Column:
            return F.when(
                F.get(self.array, rank + step - 1) <= value, rank + step
            ).otherwise(rank)

        return F.aggregate(steps, F.lit(0), advance)
