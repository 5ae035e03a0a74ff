"""Allocate unused surrogate keys when existing keys, such as hashed ones, may span the full 64-bit range."""

from collections.abc import Sequence
from itertools import accumulate, chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gradmart.functions.search import SortedValues

LEAST_KEY, GREATEST_KEY = -(2**63), 2**63 - 1
CELL_BITS = 48


class KeyRange(NamedTuple):
    """A range of `size` consecutive keys starting at `first`."""

    first: int
    size: int


def find_free_ranges(keys_df: DataFrame, seed: int = 0) -> list[KeyRange]:
    """Return unused key ranges in ascending order, given a single-column DataFrame of existing keys.

    To avoid sorting the keys, they are grouped into about 65,000 buckets. The gap between one bucket's maximum key
    and the next bucket's minimum is free. A different `seed` shifts the bucket boundaries and yields other ranges.
    """
    (key,) = map(F.col, keys_df.columns)
    offset = seed * 0x9E3779B97F4A7C15 % (1 << CELL_BITS - 1)
    bucket = F.shiftright(F.shiftright(key, 1) + offset, CELL_BITS - 1)
    used_ranges = sorted(
        tuple(row[1:])
        for row in keys_df.dropna()
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    bounds = [LEAST_KEY - 1, *chain.from_iterable(used_ranges), GREATEST_KEY + 1]
    return [
        KeyRange(low + 1, high - low - 1)
        for low, high in zip(bounds[::2], bounds[1::2])
        if high - low > 1
    ]


def allocate_keys(free_ranges: Sequence[KeyRange], count: int) -> list[KeyRange]:
    """Allocate exactly `count` keys from the first positive range large enough, falling back to the largest ranges."""
    allocated = []
    for first, size in sorted(
        free_ranges,
        key=lambda key_range: (
            -min(key_range.size, count),
            key_range.first <= 0,
            key_range.first,
        ),
    ):
        allocated.append(KeyRange(first, min(size, count)))
        if (count := count - size) <= 0:
            return sorted(allocated)
    raise OverflowError(f"{count:,} more unused keys are needed than were found")


def nth_key(index: Column, ranges: Sequence[KeyRange]) -> Column:
    """Return the key at the zero-based `index` across `ranges`, which must be in ascending order."""
    if len(ranges) == 1:
        return index + ranges[0].first
    offsets = SortedValues(
        accumulate((key_range.size for key_range in ranges[:-1]), initial=0), LongType()
    )
    start_keys = SortedValues((key_range.first for key_range in ranges), LongType())
    range_index = offsets.rank(index) - 1
    return F.get(start_keys.array, range_index) + (
        index - F.get(offsets.array, range_index)
    )
