"""Sparse bitmaps that represent exact sets of integer IDs and can be merged with `bit_or`.

Each ID maps to one bit in a block of 64 consecutive IDs, and a set is stored as one row per non-empty block, so
rows stay small regardless of set size. Spark's built-in bitmap functions use 4 KB per block, which is mostly
zeros when a group contains only a few sparse graduate IDs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BITS = 6


def id_block(identifier: Column) -> Column:
    """Return the block index of an ID. Negative IDs have negative block indexes."""
    return F.shiftright(identifier.cast("long"), BLOCK_BITS)


def id_bit(identifier: Column) -> Column:
    """Return a 64-bit mask with a single bit set at the ID's offset within its block."""
    bit_offset = identifier.bitwiseAND((1 << BLOCK_BITS) - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)


def bitmap_contains_id(bitmap: Column, identifier: Column) -> Column:
    """Check whether an ID's bit is set in its block's bitmap. Returns null if either input is null."""
    return bitmap.bitwiseAND(id_bit(identifier)) != 0
