"""Hash expressions for comparing rows without shuffling their full contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def content_id(*columns: str) -> Column:
    """Return a 128-bit truncated SHA-256 digest to use in place of the values, or null if all of them are null."""
    hex_values = [F.hex(F.col(column).cast("string")) for column in columns]
    digest = F.sha2(
        F.concat_ws(",", *(F.coalesce(value, F.lit("null")) for value in hex_values)),
        256,
    )
    return F.when(
        F.coalesce(*hex_values).isNotNull(), F.unhex(F.left(digest, F.lit(32)))
    )
