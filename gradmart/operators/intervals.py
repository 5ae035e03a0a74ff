"""Find the maximum value among the intervals covering each point, without a range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradmart.operators.rows import union_by_name

# Shifts signed 32-bit points into the unsigned range, so that bit order matches numeric order.
_UNSIGNED_OFFSET = 1 << 31


def max_over_covering_intervals(
    points_df: DataFrame, intervals_df: DataFrame, key_col: str
) -> DataFrame:
    """For each distinct key and `point`, return the maximum `value` of that key's covering intervals, if any.

    `intervals_df` has the inclusive bounds `first` and `last`, and a `value` column. Intervals may overlap arbitrarily.

    Each interval is split at the multiple of the highest power of two it contains, into a suffix of one aligned block
    and a prefix of the next, both blocks of size 2**scale. For example, 5..10 is split at 8 into a suffix of 0..7 and
    a prefix of 8..15. All segments in a block then share a boundary, so a running maximum towards that boundary
    gives the result for every point at that scale.

    Each interval produces two rows and each point one row per scale in use, with duplicates merged before the shuffle.
    Even for a key with a million intervals, the cost is therefore bounded by the number of distinct endpoints.
    """
    first, last, point = (
        F.col(name).cast("long") + _UNSIGNED_OFFSET
        for name in ("first", "last", "point")
    )
    scale = F.length(F.bin(first.bitwiseXOR(last))) - 1
    endpoints_df = intervals_df.where(first <= last).select(
        key_col,
        scale.alias("scale"),
        F.explode(F.array("first", "last")).alias("point"),
        "value",
    )
    events_df = union_by_name(
        [endpoints_df, points_df.select(key_col, "point")]
    ).dropna(subset=[key_col, "point"])

    is_query_point = F.col("scale").isNull()
    scales = F.when(
        is_query_point, F.collect_set("scale").over(Window.partitionBy(key_col))
    ).otherwise(F.array("scale"))
    block = F.call_function("shiftright", point, F.col("at_scale"))
    # Scan towards the shared boundary: ascending in even blocks (suffixes), descending in odd blocks (prefixes).
    block_window = Window.partitionBy(key_col, "at_scale", block).orderBy(
        F.when(block % 2 == 0, point).otherwise(-point)
    )
    return (
        events_df.groupBy(key_col, "scale", "point")
        .agg(F.max("value").alias("value"))
        .withColumn("scales", scales)
        .withColumn("at_scale", F.explode("scales"))
        .withColumn("value", F.max("value").over(block_window))
        .where(is_query_point & F.col("value").isNotNull())
        .groupBy(key_col, "point")
        .agg(F.max("value").alias("value"))
    )
