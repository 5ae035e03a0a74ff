"""Aggregate rows over possibly overlapping ranges without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.search import SortedValues
from gradmart.operators.aggregation import accumulate, compute_measures_from_state
from gradmart.operators.measures import Measure


def aggregate_by_band(
    df: DataFrame, value_col: str, bands_df: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Compute measures for each band, including empty bands. A row counts in every band that contains its value.

    `bands_df` holds any number of caller-supplied literal rows: a name, an inclusive lower bound and an exclusive
    upper bound, where null means unbounded. The bounds split the value range into disjoint segments. Rows are
    pre-aggregated per segment, and the segments are then merged per band.
    """
    name_col, lower_col, upper_col = bands_df.columns
    bounds_df = bands_df.select(F.explode(F.array(lower_col, upper_col)).alias("bound"))
    splits = SortedValues(
        (row.bound for row in bounds_df.collect()), bounds_df.schema["bound"].dataType
    )
    segmented_df = df.where(F.col(value_col).isNotNull()).withColumn(
        "_segment", splits.rank(F.col(value_col))
    )
    first = splits.rank(F.col(lower_col))
    last = F.when(F.col(upper_col).isNull(), splits.count).otherwise(
        splits.rank(F.col(upper_col)) - 1
    )
    band_segments_df = bands_df.select(
        name_col,
        F.explode_outer(F.when(first <= last, F.sequence(first, last))).alias(
            "_segment"
        ),
    )
    return compute_measures_from_state(
        band_segments_df.join(
            accumulate(segmented_df, ["_segment"], measures), "_segment", "left"
        ),
        [name_col],
        measures,
    )
