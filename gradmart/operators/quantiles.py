"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from gradmart.functions.logic import any_true
from gradmart.operators.joins import lookup_null_safe

# Bins are log-scaled, so the values in one bin differ by at most about 0.1%.
BINS_PER_LOG_UNIT = 1_000


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    size: str,
) -> DataFrame:
    """Compute each named quantile per group with linear interpolation, plus the non-null count as `size`.

    Spark's `percentile` collects all values of a group in one task. This instead uses a histogram to find the few
    bins that contain a target rank, and sorts only the distinct values in those bins. Both steps reuse one
    shuffle of the distinct values, so the input is scanned once.
    """
    value = F.col(value_col).cast("double")
    bin_id = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
    value_counts_df = (
        df.where(value.isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    binned_df = value_counts_df.withColumn("_bin", bin_id)
    rank_specs = {
        name: _interpolation_ranks(F.col(size), quantile)
        for name, quantile in quantiles.items()
    }
    target_ranks = [
        rank for lower, upper, _ in rank_specs.values() for rank in (lower, upper)
    ]

    window = Window.partitionBy(*by)
    target_bins_df = (
        binned_df.groupBy(*by, "_bin")
        .agg(F.sum("_copies").alias("_copies"))
        .withColumns(
            {
                size: F.sum("_copies").over(window),
                "_first": _preceding_count(window.orderBy("_bin")),
            }
        )
        .where(any_true(_contains_rank(rank) for rank in target_ranks))
        .select(*by, "_bin", size, "_first")
    )
    ranked_df = (
        lookup_null_safe(binned_df, target_bins_df, [*by, "_bin"])
        .where(F.col(size).isNotNull())
        .withColumn(
            "_first",
            F.col("_first")
            + _preceding_count(Window.partitionBy(*by, "_bin").orderBy(value_col)),
        )
    )

    def interpolate(lower: Column, upper: Column, weight: Column) -> Column:
        low = F.max(F.when(_contains_rank(lower), value))
        high = F.max(F.when(_contains_rank(upper), value))
        return low + (high - low) * weight

    return ranked_df.groupBy(*by, size).agg(
        *(interpolate(*spec).alias(name) for name, spec in rank_specs.items())
    )


def _interpolation_ranks(
    size: Column, quantile: Fraction
) -> tuple[Column, Column, Column]:
    """Return the zero-based ranks bounding a quantile and the upper rank's weight. Integer math keeps ranks exact."""
    scaled_rank = (size - 1) * quantile.numerator
    lower = F.call_function("div", scaled_rank, F.lit(quantile.denominator))
    remainder = scaled_rank % quantile.denominator
    return lower, lower + (remainder > 0).cast("long"), remainder / quantile.denominator


def _preceding_count(window: WindowSpec) -> Column:
    return F.sum("_copies").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("_copies")


def _contains_rank(rank: Column) -> Column:
    return (F.col("_first") <= rank) & (rank < F.col("_first") + F.col("_copies"))
