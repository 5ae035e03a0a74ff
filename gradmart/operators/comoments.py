"""Pairwise correlations between the elements of vectors with missing values."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUM_COLUMNS = ("n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")

# At this size the sums take 32 MB per task, and there are half a million pairs.
MAX_VECTOR_SIZE = 1_000


def compute_pairwise_sums(
    vectors_df: DataFrame, vector_col: str, vector_size: int
) -> DataFrame:
    """Compute the count `n` and sums of values, squares and products for indices `a` <= `b` where both are non-null.

    `vector_col` holds arrays of `vector_size` doubles, with nulls for missing values. Instead of exploding value
    pairs, each task reduces its vectors to a few matrix products and emits one row per index pair.
    """
    if vector_size > MAX_VECTOR_SIZE:
        raise ValueError(
            f"cannot relate {vector_size:,} positions to each other; the most is {MAX_VECTOR_SIZE:,}"
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, sums, squares, products = np.zeros((4, vector_size, vector_size))
        for batch in batches:
            matrix = (
                batch.column(0)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(batch.num_rows, vector_size)
            )
            valid_mask = (~np.isnan(matrix)).astype(float)
            values = np.nan_to_num(matrix)
            counts += valid_mask.T @ valid_mask
            sums += values.T @ valid_mask
            squares += (values * values).T @ valid_mask
            products += values.T @ values
        a, b = np.nonzero(np.triu(counts))
        totals = [
            counts[a, b],
            sums[a, b],
            sums[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
        yield pa.record_batch(
            [a.astype("int32"), b.astype("int32"), *totals],
            names=["a", "b", *_SUM_COLUMNS],
        )

    schema = "a int, b int, " + ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    partial_sums_df = vectors_df.select(vector_col).mapInArrow(
        aggregate_partition, schema
    )
    return partial_sums_df.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def integer_correlation() -> Column:
    """Return Pearson's r from `compute_pairwise_sums` output for integer values, or null if either side is constant.

    The differences use decimal arithmetic, so a constant has exactly zero variance regardless of the row count.
    """
    n, a, b, aa, bb, ab = (F.col(name).cast("decimal(18,0)") for name in _SUM_COLUMNS)
    scaled_variance_product = (n * aa - a * a).cast("double") * (n * bb - b * b).cast(
        "double"
    )
    return F.try_divide(
        (n * ab - a * b).cast("double"), F.sqrt(scaled_variance_product)
    )
