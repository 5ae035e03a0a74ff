"""Impute missing rating scores.

Each graduate's scores are modelled as multivariate normal. The first pass estimates the means and covariances.
The second fills each missing score with its conditional expectation given the graduate's observed scores.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from gradmart.model.policy import MAX_SCORE, MIN_SCORE
from gradmart.operators.comoments import compute_pairwise_sums
from gradmart.plans.indicators import (
    RATING_SCALE,
    get_indicator_keys,
    compute_mean_scores,
)
from gradmart.sources.scratch import checkpoint
from gradmart.sources.warehouse import Source, open_warehouse

MASK_MODULUS = 10
# Shrink off-diagonal covariances as if there were this many extra observations with zero covariance.
SHRINKAGE = 10
# Minimum eigenvalue, which keeps a covariance matrix estimated from incomplete data invertible.
NOISE_FLOOR = 0.05
# Limit on the number of matrix elements that a task processes per batched solve.
MAX_CELLS_PER_SOLVE = 1 << 21


class ScoreModel(NamedTuple):
    means: np.ndarray
    covariance: np.ndarray


def fit_score_model(df: DataFrame, column: str, n_scores: int) -> ScoreModel:
    """Fit the model on arrays of length `n_scores`. An unscored indicator's mean defaults to the scale midpoint."""
    means = np.full(n_scores, (MIN_SCORE + MAX_SCORE) / 2)
    covariance = np.zeros((n_scores, n_scores))
    sums = (
        compute_pairwise_sums(df, column, n_scores)
        .select("a", "b", "n", "sum_a", "sum_b", "sum_ab")
        .toArrow()
    )
    a, b, n, sum_a, sum_b, sum_ab = (values.to_numpy() for values in sums.columns)
    covariance[a, b] = covariance[b, a] = (sum_ab - sum_a * sum_b / n) / (
        n + SHRINKAGE * (a != b)
    )
    means[a[a == b]] = (sum_a / n)[a == b]
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return ScoreModel(
        means, (eigenvectors * np.maximum(eigenvalues, NOISE_FLOOR)) @ eigenvectors.T
    )


def with_imputed_scores(df: DataFrame, column: str, model: ScoreModel) -> DataFrame:
    """Add `completed`, a copy of the array `column` with nulls replaced by imputed scores clipped to the scale."""
    means, covariance = model
    n_scores = len(means)
    min_score = MIN_SCORE
    max_score = MAX_SCORE
    chunk_size = max(MAX_CELLS_PER_SOLVE // max(n_scores * n_scores, 1), 1)

    def impute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                scores = (
                    chunk[column]
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(chunk.num_rows, n_scores)
                )
                observed = ~np.isnan(scores)
                # Use identity matrix rows for missing scores so every record's linear system has the same shape.
                systems = np.where(
                    observed[:, :, None] & observed[:, None, :],
                    covariance,
                    np.eye(n_scores),
                )
                weights = np.linalg.solve(
                    systems, np.where(observed, scores - means, 0.0)[:, :, None]
                )[:, :, 0]
                imputed = np.where(
                    observed,
                    scores,
                    np.clip(means + weights @ covariance, min_score, max_score),
                )
                offsets = np.arange(chunk.num_rows + 1, dtype="int32") * n_scores
                yield chunk.append_column(
                    "completed", pa.ListArray.from_arrays(offsets, imputed.ravel())
                )

    schema = StructType([*df.schema, StructField("completed", ArrayType(DoubleType()))])
    return df.mapInArrow(impute_batches, schema)


def impute_ratings(
    spark: SparkSession, source: Source, hide_one_in: int | None = MASK_MODULUS
) -> DataFrame:
    """Return a `predicted` score for each indicator skipped by a graduate who submitted ratings.

    To evaluate accuracy, one in every `hide_one_in` observed scores is masked from the model, and its prediction is
    returned alongside the `actual` value. Pass None to train on all scores.
    """
    warehouse = open_warehouse(spark, source)
    indicators = get_indicator_keys(warehouse, RATING_SCALE)
    keys = F.lit(indicators).cast("array<bigint>")
    input_scores = F.col("scores")
    if hide_one_in:
        folds = F.transform(
            keys,
            lambda key: (key % hide_one_in + F.col("id_alumni") % hide_one_in)
            % hide_one_in,
        )
        input_scores = F.zip_with(
            folds, input_scores, lambda fold, score: F.when(fold != 0, score)
        )
    scores_df = checkpoint(compute_mean_scores(warehouse, indicators)).withColumn(
        "shown", input_scores
    )
    imputed_df = with_imputed_scores(
        scores_df, "shown", fit_score_model(scores_df, "shown", len(indicators))
    )
    score_structs = F.arrays_zip(keys.alias("item_sk"), "scores", "shown", "completed")
    return (
        imputed_df.select("id_alumni", F.inline(score_structs))
        .where(F.col("shown").isNull())
        .select(
            "id_alumni",
            "item_sk",
            F.col("scores").alias("actual"),
            F.col("completed").alias("predicted"),
        )
    )
