"""Least-squares regression on categorical factors: an intercept plus one effect per category.

Spark builds the normal equations in one pass. They have one entry per pair of co-occurring categories,
regardless of the row count, and are solved by the conjugate gradient method. Collinear factors make the system
singular, which this method tolerates.
"""

from collections.abc import Sequence
from itertools import product
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gradmart.operators.joins import lookup, lookup_null_safe
from gradmart.operators.rows import explode_entries, collect_up_to
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.scratch import materialize

EFFECTS_SCHEMA = "factor string, category string, effect double"

MAX_LOCAL_ENTRIES = 200_000
MAX_STEPS_PER_TERM = 10
# The fit has converged when every category's mean residual is below this in absolute value.
TOLERANCE = 1e-12


class NotConvergedError(ArithmeticError):
    """Raised when the iteration limit is reached before every category's mean residual is within tolerance."""


def fit_effects(
    df: DataFrame,
    factors: Sequence[str],
    target_col: str,
    local_limit: int = MAX_LOCAL_ENTRIES,
) -> DataFrame:
    """Fit one effect per category of the string columns `factors`. The row with a null factor is the intercept.

    Null is treated as a category. Each factor's effects average to zero over the rows, so zero is a neutral default
    for unseen categories. Systems of up to `local_limit` entries are solved on the driver, larger ones with Spark.
    Raises `NotConvergedError` if the fit does not converge within `MAX_STEPS_PER_TERM` iterations per category.
    """
    equations_df = _build_normal_equations(df, factors, target_col)
    entries = collect_up_to(equations_df, local_limit)
    if entries is None:
        return _solve_distributed(materialize(equations_df, "normal-equations"))
    return create_local_dataframe(
        df.sparkSession, _solve_in_memory(entries) if entries else [], EFFECTS_SCHEMA
    )


def with_predictions(
    df: DataFrame, effects_df: DataFrame, factors: Sequence[str], prediction_col: str
) -> DataFrame:
    """Add a prediction column computed from the fitted effects."""
    intercept = effects_df.where(F.col("factor").isNull()).agg(F.sum("effect")).scalar()
    predictions_df = df.withColumn(prediction_col, intercept)
    for factor in factors:
        factor_effects_df = effects_df.where(F.col("factor") == factor).select(
            F.col("category").alias(factor), "effect"
        )
        prediction = F.col(prediction_col) + F.coalesce("effect", F.lit(0.0))
        predictions_df = (
            lookup_null_safe(predictions_df, factor_effects_df, [factor], probe=df)
            .withColumn(prediction_col, prediction)
            .drop("effect")
        )
    return predictions_df


def _build_normal_equations(
    df: DataFrame, factors: Sequence[str], target_col: str
) -> DataFrame:
    """Compute the count (`rows`) and target sum (`total`) for each pair of factor categories (`term`, `other`)."""

    def build_term(factor: str) -> Column:
        return F.struct(F.lit(factor).alias("factor"), F.col(factor).alias("category"))

    non_null_df = df.where(F.col(target_col).isNotNull())
    grouped_df = non_null_df.groupBy(*factors).agg(
        F.count("*").alias("rows"), F.sum(target_col).alias("total")
    )
    entries = (
        {"term": build_term(first), "other": build_term(second)}
        for first, second in product(factors, factors)
    )
    sums = [F.sum(column).alias(column) for column in ("rows", "total")]
    return (
        explode_entries(grouped_df, ["rows", "total"], entries)
        .groupBy("term", "other")
        .agg(*sums)
    )


def _solve_in_memory(entries: Sequence[Row]) -> list[tuple]:
    diagonal = [entry for entry in entries if entry.term == entry.other]
    index_by_term = {entry.term: index for index, entry in enumerate(diagonal)}
    row_indices, col_indices, pair_counts = np.array(
        [
            (index_by_term[entry.term], index_by_term[entry.other], entry.rows)
            for entry in entries
        ]
    ).T
    counts, totals = np.array(
        [(entry.rows, entry.total) for entry in diagonal], dtype=float
    ).T

    intercept = totals.sum() / counts.sum()
    residual = totals - intercept * counts
    prev_squared_norm = inf
    effects, direction = np.zeros((2, len(diagonal)))
    for _ in range(MAX_STEPS_PER_TERM * len(diagonal)):
        mean_residual = residual / counts
        if np.abs(mean_residual).max() < TOLERANCE:
            break
        squared_norm = residual @ mean_residual
        direction = mean_residual + squared_norm / prev_squared_norm * direction
        matvec = np.bincount(row_indices, pair_counts * direction[col_indices])
        step_size = squared_norm / (direction @ matvec)
        effects, residual, prev_squared_norm = (
            effects + step_size * direction,
            residual - step_size * matvec,
            squared_norm,
        )
    else:
        raise NotConvergedError(
            f"the effects of {len(diagonal)} categories did not settle"
        )
    return [
        (None, None, float(intercept)),
        *((*term, effect) for term, effect in zip(index_by_term, effects.tolist())),
    ]


def _solve_distributed(equations_df: DataFrame) -> DataFrame:
    """Run the conjugate gradient solver with vectors as DataFrame columns. Each iteration takes a few Spark jobs."""
    count, effect, residual, direction, matvec = map(
        F.col, ["rows", "effect", "residual", "direction", "image"]
    )
    mean_residual = residual / count
    diagonal_df = equations_df.where(F.col("term") == F.col("other")).drop("other")
    num_terms, intercept = diagonal_df.agg(
        F.count("*"), F.sum("total") / F.sum(count)
    ).first()

    initial_values = {
        "effect": F.lit(0.0),
        "direction": F.lit(0.0),
        "residual": F.col("total") - intercept * count,
    }
    vectors_df = diagonal_df.withColumns(initial_values)
    prev_squared_norm = inf
    for _ in range(MAX_STEPS_PER_TERM * num_terms):
        squared_norm, max_residual = vectors_df.agg(
            F.sum(residual * mean_residual), F.max(F.abs(mean_residual))
        ).first()
        if max_residual < TOLERANCE:
            break
        vectors_df = vectors_df.withColumn(
            "direction", mean_residual + squared_norm / prev_squared_norm * direction
        )
        joined_df = lookup(
            equations_df,
            vectors_df.select(F.col("term").alias("other"), direction),
            ["other"],
            equations_df,
        )
        matvec_df = joined_df.groupBy("term").agg(
            F.sum(count * direction).alias("image")
        )
        vectors_df = materialize(vectors_df.join(matvec_df, "term"), "effects")
        step_size = squared_norm / vectors_df.agg(F.sum(direction * matvec)).first()[0]
        prev_squared_norm = squared_norm
        updates = {
            "effect": effect + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        vectors_df = vectors_df.withColumns(updates).drop("image")
    else:
        raise NotConvergedError(f"the effects of {num_terms} categories did not settle")
    intercept_df = create_local_dataframe(
        equations_df.sparkSession, [(None, None, intercept)], EFFECTS_SCHEMA
    )
    return intercept_df.unionByName(vectors_df.select("term.*", effect))
