"""Raking (iterative proportional fitting): weighting a sample to match the population's marginal totals."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gradmart.operators.joins import lookup_null_safe
from gradmart.operators.rows import collect_up_to
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.scratch import checkpoint, materialize

MAX_LOCAL_CELLS = 100_000


def rake(
    cells_df: DataFrame,
    margins: Sequence[str],
    passes: int,
    local_limit: int = MAX_LOCAL_CELLS,
) -> DataFrame:
    """Compute the per-respondent `weight` for each cell with a non-empty sample.

    `cells_df` has one row per combination of the `margins` columns, with its `population` and `sample` counts.
    Each pass scales the weights to every margin in turn. Up to `local_limit` cells are fitted on the driver,
    which is the usual case regardless of population size. Larger inputs run one Spark job per margin per pass.
    """
    cells_df = checkpoint(
        cells_df.withColumn("weight", F.when(F.col("sample") > 0, 1.0))
    )
    local_cells = collect_up_to(cells_df, local_limit)
    if local_cells is None:
        fitted_df = _rake_distributed(cells_df, margins, passes)
    else:
        weights = _rake_in_memory(local_cells, margins, passes)
        rows = [(*cell[:-1], weight) for cell, weight in zip(local_cells, weights)]
        fitted_df = create_local_dataframe(cells_df.sparkSession, rows, cells_df.schema)
    return fitted_df.where(F.col("sample") > 0).select(*margins, "weight")


def _rake_in_memory(
    cells: list[Row], margins: Sequence[str], passes: int
) -> list[float]:
    cells_pdf = pd.DataFrame(
        [cell.asDict() for cell in cells], columns=[*margins, "population", "sample"]
    )
    margin_codes = [
        pd.factorize(cells_pdf[margin], use_na_sentinel=False)[0] for margin in margins
    ]
    weights = pd.Series(1.0, cells_pdf.index).where(cells_pdf["sample"] > 0)
    for codes in margin_codes * passes:
        weighted_totals = (
            (weights * cells_pdf["sample"]).groupby(codes).transform("sum")
        )
        weights = (
            weights
            * cells_pdf["population"].groupby(codes).transform("sum")
            / weighted_totals
        )
    return weights.tolist()


def _rake_distributed(df: DataFrame, margins: Sequence[str], passes: int) -> DataFrame:
    factor = F.try_divide(
        F.sum("population"), F.sum(F.col("weight") * F.col("sample"))
    ).alias("factor")
    for margin in list(margins) * passes:
        joined_df = lookup_null_safe(
            df, df.groupBy(margin).agg(factor), [margin], probe=df
        )
        df = materialize(
            joined_df.withColumn("weight", F.col("weight") * F.col("factor")).drop(
                "factor"
            ),
            "raking",
        )
    return df
