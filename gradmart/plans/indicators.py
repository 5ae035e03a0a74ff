"""Questionnaire indicator keys, and ratings pivoted by indicator."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set
from gradmart.model.policy import MAX_SCORE, MIN_SCORE
from gradmart.model.tables import QUESTIONNAIRE, RATINGS
from gradmart.operators.rows import collect_or_fail
from gradmart.sources.warehouse import Warehouse

# The two values of jenis_skala.
RATING_SCALE = "range"
MULTI_SELECT_SCALE = "multi_select"

MAX_INDICATORS = 10_000


def get_indicator_keys(warehouse: Warehouse, scale: str) -> list[int]:
    """Return the keys of the questionnaire indicators with the given scale, in ascending order."""
    indicators_df = (
        warehouse[QUESTIONNAIRE]
        .where(F.col("jenis_skala") == scale)
        .select(QUESTIONNAIRE.key)
    )
    return sorted(
        key
        for (key,) in collect_or_fail(
            indicators_df, MAX_INDICATORS, "indicators in a questionnaire"
        )
    )


def get_score_vectors(warehouse: Warehouse, indicator_keys: Sequence[int]) -> DataFrame:
    """Return a `scores` array per graduate and snapshot with each indicator's latest valid score, or null."""

    def latest_score(matches_indicator: Column) -> Column:
        return F.max_by("skor", F.when(matches_indicator, F.col(RATINGS.key)))

    return _pivot_by_indicator(
        warehouse, indicator_keys, ["id_alumni", "id_waktu"], latest_score
    )


def compute_mean_scores(
    warehouse: Warehouse, indicator_keys: Sequence[int]
) -> DataFrame:
    """Return a `scores` array per graduate with any valid score: each indicator's mean across snapshots, or null."""
    return _pivot_by_indicator(
        warehouse,
        indicator_keys,
        ["id_alumni"],
        lambda matches: F.avg(F.when(matches, F.col("skor"))),
    )


def _pivot_by_indicator(
    warehouse: Warehouse,
    indicator_keys: Sequence[int],
    group_keys: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    """Pivot ratings in a single aggregation, so that each response's ratings are shuffled as one row."""
    indicator = F.col("id_indikator_evaluasi")
    is_valid = (
        all_set(*group_keys)
        & indicator.isin(indicator_keys)
        & F.col("skor").between(MIN_SCORE, MAX_SCORE)
    )
    scores = F.array(*(agg_fn(indicator == key) for key in indicator_keys)).cast(
        "array<double>"
    )
    grouped = warehouse[RATINGS].where(is_valid).groupBy(*group_keys)
    return grouped.agg(scores.alias("scores"))
