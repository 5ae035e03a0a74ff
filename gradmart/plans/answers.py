"""Resolution of duplicate and conflicting fact rows to one outcome per graduate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set
from gradmart.model.dimensions import GRADUATE
from gradmart.model.policy import Policy
from gradmart.model.tables import GRAIN, OUTCOMES
from gradmart.operators.filters import is_set
from gradmart.operators.rows import last_per_key
from gradmart.plans.star import (
    Versions,
    get_source_columns,
    select_dimension_members,
    label,
    get_required_dimensions,
    with_members,
)
from gradmart.sources.warehouse import Warehouse

# Rows from an unknown or undated snapshot sort as the oldest.
RECENCY_ORDER = ("tanggal_refresh", "id_fact")

OUTCOME_CLASSES = ("absorbed", "not_absorbed", "unclassified")


def deduplicate_outcomes(outcomes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one outcome per graduate and snapshot, keeping the row with the highest id_fact among duplicates."""
    grain = GRAIN[OUTCOMES]
    return last_per_key(
        outcomes_df.where(all_set(*grain)).select(*grain, "id_fact", *columns),
        grain,
        ["id_fact"],
    )


def get_latest_outcomes(
    warehouse: Warehouse, members: Sequence[str], versions: Versions = Versions.CURRENT
) -> DataFrame:
    """Return id_alumni and `members` for each graduate's latest outcome. Members are looked up for that row only."""
    outcomes_df = warehouse[OUTCOMES]
    columns = ["id_alumni", *RECENCY_ORDER, *get_source_columns(outcomes_df, members)]
    latest_df = last_per_key(
        label(warehouse, outcomes_df, columns, [is_set("id_alumni")]),
        ["id_alumni"],
        RECENCY_ORDER,
    )
    if GRADUATE in get_required_dimensions(latest_df, members):
        # With one row per graduate there is no skew, and a plain join preserves the aggregation's partitioning.
        missing_members = [
            member
            for member in GRADUATE.owned(members)
            if member not in latest_df.columns
        ]
        latest_df = latest_df.join(
            select_dimension_members(warehouse, GRADUATE, missing_members),
            "id_alumni",
            "left",
        )
    return with_members(
        warehouse, latest_df, members, versions, probe=outcomes_df
    ).select("id_alumni", *members)


def classify_outcome(status_code: Column, policy: Policy) -> Column:
    """Map a status code to 'absorbed' or 'not_absorbed' under `policy`, or 'unclassified' if null or unanswered."""
    return (
        F.when(status_code.isin(*policy.absorbed), "absorbed")
        .when(status_code != policy.unanswered, "not_absorbed")
        .otherwise("unclassified")
    )
