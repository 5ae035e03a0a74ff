"""Row-level security on shared rollups, for callers restricted to some programmes.

Labels cannot determine access to a group: two programmes can have identical labels, and expired versions have none.
Each stored group therefore keeps a partial aggregate per programme version, and grants are resolved to versions on
every request.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.operators.filters import Filter, equals
from gradmart.operators.measures import Measure
from gradmart.operators.rows import union_all
from gradmart.plans.access import Grants, get_visible_versions
from gradmart.reports.selections import DEFAULT_GRANTS
from gradmart.rollups.definitions import DASHBOARD_ROLLUPS, WEEK, Rollup
from gradmart.rollups.refresh import RefreshStrategy, update_rollups
from gradmart.rollups.stored import StoredRollup
from gradmart.sources.scratch import materialize, scratch_folder
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse

ROLLUPS_BY_NAME = {rollup.name: rollup for rollup in DASHBOARD_ROLLUPS}


def query_authorized_rollup(
    warehouse: Warehouse,
    folder: str,
    grants: Grants,
    principal: str,
    rollup: str | Rollup,
    measures: Sequence[str | Measure],
    by: Sequence[str] = (),
    week: str | None = None,
    where: Sequence[Filter] = (),
) -> DataFrame:
    """Query a rollup in `folder` for one principal. The result matches `summarize` on their `scoped` warehouse.

    Only the programmes table is read from the warehouse, and `week` prunes the rollup to that week. Grants can change
    between requests. A principal with no grants sees no data.
    """
    if isinstance(rollup, str) and rollup not in ROLLUPS_BY_NAME:
        raise ValueError(
            f"unknown rollup {rollup!r}; use one of {', '.join(ROLLUPS_BY_NAME)}"
        )
    definition = ROLLUPS_BY_NAME[rollup] if isinstance(rollup, str) else rollup
    visible_df = get_visible_versions(
        warehouse, {principal: grants.get(principal, ())}
    ).drop("principal")
    stored_rollup = StoredRollup(
        warehouse.spark, definition.under(warehouse.policy), folder
    )
    return stored_rollup.answer(
        measures, by, [*where, *_week_filters(week)], visible=visible_df
    )


def rollups_per_principal(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    grants: Grants = DEFAULT_GRANTS,
    week: str = "2025-W50",
) -> DataFrame:
    """Store the nine rollups once and compute each principal's measures from them, for one week and for all weeks.

    Returns one row per principal, `selection`, rollup, programme name, cohort and measure. Each stored group is read
    once, regardless of how many principals can access part of it.
    """
    warehouse = open_warehouse(spark, source)
    by = ["nama_prodi", "tahun_lulus"]
    visible_df = materialize(
        get_visible_versions(warehouse, grants), "visible-versions"
    )
    results = []
    for stored_rollup in update_rollups(
        warehouse,
        target or scratch_folder(spark, "rollups"),
        upkeep=RefreshStrategy.RELOAD,
    ):
        measure_names = [measure.name for measure in stored_rollup.rollup.measures]
        values = [F.col(name).cast("double").alias(name) for name in measure_names]
        for selection, selected_week in {"all": None, "week": week}.items():
            result_df = stored_rollup.answer(
                stored_rollup.rollup.measures,
                by,
                _week_filters(selected_week),
                visible=visible_df,
            )
            labels = [
                F.lit(selection).alias("selection"),
                F.lit(stored_rollup.rollup.name).alias("rollup_name"),
            ]
            wide_df = result_df.select("principal", *labels, *by, *values)
            results.append(
                wide_df.unpivot(
                    wide_df.columns[: -len(measure_names)],
                    measure_names,
                    "measure",
                    "measure_value",
                )
            )
    return union_all(results)


def _week_filters(week: str | None) -> list[Filter]:
    return [] if week is None else [equals(WEEK, week)]
