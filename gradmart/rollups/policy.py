"""Apply a policy change and report the results from every query path for reconciliation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.model.dimensions import HIERARCHY
from gradmart.model.measures import resolve_measures
from gradmart.model.policy import Policy
from gradmart.operators.parallel import run_concurrently
from gradmart.operators.rows import union_by_name
from gradmart.plans.hierarchy import drill, subtotals
from gradmart.plans.requests import combine_results, summarize
from gradmart.rollups.definitions import DASHBOARD_ROLLUPS, JOB_WAIT_ROLLUP, MAIN_ROLLUP
from gradmart.rollups.refresh import update_rollups
from gradmart.rollups.stored import StoredRollup
from gradmart.sources.scratch import scratch_folder
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse
from gradmart.streaming.views import LiveOutcomes

REVISED_POLICY = Policy(
    absorbed=("1", "3", "4", "6", "7", "8"),
    field_match=("1", "2", "3"),
    fast_placement_months=9,
    short_wait_months=4,
    long_wait_months=12,
)

HEADLINE_MEASURES = ("responses", "absorbed", "field_match", "fast_placement")
# Aliases for the wait bands that do not hard-code the standard thresholds.
WAIT_BANDS = {
    "wait_under_3": "wait_short",
    "wait_3_to_6": "wait_middle",
    "wait_over_6": "wait_long",
}


def change_policy(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    policy: Policy = REVISED_POLICY,
) -> DataFrame:
    """Migrate the rollups in `target` to a new policy and return measures per degree level from all five query paths.

    Missing rollups are first built under the warehouse's current policy. Rollups whose measures change are then
    rebuilt even without a new load; the rest keep their files. The request, drill-down, subtotal, rollup and live
    view results must all match. Verify this before switching dashboards over.
    """
    present = open_warehouse(spark, source)
    folder = target or scratch_folder(spark, "rollups")
    changed = present.under(policy)
    by = HIERARCHY[:1]
    measures = [*HEADLINE_MEASURES, *WAIT_BANDS]
    live_view = LiveOutcomes(changed, folder, measures, by)
    rollup_result, live_result = run_concurrently(
        spark,
        [
            partial(_compare_policies_from_rollups, present, changed, folder),
            live_view.fill,
        ],
    )
    results = {
        "request": summarize(changed, measures, by),
        "drill": drill(changed, measures),
        "subtotals": subtotals(changed, measures).where(F.col("depth") == len(by)),
        "rollup": rollup_result,
        "live": live_result,
    }
    combined = union_by_name(
        df.select(F.lit(route).alias("route"), *by, *measures)
        for route, df in results.items()
    )
    return combined.withColumnsRenamed(WAIT_BANDS)


def _compare_policies_from_rollups(
    present: Warehouse, changed: Warehouse, folder: str
) -> DataFrame:
    spark, by = present.spark, HIERARCHY[:1]
    missing = [
        rollup
        for rollup in DASHBOARD_ROLLUPS
        if not StoredRollup(spark, rollup, folder).store.latest().number
    ]
    if missing:
        update_rollups(present, folder, missing)
    update_rollups(changed, folder)
    results = [
        StoredRollup(spark, rollup.under(changed.policy), folder).answer(
            list(measure_names), by
        )
        for rollup, measure_names in (
            (MAIN_ROLLUP, HEADLINE_MEASURES),
            (JOB_WAIT_ROLLUP, WAIT_BANDS),
        )
    ]
    return combine_results(
        results, by, resolve_measures([*HEADLINE_MEASURES, *WAIT_BANDS])
    )
