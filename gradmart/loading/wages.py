"""Compare pay with the minimum wage for the graduation year and the employer's province."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set, is_distinct_from
from gradmart.loading.submissions import extract_answers, without_copies
from gradmart.loading.working_copy import (
    get_partitions_for_snapshots,
    rewrite,
    get_partitioned_snapshots,
    working_copy,
)
from gradmart.model.policy import Policy
from gradmart.model.tables import (
    CALENDAR,
    EMPLOYERS,
    GRADUATES,
    OUTCOMES,
    SUBMISSIONS,
    WAGES,
)
from gradmart.operators.joins import lookup
from gradmart.operators.rows import last_per_key
from gradmart.plans.star import Versions, with_members
from gradmart.sources.scratch import materialize
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse

# The business key of a minimum wage, and the matching join key columns of an answer.
WAGE_BUSINESS_KEY = ["tahun", "nama_provinsi"]
WAGE_JOIN_KEY = ["tahun_lulus", "employer_province"]


def get_effective_wages(wages_df: DataFrame) -> DataFrame:
    """Return the wage key and amount per year and province. For a revised wage, keep the row with the highest key."""
    non_null_df = wages_df.where(all_set("nilai_ump")).select(
        *WAGE_BUSINESS_KEY, WAGES.key, "nilai_ump"
    )
    return last_per_key(non_null_df, WAGE_BUSINESS_KEY, [WAGES.key])


def with_wage_flag(df: DataFrame, wages_df: DataFrame, policy: Policy) -> DataFrame:
    """Add `ump_sk`, `nilai_ump` and `flag_above_ump`. Requires `take_home_pay` and the `WAGE_JOIN_KEY` columns.

    The flag is 1 at or above the threshold (compared as decimals), 0 below it, and null if pay or wage is missing.
    """
    effective_wages_df = get_effective_wages(wages_df).withColumnsRenamed(
        dict(zip(WAGE_BUSINESS_KEY, WAGE_JOIN_KEY))
    )
    meets_threshold = F.col("take_home_pay") >= F.col("nilai_ump") * policy.wage_factor
    return lookup(df, effective_wages_df, WAGE_JOIN_KEY).withColumn(
        "flag_above_ump", meets_threshold.cast("int")
    )


def submission_wage_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each submission's minimum wage and whether its pay meets the threshold.

    The wage is looked up by graduation year and employer province. The load stores the flag in the fact table so
    that queries can skip this join.
    """
    warehouse = open_warehouse(spark, source)
    flagged_df = with_wage_flag(
        extract_answers(warehouse[SUBMISSIONS]), warehouse[WAGES], warehouse.policy
    )
    return without_copies(
        flagged_df.select(SUBMISSIONS.key, WAGES.key, "nilai_ump", "flag_above_ump")
    )


def restate_wage_flags(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update outcomes with a stale wage key or flag and return their old and new values.

    Detecting stale rows reads only a few fact columns. Only the affected snapshots are rewritten, and the store is
    left unchanged if there are none.
    """
    warehouse = open_warehouse(spark, source)
    with working_copy(
        warehouse, target, [OUTCOMES, GRADUATES, EMPLOYERS, WAGES, CALENDAR]
    ) as draft:
        stale_df = materialize(
            _find_stale_wage_flags(
                Warehouse.from_edition(draft).under(warehouse.policy)
            ),
            "outdated-wages",
        )
        in_snapshot_partition = F.col(CALENDAR.key).isin(
            get_partitioned_snapshots(draft.parts(OUTCOMES.name))
        )
        affected_snapshots = [
            key
            for (key,) in stale_df.select(
                F.when(in_snapshot_partition, F.col(CALENDAR.key))
            )
            .distinct()
            .collect()
        ]
        if partitions := get_partitions_for_snapshots(
            draft, OUTCOMES, affected_snapshots
        ):
            corrections_df = stale_df.select(
                OUTCOMES.key, F.struct("new_ump_sk", "new_flag").alias("correction")
            )
            joined_df = lookup(
                draft.read(OUTCOMES.name, partitions), corrections_df, [OUTCOMES.key]
            )
            update_exprs = {
                column: F.when(
                    all_set("correction"), F.col(f"correction.{field}")
                ).otherwise(F.col(column))
                for column, field in (
                    (WAGES.key, "new_ump_sk"),
                    ("flag_above_ump", "new_flag"),
                )
            }
            rewrite(
                draft,
                OUTCOMES,
                joined_df.withColumns(update_exprs).select(*OUTCOMES.columns),
                partitions,
            )
    return stale_df.drop(CALENDAR.key)


def _find_stale_wage_flags(warehouse: Warehouse) -> DataFrame:
    rename_map = {WAGES.key: "old_ump_sk", "flag_above_ump": "old_flag"}
    outcomes_df = warehouse[OUTCOMES].withColumnsRenamed(rename_map)
    enriched_df = with_members(
        warehouse, outcomes_df, WAGE_JOIN_KEY, Versions.AS_ANSWERED, probe=outcomes_df
    )
    flagged_df = with_wage_flag(enriched_df, warehouse[WAGES], warehouse.policy)
    return flagged_df.where(
        is_distinct_from(F.struct(*rename_map), F.struct(*rename_map.values()))
    ).select(
        OUTCOMES.key,
        CALENDAR.key,
        "old_ump_sk",
        F.col(WAGES.key).alias("new_ump_sk"),
        "old_flag",
        F.col("flag_above_ump").alias("new_flag"),
    )
