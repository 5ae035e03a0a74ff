"""Reports that track graduates across snapshots.

These reports use dated snapshots in chronological order, deduplicated to one row per graduate and snapshot.
Deduplication uses an aggregation, so a graduate's window partition never has more rows than the calendar.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from gradmart.functions.logic import is_distinct_from
from gradmart.model.tables import OUTCOMES
from gradmart.operators.joins import lookup
from gradmart.operators.rows import explode_entries, with_share
from gradmart.plans.answers import deduplicate_outcomes
from gradmart.plans.snapshots import Calendar
from gradmart.plans.star import with_members
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse

TRACKED_COLUMNS = (
    "prodi_sk",
    "status_alumni_sk",
    "perusahaan_sk",
    "wirausaha_sk",
    "id_studi_lanjut",
    "take_home_pay",
)


class Timeline:
    """The dated snapshots, numbered by `step` from 1 to `last_step`."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._loads = Calendar(warehouse).dated
        self.last_step = len(self._loads)
        step_rows = [
            (snapshot.key, snapshot.loaded_on, step)
            for step, snapshot in enumerate(self._loads, start=1)
        ]
        self.steps = create_local_dataframe(
            warehouse.spark,
            step_rows,
            "id_waktu bigint, tanggal_refresh date, step int",
        )

    def appearances(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per graduate and snapshot they appear in, with the given outcome columns and `step`."""
        outcomes = self._warehouse[OUTCOMES].where(
            F.col("id_waktu").isin([snapshot.key for snapshot in self._loads])
        )
        return lookup(deduplicate_outcomes(outcomes, columns), self.steps, ["id_waktu"])

    def statuses(self) -> DataFrame:
        """Return each graduate's `status_code` for every snapshot they appear in."""
        return with_members(
            self._warehouse, self.appearances(["status_alumni_sk"]), ["status_code"]
        )


def _graduate_history_window() -> WindowSpec:
    return Window.partitionBy("id_alumni").orderBy("step")


def snapshot_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return total, new and dropped graduate counts per snapshot, with the change in absorption rate.

    `first_seen` counts graduates in no earlier snapshot, `dropped` counts those in the previous snapshot but not this
    one, and `seen_so_far` is the cumulative distinct count. Empty snapshots are included to expose failed loads.
    """
    warehouse = open_warehouse(spark, source)
    timeline = Timeline(warehouse)
    step = F.col("step")
    step_counts = (
        timeline.statuses()
        .withColumn("previous_step", F.lag("step").over(_graduate_history_window()))
        .groupBy("step")
        .agg(
            F.count("*").alias("graduates"),
            F.count_if(F.col("previous_step").isNull()).alias("first_seen"),
            F.count_if(F.col("previous_step") == step - 1).alias("stayed"),
            F.count_if(F.col("status_code").isin(*warehouse.policy.absorbed)).alias(
                "absorbed"
            ),
        )
    )
    # An unpartitioned window is safe: there is one row per snapshot, and the calendar's size has been checked.
    snapshot_window = Window.orderBy("step")
    rate = F.try_divide("absorbed", "graduates")
    return (
        timeline.steps.join(step_counts, "step", "left")
        .fillna(0, step_counts.columns)
        .select(
            "id_waktu",
            "tanggal_refresh",
            "graduates",
            "first_seen",
            (
                F.lag("graduates", default=0).over(snapshot_window) - F.col("stayed")
            ).alias("dropped"),
            F.sum("first_seen").over(snapshot_window).alias("seen_so_far"),
            rate.alias("absorption_rate"),
            (rate - F.lag(rate).over(snapshot_window)).alias("rate_change"),
        )
    )


def snapshot_diff(
    spark: SparkSession, source: Source, watched: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return a change feed of graduates added, removed or changed in a `watched` column between consecutive snapshots.

    Lets downstream systems sync incrementally without reading full snapshots. Each row has the later snapshot, the
    `change_kind`, the names of the `changed_columns`, and the keys of the two compared rows.
    """
    timeline = Timeline(open_warehouse(spark, source))
    step = F.col("step")
    previous_row = F.col("before")
    null_id = F.lit(None).cast("long")
    history = timeline.appearances(watched).withColumns(
        {
            "before": F.lag(F.struct("step", "id_fact", *watched)).over(
                _graduate_history_window()
            ),
            "next_step": F.lead("step").over(_graduate_history_window()),
        }
    )
    in_previous_snapshot = previous_row["step"].eqNullSafe(step - 1)
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(is_distinct_from(F.col(name), previous_row[name]), name)
            for name in watched
        )
    )
    upsert_event = {
        "step": step,
        "change_kind": F.when(~in_previous_snapshot, "added").when(
            changed_columns != "", "changed"
        ),
        "changed_columns": F.when(in_previous_snapshot, changed_columns),
        "old_id_fact": F.when(in_previous_snapshot, previous_row["id_fact"]),
        "new_id_fact": F.col("id_fact"),
    }
    delete_event = {
        "step": step + 1,
        "change_kind": F.when(
            is_distinct_from(F.col("next_step"), step + 1), "removed"
        ),
        "changed_columns": F.lit(None).cast("string"),
        "old_id_fact": F.col("id_fact"),
        "new_id_fact": null_id,
    }
    changes = explode_entries(history, ["id_alumni"], [upsert_event, delete_event])
    changes = changes.where(
        F.col("change_kind").isNotNull() & step.between(2, timeline.last_step)
    )
    columns = [
        "id_waktu",
        "id_alumni",
        "change_kind",
        "changed_columns",
        "old_id_fact",
        "new_id_fact",
    ]
    return lookup(changes, timeline.steps, ["step"]).select(*columns)


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count status transitions between each graduate's consecutive appearances, including self-transitions.

    One row per `from_code` and `to_code`. `share` is the fraction of all transitions from that code. It estimates,
    for example, the probability that a job seeker has found work by the next snapshot.
    """
    lag_columns = {
        "from_code": F.lag("status_code").over(_graduate_history_window()),
        "from_step": F.lag("step").over(_graduate_history_window()),
    }
    transitions = (
        Timeline(open_warehouse(spark, source))
        .statuses()
        .withColumns(lag_columns)
        .where(F.col("from_step").isNotNull())
        .groupBy("from_code", F.col("status_code").alias("to_code"))
        .agg(
            F.count("*").alias("steps"),
            F.count_distinct("id_alumni").alias("graduates"),
        )
    )
    return with_share(transitions, "steps", within=["from_code"])


def status_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Group each graduate's consecutive snapshots with the same status into spells (gaps and islands).

    One row per spell, with its dates and length. A status change or a skipped snapshot ends a spell, and a spell is
    `ongoing` if it includes the latest snapshot.
    """
    timeline = Timeline(open_warehouse(spark, source))
    has_gap = is_distinct_from(
        F.lag("step").over(_graduate_history_window()), F.col("step") - 1
    )
    status_changed = is_distinct_from(
        F.lag("status_code").over(_graduate_history_window()), F.col("status_code")
    )
    return (
        timeline.statuses()
        .withColumn("starts_spell", has_gap | status_changed)
        .withColumn(
            "spell_no", F.count_if("starts_spell").over(_graduate_history_window())
        )
        .groupBy("id_alumni", "spell_no", "status_code")
        .agg(
            F.min("tanggal_refresh").alias("first_date"),
            F.max("tanggal_refresh").alias("last_date"),
            F.count("*").alias("snapshots"),
            (F.max("step") == timeline.last_step).alias("ongoing"),
        )
    )
