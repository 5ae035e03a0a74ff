"""Incremental measures over a stream with retractions. A retracted row no longer contributes to any measure.

Counts and sums are weighted by each row's sign. Min, max and distinct counts are not invertible, so the stream also
counts the occurrences of each value per group.

Each batch computes a min or max from the stored result and the batch's own values. A group's other values are read
only if the last occurrence of its min or max is retracted. A distinct count changes by the number of the batch's
values now in the group, minus the number that were in it before. The streaming state identifies the latter, and a
lookup is needed only for values that have ever been retracted. An append-only stream therefore never scans the stored
values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.functions.logic import any_true
from gradmart.operators.aggregation import add_counts
from gradmart.operators.measures import (
    Aggregate,
    Measure,
    get_base_aggregates,
    get_distinct_count_aggregates,
)
from gradmart.operators.rows import union_by_name
from gradmart.sources.store import Transaction, StoreVersion
from gradmart.streaming.change_feed import SIGN
from gradmart.streaming.live_table import LIVE_ROWS, LiveTable

RETRACTED_ROWS = "taken_back"

_MIN_MAX_FUNCTIONS = {"min": F.min, "max": F.max}
_SEEN_BEFORE = "_seen_before"


class SignedMeasures:
    """Maintains `measures` per key of a live `table`, with each group's retraction count in `taken_back`.

    A retraction may arrive before the row it retracts. The group is correct again once both have been processed.
    """

    def __init__(self, table: LiveTable, measures: Sequence[Measure]):
        self._table = table
        self._measures = measures
        self._keys = table.keys
        self._extremes = [
            agg
            for agg in get_base_aggregates(measures)
            if agg.function in _MIN_MAX_FUNCTIONS
        ]
        self._distinct = get_distinct_count_aggregates(measures)
        non_additive = [*self._extremes, *self._distinct]
        self._additive = [
            agg for agg in get_base_aggregates(measures) if agg not in non_additive
        ]
        self._totals = [
            LIVE_ROWS,
            RETRACTED_ROWS,
            *(agg.name for agg in self._additive),
        ]
        # Aggregates over the same input, such as its min and max, share one value column.
        inputs = list(dict.fromkeys((agg.member, agg.where) for agg in non_additive))
        self._value_of = {
            agg: f"_value_{inputs.index((agg.member, agg.where))}"
            for agg in non_additive
        }
        self._inputs = {column: agg for agg, column in self._value_of.items()}
        self._counts = LiveTable(
            table.store.spark,
            table.store.root,
            "value_counts",
            [*self._keys, *self._inputs],
        )

    def changes(self, signed_df: DataFrame) -> DataFrame:
        """Aggregate the stream so that each batch emits the group totals and value counts it updates."""
        sign, schema = F.col(SIGN), signed_df.schema
        agg_exprs = [
            F.sum(sign).alias(LIVE_ROWS),
            F.count_if(sign < 0).alias(RETRACTED_ROWS),
        ]
        agg_exprs += [
            _signed_aggregate(agg, agg.argument(schema)).alias(agg.name)
            for agg in self._additive
        ]
        if self._inputs:
            # Explode each row into one copy for the group totals and one per value column.
            copy_tag = F.col("_copy")
            value_exprs = {
                name: F.when(copy_tag == name, agg.argument(schema))
                for name, agg in self._inputs.items()
            }
            signed_df = signed_df.withColumn(
                "_copy", F.explode(F.lit(["", *value_exprs]))
            ).withColumns(value_exprs)
            signed_df = signed_df.where((copy_tag == "") | self._is_value())
        if self._distinct:
            # In a stream this is the batch timestamp, which is checkpointed and so stays the same on replay.
            signed_df = signed_df.withColumn("_batch_time", F.current_timestamp())
            agg_exprs.append(
                (F.min("_batch_time") < F.max("_batch_time")).alias(_SEEN_BEFORE)
            )
        return signed_df.groupBy(*self._keys, *self._inputs).agg(*agg_exprs)

    def apply(self, txn: Transaction, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of the stream returned by `changes`."""
        if self._inputs:
            snapshot = txn.as_it_stands()
            changes_df = self._touched_groups(
                snapshot, self._counts.upsert(txn, changes_df, batch_id)
            )
        if self._extremes:
            changes_df = self._with_sure_extremes(txn, changes_df)
        self._table.upsert(txn, changes_df, batch_id)

    def read(self, *extra_columns: str) -> DataFrame:
        """Return the non-empty groups with their measures and any stored `extra_columns`."""
        measures = (measure.value().alias(measure.name) for measure in self._measures)
        return self._table.read().select(*self._keys, *measures, *extra_columns)

    def _is_value(self) -> Column:
        return any_true(map(F.isnotnull, self._inputs))

    def _as_extremes(self, suffix: str = "") -> list[Column]:
        return [
            F.col(self._value_of[agg]).alias(agg.name + suffix)
            for agg in self._extremes
        ]

    def _as_distinct(self, sign: int = 1) -> list[Column]:
        return [
            F.when(F.isnotnull(self._value_of[agg]), sign).alias(agg.name)
            for agg in self._distinct
        ]

    def _touched_groups(
        self, snapshot: StoreVersion, changes_df: DataFrame
    ) -> DataFrame:
        """Merge a batch with the pre-batch `snapshot` and return the affected groups.

        For each min or max, `<aggregate>_gone` holds the min or max of the values removed from the group.
        """
        totals_df = changes_df.where(~self._is_value())
        values_df = changes_df.where(self._is_value())
        is_present = F.col(LIVE_ROWS) > 0
        has_retractions = F.col(RETRACTED_ROWS) > 0
        present_value_columns = [
            *self._keys,
            *self._as_extremes(),
            *self._as_distinct(),
        ]
        partial_dfs = [
            totals_df.select(*self._keys, *self._totals),
            values_df.where(is_present).select(present_value_columns),
        ]
        if self._extremes:
            partial_dfs.append(
                values_df.where(~is_present).select(
                    *self._keys, *self._as_extremes("_gone")
                )
            )
        if self._table.name not in snapshot:
            return self._combined(partial_dfs, "_gone")

        stored_df = self._table.read(snapshot)
        partial_dfs.append(stored_df.drop(*self._totals))
        if self._distinct:
            already_counted_df = values_df.where(F.col(_SEEN_BEFORE) & ~has_retractions)
            partial_dfs.append(
                already_counted_df.select(*self._keys, *self._as_distinct(-1))
            )
        if not totals_df.where(has_retractions).isEmpty():
            # An out-of-order retraction can delete a group that still has values.
            missing_keys_df = (
                totals_df.where(has_retractions)
                .select(self._keys)
                .subtract(stored_df.select(self._keys))
            )
            partial_dfs.append(
                self._counts.read(snapshot, among=missing_keys_df).select(
                    present_value_columns
                )
            )
            if self._distinct:
                previous_values_df = self._counts.read(
                    snapshot,
                    among=values_df.where(has_retractions).select(self._counts.keys),
                )
                partial_dfs.append(
                    previous_values_df.select(*self._keys, *self._as_distinct(-1))
                )
        return self._combined(partial_dfs, "_gone")

    def _with_sure_extremes(self, txn: Transaction, updated_df: DataFrame) -> DataFrame:
        def needs_recompute(agg: Aggregate) -> Column:
            removed_value = F.col(f"{agg.name}_gone")
            return (
                removed_value <= agg.value()
                if agg.function == "min"
                else removed_value >= agg.value()
            )

        stale_keys_df = updated_df.where(
            any_true(map(needs_recompute, self._extremes))
        ).select(self._keys)
        remaining_df = self._counts.read(txn, among=stale_keys_df).select(
            *self._keys, *self._as_extremes()
        )
        valid_min_max = {
            agg.name: F.when(needs_recompute(agg), None).otherwise(agg.value())
            for agg in self._extremes
        }
        return self._combined([updated_df.withColumns(valid_min_max), remaining_df])

    def _combined(self, partial_dfs: list[DataFrame], *suffixes: str) -> DataFrame:
        """Merge partial aggregates into one row per group, keeping only the groups that have totals."""
        agg_exprs = {name: F.max(name) for name in self._totals}
        agg_exprs |= {agg.name: add_counts(agg.name) for agg in self._distinct}
        for agg in self._extremes:
            agg_exprs |= {
                agg.name + suffix: _MIN_MAX_FUNCTIONS[agg.function](agg.name + suffix)
                for suffix in ("", *suffixes)
            }
        grouped = union_by_name(partial_dfs).groupBy(*self._keys)
        return grouped.agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        ).where(F.isnotnull(LIVE_ROWS))


def _signed_aggregate(agg: Aggregate, argument: Column) -> Column:
    """Build a signed count or sum. The sum returns to null once all of its values have been retracted."""
    net_count = add_counts(F.when(argument.isNotNull(), F.col(SIGN)))
    if agg.function == "count":
        return net_count
    return F.when(
        net_count != 0, F.sum(F.when(F.col(SIGN) > 0, argument).otherwise(-argument))
    )
