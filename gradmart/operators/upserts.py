"""Upserts for dimensions without history: SCD Type 1 (overwrite in place) or append-only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.logic import is_distinct_from, any_true
from gradmart.operators.joins import lookup


def update_matched(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    keep_on_null: bool = False,
) -> DataFrame:
    """Return every target row with its matching update applied and an `action` of 'updated' or 'unchanged'.

    `updates_df` must have at most one row per key, while `target_df` may have duplicate keys. With
    `keep_on_null`, a null in an update preserves the existing value.
    """
    attributes = [column for column in updates_df.columns if column not in keys]
    joined_df = lookup(
        target_df,
        updates_df.select(*keys, F.struct(*attributes).alias("_change")),
        keys,
        probe=target_df,
    )
    change = F.col("_change")
    new_values = {
        name: F.when(
            (change[name] if keep_on_null else change).isNull(), F.col(name)
        ).otherwise(change[name])
        for name in attributes
    }
    has_changed = any_true(
        is_distinct_from(value, F.col(name)) for name, value in new_values.items()
    )
    action = F.when(has_changed, "updated").otherwise("unchanged")
    return joined_df.withColumns({**new_values, "action": action}).select(
        *target_df.columns, "action"
    )


def find_inserts(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, with `action` set to 'inserted'."""
    existing_keys_df = target_df.select(*keys).distinct()
    return source_df.join(existing_keys_df, list(keys), "left_anti").withColumn(
        "action", F.lit("inserted")
    )
