"""Slowly changing dimensions that keep history (SCD Type 2).

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive, open-ended if null), and is current
only if its flag is true. Histories may be dirty, with overlaps, gaps, and zero or multiple current versions.
Rows are reduced to distinct dates before any window over a business key, so the work per key is bounded
by the number of calendar dates rather than by that key's row count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set, is_distinct_from
from gradmart.functions.search import SortedValues
from gradmart.model.tables import DATE, VersionedTable
from gradmart.operators.intervals import max_over_covering_intervals
from gradmart.operators.joins import lookup
from gradmart.operators.ordering import assign_keys
from gradmart.operators.rows import last_per_key, union_all, union_by_name
from gradmart.sources.scratch import checkpoint

# The maximum representable date, in days since the Unix epoch.
_OPEN_END_DAY = (1 << 31) - 1


def get_current_versions(versions_df: DataFrame, table: VersionedTable) -> DataFrame:
    """Return the versions flagged as current."""
    return versions_df.where(F.col(table.flag))


def restate_versions(
    versions_df: DataFrame, table: VersionedTable, original_key_col: str
) -> DataFrame:
    """Map each surrogate key in the history, output as `original_key_col`, to its business key's current version.

    If several versions are current, the one with the highest surrogate key is used.
    """
    keyed_df = versions_df.where(all_set(table.business_key))
    current_df = last_per_key(
        get_current_versions(keyed_df, table), [table.business_key], [table.key]
    )
    history_df = keyed_df.select(
        F.col(table.key).alias(original_key_col), table.business_key
    )
    return lookup(history_df, current_df, [table.business_key], probe=history_df).where(
        all_set(table.key)
    )


def get_version_as_of(
    df: DataFrame, versions_df: DataFrame, table: VersionedTable, date_col: str
) -> DataFrame:
    """Look up the version valid for each distinct business key and `date_col` in `df`, omitting unmatched pairs.

    Overlaps are resolved by latest `valid_from`, then by highest surrogate key. The current flag is ignored.
    """
    intervals_df = versions_df.select(
        table.business_key,
        F.unix_date("valid_from").alias("first"),
        F.coalesce(F.unix_date("valid_to") - 1, F.lit(_OPEN_END_DAY)).alias("last"),
        F.struct("valid_from", table.key).alias("value"),
    )
    points_df = df.select(table.business_key, F.unix_date(date_col).alias("point"))
    matched_df = max_over_covering_intervals(
        points_df, intervals_df, table.business_key
    )
    return matched_df.select(
        table.business_key,
        F.date_from_unix_date("point").alias(date_col),
        f"value.{table.key}",
    )


def add_versions(
    versions_df: DataFrame,
    updates_df: DataFrame,
    table: VersionedTable,
    keys_above: int,
    skip_stale: bool = True,
) -> DataFrame:
    """Apply `updates_df` and return all versions, with `old_sk` set to the existing surrogate key or null if new.

    `updates_df` has the business key, the attributes and `valid_from`, with at most one row per key and date. In
    date order, each update that differs from the current version closes it and opens a new one. With `skip_stale`,
    updates dated on or before the latest existing `valid_from` are ignored, so history is never rewritten.
    """
    inserts_df = _build_new_versions(versions_df, updates_df, table, skip_stale)
    inserts_df = checkpoint(
        assign_keys(
            inserts_df, table.key, keys_above, [table.business_key, "valid_from"]
        )
    )
    return _apply_version_changes(versions_df, inserts_df, inserts_df, table)


def apply_full_extracts(
    versions_df: DataFrame,
    extracts_df: DataFrame,
    extract_dates: Sequence[date],
    table: VersionedTable,
    keys_above: int,
) -> DataFrame:
    """Apply full extracts like `add_versions`, closing keys missing from an extract and reopening any that reappear.

    `extracts_df` has the same format as the updates in `add_versions`, and `extract_dates` lists the date of every
    extract. For each key, extracts dated on or before the latest date in its existing history are skipped.
    """
    key = table.business_key
    attributes = F.struct(*table.attributes)
    valid_from = F.col("valid_from")
    current_df = (
        versions_df.where(all_set(key))
        .groupBy(key)
        .agg(
            F.max_by(attributes, F.when(F.col(table.flag), F.col(table.key))).alias(
                "head"
            ),
            F.max(F.greatest("valid_from", "valid_to")).alias("settled_on"),
        )
    )
    # A key can only disappear in the first extract after one that contains it, or after its existing history.
    seen_df = union_all(
        [extracts_df.select(key, valid_from), current_df.select(key, "settled_on")]
    )
    dates = SortedValues(extract_dates, DATE)
    expected_df = seen_df.select(
        key, F.get(dates.array, dates.rank(valid_from)).alias("valid_from")
    ).dropna()
    grouped = union_by_name(
        [extracts_df.select(key, valid_from, attributes.alias("listed")), expected_df]
    ).groupBy(key, valid_from)
    pending_df = grouped.agg(F.max("listed").alias("listed")).join(
        current_df, key, "left"
    )
    pending_df = pending_df.where(
        F.col("settled_on").isNull() | (valid_from > F.col("settled_on"))
    )

    window = Window.partitionBy(key).orderBy(valid_from)
    previous = F.when(F.row_number().over(window) == 1, F.col("head")).otherwise(
        F.lag("listed").over(window)
    )
    changes_df = pending_df.withColumn("before", previous).where(
        is_distinct_from(F.col("listed"), F.col("before"))
    )
    changes_df = changes_df.withColumn(
        "valid_to", F.lead(valid_from).over(window)
    ).withColumn(table.flag, F.isnull("valid_to"))
    changes_df = checkpoint(
        assign_keys(changes_df, table.key, keys_above, [key, "valid_from"])
    )
    inserts_df = changes_df.where(all_set("listed")).select(
        table.key, key, "listed.*", valid_from, "valid_to", table.flag
    )
    return _apply_version_changes(versions_df, changes_df, inserts_df, table)


def _apply_version_changes(
    versions_df: DataFrame,
    changes_df: DataFrame,
    inserts_df: DataFrame,
    table: VersionedTable,
) -> DataFrame:
    """Close each current version on its key's earliest change date, then append the new versions in `inserts_df`."""
    first_changes_df = changes_df.groupBy(table.business_key).agg(
        F.min("valid_from").alias("closed_on")
    )
    existing_df = lookup(
        versions_df, first_changes_df, [table.business_key], probe=versions_df
    )
    updated_df = close_versions(existing_df, table, F.col("closed_on")).withColumn(
        "old_sk", F.col(table.key)
    )
    return union_by_name([updated_df, inserts_df]).select(
        table.key, "old_sk", *table.columns[1:]
    )


def close_versions(
    versions_df: DataFrame, table: VersionedTable, end_date: Column
) -> DataFrame:
    """Close each current version on `end_date`, leaving rows with a null `end_date` unchanged."""
    should_close = F.col(table.flag) & end_date.isNotNull()
    return versions_df.withColumns(
        {
            "valid_to": F.when(should_close, end_date).otherwise(F.col("valid_to")),
            table.flag: F.when(should_close, False).otherwise(F.col(table.flag)),
        }
    )


def _build_new_versions(
    versions_df: DataFrame,
    updates_df: DataFrame,
    table: VersionedTable,
    skip_stale: bool,
) -> DataFrame:
    attributes = F.struct(*table.attributes)
    current_df = versions_df.groupBy(table.business_key).agg(
        F.max_by(attributes, F.when(F.col(table.flag), F.col(table.key))).alias("head"),
        F.max("valid_from").alias("newest_start"),
    )
    pending_df = updates_df.join(current_df, table.business_key, "left")
    if skip_stale:
        pending_df = pending_df.where(
            F.col("newest_start").isNull()
            | (F.col("valid_from") > F.col("newest_start"))
        )

    window = Window.partitionBy(table.business_key).orderBy("valid_from")
    return (
        pending_df.withColumn(
            "before", F.coalesce(F.lag(attributes).over(window), "head")
        )
        .where(is_distinct_from(attributes, F.col("before")))
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .withColumn(table.flag, F.col("valid_to").isNull())
        .select(*table.columns[1:])
    )
