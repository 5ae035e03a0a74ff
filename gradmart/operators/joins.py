"""Many-to-one lookup joins that handle skewed and null join keys."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set
from gradmart.operators.sizing import can_broadcast, can_hash_join, find_skewed_values

logger = logging.getLogger(__name__)

SALT_BUCKETS = 1_024


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    probe: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Left join `df` to `table`, which must have at most one row per key. Null keys never match.

    `table` is broadcast if it is known to be small. Otherwise `probe` is sampled for hot keys. It can be any
    DataFrame with the same keys that is cheap to scan, such as the fact table before any join; omit it if `df` is
    already aggregated. Evenly distributed keys use a plain join, which needs no shuffle if both sides are bucketed.
    Hot and null keys are salted. Sampling only affects partitioning, never the result.

    Set `stored` if `table` is read directly from storage, so its size is known. If it is small enough, a shuffle
    hash join is used to avoid sorting.
    """
    keys = list(keys)
    if can_broadcast(table, to=probe):
        return df.join(F.broadcast(table), keys, "left")
    if stored and probe is not None and can_hash_join(table):
        table = table.hint("shuffle_hash")

    key_hash = F.xxhash64(
        *(F.col(key).cast(table.schema[key].dataType) for key in keys)
    )
    if probe is None or probe.isStreaming or can_broadcast(probe.select(*keys)):
        return _salted_lookup(df, table, keys, is_hot=F.lit(False))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if hot_hashes := find_skewed_values(probe, key_hash, num_partitions):
        logger.info("salting %d hot values of %s", len(hot_hashes), ", ".join(keys))
        return _salted_lookup(df, table, keys, is_hot=key_hash.isin(hot_hashes))
    return df.join(table, keys, "left")


def lookup_null_safe(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run `lookup` with null-safe key equality. `lookup_df` must have at most one row per combination of `keys`."""
    key_struct = F.struct(*keys).alias("_group")
    keyed_df = lookup_df.select(
        key_struct, *(column for column in lookup_df.columns if column not in keys)
    )
    probe = None if probe is None else probe.select(key_struct)
    return lookup(df.select("*", key_struct), keyed_df, ["_group"], probe).drop(
        "_group"
    )


def _salted_lookup(
    df: DataFrame, table: DataFrame, keys: list[str], is_hot: Column
) -> DataFrame:
    """Left join with hot and null keys salted, replicating each hot key's lookup row to every salt bucket.

    Adaptive query execution splits any remaining skewed partitions. The salt column stops adjacent
    aggregations from reusing this shuffle, which would otherwise prevent that optimisation.
    """
    # Salting by input partition ID spreads identical rows evenly and is deterministic across task retries.
    salt = F.when(
        is_hot | ~all_set(*keys), F.spark_partition_id() % SALT_BUCKETS
    ).otherwise(0)
    salt_values = F.sequence(F.lit(0), F.when(is_hot, SALT_BUCKETS - 1).otherwise(0))
    replicated_df = table.withColumn("_lane", F.explode(salt_values))
    return (
        df.withColumn("_lane", salt)
        .join(replicated_df, [*keys, "_lane"], "left")
        .drop("_lane")
    )
