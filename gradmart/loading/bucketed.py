"""A copy of the warehouse in which the fact tables and the graduate dimension are bucketed on the same keys.

Queries by any graduate attribute, rollups and exports can then use a bucketed join, which shuffles no fact rows
regardless of the number of graduates. Unlike the serving copy, it does not denormalize labels into the facts, so
correcting a graduate does not require rewriting them.

Bucketing by graduate alone would send all rows of a skewed key, and all rows with a null key, to a single task. Those
rows are salted, skewed graduates are replicated for every salt value, and tables are bucketed by graduate and salt.
"""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.loading.load_versions import (
    ORPHAN_LOAD,
    serialize_load_versions,
    find_changed_loads,
    deserialize_load_versions,
    load_id_column,
    load_versions,
    rows_of_loads,
)
from gradmart.loading.working_copy import copy_tables
from gradmart.model.tables import FACTS, GRADUATES, WAREHOUSE_TABLES, Table
from gradmart.operators.parallel import run_concurrently
from gradmart.operators.sizing import find_skewed_values
from gradmart.plans.requests import summarize
from gradmart.plans.snapshots import Calendar
from gradmart.sources.buckets import write_bucketed
from gradmart.sources.store import TableStore
from gradmart.sources.warehouse import (
    BUCKET_KEYS,
    BUCKETS,
    GRADUATE_SALT,
    LOAD_PARTITION,
    NO_LOAD,
    Source,
    Warehouse,
    open_warehouse,
)

COPIED_LOADS = "bucketed_loads"
SKEWED_GRADUATES = "hot_graduates"

# Each task reads one fact bucket and builds a hash table from the matching graduate bucket.
FACTS_PER_BUCKET = 50_000_000
GRADUATES_PER_BUCKET = 1_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 65_536
# Salted keys hash to arbitrary buckets, so use several salt values per bucket to even out the distribution.
ID_SHARDS_PER_BUCKET = 4


def publish_bucketed_copy(
    warehouse: Warehouse, target: str | None = None, buckets: int | None = None
) -> Warehouse:
    """Create or refresh the bucketed copy and return it. Later sessions can open it with `open_warehouse`.

    Only the dimensions and the new or changed loads are rewritten. By default, `buckets` is derived from the table
    sizes on the first run and reused afterwards; passing a different count triggers a full rebuild.
    Treat the copy as read-only: load into the source, then republish.
    """
    spark = warehouse.spark
    snapshots = Calendar(warehouse).keys
    with TableStore(spark, target).edit() as txn:
        if BUCKETS not in txn.notes or buckets not in (None, txn.notes[BUCKETS]):
            txn.tables.clear()
            txn.notes.clear()
        previous = {
            fact: deserialize_load_versions(
                txn.notes.get(COPIED_LOADS, {}).get(fact.name, ())
            )
            for fact in FACTS
        }
        results = run_concurrently(
            spark,
            [
                partial(load_versions, warehouse, fact, snapshots, previous[fact])
                for fact in FACTS
            ],
        )
        current = dict(zip(FACTS, results))
        max_fact_rows = max(
            sum(version.rows for version in versions.values()) for versions in results
        )
        buckets = (
            buckets
            or txn.notes.get(BUCKETS)
            or _compute_bucket_count(max_fact_rows, warehouse[GRADUATES].count())
        )

        def write_table(table: Table, df: DataFrame, load_count: int = 1) -> None:
            write_bucketed(
                txn, table.name, df, LOAD_PARTITION, BUCKET_KEYS, buckets, load_count
            )

        def copy_fact(fact: Table) -> list[int]:
            """Copy the fact table's changed loads and return the graduate keys that were salted."""
            changed_loads = find_changed_loads(previous[fact], current[fact])
            graduate_key = F.col(GRADUATES.key)
            if fact.name in txn and not changed_loads:
                return []
            for load in changed_loads & set(previous[fact]):
                txn.withdraw(
                    fact.name,
                    f"{LOAD_PARTITION}={NO_LOAD if load is ORPHAN_LOAD else load}",
                )
            df = rows_of_loads(warehouse[fact], changed_loads, snapshots).select(
                *fact.columns
            )
            skewed_keys = [
                key
                for key in find_skewed_values(df, graduate_key, buckets)
                if key is not None
            ]
            hash_salt = F.pmod(
                F.xxhash64(fact.key), F.lit(ID_SHARDS_PER_BUCKET * buckets)
            ).cast("int")
            salt = F.when(
                graduate_key.isNull() | graduate_key.isin(skewed_keys), hash_salt
            ).otherwise(0)
            partition_value = F.coalesce(
                load_id_column(snapshots).cast("string"), F.lit(NO_LOAD)
            )
            write_table(
                fact,
                df.withColumns({GRADUATE_SALT: salt, LOAD_PARTITION: partition_value}),
                len(changed_loads),
            )
            return skewed_keys

        unbucketed_tables = [
            table for table in WAREHOUSE_TABLES if table not in (*FACTS, GRADUATES)
        ]
        steps = [
            partial(copy_tables, warehouse, txn, unbucketed_tables),
            *(partial(copy_fact, fact) for fact in FACTS),
        ]
        skewed_keys = sorted(
            set(txn.notes.get(SKEWED_GRADUATES, ())).union(
                *run_concurrently(spark, steps)[1:]
            )
        )
        max_salt = F.when(
            F.col(GRADUATES.key).isin(skewed_keys), ID_SHARDS_PER_BUCKET * buckets - 1
        ).otherwise(0)
        salted_graduates = warehouse[GRADUATES].withColumn(
            GRADUATE_SALT, F.explode(F.sequence(F.lit(0), max_salt))
        )
        txn.tables.pop(GRADUATES.name, None)
        write_table(
            GRADUATES, salted_graduates.withColumn(LOAD_PARTITION, F.lit(NO_LOAD))
        )
        copied_loads = {
            fact.name: serialize_load_versions(current[fact]) for fact in FACTS
        }
        txn.notes.update(
            {
                BUCKETS: buckets,
                COPIED_LOADS: copied_loads,
                SKEWED_GRADUATES: skewed_keys,
            }
        )
    return Warehouse.from_edition(txn).under(warehouse.policy)


def ratings_from_bucketed_copy(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the bucketed copy and aggregate its ratings by cohort, funding source and question category.

    Ratings join to graduates without a shuffle or a broadcast, so only the partial aggregates are shuffled.
    """
    bucketed_copy = publish_bucketed_copy(open_warehouse(spark, source), target)
    group_cols = ["tahun_lulus", "label_sumber_biaya", "kategori_pertanyaan"]
    return summarize(
        bucketed_copy,
        ["rating_count", "rating_avg", "rating_min", "rating_max"],
        group_cols,
    )


def _compute_bucket_count(fact_rows: int, graduate_rows: int) -> int:
    return min(
        max(
            ceil(fact_rows / FACTS_PER_BUCKET),
            ceil(graduate_rows / GRADUATES_PER_BUCKET),
            MIN_BUCKETS,
        ),
        MAX_BUCKETS,
    )
