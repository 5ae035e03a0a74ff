"""Tests that selective jobs prefilter fact rows to avoid shuffling unaffected rows. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from gradmart import tables
from gradmart.operators.sieve import BloomFilter, anti_join_keys
from gradmart.quality.comparison import compare_warehouses
from gradmart.quality.grain import deduplicate_to_grain
from gradmart.streaming.change_feed import net_changes
from tests.comparing import assert_rows_equal, assert_results_equal
from tests.test_plans import get_query_plan

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize(
    "threshold, most", [("10m", 1_200), ("200", 10_000), ("-1", 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, settings, threshold, most
):
    df = spark.range(-10_000, 10_000).select(
        "id", F.nullif(F.col("id") * 2**40, F.lit(0)).alias("key")
    )
    matching_df = df.where("id % 20 = 0")
    with settings({BROADCAST_THRESHOLD_SETTING: threshold}):
        bloom_filter = BloomFilter(matching_df.select("key"))
    assert (
        matching_df.exceptAll(bloom_filter.candidates(df)).count() == 0
        and bloom_filter.candidates(df).count() <= most
    )
    assert_results_equal(bloom_filter.candidates(df).union(bloom_filter.others(df)), df)


def test_net_changes_compares_full_rows_only_on_hash_mismatch(spark):
    previous_df = spark.range(1_000).selectExpr(
        "id", "'a' AS one", "CAST(NULL AS STRING) AS other", "-1 AS sign"
    )
    swap_exprs = ["id", "IF(id = 7, other, one)", "IF(id = 7, one, other)", "1"]
    changes_df = net_changes(
        previous_df.union(previous_df.where("id != 3").selectExpr(*swap_exprs)), "id"
    )
    assert "LeftSemi" in get_query_plan(changes_df)
    assert_rows_equal(
        changes_df, [(3, "a", None, -1), (7, "a", None, -1), (7, None, "a", 1)]
    )


def test_deduplication_avoids_shuffling_unique_rows_when_duplicates_exceed_broadcast_threshold(
    dirty, settings
):
    expected_df = deduplicate_to_grain(dirty[tables.RATINGS], tables.RATINGS)
    with settings({BROADCAST_THRESHOLD_SETTING: "32"}):
        result_df = deduplicate_to_grain(dirty[tables.RATINGS], tables.RATINGS)
        assert "LeftAnti" in get_query_plan(result_df)
        assert_results_equal(result_df, expected_df)


def test_warehouse_comparison_avoids_joining_matching_groups_to_mismatched_groups(
    dirty,
):
    ratings_df = dirty[tables.RATINGS]
    (min_key,) = ratings_df.agg(F.min(tables.RATINGS.key)).first()
    rebuilt_warehouse = dirty.with_tables(
        {tables.RATINGS: ratings_df.where(F.col(tables.RATINGS.key) != min_key)}
    )
    diff_df = compare_warehouses(dirty, rebuilt_warehouse)
    assert not any("unbalanced-sheets" in file for file in diff_df.inputFiles())
    assert_rows_equal(
        diff_df.select("fact_table", "only_stored", "only_rebuilt"),
        [(tables.RATINGS.name, 1, 0)],
    )


def test_anti_join_is_exact_when_keys_exceed_broadcast_threshold(spark, settings):
    df = spark.range(4_000).selectExpr(
        "CAST(nullif(id div 2, 0) AS INT) AS key", "id AS `a.b`"
    )
    keys_df = spark.range(0, 3_000, 9).toDF("key")
    with settings({BROADCAST_THRESHOLD_SETTING: "100"}):
        result_df = anti_join_keys(df, keys_df)
        assert "BroadcastHashJoin LeftAnti" in get_query_plan(result_df)
        assert_results_equal(result_df, df.join(keys_df, "key", "left_anti"))
