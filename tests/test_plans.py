"""Tests for query plan scalability: pruning, pushdown, join strategies, shuffles and skew."""

import re
from contextlib import redirect_stdout
from functools import partial
from io import StringIO
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from gradmart import Warehouse, compare, equals, open_warehouse, summarize, tables
from gradmart.operators.id_lists import accumulate_lists
from gradmart.operators.joins import lookup, lookup_null_safe
from gradmart.operators.sizing import can_broadcast, find_skewed_values
from gradmart.plans.requests import compute_state_by_keys
from gradmart.quality import grain, histories, keys, values
from gradmart.reports import (
    absorption,
    history,
    pay,
    ratings,
    reasons,
    selections,
    workplaces,
)
from gradmart.rollups.definitions import REASONS
from gradmart.rollups.jobs import respondents_from_rollup
from gradmart.sources.scratch import materialize
from tests.comparing import assert_results_equal


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def tables_read(df) -> set[str]:
    return {re.search(r"(\w+)\.parquet", path)[1] for path in df.inputFiles()}


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def sample(spark, sample_folder):
    return open_warehouse(spark, sample_folder)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (one third hot key, one third null keys) and a lookup table."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    df = spark.range(0, 60_000, 1, 64).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )
    return df, spark.range(0, 50_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )


def test_query_reads_only_referenced_tables_and_columns(sample):
    result_df = summarize(
        sample, ["responses"], ["jenjang"], [compare("take_home_pay", ">", 0)]
    )
    assert tables_read(result_df) == {"fact_outcome", "dim_prodi"}
    assert (
        "ReadSchema: struct<prodi_sk:bigint,take_home_pay:decimal(18,2)>"
        in get_query_plan(result_df)
    )


def test_filters_are_pushed_down_through_salted_join(sample, as_if_large):
    filters = [
        equals("minggu_snapshot", "2025-W50"),
        compare("take_home_pay", ">", 0),
        equals("tahun_lulus", "2024"),
    ]
    result_df = summarize(sample, ["responses"], ["label_sumber_biaya"], filters)
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: .*", get_query_plan(result_df))
    )
    assert (
        "In(id_waktu, [15,6])" in pushed_filters
        or "In(id_waktu, [6,15])" in pushed_filters
    )
    assert (
        "GreaterThan(take_home_pay,0.00)" in pushed_filters
        and "EqualTo(tahun_lulus,2024)" in pushed_filters
    )
    assert "dim_waktu" not in tables_read(result_df)


def test_dimension_is_broadcast_only_when_small(sample, settings):
    assert "BroadcastHashJoin" in get_query_plan(
        summarize(sample, ["responses"], ["tahun_lulus"])
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_query_plan(
            summarize(sample, ["responses"], ["tahun_lulus"])
        )


@pytest.mark.parametrize("length, admitted", [(1, True), (500, False)])
def test_broadcast_above_threshold_depends_on_in_memory_size(
    spark, sample, settings, length, admitted
):
    """Both tables have the same size on disk because a repeated string is stored only once."""
    df = materialize(
        spark.range(0, 4_000, 1, 1).withColumn("name", F.lit("x" * length)), "names"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "15k"}):
        assert not can_broadcast(df) and not can_broadcast(df, to=df)
        assert can_broadcast(df, to=sample[tables.RATINGS]) is admitted


@pytest.mark.parametrize(
    "report",
    [
        absorption.hierarchy_subtotals,
        absorption.drill_down,
        absorption.programme_scorecard,
        absorption.follow_up_list,
        absorption.job_wait_curve,
        history.snapshot_diff,
        history.status_spells,
        keys.check_star_keys,
        pay.pay_bands,
        ratings.ratings_by_outcome,
        reasons.mismatch_reasons,
        selections.dashboard_tiles,
        selections.filter_options,
        selections.outcomes_per_principal,
        values.check_fact_values,
        workplaces.top_employers,
        workplaces.workplaces_by_place,
    ],
    ids=lambda report: report.__name__,
)
def test_report_scans_outcomes_once_without_cross_join_udf_or_single_partition(
    spark, sample, report, as_if_large, monkeypatch
):
    # Disable materialization, which would hide upstream steps from the plan.
    monkeypatch.setattr(ratings, "materialize", lambda df, purpose: df)
    plan = get_query_plan(report(spark, sample))
    assert len(re.findall(r"Location: .*fact_outcome", plan)) == 1
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow|SinglePartition", plan
    )


def test_top_employers_applies_rank_limit_before_shuffle(spark, sample):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(workplaces.top_employers(spark, sample)),
    )


def test_version_histories_are_windowed_only_after_aggregation(spark, sample):
    plan_tree = get_query_plan(histories.check_version_history(spark, sample)).split(
        "\n\n"
    )[0]
    assert plan_tree.rindex("Window") < plan_tree.index("HashAggregate")


def test_lookup_salts_hot_and_null_keys(skewed, as_if_large):
    df, lookup_df = skewed
    unsalted_df = df.join(lookup_df, "key", "left")
    salted_df = lookup(df, lookup_df, ["key"], probe=df)
    assert_results_equal(salted_df, unsalted_df)
    assert (
        max_partition_fraction(unsalted_df) > 1 / 3
        and max_partition_fraction(salted_df) < 1 / 5
    )


def test_null_safe_lookup_matches_skewed_null_keys(spark, skewed, as_if_large):
    df, lookup_df = skewed
    lookup_df = lookup_df.union(spark.sql("SELECT CAST(NULL AS BIGINT), -1"))
    joined_df = lookup_null_safe(df, lookup_df, ["key"], probe=df)
    assert (
        joined_df.where("value = -1").count() == 20_000 and joined_df.count() == 60_000
    )
    assert max_partition_fraction(joined_df) < 1 / 5


def test_aqe_splits_unprobed_hot_key_between_aggregations(
    skewed, as_if_large, settings
):
    df, lookup_df = skewed
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(skew_join_conf):
        joined_df = lookup(
            df, lookup_df.groupBy("key").agg(F.max("value").alias("value")), ["key"]
        )
        aggregated_df = joined_df.groupBy("key", "value").agg(F.max("payload"))
        aggregated_df.collect()
        assert "skew=true" in get_query_plan(aggregated_df)


@pytest.mark.parametrize(
    "partitions, expected", [(2, set()), (8, {7, None}), (50_000, {7, None})]
)
def test_skew_detection_depends_on_partition_count(skewed, partitions, expected):
    df, _ = skewed
    assert set(find_skewed_values(df, F.col("key"), partitions)) == expected
    assert find_skewed_values(df.where("false"), F.col("key"), partitions) == []


def test_tables_bucketed_by_graduate_join_without_shuffle(
    spark, sample, as_if_large, tmp_path
):
    namespace = f"bucketed_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{tmp_path}'")
    for table in (tables.RATINGS, tables.GRADUATES):
        sample[table].write.bucketBy(8, "id_alumni").saveAsTable(
            f"{namespace}.{table.name}"
        )
    query_args = (["rating_avg"], ["tahun_lulus"])
    result_df = summarize(Warehouse.from_catalog(spark, namespace), *query_args)
    assert re.findall(r"hashpartitioning\((\w+)", get_query_plan(result_df)) == [
        "tahun_lulus"
    ]
    assert_results_equal(result_df, summarize(sample, *query_args))


def test_ratings_join_outcomes_without_shuffle(spark, sample):
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)",
        get_query_plan(ratings.ratings_by_outcome(spark, sample)),
    )
    assert set(shuffle_keys) == {"outcome"}


@pytest.mark.parametrize("fact", tables.FACTS, ids=lambda fact: fact.name)
def test_deduplication_matches_with_and_without_broadcast(dirty, fact, settings):
    broadcast_df = grain.deduplicate_to_grain(dirty[fact], fact)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        no_broadcast_df = grain.deduplicate_to_grain(dirty[fact], fact)
        assert "LeftAnti" in get_query_plan(
            broadcast_df
        ) and "Join" not in get_query_plan(no_broadcast_df)
        assert_results_equal(broadcast_df, no_broadcast_df)


def test_exact_quantiles_scan_outcomes_once(spark, sample):
    percentiles_df = pay.pay_percentiles(spark, sample)
    percentiles_df.collect()
    final_plan = get_query_plan(percentiles_df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final_plan and final_plan.count("Scan parquet") == len(
        tables_read(percentiles_df)
    )


def test_id_lists_shuffle_on_narrow_keys_and_use_one_scan_for_all_grains(spark, sample):
    accumulate_fn = partial(accumulate_lists, lanes=2)
    state_df = compute_state_by_keys(
        sample,
        sample[tables.CHOICES],
        REASONS.measures,
        REASONS.members,
        accumulate=accumulate_fn,
    )
    (partitioning,) = re.findall(r"hashpartitioning\((.*)\)", get_query_plan(state_df))
    expected_keys = {
        "tahun_lulus",
        "prodi_sk",
        "id_waktu",
        "id_indikator_evaluasi",
        "id_lane",
    }
    assert set(re.findall(r"(\w+)#", partitioning)) == expected_keys
    assert (
        len(
            re.findall(
                "Location: ", get_query_plan(respondents_from_rollup(spark, sample))
            )
        )
        == 1
    )
