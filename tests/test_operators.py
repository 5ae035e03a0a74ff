"""Tests for the distributed operators against brute-force reference results."""

from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradmart import count, total
from gradmart.operators.bands import aggregate_by_band
from gradmart.operators.components import connected_components
from gradmart.operators.intervals import max_over_covering_intervals
from gradmart.operators.ordering import assign_keys, number_rows
from gradmart.operators.quantiles import exact_quantiles
from gradmart.operators.raking import rake
from gradmart.operators.rows import collect_or_fail, union_all
from gradmart.sources.inline import create_local_dataframe
from tests.comparing import assert_rows_equal, assert_results_equal, sorted_rows


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    numbered_df = number_rows(
        spark.range(5_000).repartition(7), [F.desc("id")], "place"
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (5_000 - rank, rank) for rank in range(1, 5_001)
    ]


def test_assigned_keys_are_unique_unused_and_deterministic(spark):
    def generate_keys(num_partitions: int) -> list[tuple]:
        df = (
            spark.range(100_000)
            .withColumn("owner", F.col("id") % 30_000)
            .repartition(num_partitions)
        )
        return sorted_rows(
            assign_keys(df, "key", 2**40, ["owner"], then_by=["id"]).select("key", "id")
        )

    first_run = generate_keys(3)
    assert len({key for key, _ in first_run}) == 100_000 and min(first_run)[0] > 2**40
    assert generate_keys(5) == first_run


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    nodes = [f"n{i}" for i in range(400)]
    Random(3).shuffle(nodes)
    chain = sorted(nodes[:150]) + nodes[150:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    result_df = connected_components(
        create_local_dataframe(
            spark, edges * 2 + [("alone", "alone")], "a string, b string"
        )
    )
    assert_rows_equal(
        result_df,
        [
            (node, min(group))
            for group in (chain, star, cycle)
            for node in group
            if node != min(group)
        ],
    )


def test_max_over_covering_intervals_handles_arbitrary_overlaps(spark):
    rng = Random(4)
    starts = [rng.randint(-300, 300) for _ in range(600)]
    lengths = [-2, 0, 0, 1, 2, 3, 8, 31, 64, 150]
    intervals = [
        (rng.randint(0, 19), start, start + rng.choice(lengths), rng.random())
        for start in starts
    ]
    intervals += [
        (0, 40, 2**31 - 1, 0.5),
        (1, -(2**31), 0, 0.5),
        (2, None, 5, 9.0),
        (None, 0, 5, 9.0),
    ]
    points = [
        (key, point)
        for key in range(21)
        for point in [*range(-310, 310), -(2**31), 2**31 - 1]
    ]

    expected = []
    for key, point in points:
        covering = [
            v
            for k, first, last, v in intervals
            if k == key and first is not None and first <= point <= last
        ]
        expected += [(key, point, max(covering))] if covering else []
    result_df = max_over_covering_intervals(
        create_local_dataframe(
            spark, points * 2 + [(None, 1), (1, None)], "key int, point int"
        ),
        create_local_dataframe(
            spark, intervals, "key int, first int, last int, value double"
        ),
        "key",
    )
    assert_rows_equal(result_df, expected)


def test_exact_quantiles_match_numpy_on_edge_cases(spark, as_if_large):
    rng = Random(5)
    groups = {
        "single": [7.0],
        "tied": [2.0] * 50 + [3.0],
        "one bin": [1e6 + rng.random() for _ in range(501)],
        "any sign": [
            rng.choice([-1, 0, 1]) * rng.lognormvariate(0, 8) for _ in range(2_000)
        ],
        None: [1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {
        f"q{index}": Fraction(text)
        for index, text in enumerate(["0", "1/3", "1/2", "9/10", "1"])
    }
    result_df = exact_quantiles(
        create_local_dataframe(spark, rows, "name string, value double"),
        ["name"],
        "value",
        quantiles,
        "n",
    )
    fractions = [float(quantile) for quantile in quantiles.values()]
    assert_rows_equal(
        result_df,
        [
            (name, len(group), *np.quantile(group, fractions).tolist())
            for name, group in groups.items()
        ],
    )


def test_aggregate_by_band_handles_overlapping_unbounded_and_empty_bands(spark):
    df = create_local_dataframe(
        spark, [(value,) for value in (-5, 0, 9, 10, 10, 99, None)], "value int"
    )
    bands = [
        ("all", None, None),
        ("below", None, 0),
        ("low", 0, 10),
        ("wide", 5, 50),
        ("none", 7, 7),
        ("back", 9, 1),
    ]
    bands_df = create_local_dataframe(spark, bands, "band string, lower int, upper int")
    assert_rows_equal(
        aggregate_by_band(
            df, "value", bands_df, [count("rows"), total("sum", "value")]
        ),
        [
            ("all", 6, 123),
            ("below", 1, -5),
            ("low", 2, 9),
            ("wide", 3, 29),
            ("none", 0, None),
            ("back", 0, None),
        ],
    )


def test_distributed_raking_matches_local_raking(spark):
    cells = [
        ("a", "x", 10, 2),
        ("a", None, 7, 3),
        (None, "x", 5, 1),
        (None, None, 4, 0),
        ("b", "y", 9, 0),
    ]
    cells_df = create_local_dataframe(
        spark, cells, "row string, col string, population bigint, sample bigint"
    )
    assert_results_equal(
        rake(cells_df, ["row", "col"], passes=3, local_limit=2),
        rake(cells_df, ["row", "col"], passes=3),
    )


def test_collect_or_fail_raises_instead_of_truncating(spark):
    assert len(collect_or_fail(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_or_fail(spark.range(4), 3, "rows")


def test_union_all_is_positional_and_requires_equal_column_counts(spark):
    first_df, second_df = (
        create_local_dataframe(spark, [(1, 2)], schema)
        for schema in ("a int, b int", "b int, a int")
    )
    union_df = union_all([first_df, second_df, first_df])
    assert union_df.columns == ["a", "b"]
    assert_rows_equal(union_df, [(1, 2)] * 3)
    with pytest.raises(ValueError, match="same number of columns"):
        union_all([first_df, second_df.drop("a")])


def test_aggregate_by_band_handles_many_overlapping_bands(spark):
    bands_df = create_local_dataframe(
        spark,
        [(i, 3 * i, 3 * i + 7) for i in range(1_000)],
        "band int, low long, high long",
    )
    counts_df = aggregate_by_band(spark.range(3_001), "id", bands_df, [count("rows")])
    assert_rows_equal(counts_df, [(i, min(7, 3_001 - 3 * i)) for i in range(1_000)])
