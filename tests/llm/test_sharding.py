"""Tests that shards have exact sizes and rows are shuffled uniformly at random."""

from collections import Counter
from itertools import permutations
from math import comb
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gradmart.llm import hypergeometric
from gradmart.llm.hypergeometric import sample_transfer_counts
from gradmart.llm.sharding import shuffle_into_shards, write_shards
from tests.comparing import assert_rows_equal, sorted_rows
from tests.llm.corpora import make_documents_df, edge_case_rows


def make_numbered_documents_df(spark, n_rows: int, partitions: int):
    return spark.range(0, n_rows, numPartitions=partitions).select(
        F.col("id").alias("doc_id"), F.lit("").alias("text")
    )


@pytest.mark.parametrize("scale", [1, 10**9])
def test_separately_sampled_matrix_rows_sum_to_both_marginals(scale):
    sent = np.array([7, 0, 31, 2, 20]) * scale
    received = np.array([20, 20, 0, 11, 8, 1]) * scale
    matrix = np.array(
        [
            sample_transfer_counts(sent, received, sender, seed=3)
            for sender in range(len(sent))
        ]
    )
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == sent).all()
        and (matrix.sum(axis=0) == received).all()
    )


@pytest.mark.parametrize(
    "limit", [hypergeometric.NUMPY_LIMIT, 1], ids=["numpy", "inversion"]
)
def test_transfer_count_follows_hypergeometric_distribution(limit, monkeypatch):
    monkeypatch.setattr(hypergeometric, "NUMPY_LIMIT", limit)
    observed = Counter(
        sample_transfer_counts(np.array([5, 6, 9]), np.array([4, 8, 8]), 1, seed)[2]
        for seed in range(1_500)
    )
    for count in range(7):
        assert observed[count] / 1_500 == pytest.approx(
            comb(8, count) * comb(12, 6 - count) / comb(20, 6), abs=0.035
        )


def test_transfer_matrix_distribution_matches_uniform_permutations():
    sent = np.array([1, 2, 3])
    received = np.array([2, 2, 2])
    senders = np.repeat(range(3), sent)
    receivers = np.repeat(range(3), received)
    expected = Counter(
        tuple(np.bincount(3 * senders + order, minlength=9))
        for order in permutations(receivers)
    )
    observed = Counter(
        tuple(
            np.concatenate(
                [
                    sample_transfer_counts(sent, received, sender, seed)
                    for sender in range(3)
                ]
            )
        )
        for seed in range(2_000)
    )
    frequencies = {matrix: count / 2_000 for matrix, count in observed.items()}
    assert frequencies == pytest.approx(
        {matrix: count / 720 for matrix, count in expected.items()}, abs=0.025
    )


def test_sorted_input_is_shuffled_uniformly_across_multi_task_shards(spark, target):
    shards_df = write_shards(
        make_numbered_documents_df(spark, 6_002, partitions=7), target, shards=3
    )
    doc_id, shard, slot = np.array(
        shards_df.select("doc_id", "shard", "slot").orderBy("shard", "slot").collect()
    ).T
    assert sorted(doc_id) == list(range(6_002))
    assert slot.tolist() == [*range(2_001), *range(2_001), *range(2_000)]
    assert abs(np.corrcoef(doc_id[:-1], doc_id[1:])[0, 1]) < 0.05
    bin_counts, _, _ = np.histogram2d(doc_id, np.arange(6_002), bins=8)
    assert 25 < ((bin_counts - 6_002 / 64) ** 2 / (6_002 / 64)).sum() < 85

    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_numpy()
        for path in Path(target).rglob("*.parquet")
    ]
    assert len(slots_per_file) == 9 and all(
        (np.diff(slots) == 1).all() for slots in slots_per_file
    )


def test_shuffle_depends_on_seed_but_not_on_order_within_partitions(spark):
    documents_df = make_numbered_documents_df(spark, 200, partitions=4)
    baseline = sorted_rows(shuffle_into_shards(documents_df, 5, seed=1))
    assert (
        sorted_rows(
            shuffle_into_shards(
                documents_df.sortWithinPartitions(F.desc("doc_id")), 5, seed=1
            )
        )
        == baseline
    )
    assert sorted_rows(shuffle_into_shards(documents_df, 5, seed=2)) != baseline


def test_preserves_edge_case_rows_with_more_shards_than_rows(spark):
    shuffled_df = shuffle_into_shards(make_documents_df(spark, edge_case_rows()), 20)
    assert_rows_equal(
        shuffled_df.select("doc_id", "text", "row", "`a.b`"),
        [(*row, "other", "other") for row in edge_case_rows()],
    )
    assert_rows_equal(
        shuffled_df.select("shard", "slot"),
        [(shard, 0) for shard in range(len(edge_case_rows()))],
    )


def test_empty_input_returns_empty_shards(spark, target):
    assert write_shards(make_documents_df(spark, []), target, 4).isEmpty()
