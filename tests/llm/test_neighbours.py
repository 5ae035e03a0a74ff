"""Test that graph-based approximate nearest neighbour search has high recall and exact scores and ranks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradmart.llm import jobs, neighbours
from gradmart.llm.neighbours import (
    build_index,
    default_beam_width,
    recall,
    search_exhaustively,
    search_index,
)
from gradmart.llm.proximity_graph import GraphSettings, ProximityGraph
from gradmart.sources.inline import create_local_dataframe
from tests.comparing import assert_rows_equal


def make_embeddings_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["shard", "vector", "score", "rank", "cell"], F.lit("other")
    )
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).withColumns(conflicting_columns)


def reference_neighbours(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return [
        (
            query_id,
            rank,
            int(neighbour_id),
            float(unit_vectors[query_id] @ unit_vectors[neighbour_id]),
        )
        for query_id in query_ids
        for rank, neighbour_id in enumerate(
            np.argsort(-(unit_vectors @ unit_vectors[query_id]))[1 : k + 1], 1
        )
    ]


def unit_vectors_from_angles(*degrees: float) -> np.ndarray:
    return np.column_stack([np.cos(np.radians(degrees)), np.sin(np.radians(degrees))])


@pytest.mark.parametrize(
    "relaxation, kept", [(1.0, [1, 3]), (1.2, [1, 3, 4]), (20.0, [1, 2, 3, 4])]
)
def test_pruning_drops_occluded_neighbours(relaxation, kept):
    graph = ProximityGraph(
        unit_vectors_from_angles(0, 10, 12, -30, 100),
        np.full((5, 4), -1),
        np.array([0]),
    )
    graph.prune(
        np.array([0]),
        np.array([[4, 3, -1, 2, 1]]),
        GraphSettings(degree=4, relaxation=relaxation),
    )
    assert [edge for edge in graph.edges[0] if edge >= 0] == kept


def test_all_nodes_are_reachable_in_low_degree_graph():
    vectors = np.random.default_rng(0).normal(size=(300, 16))
    graph = ProximityGraph.build(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        GraphSettings(degree=2),
    )
    assert sorted(graph.search(graph.vectors[:1], beam=300)[0]) == list(range(300))


def test_recall_when_a_third_of_vectors_are_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 48_000)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6_000, 32)) * rng.uniform(0.1, 10, (6_000, 1))
    vectors[::3] = (
        vectors[1] / np.linalg.norm(vectors[1]) + rng.normal(size=(2_000, 32)) / 200
    )
    embeddings = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings)
    queries = embeddings.where("vec_id % 20 = 0")

    assert sorted(
        vec_id for row in index.select("vec_ids").collect() for vec_id in row.vec_ids
    ) == list(range(6_000))
    exact = search_exhaustively(index, queries)
    assert_rows_equal(exact, reference_neighbours(vectors, range(0, 6_000, 20), k=5))
    assert recall(search_index(index, queries), exact) >= 0.95


def test_quadrupling_graph_size_roughly_doubles_node_visits():
    vectors = np.random.default_rng(2).normal(size=(32_100, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries, visits = vectors[-100:], []
    for size in (8_000, 32_000):
        graph = ProximityGraph.build(vectors[:size], GraphSettings())
        graph.visits = 0
        approx, exact = graph.search(queries, default_beam_width(size)), np.argsort(
            -queries @ vectors[:size].T
        )
        assert (
            np.mean(
                [
                    np.isin(exact_ids[:5], approx_ids[:5])
                    for exact_ids, approx_ids in zip(exact, approx)
                ]
            )
            >= 0.95
        )
        visits.append(graph.visits / len(queries))
    assert visits[1] < 2.5 * visits[0] and visits[1] < 32_000 / 8


def test_index_is_sharded_by_byte_size_and_queries_are_batched(spark):
    embeddings = make_embeddings_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(640, 4)).tolist())
    )
    index = build_index(embeddings, shard_bytes=64 * 256)
    visits = spark.sparkContext.accumulator(0)
    assert (
        index.select("shard").distinct().count()
        == neighbours._build_query_blocks(embeddings, 1).count()
        == 10
    )
    assert len(search_index(index, embeddings, visits=visits).collect()) == 5 * 640
    assert 5 * 640 < visits.value <= 640**2


def test_job_has_high_recall_on_sample_data(spark, sample_folder):
    embeddings = jobs.read_table(spark, sample_folder, "embeddings")
    exact = search_exhaustively(
        build_index(embeddings), embeddings.where("vec_id % 50 = 0")
    )
    approx = jobs.nearest_embeddings(spark, sample_folder)
    assert approx.count() == exact.count() > 0 and recall(approx, exact) >= 0.98


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    duplicates = [(vec_id, [3.0, 4.0]) for vec_id in range(100, 160)]
    other_dim_rows = [
        (20, [1.0, 0.0, 0.0]),
        (21, [0.0, 1e300, 0.0]),
        (22, [-1e-300, 0.0, 0.0]),
        (30, [1.0]),
    ]
    embeddings = make_embeddings_df(
        spark,
        [
            *enumerate(invalid_vectors),
            *duplicates,
            duplicates[0],
            (None, [3.0, 4.0]),
            *other_dim_rows,
        ],
    )
    queries = embeddings.where("vec_id is null or vec_id <= 20 or vec_id in (30, 101)")
    assert_rows_equal(
        search_index(build_index(embeddings), queries, k=3),
        [
            (101, 1, 100, 1.0),
            (101, 2, 102, 1.0),
            (101, 3, 103, 1.0),
            (20, 1, 21, 0.0),
            (20, 2, 22, -1.0),
        ],
    )


def test_empty_index_returns_no_results(spark):
    actual = search_index(
        build_index(make_embeddings_df(spark, [])),
        make_embeddings_df(spark, [(1, [1.0])]),
    )
    assert actual.isEmpty() and recall(actual, actual) == 1
