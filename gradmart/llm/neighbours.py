"""Approximate nearest neighbour search by cosine similarity, using one proximity graph per shard.

Vectors are hash-partitioned by id, so shards stay balanced regardless of how the vectors cluster. The number of nodes
a search visits grows roughly with the square root of the shard size, so shards are as large as task memory allows.
Queries are packed into blocks that are replicated to every shard. Beam search generates candidates per shard, these
are reranked by exact score, and the top results across shards are kept. Each task holds one shard and one block.
"""

from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradmart.llm.arrays import (
    lists_to_matrix,
    matrix_to_lists,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)
from gradmart.llm.proximity_graph import (
    SEARCH_BATCH_SIZE,
    GraphSettings,
    ProximityGraph,
)
from gradmart.llm.staging import keep
from gradmart.sources.shipping import ship_library

# Target stored sizes of an index shard and a query block. A task needs about six times the shard size in memory.
SHARD_BYTES = 96 << 20
BLOCK_BYTES = 16 << 20
MIN_SHARDS = 4
# The default beam width gives a recall above 0.9 even on vectors with 64 independent components.
BEAM_WIDTH_FACTOR = 0.75
MIN_BEAM_WIDTH = 64

# Storage overhead per node for its edges and ids, excluding the vector.
_NODE_OVERHEAD_BYTES = 224
_QUERY_BLOCK_SCHEMA = "dimensions int, block int, query_ids binary, points binary"
_NODE_SCHEMA = "dimensions int, shard int, node int, vec_ids array<long>, vector array<double>, edges array<int>, entry boolean"


def build_index(
    embeddings: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build and store a graph index from `vec_id` and `embedding`: one row per node, with its `vec_ids` and `edges`.

    Identical vectors in a shard share one node, so duplicates use no edges. Rows with a null id are dropped, as are
    vectors that are null, empty, all zero or contain a null or non-finite value. Duplicate ids keep the maximum vector.
    Only vectors of the same dimension are compared. Other columns are ignored, and empty input gives an empty index.
    """

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        vectors, node_ids = np.unique(
            lists_to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        graph = ProximityGraph.build(_l2_normalize(vectors), settings)
        num_nodes = len(vectors)
        vec_ids = rows["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
        return pa.table(
            {
                "dimensions": pa.repeat(key[0], num_nodes),
                "shard": pa.repeat(key[1], num_nodes),
                "node": np.arange(num_nodes, dtype=np.int32),
                "vec_ids": to_lists(vec_ids, lengths_to_offsets(np.bincount(node_ids))),
                "vector": matrix_to_lists(vectors),
                "edges": matrix_to_lists(graph.edges),
                "entry": np.isin(np.arange(num_nodes), graph.entries),
            }
        )

    ship_library(embeddings.sparkSession)
    num_shards = max(MIN_SHARDS, ceil(_estimate_size_bytes(embeddings) / shard_bytes))
    sharded = _clean_embeddings(embeddings).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    )
    graphs = (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("dimensions", "shard")
        .applyInArrow(build_shard, _NODE_SCHEMA)
    )
    return keep(graphs, "vector-index")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam: int | None = None,
    visits: Accumulator | None = None,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries have `vec_id` and `embedding`, and are cleaned as in `build_index`. Rows with the query's own id are
    excluded. `score` is the double-precision cosine similarity of the original vectors, and ties go to the smaller id.
    If there are fewer than `k` candidates, all are returned. A wider `beam` improves recall; the default grows with
    the shard size. `visits` accumulates the number of distance computations, including those of re-executed tasks.
    """

    def make_searcher(nodes: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        vectors = _l2_normalize(lists_to_matrix(nodes["vector"]))
        edges = lists_to_matrix(nodes["edges"])
        graph = ProximityGraph(
            vectors, edges, np.flatnonzero(nodes["entry"].to_numpy())
        )
        beam_width = max(beam or default_beam_width(nodes.num_rows), k + 1)

        def find_candidates(query_vectors: np.ndarray) -> np.ndarray:
            visits_before = graph.visits
            candidates = graph.search(query_vectors, beam_width)
            if visits is not None:
                visits.add(graph.visits - visits_before)
            return candidates

        return find_candidates

    return _search(index, queries, k, make_searcher)


def default_beam_width(num_nodes: int) -> int:
    return max(MIN_BEAM_WIDTH, ceil(BEAM_WIDTH_FACTOR * sqrt(num_nodes)))


def search_exhaustively(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Run a brute-force version of `search_index` against every vector, giving the ground truth for recall."""

    def make_searcher(nodes: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        vectors = _l2_normalize(lists_to_matrix(nodes["vector"]))

        def find_candidates(query_vectors: np.ndarray) -> np.ndarray:
            similarities = query_vectors @ vectors.T
            kth = -min(k + 1, len(vectors))
            cutoff = np.partition(similarities, kth, axis=1)[:, kth, None]
            return np.where(similarities >= cutoff - 1e-12, np.arange(len(vectors)), -1)

        return find_candidates

    return _search(index, queries, k, make_searcher)


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if there are no true neighbours."""
    hits = ground_truth.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    (hit_rate,) = hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()
    return hit_rate


def _search(
    index: DataFrame, queries: DataFrame, k: int, make_searcher: Callable
) -> DataFrame:
    def search_shard(nodes: pa.Table, query_batches: pa.Table) -> pa.Table:
        results = [
            pa.table(
                {
                    "query_id": np.empty(0, np.int64),
                    "vec_id": np.empty(0, np.int64),
                    "score": np.empty(0),
                }
            )
        ]
        if nodes.num_rows and query_batches.num_rows:
            nodes = nodes.sort_by("node")
            find_candidates = make_searcher(nodes)
            ids = nodes["vec_ids"].combine_chunks()
            vectors = _rescale_vectors(lists_to_matrix(nodes["vector"]))
            for packed_ids, packed_points in zip(
                query_batches["query_ids"], query_batches["points"]
            ):
                query_ids = np.frombuffer(packed_ids.as_py(), np.int64)
                points = np.frombuffer(packed_points.as_py()).reshape(
                    len(query_ids), -1
                )
                results.append(
                    _rerank_top_k(
                        query_ids,
                        points,
                        find_candidates(_l2_normalize(points)),
                        vectors,
                        ids,
                        k,
                    )
                )
        return pa.concat_tables(results)

    def group_by_cell(df: DataFrame):
        cells = df.withColumn("cell", F.col("shard") * num_blocks + F.col("block"))
        return cells.repartitionById(num_shards * num_blocks, "cell").groupBy(
            "cell", "dimensions"
        )

    ship_library(index.sparkSession)
    num_shards = 1 + index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    num_blocks = max(1, ceil(_estimate_size_bytes(queries) / BLOCK_BYTES))
    nodes = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    query_batches = _build_query_blocks(queries, num_blocks).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    candidates = (
        group_by_cell(nodes)
        .cogroup(group_by_cell(query_batches))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _build_query_blocks(queries: DataFrame, num_blocks: int) -> DataFrame:
    """Hash-partition the queries into blocks, serializing each search batch into one row."""

    def serialize_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        batches = rows.sort_by("vec_id").combine_chunks().to_batches(SEARCH_BATCH_SIZE)
        return pa.table(
            {
                "dimensions": pa.repeat(key[0], len(batches)),
                "block": pa.repeat(key[1], len(batches)),
                "query_ids": [
                    batch["vec_id"].to_numpy().tobytes() for batch in batches
                ],
                "points": [
                    lists_to_matrix(batch["vector"]).tobytes() for batch in batches
                ],
            }
        )

    queries_with_block = _clean_embeddings(queries).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    )
    return queries_with_block.groupBy("dimensions", "block").applyInArrow(
        serialize_block, _QUERY_BLOCK_SCHEMA
    )


def _estimate_size_bytes(embeddings: DataFrame) -> int:
    (size,) = embeddings.agg(
        F.sum(8 * F.array_size("embedding").cast("long") + _NODE_OVERHEAD_BYTES)
    ).first()
    return size or 0


def _rerank_top_k(
    query_ids: np.ndarray,
    points: np.ndarray,
    candidates: np.ndarray,
    vectors: np.ndarray,
    ids: pa.ListArray,
    k: int,
) -> pa.Table:
    """Rerank the candidate nodes by exact cosine similarity and return the top `k` rows per query."""
    query, column = np.nonzero(candidates >= 0)
    node = candidates[query, column]
    left = _rescale_vectors(points)[query]
    right = vectors[node]
    score = _row_dot_products(left, right) / (
        np.sqrt(_row_dot_products(left, left))
        * np.sqrt(_row_dot_products(right, right))
    )

    # A node's ids are sorted and ties go to the smaller id, so only its first k, excluding the query's own, can qualify.
    offsets = ids.offsets.to_numpy()
    id_counts = np.minimum(np.diff(offsets)[node], k + 1)
    vec_id = ids.values.to_numpy()[concat_ranges(offsets[node], id_counts)]
    query = np.repeat(query, id_counts)
    score = np.repeat(score, id_counts)
    order = np.lexsort((vec_id, -score, query))
    order = order[vec_id[order] != query_ids[query[order]]]
    order = order[concat_ranges(0, np.bincount(query[order])) < k]
    return pa.table(
        {
            "query_id": query_ids[query[order]],
            "vec_id": vec_id[order],
            "score": score[order],
        }
    )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    df = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return (
        df.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring, preserving cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
