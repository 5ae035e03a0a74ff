"""Find connected components in a document graph, minimizing passes over the edges."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.operators.components import connected_components
from gradmart.sources.shipping import ship_library

LINKS_PER_BLOCK = 1 << 19


def find_clusters(edges: DataFrame) -> DataFrame:
    """Map each `doc_id` to its `component_id`, the smallest ID in its connected component.

    `edges` has `left_id` and `right_id` and should already be materialized. Edges are hash-partitioned into blocks of
    bounded size, and each block is reduced to star graphs with the same connectivity. This shortens the paths for the
    distributed search, which needs one pass per halving of the path length. The document with the smallest ID in each
    component is omitted from the output.
    """
    ship_library(edges.sparkSession)
    num_blocks = max(1, ceil(edges.count() / LINKS_PER_BLOCK))
    bucketed = edges.select(
        "left_id",
        "right_id",
        F.pmod(F.xxhash64("left_id", "right_id"), F.lit(num_blocks)).alias("block"),
    )
    star_edges = bucketed.groupBy("block").applyInArrow(
        _union_find, "doc_id long, least long"
    )
    return connected_components(star_edges).toDF("doc_id", "component_id")


def _union_find(block: pa.Table) -> pa.Table:
    """Run vectorized union-find: link each edge's larger root to the smaller and compress paths until convergence."""
    ids, edges = np.unique(
        np.stack([block["left_id"].to_numpy(), block["right_id"].to_numpy()]),
        return_inverse=True,
    )
    edges = edges.reshape(2, -1)
    parent = np.arange(len(ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.table({"doc_id": ids, "least": ids[parent]})
