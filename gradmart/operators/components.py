"""Connected components using alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never increases, and each iteration shortens a path by a constant factor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.operators.joins import lookup
from gradmart.operators.rows import explode_entries
from gradmart.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, identified by the component's minimum node.

    The minimum node of each component is omitted from the result.
    """
    src_col, dst_col = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges_df = materialize(
        edges_df.where(F.col("high") != F.col("low")).distinct(), "links"
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _small_star(_large_star(edges_df), probe=edges_df), "links"
        )
    return edges_df.toDF("node", "component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's minimum neighbour, if smaller."""
    min_neighbours_df = edges_df.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return lookup(edges_df, min_neighbours_df, ["low"], probe=edges_df).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame, probe: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = lookup(edges_df, min_neighbours_df, ["high"], probe)
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = [
        {"node": F.col(endpoint), "is_high": F.lit(endpoint == "high")}
        for endpoint in ("high", "low")
    ]
    has_extra_edges = (F.bool_or("is_high") & (F.count("*") > 1)).alias("tangled")
    return (
        explode_entries(edges_df, [], endpoints)
        .groupBy("node")
        .agg(has_extra_edges)
        .where("tangled")
        .isEmpty()
    )
