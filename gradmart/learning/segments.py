"""Cluster graduates into segments by their competency and teaching ratings."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gradmart.plans.indicators import (
    RATING_SCALE,
    get_indicator_keys,
    compute_mean_scores,
)
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.scratch import checkpoint
from gradmart.sources.store import TableStore
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse

SEGMENT_TABLE = "rating_segments"
SEGMENT_SCHEMA = "segment int, graduates bigint, indicators array<bigint>, mean_profile array<double>"

MAX_ITERATIONS = 20
SEED = 7

Centroids = Sequence[Sequence[float]]


def build_rating_profiles(warehouse: Warehouse) -> tuple[DataFrame, list[int]]:
    """Return a `profile` per graduate with ratings, and its indicator keys. Missing scores are mean-imputed."""
    indicators = get_indicator_keys(warehouse, RATING_SCALE)
    scores_df = checkpoint(compute_mean_scores(warehouse, indicators))
    score_cols = [F.col("scores")[i] for i in range(len(indicators))]
    _, *means = scores_df.agg(F.count("*"), *map(F.avg, score_cols)).first()
    scored_indices = [i for i, mean in enumerate(means) if mean is not None]
    profile = F.array(
        *(F.coalesce(score_cols[i], F.lit(means[i])) for i in scored_indices)
    ).cast("array<double>")
    num_scored = F.size(F.array_compact("scores")).cast("long")
    profiles = scores_df.select(
        "id_alumni", num_scored.alias("indicators_scored"), profile.alias("profile")
    )
    return profiles, [indicators[i] for i in scored_indices]


def rating_segments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    segments: int = 4,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster the profiles with k-means and save each segment's size and mean profile.

    Returns each graduate's segment and squared distance to the segment mean. Training runs for at most `iterations`
    iterations; graduates are assigned to the nearest centroid whether or not it has converged.
    """
    profiles, indicators = build_rating_profiles(open_warehouse(spark, source))
    centroids, summary = [[]], []
    if indicators:
        vectors = profiles.select(array_to_vector("profile").alias("features"))
        fitted_centroids = (
            KMeans(k=segments, maxIter=iterations, seed=SEED)
            .fit(vectors)
            .clusterCenters()
        )
        centroids, summary = fill_empty_segments(
            profiles, [c.tolist() for c in fitted_centroids], segments
        )
    segment_rows = [
        (row.segment, row.graduates, indicators, row.mean_profile) for row in summary
    ]
    with TableStore(spark, target).edit() as transaction:
        transaction.replace(
            SEGMENT_TABLE, create_local_dataframe(spark, segment_rows, SEGMENT_SCHEMA)
        )

    means = {row.segment: row.mean_profile for row in summary}
    distances = _squared_distances(
        [means.get(segment, centroid) for segment, centroid in enumerate(centroids)]
    )
    assigned = _with_nearest_centroid(
        profiles.withColumn("to_means", distances), centroids
    )
    return assigned.select(
        "id_alumni",
        "indicators_scored",
        "segment",
        F.get("to_means", "segment").alias("distance"),
    )


def fill_empty_segments(
    profiles: DataFrame, centroids: Centroids, segments: int
) -> tuple[Centroids, list[Row]]:
    """Reseed empty segments while distinct profiles remain. Return the centroids and each segment's size and mean.

    An unused centroid is moved to the profile farthest from its assigned centroid. A centroid that coincides with a
    profile stays in use, so the loop terminates after at most `segments` moves.
    """
    mean_profile = F.array(
        *(F.avg(F.col("profile")[i]) for i in range(len(centroids[0])))
    )
    aggs = [
        F.count("*").alias("graduates"),
        mean_profile.alias("mean_profile"),
        F.max("to_centre").alias("radius"),
    ]
    while True:
        assigned = _with_nearest_centroid(profiles, centroids)
        summary = assigned.groupBy("segment").agg(*aggs).collect()
        if len(summary) == segments or not any(row.radius for row in summary):
            return centroids, summary
        farthest = assigned.orderBy(F.desc("to_centre"), "profile").first().profile
        centroids = [
            *(centroids[segment] for segment in sorted(row.segment for row in summary)),
            farthest,
        ]


def _with_nearest_centroid(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's index as `segment` and the squared distance to it as `to_centre`."""
    min_distance = F.array_min("to_centres")
    new_columns = {
        "to_centre": min_distance,
        "segment": F.array_position("to_centres", min_distance).cast("int") - 1,
    }
    return profiles.withColumn("to_centres", _squared_distances(centroids)).withColumns(
        new_columns
    )


def _squared_distances(points: Centroids) -> Column:
    """Compute the squared distance from `profile` to each point.

    Uses a pandas UDF because Spark's higher-order array functions are interpreted and much slower.
    """
    matrix = np.array(points)

    @F.pandas_udf("array<double>")
    def compute_distances(profiles: pd.Series) -> pd.Series:
        diffs = np.stack(profiles)[:, np.newaxis] - matrix
        return pd.Series(list((diffs * diffs).sum(axis=2)))

    return compute_distances("profile")
