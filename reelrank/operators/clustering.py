"""Engagement segmentation: k-means clustering on log-transformed views, likes and dislikes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    get,
    lit,
    log1p,
    sqrt,
    when,
)

from reelrank.functions.ranking import truncating_divide
from reelrank.operators.ordering import add_global_row_number
from reelrank.operators.regression import has_valid_counters
from reelrank.sources.schemas import RANKING_COUNTER_COLUMNS
from reelrank.sources.scratch import checkpointed

Point = Sequence[float]

_FEATURE_COLUMNS = ("views", "likes", "dislikes")


def cluster_by_engagement(
    videos: DataFrame, n_clusters: int = 8, tolerance: float = 0.02
) -> DataFrame:
    """Return each video's ``segment``, numbered by ascending views, and its ``distance`` from the segment mean.

    Lloyd's algorithm is initialised from equal-sized quantile buckets of views and can only improve on
    them. Unlike random initialisation, this is deterministic and never worse than the quantile baseline.
    It converges when the fraction of videos that would be reassigned is at most ``tolerance``.
    """
    features = videos.filter(has_valid_counters()).select(
        "video_id",
        "stats_views",
        *(
            log1p(counter).alias(feature)
            for counter, feature in zip(
                RANKING_COUNTER_COLUMNS, _FEATURE_COLUMNS, strict=True
            )
        ),
    )
    points = add_global_row_number(features, ["stats_views", "video_id"])
    quantile_bucket = truncating_divide((col("place") - 1) * n_clusters, col("total"))
    initial_centroids = [
        cluster.mean
        for cluster in _summarize_clusters(
            points.withColumn("count", lit(1)), quantile_bucket
        )
    ]
    # Most videos have small counters, so a large catalogue has far fewer distinct points than videos.
    weighted_points = checkpointed(points.groupBy(*_FEATURE_COLUMNS).count())
    origin = [[0.0] * len(_FEATURE_COLUMNS)]
    centroids, means = (
        _run_kmeans(weighted_points, initial_centroids, n_clusters, tolerance)
        if initial_centroids
        else (origin, origin)
    )

    labels_by_views = sorted(range(len(means)), key=means.__getitem__)
    segment_ids = lit([labels_by_views.index(label) for label in range(len(means))])
    return points.withColumn("label", _nearest_centroid(centroids)).select(
        "video_id",
        get(segment_ids, "label").alias("segment"),
        sqrt(get(_squared_distances(means), "label")).alias("distance"),
    )


def _run_kmeans(
    points: DataFrame, centroids: list[Point], n_clusters: int, tolerance: float
) -> tuple[list[Point], list[Point]]:
    """Run Lloyd's algorithm. Return the centroids used for the final assignment and the resulting cluster means."""
    clusters = _summarize_clusters(points, _nearest_centroid(centroids))
    max_reassignments = tolerance * sum(cluster.size for cluster in clusters)
    visited = []
    # Every iteration lowers the sum of squared distances, so only rounding errors can cause a cycle.
    while centroids not in visited:
        visited.append(centroids)
        centroids, means = [centroids[cluster.label] for cluster in clusters], [
            cluster.mean for cluster in clusters
        ]
        new_seeds = _reseed_empty_clusters(
            points, centroids, n_clusters - len(centroids)
        )
        clusters = _summarize_clusters(
            points, _nearest_centroid(means + new_seeds), _nearest_centroid(centroids)
        )
        if (
            not new_seeds
            and sum(cluster.moved for cluster in clusters) <= max_reassignments
        ):
            return centroids, means
        centroids = means + new_seeds
    raise ArithmeticError(
        f"the segments go round in a circle without settling to within {tolerance}"
    )


def _squared_distances(centroids: list[Point]) -> Column:
    distance_exprs = (
        " + ".join(
            f"({feature} - {coord!r}D) * ({feature} - {coord!r}D)"
            for feature, coord in zip(_FEATURE_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _summarize_clusters(
    points: DataFrame, label: Column, previous_label: Column | None = None
) -> list[Row]:
    """Collect one summary row per non-empty cluster, sorted by ``label``. Only partial aggregates are shuffled."""
    weight = col("count")
    summary = (
        points.withColumn("label", label)
        .groupBy("label")
        .agg(
            F.sum(weight).alias("size"),
            F.sum(when(col("label") != lit(previous_label), weight).otherwise(0)).alias(
                "moved"
            ),
            array(
                *(
                    F.sum(weight * col(feature)) / F.sum(weight)
                    for feature in _FEATURE_COLUMNS
                )
            ).alias("mean"),
        )
    )
    return sorted(summary.collect())


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], n_seeds: int
) -> list[Point]:
    """Return seeds for empty clusters, taking one extreme point from each of the largest splittable clusters."""
    if not n_seeds:
        return []
    point = array(*_FEATURE_COLUMNS)
    extremes = (
        points.groupBy(_nearest_centroid(centroids))
        .agg(F.sum("count"), F.min(point), F.max(point))
        .collect()
    )
    splittable = sorted(
        ((size, high) for _, size, low, high in extremes if low != high), reverse=True
    )
    return [high for _, high in splittable[:n_seeds]]
