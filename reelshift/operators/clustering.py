"""K-means with caller-supplied initial cluster assignments, which Spark's KMeans lacks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Point = Sequence[float]


def nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return the index of each row's nearest centroid, breaking ties by lowest index."""
    if len(centroids) < 2:
        return F.lit(0)
    distance_exprs = [
        " + ".join(
            f"pow(`{name}` - double('{coord!r}'), 2)"
            for name, coord in zip(features, centroid)
        )
        for centroid in centroids
    ]
    distances = F.expr(f"array({', '.join(distance_exprs)})")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def refine_centroids(
    points: DataFrame,
    features: Sequence[str],
    initial_cluster: Column,
    *,
    tolerance: float = 0.005,
) -> list[Point]:
    """Run Lloyd's algorithm from the `initial_cluster` assignments and return the centroids.

    `points` must have a `weight` column, so identical points can be collapsed into one row. The sum
    of squared distances never increases, so assigning points to the nearest returned centroid is no
    worse than `initial_cluster`. Each iteration runs one aggregation and collects one row per
    cluster. Iteration stops when the relative improvement falls below `tolerance`.
    """
    means = ", ".join(f"sum(weight * `{name}`) / sum(weight)" for name in features)
    sse = " + ".join(
        f"sum(weight * pow(`{name}`, 2)) - pow(sum(weight * `{name}`), 2) / sum(weight)"
        for name in features
    )
    agg_exprs = F.expr(f"array({means}) AS centre"), F.expr(
        f"greatest({sse}, 0) AS scatter"
    )
    cluster, cost = initial_cluster, float("inf")
    while True:
        cluster_stats = points.groupBy(cluster.alias("group")).agg(*agg_exprs).collect()
        centroids = sorted(row.centre for row in cluster_stats)
        previous_cost = cost
        cost = sum(row.scatter for row in cluster_stats)
        if not cost < previous_cost * (1 - tolerance):
            return centroids
        cluster = nearest_centroid(features, centroids)
