"""Weighted 2D k-means with caller-supplied initial centroids, which MLlib's implementation does not accept."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


class Centroid(NamedTuple):
    x: float
    y: float
    points: int = 0
    weight: int = 0


def k_means(
    points: DataFrame, centroids: Sequence[Centroid], iterations: int
) -> list[Centroid]:
    """Fit ``centroids`` to materialized points (``x``, ``y``, ``weight``); ties go to the lowest centroid index.

    Each iteration is one scan that returns one row per centroid. An empty cluster keeps its centroid.
    With decimal coordinates the sums are exact, so the result does not depend on partitioning and the
    loop can stop early on convergence.
    """
    centroids = list(centroids)
    for _ in range(iterations if centroids else 0):
        previous, centroids = centroids, _update_centroids(points, centroids)
        if all(
            (old.x, old.y) == (new.x, new.y) for old, new in zip(previous, centroids)
        ):
            break
    return centroids


def _update_centroids(points: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    centroid_structs = ", ".join(
        f"struct({centroid.x!r}D AS x, {centroid.y!r}D AS y)" for centroid in centroids
    )
    squared_distances = f"transform(array({centroid_structs}), c -> (x - c.x) * (x - c.x) + (y - c.y) * (y - c.y))"
    cluster_totals = (
        points.withColumn("distances", expr(squared_distances))
        .groupBy(expr("array_position(distances, array_min(distances)) - 1"))
        .agg(
            expr("sum(x * weight)"),
            expr("sum(y * weight)"),
            F.count("*"),
            F.sum("weight"),
        )
    )
    updated = [Centroid(centroid.x, centroid.y) for centroid in centroids]
    for (
        index,
        weighted_x_sum,
        weighted_y_sum,
        count,
        weight,
    ) in cluster_totals.collect():
        updated[index] = Centroid(
            float(weighted_x_sum / weight),
            float(weighted_y_sum / weight),
            count,
            weight,
        )
    return updated
