"""Distances between 2-D points and a small set of centroids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(x: Column, y: Column, cx: float | Column, cy: float | Column) -> Column:
    """(x - cx)^2 + (y - cy)^2."""
    dx = x - cx
    dy = y - cy
    return dx * dx + dy * dy


def euclidean(x: Column, y: Column, cx: float | Column, cy: float | Column) -> Column:
    """sqrt((x - cx)^2 + (y - cy)^2)."""
    return F.sqrt(squared_distance(x, y, cx, cy))


def nearest_of(x: Column, y: Column, centroids: Sequence[tuple[int, float, float]]) -> Column:
    """Struct (distance, cid) of the nearest centroid, ties to the smallest cid.

    ``centroids`` is the driver-side list of ``(cid, cx, cy)``; its size is
    the number of clusters, so it is embedded in the plan as literals and
    every point is scored in one narrow projection with no shuffle.
    Structs compare field by field, so ``least`` takes the smallest distance
    and then the smallest cid.
    """
    if not centroids:
        return F.lit(None).cast("struct<distance:double,cid:bigint>")
    candidates = [
        F.struct(euclidean(x, y, F.lit(float(cx)), F.lit(float(cy))).alias("distance"), F.lit(int(cid)).cast("bigint").alias("cid"))
        for cid, cx, cy in centroids
    ]
    if len(candidates) == 1:
        return candidates[0]
    return F.least(*candidates)
