"""Density clusters against a comparison of all pairs of points."""

import random

import numpy as np
import pytest

from trellis.operators.density import density_clusters

NEAR, LEAST = 0.01, 4


def by_pairs(points):
    ids, x, y = (np.array(c) for c in zip(*sorted(points), strict=True))
    near = [np.flatnonzero((x - a) ** 2 + (y - b) ** 2 <= NEAR) for a, b in zip(x, y, strict=True)]
    dense = [len(own) >= LEAST for own in near]
    cluster = {}
    for start in np.flatnonzero(dense):
        todo = [start] * (start not in cluster)
        while todo:
            at = todo.pop()
            if at not in cluster:
                cluster[at] = int(ids[start])
                todo += [o for o in near[at] if dense[o]]
    joined = lambda at: min((cluster[o] for o in near[at] if dense[o]), default=None)
    return {int(ids[at]): (dense[at], cluster[at] if dense[at] else joined(at)) for at in range(len(ids))}


def scattered(rng):
    """Thin and thick regions on both sides of 0, a place that holds many points, and a chain."""
    places = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(500)] + [(rng.gauss(3, 0.05), rng.gauss(-3, 0.05)) for _ in range(300)]
    return places + [(5.0, 5.0)] * 200 + [(5.05, 5.0)] + [(6 + k * 0.04, 0.0) for k in range(100)]


def columns(rng):
    """Upright rows of points, the next row just within reach or just beyond it."""
    gaps = [0.0999999, 0.1000001, 0.0999, 0.1001, 0.09999, 0.10001]
    return [(sum(gaps[:n]) + 1e-9 * rng.random(), k * 0.0007 + 1e-5 * rng.random()) for n in range(len(gaps) + 1) for k in range(90)]


@pytest.mark.parametrize("shape", [scattered, columns])
def test_clusters_equal_a_comparison_of_all_pairs(spark, shape):
    rng = random.Random(4)
    places = shape(rng)
    ids = rng.sample(range(10_000), len(places))
    points = [(i, x, y) for i, (x, y) in zip(ids, places, strict=True)]
    odd = [(20_000, None, 1.0), (20_001, float("nan"), 1.0), (20_002, 1.0, float("-inf"))]
    got = density_clusters(spark.createDataFrame(points + odd, "point_id BIGINT, x DOUBLE, y DOUBLE"), NEAR, LEAST)
    expected = by_pairs(points)
    assert len({c for _, c in expected.values()}) > 2
    assert {r.point_id: (r.dense, r.cluster) for r in got.collect()} == expected


def test_no_points_and_points_too_far_out(spark):
    frame = spark.createDataFrame([(1, 1e15, 0.0)], "point_id BIGINT, x DOUBLE, y DOUBLE")
    assert density_clusters(frame.limit(0), NEAR, LEAST).count() == 0
    with pytest.raises(Exception, match="too large"):
        density_clusters(frame, NEAR, LEAST)
