"""Clusters of points by density: chains of points with many others near them.

The plane is cut into square cells so small that all points of a cell are near
each other.  A cell with enough points then needs no comparison at all, and a
cluster is a set of cells.  Two cells belong together if any of their dense
points are near; this is settled for ever smaller boxes within them, and single
points are only compared where boxes lie right at the limit.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.operators.components import connected_components
from trellis.operators.skew import repeat, split_keys, spread
from trellis.sources.stages import checkpoint

#: Halvings of a cell down to its smallest boxes, and those between one size of boxes and the next.
HALVINGS, STEP = 6, 2
#: Cells are counted in whole numbers, which a double holds exactly up to here.
FARTHEST = 2.0**45
_CELL = ["cx", "cy"]
_OFFSETS = list(product(range(-2, 3), repeat=2))


def _look_up(frame: DataFrame, table: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Inner join on ``keys``; the rows of ``frame`` that share them spread over several tasks by a hash of ``by``."""
    frame, table = (t.withColumn("key", F.xxhash64(*keys)) for t in (frame, table))
    splits = split_keys(frame, "key")
    return spread(frame, "key", by, splits).join(repeat(table, "key", splits), [*keys, "key", "salt"]).drop("key", "salt")


def _shifted(offsets: list[tuple[int, int]]) -> Column:
    """The cells at ``offsets`` from a row's own."""
    return F.inline(F.array(*[F.struct((F.col("cx") + a).alias("cx"), (F.col("cy") + b).alias("cy")) for a, b in offsets]))


def _near(asked: DataFrame, spots: DataFrame, near: float) -> DataFrame:
    """The rows of ``spots`` near each row (x, y, cx, cy) of ``asked``, with its place as ax and ay."""
    asked = asked.select(F.col("x").alias("ax"), F.col("y").alias("ay"), _shifted(_OFFSETS))
    dx, dy = F.col("ax") - F.col("x"), F.col("ay") - F.col("y")
    return _look_up(spots, asked, _CELL, "x").where(dx * dx + dy * dy <= near)


def _boxes(spots: DataFrame, keys: list[Column]) -> DataFrame:
    """``keys`` and box, the extent of the points that share them."""
    sides = [F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")]
    names = [f"k{n}" for n in range(len(keys))]
    grouped = spots.groupBy(*[k.alias(n) for k, n in zip(keys, names, strict=True)]).agg(*sides)
    return grouped.select(*names, F.struct("x0", "x1", "y0", "y1").alias("box"))


def _distances(a: Column, b: Column) -> tuple[Column, Column]:
    """Squares of the least and the greatest distance that points of two boxes can have."""
    gaps = [F.greatest(b[f"{s}0"] - a[f"{s}1"], a[f"{s}0"] - b[f"{s}1"], F.lit(0.0)) for s in "xy"]
    spans = [F.greatest(b[f"{s}1"] - a[f"{s}0"], a[f"{s}1"] - b[f"{s}0"]) for s in "xy"]
    return tuple(reduce(lambda p, q: p + q, [d * d for d in pair]) for pair in (gaps, spans))


def _linked_cells(dense: DataFrame, cells: DataFrame, near: float) -> DataFrame:
    """(a, b): the cells, named by their smallest point_id, of which any dense points are near each other."""
    ahead = cells.select(F.col("name").alias("a"), F.struct(*_CELL).alias("pa"), F.col("box").alias("ba"), _shifted([o for o in _OFFSETS if o > (0, 0)]))
    pairs = ahead.join(cells, _CELL).select("a", F.col("name").alias("b"), "pa", F.struct(*_CELL).alias("pb"), "ba", F.col("box").alias("bb"))
    least, greatest = _distances(F.col("ba"), F.col("bb"))
    linked = []
    for halvings in range(STEP, HALVINGS + STEP + 1, STEP):
        pairs = checkpoint(pairs.where(least <= near).withColumn("sure", greatest <= near), "density-pairs")
        linked.append(pairs.where("sure").select("a", "b").distinct())
        unsure = pairs.join(linked[-1], ["a", "b"], "left_anti")
        if unsure.isEmpty():
            break
        # Smaller boxes within each pair left; the smallest are followed by the points themselves.
        size = lambda done: [F.shiftright(c, HALVINGS - done) for c in ("fx", "fy")]
        inner = size(halvings) if halvings <= HALVINGS else [F.col("x"), F.col("y")]
        boxes = checkpoint(_boxes(dense, [*size(halvings - STEP), *inner]), "density-boxes")
        place = lambda x, y: F.struct(F.col(x).alias("cx"), F.col(y).alias("cy"))
        boxes = boxes.select(place("k0", "k1").alias("within"), place("k2", "k3").alias("p"), "box")
        pairs = unsure.select("a", "b", F.col("pa").alias("within"), "pb").join(boxes, "within")
        pairs = pairs.select("a", "b", F.col("p").alias("pa"), F.col("box").alias("ba"), F.col("pb").alias("within")).join(boxes, "within")
        pairs = pairs.select("a", "b", "pa", F.col("p").alias("pb"), "ba", F.col("box").alias("bb"))
    else:
        linked.append(pairs.where(greatest <= near).select("a", "b").distinct())
    return reduce(DataFrame.unionByName, linked)


def density_clusters(points: DataFrame, near: float, least: int) -> DataFrame:
    """(point_id, dense, cluster) of every point of ``points`` (point_id, x, y).

    Two points are near when the square of their distance is at most ``near``,
    and a point is dense with at least ``least`` points near it, itself
    included.  Chains of dense points, each near the next, form a cluster, named
    by its smallest point_id.  Any other point joins the smallest cluster with a
    dense point near it, or none: its cluster is null.

    Points with a null, NaN or infinite coordinate are left out, repeated places
    hold separate points, and an empty table gives an empty result.  Coordinates
    of more than about 10**11 distances are an error.
    """
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) for c in ("x", "y")]
    # Adding 0 turns -0.0 into 0.0.
    points = points.where(finite[0] & finite[1]).select("point_id", (F.col("x") + 0.0).alias("x"), (F.col("y") + 0.0).alias("y"))
    # The diagonal of a cell is 0.7 * sqrt(2) = 0.99 of the distance.
    smallest = 0.7 * near**0.5 / 2**HALVINGS
    far = F.raise_error(F.lit("a coordinate is too large for the distance"))
    fine = [F.when(F.abs(c) / smallest < FARTHEST, F.floor(F.col(c) / smallest)).otherwise(far.cast("bigint")).alias(f"f{c}") for c in ("x", "y")]
    spots = points.groupBy("x", "y").agg(F.count("*").alias("n"), F.min("point_id").alias("first")).select("*", *fine)
    spots = checkpoint(spots.select("*", *[F.shiftright(f"f{c}", HALVINGS).alias(f"c{c}") for c in ("x", "y")]), "density-spots")

    full = spots.groupBy(*_CELL).agg((F.sum("n") >= least).alias("dense"))
    spots = checkpoint(_look_up(spots, full, _CELL, "x"), "density-spots")
    few = spots.where("not dense").drop("dense")
    around = _near(few, spots, near).groupBy(F.col("ax").alias("x"), F.col("ay").alias("y")).agg((F.sum("n") >= least).alias("dense"))
    spots = checkpoint(spots.where("dense").unionByName(few.join(around, ["x", "y"])), "density-spots")

    dense, others = spots.where("dense"), spots.where("not dense")
    names = dense.groupBy(*_CELL).agg(F.min("first").alias("name"))
    cells = checkpoint(names.join(_boxes(dense, [F.col("cx"), F.col("cy")]).toDF("cx", "cy", "box"), _CELL), "density-cells")
    joined = connected_components(_linked_cells(dense, cells, near), "a", "b").withColumnRenamed("id", "name")
    clusters = cells.join(joined, "name", "left").select("cx", "cy", F.coalesce("component", "name").alias("cluster"))
    dense = checkpoint(_look_up(dense, clusters, _CELL, "x").select("x", "y", "cx", "cy", "dense", "cluster"), "density-clusters")
    beside = _near(others, dense, near).groupBy(F.col("ax").alias("x"), F.col("ay").alias("y")).agg(F.min("cluster").alias("cluster"))
    found = dense.select("x", "y", "dense", "cluster").unionByName(others.join(beside, ["x", "y"], "left").select("x", "y", "dense", "cluster"))
    return _look_up(points, found, ["x", "y"], "point_id").select("point_id", "dense", "cluster")
