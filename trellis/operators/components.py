"""Connected components of an undirected graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.sources.stages import checkpoint


def _settled(pairs: DataFrame) -> bool:
    """Whether every u of ``pairs`` (u, v) has a single v, and that hangs below no other vertex."""
    ends = pairs.select(F.col("u").alias("id"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(pairs.select(F.col("v").alias("id"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    places = ends.groupBy("id").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return places.agg(F.count_if(F.col("below") + F.col("above") > 1)).first()[0] == 0


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """(id, component) for every vertex of a link, component being the smallest id reachable.

    Each round hangs the neighbours of every vertex below its smallest
    neighbour, first those with larger ids and then the others, so a chain of
    any length shrinks to a star in a number of rounds that grows with its
    logarithm.  The job is done as soon as only stars are left.  Links with a
    null end and self-loops join nothing, repeated links count once, and an
    empty table gives an empty result.  Only grouped minima and joins are used,
    and every round is stored, so the lineage stays one round deep.
    """
    pairs = (
        edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") > F.col("v")))
        .distinct()
    )
    pairs = checkpoint(pairs, "components")
    while not _settled(pairs):
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # The minima are stored before they are joined: as a plain table they let Spark split the rows of a large star's centre.
        low = checkpoint(both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low")), "components-low")
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = checkpoint(large, "components-large")
        low = checkpoint(large.groupBy("u").agg(F.min("v").alias("low")), "components-low")
        small = large.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = checkpoint(small.unionByName(low.withColumnRenamed("low", "v")).distinct(), "components")
    members = pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)


def with_links(components: DataFrame, links: DataFrame, left: str, right: str) -> DataFrame:
    """``components`` (id, component), as :func:`connected_components` gives them, once ``links`` are added.

    Only the components that the new links join are worked out, not all earlier links again.
    """
    if links.isEmpty():
        return components
    ends = links.select(left, right)
    for end in (left, right):
        ends = ends.join(components.toDF(end, "root"), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    joined = checkpoint(connected_components(ends, left, right), "components-joined")
    moved = components.join(joined.toDF("component", "root"), "component", "left").select("id", F.coalesce("root", "component").alias("component"))
    return checkpoint(moved.unionByName(joined.join(components, "id", "left_anti")), "components")
