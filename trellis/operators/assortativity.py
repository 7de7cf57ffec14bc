"""Degree assortativity: do vertices with many out-edges point to others like them?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.operators.skew import salt_edges
from trellis.sources.stages import checkpoint


def degree_assortativity(edges: DataFrame) -> DataFrame:
    """One row (edges, assortativity): the correlation of the out-degrees at both ends of every edge.

    Only rows with both ends count, repeated ones each time.  The correlation
    is null without edges, or when the degrees at one end are all the same.

    Every sum over edges is taken over vertices instead: each holds its
    out-degree ``d``, its in-degree ``c`` and the sum ``s`` of the out-degrees
    that point to it.  So degrees are looked up along the edges only once, and
    deviations from the means are summed, which keeps the digits.
    """
    both = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    pairs = checkpoint(both.groupBy("src", "dst").agg(F.count("*").cast("double").alias("w")), "assortativity-pairs")
    out = pairs.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("d"))
    salted = salt_edges(pairs, weight="w")
    try:
        into = salted.join(out).groupBy(F.col("dst").alias("id")).agg(F.sum("w").alias("c"), F.sum(F.col("w") * F.col("d")).alias("s"))
        vertices = checkpoint(out.join(into, "id", "full").na.fill(0.0, ["d", "c", "s"]), "assortativity-vertices")
    finally:
        salted.release()
    d, c, s = F.col("d"), F.col("c"), F.col("s")
    n, at_source, at_target = vertices.agg(F.sum(d), F.sum(d * d), F.sum(c * d)).first()
    source_mean, target_mean = (at_source / n, at_target / n) if n else (0.0, 0.0)
    sums = vertices.agg(
        F.coalesce(F.sum(d), F.lit(0.0)).cast("bigint").alias("edges"),
        F.sum(d * (d - source_mean) ** 2).alias("source_spread"),
        F.sum(c * (d - target_mean) ** 2).alias("target_spread"),
        F.sum((d - target_mean) * (s - c * source_mean)).alias("common"),
    )
    varied = (F.col("source_spread") > 0) & (F.col("target_spread") > 0)
    correlation = F.col("common") / (F.sqrt("source_spread") * F.sqrt("target_spread"))
    return sums.select("edges", F.when(varied, correlation).alias("assortativity"))
