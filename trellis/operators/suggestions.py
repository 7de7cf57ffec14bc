"""New neighbours for every vertex: those that most of its present neighbours point to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trellis.operators.matrices import partial_products
from trellis.sources.stages import checkpoint

#: Paths of two hops that one task adds up, on average.
PATHS = 2_000_000
_PARTITIONS = "spark.sql.shuffle.partitions"


def _tasks(ones: DataFrame) -> int:
    """How many tasks share the two-hop paths over the edges ``ones`` (i, j)."""
    into, out = ones.groupBy(F.col("j").alias("k")).agg(F.count("*").alias("into")), ones.groupBy(F.col("i").alias("k")).agg(F.count("*").alias("out"))
    paths = into.join(out, "k").agg(F.sum(F.col("into") * F.col("out"))).first()[0] or 0
    return max(int(ones.sparkSession.conf.get(_PARTITIONS)), -(-paths // PATHS))


def neighbour_suggestions(edges: DataFrame, most: int = 10) -> DataFrame:
    """(id, rank, candidate, shared): up to ``most`` vertices that ``id`` has no edge to yet, for each ``id``.

    shared counts the distinct neighbours of ``id`` that point to the
    candidate; the highest come first, ties by smaller id.  Repeated edges and
    edges with a null end change nothing.  A vertex without candidates has no
    row.

    The two hops are the terms of the adjacency matrix times itself, whose
    hubs are split on both sides.  Terms are added up within each task before
    they move.  The present edges are added to the same sum with a mark, which
    spares a join against them.  There are far more paths than edges, so the
    number of tasks follows that of the paths, which bounds the memory of each.
    """
    ones = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(F.col("src").alias("i"), F.col("dst").alias("j")).distinct()
    ones = checkpoint(ones.withColumn("v", F.lit(1)), "suggestion-edges")
    tasks = _tasks(ones)
    terms = partial_products(ones, ones, tasks).where("i != j").withColumn("present", F.lit(0))
    present = ones.select("i", "j", F.lit(0).alias("v"), F.lit(1).alias("present"))
    paths = terms.unionByName(present).groupBy("i", "j").agg(F.sum("v").alias("shared"), F.max("present").alias("present"))
    best = F.row_number().over(Window.partitionBy("i").orderBy(F.desc("shared"), "j"))
    ranked = paths.where("present = 0").withColumn("rank", best).where(F.col("rank") <= most)
    conf = edges.sparkSession.conf
    before = conf.get(_PARTITIONS)
    conf.set(_PARTITIONS, str(tasks))
    try:
        return checkpoint(ranked.select(F.col("i").alias("id"), "rank", F.col("j").alias("candidate"), "shared"), "suggestions")
    finally:
        conf.set(_PARTITIONS, before)
