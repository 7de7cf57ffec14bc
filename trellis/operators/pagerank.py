"""Damped PageRank as an iterated sparse matrix-vector product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.operators.propagation import edge_ends
from trellis.operators.skew import salt_edges
from trellis.sources.stages import checkpoint


def pagerank(edges: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """(id, rank) after ``rounds`` rounds of r' = (1-d)/N + d * (sum r(u) w(u,v)/w(u) + D/N).

    Every row with both ends is one unit of weight; repeated pairs are
    folded into one weighted edge first.  ``D`` is the rank held by
    vertices without out-edges, spread evenly.  The weighted edges are
    laid out once, partitioned by source with hub sources salted, and the
    rank vector is checkpointed every round so the lineage stays one round
    deep.
    """
    spark = edges.sparkSession
    pairs = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("src", "dst").agg(F.count("*").cast("double").alias("w"))
    )
    pairs = checkpoint(pairs, "pagerank-pairs")
    # Each vertex keeps its out-weight, so the edges need no look-up of their own.
    out_weight = pairs.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("out"))
    vertices = checkpoint(edge_ends(pairs).join(out_weight, "id", "left"), "pagerank-vertices")
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "id BIGINT, rank DOUBLE")
    salted = salt_edges(pairs, weight="w")
    # One zero row per vertex joins the contributions in a single aggregation,
    # so vertices without in-edges keep a row and no join back is needed.
    zero = vertices.select("id", F.lit(0.0).alias("c"), "out")
    try:
        ranks = vertices.withColumn("rank", F.lit(1.0 / n))
        for _ in range(rounds):
            dangling = ranks.where("out is null").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
            contrib = salted.join(ranks.where("out is not null").select("id", (F.col("rank") / F.col("out")).alias("sent"))).select(
                F.col("dst").alias("id"), (F.col("sent") * F.col("w")).alias("c"), F.lit(None).cast("double").alias("out")
            )
            summed = contrib.unionByName(zero).groupBy("id").agg(F.sum("c").alias("c"), F.max("out").alias("out"))
            ranks = checkpoint(
                name="pagerank-ranks",
                df=summed.select(
                    "id", "out",
                    (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("c") + dangling / F.lit(n))).alias("rank"),
                ),
            )
        return ranks.select("id", "rank")
    finally:
        salted.release()
