"""Reach, distance and walk counts of every vertex, as three sets of message rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators.adjacency import adjacency_to_edges
from trellis.operators.messages import propagate
from trellis.operators.skew import salt_edges
from trellis.sources.stages import checkpoint
from trellis.sources.tables import read_table

ROUNDS = 6


def propagate_with_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vertex: the largest id that reaches it, its steps from the smallest vertex, and the walks that end there.

    All three look back six edges at most.
    """
    adjacency = read_table(spark, base_dir, "adjacency")
    edges = adjacency_to_edges(adjacency)
    vertices = checkpoint(adjacency.select("id").unionByName(edges.select(F.col("dst").alias("id"))).distinct(), "vertices")
    smallest = vertices.agg(F.min("id")).first()[0]
    one = F.lit(1).cast("bigint")
    salted = salt_edges(edges)
    try:
        largest = propagate(vertices.withColumn("value", F.col("id")), salted, ROUNDS, lambda v: v, F.max, F.greatest)
        # least() passes over a null, so the first message replaces it.
        at_start = F.when(F.col("id") == F.lit(smallest), one - 1)
        steps = propagate(vertices.withColumn("value", at_start), salted, ROUNDS, lambda v: v + 1, F.min, F.least)
        walks = propagate(vertices.withColumn("value", one), salted, ROUNDS, lambda v: v, F.sum, lambda old, new: new)
    finally:
        salted.release()
    return largest.toDF("id", "largest").join(steps.toDF("id", "steps"), "id").join(walks.toDF("id", "walks"), "id")


def _rounds_sql(name: str, start: str, send: str, merge: str, update: str) -> str:
    """CTEs ``name0`` to ``name6`` with the values after each round."""
    parts = [f"{name}0 AS MATERIALIZED (SELECT id, CAST({start} AS BIGINT) AS value FROM v)"]
    for k in range(1, ROUNDS + 1):
        parts.append(
            f"{name}{k} AS MATERIALIZED (SELECT o.id, CAST(CASE WHEN m.message IS NULL THEN o.value ELSE {update} END AS BIGINT) AS value "
            f"FROM {name}{k - 1} o LEFT JOIN (SELECT e.dst, {merge}({send}) AS message FROM e JOIN {name}{k - 1} s ON e.src = s.id "
            f"WHERE s.value IS NOT NULL GROUP BY e.dst) m ON o.id = m.dst)"
        )
    return ",\n".join(parts)


PROPAGATE_WITH_RULES_SQL = f"""
WITH e AS (SELECT id AS src, n AS dst FROM (SELECT id, unnest(adjacent) AS n FROM adjacency) WHERE n IS NOT NULL),
v AS (SELECT id FROM adjacency UNION SELECT dst FROM e),
{_rounds_sql("a", "id", "s.value", "max", "greatest(o.value, m.message)")},
{_rounds_sql("b", "CASE WHEN id = (SELECT min(id) FROM v) THEN 0 END", "s.value + 1", "min", "least(o.value, m.message)")},
{_rounds_sql("c", "1", "s.value", "sum", "m.message")}
SELECT a6.id, a6.value AS largest, b6.value AS steps, c6.value AS walks FROM a6 JOIN b6 USING (id) JOIN c6 USING (id)
"""
