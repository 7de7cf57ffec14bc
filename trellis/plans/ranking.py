"""PageRank over the edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trellis.operators.pagerank import pagerank as _pagerank
from trellis.sources.tables import read_table


def pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pagerank(read_table(spark, base_dir, "edges"), rounds=20, damping=0.85)


def _pagerank_sql(rounds: int, damping: float) -> str:
    """SQL unrolling the rounds; r<k> holds the ranks after round k."""
    parts = [
        "e AS (SELECT src, dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL)",
        "v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)",
        "w AS (SELECT src, count(*) AS out FROM e GROUP BY src)",
        "n AS (SELECT count(*) AS n FROM v)",
        "r0 AS MATERIALIZED (SELECT id, 1.0 / (SELECT n FROM n) AS rank FROM v)",
    ]
    for k in range(1, rounds + 1):
        parts.append(
            f"r{k} AS MATERIALIZED (SELECT v.id, {1 - damping} / (SELECT n FROM n) + {damping} * ("
            f"coalesce(c.s, 0) + (SELECT coalesce(sum(rank), 0) FROM r{k - 1} WHERE id NOT IN (SELECT src FROM w)) / (SELECT n FROM n)) AS rank "
            f"FROM v LEFT JOIN (SELECT e.dst, sum(r.rank / w.out) AS s FROM e JOIN r{k - 1} r ON e.src = r.id JOIN w ON w.src = e.src GROUP BY e.dst) c "
            f"ON v.id = c.dst)"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT id, rank FROM r{rounds}"


PAGERANK_SQL = _pagerank_sql(20, 0.85)
