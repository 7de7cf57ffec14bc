"""Adjacency-list jobs: flattening, grouping, merging repeated lines and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trellis.config import work_dir
from trellis.operators import adjacency as A
from trellis.sources import commits
from trellis.sources.tables import read_table


def _adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "adjacency")


def merge_lines_into(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of adjacency lines into the keyed table stored at ``table_dir``.

    Each merge commits a new write-once version (``v<n>``) computed from the
    last committed one, so a failed merge leaves the previous version current.
    """
    versions = sorted(int(n[1:]) for n in commits.committed_names(spark, table_dir) if n.startswith("v"))
    current = spark.read.parquet(commits.committed(spark, table_dir, f"v{versions[-1]}")) if versions else None
    path = commits.commit(A.upsert_lines(current, batch), table_dir, f"v{(versions[-1] + 1) if versions else 0}")
    return spark.read.parquet(path)


def adjacency_to_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.adjacency_to_edges(_adjacency(spark, base_dir))


def edges_to_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.edges_to_adjacency(read_table(spark, base_dir, "edges"))


def adjacency_merge_repeated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged vertices written as a table keyed by id and read back."""
    path = work_dir(spark, "adjacency_merged")
    A.merge_repeated(_adjacency(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def adjacency_last_line_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """All adjacency lines merged, as one batch, into a new keyed table."""
    return merge_lines_into(spark, work_dir(spark, "adjacency_upserts"), _adjacency(spark, base_dir))


def undeclared_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.undeclared_targets(_adjacency(spark, base_dir))


def adjacency_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.quality_report(_adjacency(spark, base_dir))


ADJACENCY_TO_EDGES_SQL = "SELECT id AS src, n AS dst FROM (SELECT id, unnest(adjacent) AS n FROM adjacency) WHERE n IS NOT NULL"
EDGES_TO_ADJACENCY_SQL = """
SELECT src AS id, list_sort(coalesce(list(dst) FILTER (WHERE dst IS NOT NULL), [])) AS adjacent
FROM edges WHERE src IS NOT NULL GROUP BY src
"""
ADJACENCY_MERGE_REPEATED_SQL = """
SELECT id, coalesce(flatten(list(list_filter(adjacent, lambda x: x IS NOT NULL) ORDER BY file, line_no)), []) AS adjacent,
       count(*) AS lines
FROM adjacency GROUP BY id
"""
ADJACENCY_LAST_LINE_WINS_SQL = """
SELECT id, list_filter(adjacent, lambda x: x IS NOT NULL) AS adjacent, file, line_no FROM adjacency
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY len(list_filter(adjacent, lambda x: x IS NOT NULL)) > 0 DESC, file DESC, line_no DESC) = 1
"""
UNDECLARED_TARGETS_SQL = """
SELECT n AS id, count(*) AS refs FROM (SELECT unnest(adjacent) AS n FROM adjacency)
WHERE n IS NOT NULL AND n NOT IN (SELECT id FROM adjacency) GROUP BY n
"""
ADJACENCY_QUALITY_REPORT_SQL = """
WITH ids AS (SELECT id, count(*) AS c FROM adjacency GROUP BY id),
lines AS (
  SELECT a.file, a.id, a.adjacent, ids.c,
         len(list_filter(a.adjacent, lambda x: x IS NOT NULL)) AS entries,
         len(a.adjacent) - len(list_filter(a.adjacent, lambda x: x IS NOT NULL)) AS null_entries,
         len(list_filter(a.adjacent, lambda x: x = a.id)) AS self_loops
  FROM adjacency a JOIN ids USING (id)
),
und AS (
  SELECT file, count(*) AS undeclared_entries FROM (SELECT file, unnest(adjacent) AS n FROM adjacency)
  WHERE n IS NOT NULL AND n NOT IN (SELECT id FROM ids) GROUP BY file
)
SELECT l.file, count(*) AS lines, count(*) FILTER (WHERE entries = 0) AS empty_lists,
       CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(null_entries) AS BIGINT) AS null_entries,
       CAST(sum(self_loops) AS BIGINT) AS self_loops,
       CAST(coalesce(any_value(und.undeclared_entries), 0) AS BIGINT) AS undeclared_entries,
       count(*) FILTER (WHERE c > 1) AS repeated_id_lines
FROM lines l LEFT JOIN und USING (file) GROUP BY l.file
"""
