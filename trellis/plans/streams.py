"""Streaming queries over the stored tables: each table's files are read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.config import table_path, work_dir
from trellis.operators import kmeans as K
from trellis.sources.tables import CENTROIDS, EDGES, POINTS, SOURCE_LINES, read_table
from trellis.streaming import jobs as J
from trellis.streaming.common import file_stream


def table_stream(spark: SparkSession, base_dir: str, name: str, schema) -> DataFrame:
    """Stream table ``name`` under ``base_dir``, stored as one file or as a folder of part files."""
    # Spark streams a plain path only if it is a folder; a pattern may name a file or a folder.
    return file_stream(spark, table_path(base_dir, name).removesuffix("t") + "[t]", schema)


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    run = work_dir(spark, name)
    return f"{run}/out", f"{run}/checkpoint"


def streaming_degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _folders(spark, "stream_degree_histogram")
    return J.run_degree_histogram(table_stream(spark, base_dir, "edges", EDGES), out, ck)


def streaming_edge_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _folders(spark, "stream_edge_dedup")
    return J.run_edge_dedup(table_stream(spark, base_dir, "edges", EDGES), out, ck)


def daily_edge_arrivals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _folders(spark, "stream_daily_arrivals")
    return J.run_daily_arrivals(table_stream(spark, base_dir, "edges", EDGES), out, ck)


def streaming_out_degree_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _folders(spark, "stream_out_degree")
    return J.run_out_degree_upsert(table_stream(spark, base_dir, "edges", EDGES), out, ck)


def streaming_nearest_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _folders(spark, "stream_nearest_centroid")
    centroids = K.collect_centroids(read_table(spark, base_dir, "centroids"))
    return J.run_nearest_centroid(table_stream(spark, base_dir, "points", POINTS), centroids, out, ck)


def edge_files_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    run = work_dir(spark, "stream_edge_ingest")
    lines = table_stream(spark, base_dir, "source_lines", SOURCE_LINES).where(F.col("dataset") == "edges")
    return J.run_edge_ingest(lines.select("file", "line_no", "line"), f"{run}/edges", f"{run}/quarantine", f"{run}/checkpoint")


DAILY_EDGE_ARRIVALS_STREAM_SQL = """
SELECT CAST(added_at AS DATE) AS day, count(*) AS rows, count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL) AS edges
FROM edges GROUP BY 1
"""
STREAMING_OUT_DEGREE_UPSERT_SQL = """
SELECT src AS id, count(*) AS rows, count(dst) AS degree, max(added_at) AS last_added_at FROM edges WHERE src IS NOT NULL GROUP BY src
"""
