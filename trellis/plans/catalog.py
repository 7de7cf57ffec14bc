"""Degree distributions through a catalog table, the table replaced in place at every step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.sources import catalog as C
from trellis.sources.lines import lenient_edges, read_lines
from trellis.sources.tables import read_lines_of, read_table

TWO_BIGINTS = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])


def degrees_of(table: DataFrame) -> DataFrame:
    """(node, degree) per first-column value (nulls one group): non-null second-column count."""
    a, b = table.columns[:2]
    return table.groupBy(F.col(a).alias("node")).agg(F.count(b).alias("degree"))


def histogram_of(table: DataFrame) -> DataFrame:
    """(degree, nodes) with nodes = count of non-null node ids having the degree."""
    node, degree = table.columns[:2]
    return table.groupBy(F.col(degree).alias("degree")).agg(F.count(node).alias("nodes"))


def load_edge_lines(spark: SparkSession, name: str, lines: DataFrame) -> DataFrame:
    """Drop and recreate table ``name`` (src, dst) and load the lines leniently into it."""
    C.create_table(spark, name, TWO_BIGINTS, ",")
    return C.load_table(spark, name, lenient_edges(lines))


def run_degree_histogram_catalog(spark: SparkSession, lines: DataFrame, name: str = "edge_degrees") -> DataFrame:
    """Load edge lines into ``name``, replace it with out-degrees, then with their histogram."""
    load_edge_lines(spark, name, lines)
    C.overwrite_table(spark, name, degrees_of)
    return C.overwrite_table(spark, name, histogram_of).toDF("degree", "nodes")


def degree_histogram_catalog_files(spark: SparkSession, path: str, name: str = "edge_degrees") -> DataFrame:
    """The catalog histogram job over edge-list text files at ``path``."""
    return run_degree_histogram_catalog(spark, read_lines(spark, path), name)


def catalog_edge_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_edge_lines(spark, "trellis_edges", read_lines_of(spark, base_dir, "edges"))


def catalog_degree_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    name = "trellis_edge_table"
    C.create_table(spark, name, TWO_BIGINTS, ",")
    C.load_table(spark, name, read_table(spark, base_dir, "edges").select("src", "dst"))
    return C.overwrite_table(spark, name, degrees_of).toDF("node", "degree")


def degree_histogram_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_degree_histogram_catalog(spark, read_lines_of(spark, base_dir, "edges"), "trellis_edge_histogram")


_LENIENT = """
  SELECT
    CASE WHEN regexp_full_match(trim(f[1], ' \t\n\r' || chr(11) || chr(12)), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(f[1], ' \t\n\r' || chr(11) || chr(12)) AS BIGINT) END AS src,
    CASE WHEN regexp_full_match(trim(f[2], ' \t\n\r' || chr(11) || chr(12)), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(f[2], ' \t\n\r' || chr(11) || chr(12)) AS BIGINT) END AS dst
  FROM (SELECT string_split(line, ',') AS f FROM source_lines WHERE dataset = 'edges')
"""
CATALOG_EDGE_LOAD_SQL = _LENIENT
CATALOG_DEGREE_OVERWRITE_SQL = "SELECT src AS node, count(dst) AS degree FROM edges GROUP BY src"
DEGREE_HISTOGRAM_CATALOG_SQL = f"""
SELECT degree, count(node) AS nodes FROM (SELECT src AS node, count(dst) AS degree FROM ({_LENIENT}) GROUP BY src) GROUP BY degree
"""
