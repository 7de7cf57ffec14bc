"""Stored input tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trellis.config import table_path

EDGES = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("added_at", T.TimestampType()),
])
LINKS = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
])
ADJACENCY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("adjacent", T.ArrayType(T.LongType())),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])
MATRIX_ENTRIES = T.StructType([
    T.StructField("matrix", T.StringType()),
    T.StructField("i", T.LongType()),
    T.StructField("j", T.LongType()),
    T.StructField("v", T.DoubleType()),
])
POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])
CENTROIDS = T.StructType([
    T.StructField("cid", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])
SOURCE_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "edges": EDGES,
    "links": LINKS,
    "adjacency": ADJACENCY,
    "matrix_entries": MATRIX_ENTRIES,
    "points": POINTS,
    "centroids": CENTROIDS,
    "source_lines": SOURCE_LINES,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_lines_of(spark: SparkSession, base_dir: str, dataset: str | list[str]) -> DataFrame:
    """Raw input lines (file, line_no, line, dataset) of one or more datasets."""
    from pyspark.sql import functions as F

    wanted = [dataset] if isinstance(dataset, str) else list(dataset)
    return read_table(spark, base_dir, "source_lines").where(F.col("dataset").isin(wanted))
