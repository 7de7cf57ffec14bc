"""Parsing raw input lines into typed rows, with quarantines of the invalid lines, and line profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.config import work_dir
from trellis.sources import lines as L
from trellis.sources.tables import read_lines_of, read_table


def store_lines(classified: DataFrame, reason: Column, columns: list[str], folder: str) -> DataFrame:
    """Store classified lines once, in ``folder``, and return the valid ones, read back.

    ``folder/kind=valid`` gets ``columns`` of the lines whose ``reason`` is null,
    ``folder/kind=rejected`` the text and reason of the others.
    """
    ok = reason.isNull()
    values = [c for c in columns if c not in ("file", "line_no")]
    stored = classified.select(
        "file", "line_no", *(F.when(ok, F.col(c)).alias(c) for c in values),
        F.when(~ok, F.col("line")).alias("line"), reason.alias("reason"), F.when(ok, "valid").otherwise("rejected").alias("kind"),
    )
    stored.write.partitionBy("kind").parquet(folder)
    return classified.sparkSession.read.schema(stored.schema).parquet(folder).where("kind = 'valid'").select(*columns)


def _store_flagged(spark: SparkSession, classified: DataFrame, columns: list[str], reason: str, name: str) -> DataFrame:
    """:func:`store_lines` for lines with a flag ``valid`` and one reason for all others."""
    return store_lines(classified, F.when(~F.coalesce("valid", F.lit(False)), reason), columns, work_dir(spark, name))


def edge_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    run = work_dir(spark, "edge_lines")
    classified = L.classify_edge_lines(read_lines_of(spark, base_dir, "edges"))
    return store_lines(classified, F.col("reason"), ["file", "line_no", "src", "dst"], run)


def edge_lines_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.reject_edge_lines(read_lines_of(spark, base_dir, "edges"))


def adjacency_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    classified = L.classify_adjacency_lines(read_lines_of(spark, base_dir, "adjacency"))
    return _store_flagged(spark, classified, ["file", "line_no", "id", "adjacent"], "not_an_adjacency_line", "adjacency_lines")


def matrix_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    classified = L.classify_matrix_lines(read_lines_of(spark, base_dir, ["matrix_m", "matrix_n"])).withColumn(
        "matrix", F.when(F.col("dataset") == "matrix_m", "M").otherwise("N")
    )
    return _store_flagged(spark, classified, ["file", "line_no", "matrix", "i", "j", "v"], "not_a_matrix_entry", "matrix_lines")


def point_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    classified = L.classify_point_lines(read_lines_of(spark, base_dir, "points"))
    return _store_flagged(spark, classified, ["file", "line_no", "x", "y"], "not_a_point", "point_lines")


def centroid_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.parse_centroid_lines(read_lines_of(spark, base_dir, "centroids"))


def source_line_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.profile_lines(read_table(spark, base_dir, "source_lines"))


# DuckDB statements of the parsers.  RE2 has no \z; '$' there matches only at the very end.
_WS = "' \t\n\r' || chr(11) || chr(12)"
_EDGE_PREP = """
  SELECT file, line_no, line,
         CASE WHEN len(f0) > 0 AND f0[-1] = '' THEN f0[1:len(f0) - 1] ELSE f0 END AS f
  FROM (SELECT file, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f0
        FROM source_lines WHERE dataset = 'edges')
"""
_EDGE_CLASSIFIED = f"""
  SELECT file, line_no, line, f, trim(f[1], ' \t') AS a, trim(f[2], ' \t') AS b FROM ({_EDGE_PREP})
"""
_EDGE_VERDICT = f"""
  SELECT *, regexp_full_match(coalesce(a, ''), '[+-]?[0-9]+') AND regexp_full_match(coalesce(b, ''), '[+-]?[0-9]+') AS pat,
         TRY_CAST(a AS BIGINT) AS src, TRY_CAST(b AS BIGINT) AS dst
  FROM ({_EDGE_CLASSIFIED})
"""
EDGE_LINES_PARSE_SQL = f"""
SELECT file, line_no, src, dst FROM ({_EDGE_VERDICT})
WHERE len(f) >= 2 AND pat AND src IS NOT NULL AND dst IS NOT NULL
"""
EDGE_LINES_REJECTS_SQL = f"""
SELECT file, line_no, line,
  CASE WHEN trim(line, {_WS}) = '' THEN 'blank'
       WHEN len(f) < 2 THEN 'too_few_fields'
       WHEN pat THEN 'out_of_range'
       ELSE 'not_a_number' END AS reason
FROM ({_EDGE_VERDICT})
WHERE NOT (len(f) >= 2 AND pat AND src IS NOT NULL AND dst IS NOT NULL) OR trim(line, {_WS}) = ''
"""
_DEC = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"
POINT_LINES_PARSE_SQL = f"""
SELECT file, line_no, TRY_CAST(a AS DOUBLE) AS x, TRY_CAST(b AS DOUBLE) AS y FROM (
  SELECT file, line_no, f, trim(f[1], ' \t') AS a, trim(f[2], ' \t') AS b
  FROM (SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM source_lines WHERE dataset = 'points')
) WHERE len(f) >= 2 AND regexp_full_match(coalesce(a, ''), {_DEC}) AND regexp_full_match(coalesce(b, ''), {_DEC})
  AND isfinite(TRY_CAST(a AS DOUBLE)) AND isfinite(TRY_CAST(b AS DOUBLE))
"""
MATRIX_LINES_PARSE_SQL = f"""
SELECT file, line_no, CASE WHEN dataset = 'matrix_m' THEN 'M' ELSE 'N' END AS matrix,
       TRY_CAST(a AS BIGINT) AS i, TRY_CAST(b AS BIGINT) AS j, TRY_CAST(c AS DOUBLE) AS v FROM (
  SELECT file, line_no, dataset, f, trim(f[1], ' \t') AS a, trim(f[2], ' \t') AS b, trim(f[3], ' \t') AS c
  FROM (SELECT file, line_no, dataset, string_split(regexp_replace(line, '\r$', ''), ',') AS f
        FROM source_lines WHERE dataset IN ('matrix_m', 'matrix_n'))
) WHERE len(f) >= 3 AND regexp_full_match(coalesce(a, ''), '[+-]?[0-9]+') AND regexp_full_match(coalesce(b, ''), '[+-]?[0-9]+')
  AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(b AS BIGINT) IS NOT NULL
  AND regexp_full_match(coalesce(c, ''), {_DEC}) AND isfinite(TRY_CAST(c AS DOUBLE))
"""
ADJACENCY_LINES_PARSE_SQL = """
SELECT file, line_no, CAST(f[1] AS BIGINT) AS id, list_transform(f[2:], lambda x: CAST(x AS BIGINT)) AS adjacent FROM (
  SELECT file, line_no, list_transform(
           CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END, lambda x: trim(x, ' \t')) AS f
  FROM (SELECT file, line_no, regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS s
        FROM source_lines WHERE dataset = 'adjacency')
) WHERE len(f) >= 1 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
"""
CENTROID_LINES_PARSE_SQL = f"""
SELECT cid, TRY_CAST(a AS DOUBLE) AS x, TRY_CAST(b AS DOUBLE) AS y FROM (
  SELECT CAST(row_number() OVER (ORDER BY file, line_no) - 1 AS BIGINT) AS cid, f, trim(f[1], ' \t') AS a, trim(f[2], ' \t') AS b
  FROM (SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM source_lines WHERE dataset = 'centroids')
) WHERE len(f) >= 2 AND regexp_full_match(coalesce(a, ''), {_DEC}) AND regexp_full_match(coalesce(b, ''), {_DEC})
  AND isfinite(TRY_CAST(a AS DOUBLE)) AND isfinite(TRY_CAST(b AS DOUBLE))
"""
SOURCE_LINE_PROFILE_SQL = f"""
SELECT file, any_value(dataset) AS dataset, count(*) AS lines,
       count(*) FILTER (WHERE trim(line, {_WS}) = '') AS blank_lines,
       CAST(max(length(line)) AS BIGINT) AS max_chars,
       CAST(min(len(string_split(line, ','))) AS BIGINT) AS min_fields,
       CAST(max(len(string_split(line, ','))) AS BIGINT) AS max_fields
FROM source_lines GROUP BY file
"""
