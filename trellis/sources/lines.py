"""Raw text lines and the parsers of the edge, adjacency, matrix and point formats.

A *lines frame* has columns ``file STRING, line_no BIGINT, line STRING``; it
comes from :func:`read_lines` over text files or from a stored table of raw
lines.  Each parser returns typed rows for the valid lines and, where the
format calls for it, a quarantine frame of the invalid lines with a reason.
All checks are column expressions, so parsing is one narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trellis.functions import parsing as P


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into (file, line_no, line), line numbers from 1 per file.

    Only '\\n' ends a line, so carriage returns stay in the text.  Text files
    carry no row index, so the lines of every split are counted at once.  Each
    line is then numbered by its position in the scan, moved by the line counts
    of the earlier splits of its file; these moves are one number per split.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n")).collect()
    moves: dict[int, list[Column]] = {}
    before: dict[str, int] = {}
    for r in sorted(splits, key=lambda r: (r.file, r.block)):
        # The upper bits of a place are the number of the task that reads the split.
        moves.setdefault(r.first >> 33, []).extend((F.struct(F.lit(r.file).alias("file"), F.lit(r.block).alias("block")), F.lit(before.get(r.file, 0) + 1 - r.first)))
        before[r.file] = before.get(r.file, 0) + r.n
    if not splits:
        return raw.select("file", F.col("place").alias("line_no"), "line")
    by_task = F.array(*(F.create_map(*moves[t]) if t in moves else F.lit(None) for t in range(max(moves) + 1)))
    move = F.element_at(F.get(by_task, F.shiftright("place", 33).cast("int")), F.struct("file", "block"))
    return raw.select("file", (F.col("place") + move).alias("line_no"), "line")


def line_number(lines: DataFrame, file: str, line_no: int) -> int:
    """Number (from 1) of the line of ``file`` that ``lines`` holds under ``line_no``."""
    return line_no


def require_valid(lines: DataFrame, ok: Column, what: str) -> None:
    """Fail with the position of the first line where ``ok`` is not true.

    The check runs eagerly, before the caller computes or writes anything:
    a check inside the plan could be skipped, because Spark evaluates
    not-null filters on the parsed columns first and may prune unused ones.
    The probe stops at the first invalid line.
    """
    bad = lines.where(~F.coalesce(ok, F.lit(False))).select("file", "line_no").limit(1).collect()
    if bad:
        raise ValueError(f"invalid {what} line {bad[0]['file']}:{bad[0]['line_no']}")


# ---------------------------------------------------------------- edges

def _edge_fields(line: Column) -> Column:
    return P.drop_last_if_empty(P.split_fields(P.strip_one_carriage_return(line)))


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``src``, ``dst`` and ``reason`` (null for a valid line) to a lines frame.

    A line loses one trailing carriage return and one trailing empty field;
    it is valid when two fields remain whose trimmed text is a sign and ASCII
    digits within 64 bits.  The reason of an invalid line is the first of
    'blank', 'too_few_fields', 'out_of_range' and 'not_a_number' that applies.
    """
    fields = _edge_fields(F.col("line"))
    f1 = P.trim_chars(P.field(fields, 0), P.SPACE_AND_TAB)
    f2 = P.trim_chars(P.field(fields, 1), P.SPACE_AND_TAB)
    src, dst = P.to_int64(f1), P.to_int64(f2)
    enough = F.size(fields) >= 2
    patterned = P.is_integer_text(f1) & P.is_integer_text(f2)
    reason = (
        F.when(P.is_blank(F.col("line")), "blank")
        .when(~enough, "too_few_fields")
        .when(patterned & src.isNotNull() & dst.isNotNull(), F.lit(None).cast("string"))
        .when(patterned, "out_of_range")
        .otherwise("not_a_number")
    )
    return lines.withColumn("src", src).withColumn("dst", dst).withColumn("reason", reason)


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Valid edge lines as (file, line_no, src, dst)."""
    return classify_edge_lines(lines).where(F.col("reason").isNull()).select("file", "line_no", "src", "dst")


def reject_edge_lines(lines: DataFrame) -> DataFrame:
    """Invalid edge lines as (file, line_no, line, reason): the reader's quarantine."""
    return classify_edge_lines(lines).where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def lenient_edges(lines: DataFrame) -> DataFrame:
    """One (src, dst) row per line, unreadable or missing fields as null.

    Fields are the first two ','-separated pieces trimmed of ASCII white
    space; further fields are ignored and a blank line gives (null, null).
    """
    fields = P.split_fields(F.col("line"))
    return lines.select(P.lenient_int64(fields, 0).alias("src"), P.lenient_int64(fields, 1).alias("dst"))


def strict_edges(lines: DataFrame) -> DataFrame:
    """(src, dst) of every line; any line that is not 'int,int[,...]' fails the job first."""
    fields = P.split_fields(F.col("line"))
    f1, f2 = P.field(fields, 0), P.field(fields, 1)
    require_valid(lines, (F.size(fields) >= 2) & P.is_int64_text(f1) & P.is_int64_text(f2), "edge")
    return lines.select(P.to_int64(f1).alias("src"), P.to_int64(f2).alias("dst"))


# ---------------------------------------------------------------- adjacency

def _adjacency_row(fields: Column, valid: Column) -> list[Column]:
    ids = F.transform(fields, lambda f: P.to_int64(f))
    return [
        F.when(valid, F.element_at(ids, 1)).alias("id"),
        F.when(valid, F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0)))).alias("adjacent"),
    ]


def classify_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Add ``id``, ``adjacent`` and ``valid`` to a lines frame of 'id,n1,n2,...' lines.

    A line loses one trailing carriage return and all trailing empty fields;
    fields are trimmed of spaces and tabs.  It is valid when a field remains
    and every field is a 64-bit integer.
    """
    fields = F.transform(
        P.drop_trailing_empty(P.strip_one_carriage_return(F.col("line"))),
        lambda f: P.trim_chars(f, P.SPACE_AND_TAB),
    )
    valid = (F.size(fields) >= 1) & F.forall(fields, P.is_int64_text)
    return lines.select("*", *_adjacency_row(fields, valid), valid.alias("valid"))


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Valid adjacency lines as (file, line_no, id, adjacent)."""
    return classify_adjacency_lines(lines).where("valid").select("file", "line_no", "id", "adjacent")


def reject_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Invalid adjacency lines as (file, line_no, line, reason)."""
    return (
        classify_adjacency_lines(lines).where(~F.col("valid"))
        .select("file", "line_no", "line", F.lit("not_an_adjacency_line").alias("reason"))
    )


def strict_adjacency(lines: DataFrame) -> DataFrame:
    """(file, line_no, id, adjacent) of every line; any malformed line fails the job.

    Trailing empty fields are dropped; every other field must be exactly a
    sign and ASCII digits within 64 bits (no spaces, no carriage return).
    """
    fields = P.drop_trailing_empty(F.col("line"))
    require_valid(lines, (F.size(fields) >= 1) & F.forall(fields, P.is_int64_text), "adjacency")
    return lines.select("file", "line_no", *_adjacency_row(fields, F.lit(True)))


# ---------------------------------------------------------------- matrices

MATRIX_OF_DATASET = {"matrix_m": "M", "matrix_n": "N"}


def _trimmed_fields(line: Column) -> Column:
    return F.transform(P.split_fields(P.strip_one_carriage_return(line)), lambda f: P.trim_chars(f, P.SPACE_AND_TAB))


def classify_matrix_lines(lines: DataFrame) -> DataFrame:
    """Add ``i``, ``j``, ``v`` and ``valid`` to a lines frame of 'i,j,v' lines."""
    fields = _trimmed_fields(F.col("line"))
    i, j, v = P.to_int64(P.field(fields, 0)), P.to_int64(P.field(fields, 1)), P.to_finite_double(P.field(fields, 2))
    valid = (F.size(fields) >= 3) & i.isNotNull() & j.isNotNull() & v.isNotNull()
    return lines.select("*", i.alias("i"), j.alias("j"), v.alias("v"), F.coalesce(valid, F.lit(False)).alias("valid"))


def parse_matrix_lines(lines: DataFrame, matrix: Column | None = None) -> DataFrame:
    """Valid matrix lines as (file, line_no, matrix, i, j, v).

    ``matrix`` names the factor of each line; by default it follows the
    ``dataset`` column ('matrix_m' gives 'M', 'matrix_n' gives 'N').
    """
    if matrix is None:
        matrix = F.when(F.col("dataset") == "matrix_m", "M").when(F.col("dataset") == "matrix_n", "N")
    return (
        classify_matrix_lines(lines).where("valid")
        .select("file", "line_no", matrix.alias("matrix"), "i", "j", "v")
    )


def reject_matrix_lines(lines: DataFrame) -> DataFrame:
    return (
        classify_matrix_lines(lines).where(~F.col("valid"))
        .select("file", "line_no", "line", F.lit("not_a_matrix_entry").alias("reason"))
    )


def strict_matrix(lines: DataFrame) -> DataFrame:
    """(i, j, v) of every 'i,j,v[,...]' line; any other line fails the job."""
    fields = P.split_fields(F.col("line"))
    i, j, v = P.to_int64(P.field(fields, 0)), P.to_int64(P.field(fields, 1)), P.to_finite_double(P.field(fields, 2))
    require_valid(lines, (F.size(fields) >= 3) & i.isNotNull() & j.isNotNull() & v.isNotNull(), "matrix")
    return lines.select(i.alias("i"), j.alias("j"), v.alias("v"))


# ---------------------------------------------------------------- points

def classify_point_lines(lines: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``valid`` to a lines frame of 'x,y' lines."""
    fields = _trimmed_fields(F.col("line"))
    x, y = P.to_finite_double(P.field(fields, 0)), P.to_finite_double(P.field(fields, 1))
    valid = (F.size(fields) >= 2) & x.isNotNull() & y.isNotNull()
    return lines.select("*", x.alias("x"), y.alias("y"), F.coalesce(valid, F.lit(False)).alias("valid"))


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Valid point lines as (file, line_no, x, y)."""
    return classify_point_lines(lines).where("valid").select("file", "line_no", "x", "y")


def reject_point_lines(lines: DataFrame) -> DataFrame:
    return (
        classify_point_lines(lines).where(~F.col("valid"))
        .select("file", "line_no", "line", F.lit("not_a_point").alias("reason"))
    )


def parse_centroid_lines(lines: DataFrame) -> DataFrame:
    """Centroids (cid, x, y) numbered by line position in (file, line_no) order.

    The position counts invalid lines too.  A centroid file holds k lines,
    k being the number of clusters, so the single ordered window is small.
    """
    ordered = lines.withColumn("cid", F.row_number().over(Window.orderBy("file", "line_no")) - 1)
    return classify_point_lines(ordered).where("valid").select(F.col("cid").cast("bigint").alias("cid"), "x", "y")


def strict_points(lines: DataFrame) -> DataFrame:
    """(file, line_no, x, y) of every 'x,y[,...]' line; any other line fails the job."""
    fields = P.split_fields(F.col("line"))
    x, y = P.to_finite_double(P.field(fields, 0)), P.to_finite_double(P.field(fields, 1))
    require_valid(lines, (F.size(fields) >= 2) & x.isNotNull() & y.isNotNull(), "point")
    keep = [c for c in lines.columns if c not in ("line", "dataset")]
    return lines.select(*keep, x.alias("x"), y.alias("y"))


def strict_centroids(lines: DataFrame) -> DataFrame:
    """Centroids (cid, x, y) numbered by position; any malformed line fails the job."""
    ordered = lines.withColumn("cid", (F.row_number().over(Window.orderBy("file", "line_no")) - 1).cast("bigint"))
    return strict_points(ordered).select("cid", "x", "y")


# ---------------------------------------------------------------- profile

def profile_lines(lines: DataFrame) -> DataFrame:
    """Per file: dataset, lines, blank lines, longest line and field-count range."""
    pieces = F.size(P.split_fields(F.col("line")))
    return lines.groupBy("file").agg(
        F.first("dataset", ignorenulls=True).alias("dataset"),
        F.count("*").alias("lines"),
        F.count(F.when(P.is_blank(F.col("line")), 1)).alias("blank_lines"),
        F.max(F.char_length("line")).cast("bigint").alias("max_chars"),
        F.min(pieces).cast("bigint").alias("min_fields"),
        F.max(pieces).cast("bigint").alias("max_fields"),
    )
