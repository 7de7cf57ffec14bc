"""Adjacency lists: flattening, grouping, merging repeated lines and validation.

An adjacency frame has ``id BIGINT, adjacent ARRAY<BIGINT>, file STRING,
line_no BIGINT``; (file, line_no) gives the line's position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def non_null(arr) -> F.Column:
    return F.filter(arr, lambda x: x.isNotNull())


def adjacency_to_edges(adj: DataFrame) -> DataFrame:
    """(src, dst) for every non-null neighbour entry; repeats and self-loops kept."""
    return (
        adj.select(F.col("id").alias("src"), F.explode(non_null(F.col("adjacent"))).alias("dst"))
    )


def edges_to_adjacency(edges: DataFrame) -> DataFrame:
    """(id, adjacent) per non-null source: its non-null targets ascending, repeats kept.

    The list of a source is the result row itself, so its size is the
    source's degree; the sort runs inside the aggregate of that one key.
    """
    return (
        edges.where(F.col("src").isNotNull())
        .groupBy(F.col("src").alias("id"))
        .agg(F.array_sort(F.collect_list("dst")).alias("adjacent"))
    )


def merge_repeated(adj: DataFrame) -> DataFrame:
    """(id, adjacent, lines): all lines of an id concatenated in (file, line_no) order.

    Null elements are removed and repeats kept; an id whose lines are all
    empty gets an empty list.
    """
    parts = F.array_sort(F.collect_list(F.struct("file", "line_no", non_null(F.col("adjacent")).alias("n"))))
    return (
        adj.groupBy("id")
        .agg(parts.alias("parts"), F.count("*").alias("lines"))
        .select("id", F.flatten(F.col("parts.n")).alias("adjacent"), "lines")
    )


def last_nonempty_line(adj: DataFrame) -> DataFrame:
    """(id, adjacent, file, line_no) of each id's last line with a non-empty list.

    Lines are updates applied in (file, line_no) order.  A list is empty
    when it has no non-null element; an id with only empty lists keeps its
    last line and an empty list.  The choice is a ``max_by`` on
    (non-empty, file, line_no), which is associative, so merging batches in
    any split of the order gives the same rows (see :func:`upsert_lines`).
    """
    cleaned = adj.select("id", non_null(F.col("adjacent")).alias("adjacent"), "file", "line_no")
    order = F.struct((F.size("adjacent") > 0).alias("nonempty"), F.col("file"), F.col("line_no"))
    best = F.max_by(F.struct("adjacent", "file", "line_no"), order)
    return cleaned.groupBy("id").agg(best.alias("b")).select("id", "b.adjacent", "b.file", "b.line_no")


def upsert_lines(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of adjacency lines into a table keyed by id (last non-empty line wins)."""
    rows = batch.select("id", "adjacent", "file", "line_no")
    if table is not None:
        rows = table.select("id", "adjacent", "file", "line_no").unionByName(rows)
    return last_nonempty_line(rows)


def undeclared_targets(adj: DataFrame) -> DataFrame:
    """(id, refs) of neighbour ids with no line of their own and how often they are named.

    Entries are counted per id first (map-side partial aggregation), so a
    popular target is one row before it meets the declared ids.
    """
    refs = adjacency_to_edges(adj).groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("refs"))
    return _without_declared(refs, adj.select("id").distinct())


def _without_declared(counted: DataFrame, declared: DataFrame) -> DataFrame:
    """Rows of ``counted`` whose id is not declared.

    Written as a left join and a null test rather than an anti-join, which
    the optimizer would move below the aggregate that built ``counted`` and
    so shuffle every raw entry of a popular id to one task.
    """
    marked = declared.select("id", F.lit(True).alias("_declared"))
    return counted.join(marked, "id", "left").where(F.col("_declared").isNull()).drop("_declared")


def quality_report(adj: DataFrame) -> DataFrame:
    """Per file: lines, empty lists, entries, null entries, self-loops, undeclared entries, repeated-id lines."""
    lists = adj.select(
        "file", "id",
        F.size(non_null(F.col("adjacent"))).alias("entries"),
        (F.size("adjacent") - F.size(non_null(F.col("adjacent")))).alias("null_entries"),
        F.size(F.filter("adjacent", lambda x: x == F.col("id"))).alias("self_loops"),
    )
    per_id = adj.groupBy("id").agg(F.count("*").alias("id_lines"))
    line_stats = (
        lists.join(per_id, "id")
        .groupBy("file").agg(
            F.count("*").alias("lines"),
            F.count(F.when(F.col("entries") == 0, 1)).alias("empty_lists"),
            F.sum("entries").alias("entries"),
            F.sum("null_entries").alias("null_entries"),
            F.sum("self_loops").alias("self_loops"),
            F.count(F.when(F.col("id_lines") > 1, 1)).alias("repeated_id_lines"),
        )
    )
    entries = (
        adj.select("file", F.explode(non_null(F.col("adjacent"))).alias("id"))
        .groupBy("file", "id").agg(F.count("*").alias("n"))
    )
    undeclared = (
        _without_declared(entries, per_id.select("id"))
        .groupBy("file").agg(F.sum("n").alias("undeclared_entries"))
    )
    return line_stats.join(undeclared, "file", "left").select(
        "file",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("empty_lists").cast("bigint").alias("empty_lists"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(F.col("null_entries"), F.lit(0)).cast("bigint").alias("null_entries"),
        F.coalesce(F.col("self_loops"), F.lit(0)).cast("bigint").alias("self_loops"),
        F.coalesce(F.col("undeclared_entries"), F.lit(0)).cast("bigint").alias("undeclared_entries"),
        F.col("repeated_id_lines").cast("bigint").alias("repeated_id_lines"),
    )
