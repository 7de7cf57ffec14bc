"""Degree counts, histograms and edge-table summaries.

Every count is a hash aggregation with a map-side partial step, so a hub
source or a popular target is reduced to one row per task before the
shuffle; no operator here groups raw rows of one key into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def out_degree(edges: DataFrame) -> DataFrame:
    """(id, rows, degree) per non-null source: all its rows, and those with a target."""
    return (
        edges.where(F.col("src").isNotNull())
        .groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("rows"), F.count("dst").alias("degree"))
    )


def source_degrees(edges: DataFrame, keep_null_source: bool = True) -> DataFrame:
    """(id, degree) with degree = rows whose target is not null.

    With ``keep_null_source`` the rows with a null source form one group of
    their own (id null), as a lenient reader sees them.
    """
    if not keep_null_source:
        edges = edges.where(F.col("src").isNotNull())
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("dst").alias("degree"))


def edge_counts(edges: DataFrame) -> DataFrame:
    """(id, degree) with degree = all rows of the source (the strict reader's count)."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree"))


def degree_histogram(degrees: DataFrame, count_null_id: bool = True) -> DataFrame:
    """(degree, nodes): how many ids have each degree.

    ``count_null_id`` decides whether the null-id group counts as a node;
    when it does not, a degree held only by that group has ``nodes = 0``.
    """
    nodes = F.count("*") if count_null_id else F.count("id")
    return degrees.groupBy("degree").agg(nodes.alias("nodes"))


def in_degree_histogram(edges: DataFrame) -> DataFrame:
    """(degree, nodes) of in-degrees over rows with both ends present."""
    indeg = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("dst").agg(F.count("*").alias("degree"))
    )
    return indeg.groupBy("degree").agg(F.count("*").alias("nodes"))


def top_out_degree(edges: DataFrame, n: int = 100) -> DataFrame:
    """(rank, id, degree) of the ``n`` sources of largest degree, ties to the smaller id.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``n``), so only ``n`` rows per task move; the final ranking runs
    over those ``n`` rows alone.
    """
    top = source_degrees(edges, keep_null_source=False).orderBy(F.desc("degree"), F.asc("id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("degree"), F.asc("id")))
    return top.select(rank.cast("int").alias("rank"), "id", "degree")


def degree_quantiles(edges: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """(q, degree) from a one-pass quantile sketch of the source degrees.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per task
    whose rank error is at most ``n / accuracy``; the answers are values of
    the degree multiset.
    """
    degrees = source_degrees(edges, keep_null_source=False)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = F.percentile_approx("degree", qs, accuracy)
    return (
        degrees.agg(values.alias("values"))
        .select(F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("degree"))).alias("z"))
        .select(F.col("z.q").alias("q"), F.col("z.degree").cast("bigint").alias("degree"))
    )


def vertex_ids(edges: DataFrame) -> DataFrame:
    """Both ends of every row as one ``id`` column, nulls dropped (not distinct)."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull())


def vertex_set(edges: DataFrame) -> DataFrame:
    """(id) of every distinct non-null value at either end."""
    return vertex_ids(edges).distinct()


def distinct_vertices_approx(edges: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """(vertices) estimated with a HyperLogLog sketch of 2^``lg_config_k`` buckets.

    Each task builds one fixed-size sketch (64 KiB at the default, about
    0.4% relative standard error) and the sketches are merged, so memory
    does not grow with the number of vertices.
    """
    sketch = F.hll_sketch_agg("id", lg_config_k)
    return vertex_ids(edges).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("vertices"))


def heavy_sources(edges: DataFrame, share: float = 0.01) -> DataFrame:
    """(id, edges) of sources holding at least ``share`` of the non-null-source rows.

    Counts are exact (partial aggregation per task, then one row per
    source), which is within any counting-error bound; the total is a
    scalar subquery, so no row is joined against the whole table.
    """
    rows = edges.where(F.col("src").isNotNull())
    total = rows.agg(F.count("*")).scalar()
    counts = rows.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("edges"))
    return counts.where(F.col("edges") >= total * F.lit(share))


def dedup_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct (src, dst, added_at), nulls comparing equal."""
    return edges.dropDuplicates(["src", "dst", "added_at"])


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: rows, null ends, edges, distinct edges, self-loops, repeats, sources, vertices, max out-degree.

    The table is reduced to distinct (src, dst) pairs with their rows and their
    different rows.  Only these are stored below the checkpoint folder, and
    every figure is then a small aggregate over them.
    """
    from trellis.sources.stages import checkpoint

    spark = edges.sparkSession
    rows = edges.groupBy("src", "dst", "added_at").agg(F.count("*").alias("n"))
    pairs = checkpoint(rows.groupBy("src", "dst").agg(F.sum("n").alias("n"), F.count("*").alias("different")), "summary-pairs")
    both = F.col("src").isNotNull() & F.col("dst").isNotNull()
    degrees = (
        pairs.where(F.col("src").isNotNull())
        .groupBy("src").agg(F.sum(F.when(F.col("dst").isNotNull(), F.col("n")).otherwise(0)).alias("degree"))
    )

    def scalar(frame: DataFrame, expr) -> F.Column:
        return F.coalesce(frame.agg(expr).scalar(), F.lit(0)).cast("bigint")

    total = scalar(pairs, F.sum("n"))
    return spark.range(1).select(
        total.alias("rows"),
        scalar(pairs, F.sum(F.when(F.col("src").isNull(), F.col("n")))).alias("null_src"),
        scalar(pairs, F.sum(F.when(F.col("dst").isNull(), F.col("n")))).alias("null_dst"),
        scalar(pairs, F.sum(F.when(both, F.col("n")))).alias("edges"),
        scalar(pairs, F.count(F.when(both, 1))).alias("distinct_edges"),
        scalar(pairs, F.sum(F.when(F.col("src") == F.col("dst"), F.col("n")))).alias("self_loops"),
        (total - scalar(pairs, F.sum("different"))).alias("repeated_rows"),
        scalar(degrees, F.count("*")).alias("sources"),
        scalar(vertex_set(pairs.select("src", "dst")), F.count("*")).alias("vertices"),
        scalar(degrees, F.max("degree")).alias("max_out_degree"),
    )
