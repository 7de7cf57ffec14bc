"""Seeded graph partitions: breadth-first, largest-label over declared vertices, and over edge ends.

* **Breadth-first** (default 8 rounds, seeds = the first 10 lines): every
  declared id is a vertex and so is any target once reached; id 0 is never
  a seed.  Sizes list labelled vertices only.
* **Largest label over declared vertices** (6 rounds, seeds = the first 5
  lines of every file): edges to ids without a line are dropped, and a seed
  whose id is 0 keeps label 0 without spreading it.  Unreached vertices are
  counted under label -1.
* **Largest label over edge ends** (6 rounds, same seeds): vertices are the
  ends of the edges, so an id with no edge at all is not a vertex.

In all three a vertex takes, at its least depth, the largest seed with a
shortest path to it, and repeated lines of one id form one vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.config import table_path, work_dir
from trellis.operators import propagation as G
from trellis.operators.adjacency import adjacency_to_edges, non_null
from trellis.operators.components import connected_components
from trellis.operators.skew import repeat, split_keys, spread
from trellis.sources.delimited import write_delimited, write_tuples
from trellis.sources.lines import read_lines, strict_adjacency
from trellis.sources.stages import checkpoint
from trellis.sources.tables import ADJACENCY, read_lines_of, read_table


def read_graph(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Adjacency rows (id, adjacent, file, line_no) from a stored table or from text, where a malformed line fails the job.

    Parsed text is stored, as partitions read the graph several times.
    """
    if fmt == "parquet":
        return spark.read.schema(ADJACENCY).parquet(path)
    if fmt == "text":
        return checkpoint(strict_adjacency(read_lines(spark, path)), "graph-lines")
    raise ValueError(f"unknown graph format {fmt!r}")


# ---------------------------------------------------------------- states

def bfs_state(adj: DataFrame, rounds: int | None = 8, seeds: int = 10, stage_dir: str | None = None) -> DataFrame:
    """(id, label, depth) of every declared id and every reached target."""
    adj = G.checked_adjacency(adj)
    seed_ids = G.seeds_first_lines(adj, seeds).where(F.col("id") != 0)
    labelled = G.spread_labels(seed_ids, G.graph_edges(adj), rounds, stage_dir)
    return G.assignments(adj.select("id"), labelled, keep_unlisted=True)


def label_state(adj: DataFrame, rounds: int | None = 6, per_file: int = 5, stage_dir: str | None = None) -> DataFrame:
    """(id, label, depth) of every declared id; edges to undeclared ids dropped; seed 0 never spreads."""
    adj = G.checked_adjacency(adj)
    seed_ids = G.seeds_per_file(adj, per_file).select("id").distinct()
    # A target without a line has no out-edges, and the assignments leave it out.
    labelled = G.spread_labels(seed_ids, G.graph_edges(adj), rounds, stage_dir, sender_filter=G.block_label(0))
    return G.assignments(adj.select("id"), labelled, keep_unlisted=False)


def edge_end_state(edges: DataFrame, seed_ids: DataFrame, rounds: int | None = 6, stage_dir: str | None = None) -> DataFrame:
    """(id, label, depth) of every edge end; seeds that are not edge ends are ignored."""
    pairs = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    vertices = G.edge_ends(pairs)
    # Stored first, the few seeds are sent to the edges, which then need no shuffle to find them.
    seeds = checkpoint(seed_ids.select("id").distinct(), "edge-seeds")
    seeds = pairs.select(F.explode(F.array("src", "dst")).alias("id")).join(seeds, "id", "left_semi").distinct()
    labelled = G.spread_labels(seeds, pairs, rounds, stage_dir)
    return G.assignments(vertices, labelled, keep_unlisted=False)


def edge_label_state(adj: DataFrame, rounds: int | None = 6, per_file: int = 5, stage_dir: str | None = None) -> DataFrame:
    adj = G.checked_adjacency(adj)
    seed_ids = G.seeds_per_file(adj, per_file).select("id")
    return edge_end_state(G.graph_edges(adj), seed_ids, rounds, stage_dir)


# ---------------------------------------------------------------- path-taking jobs

def run_bfs_partition(
    spark: SparkSession, graph_path: str, stage_dir: str, output_dir: str, rounds: int = 8, seeds: int = 10, fmt: str = "parquet"
) -> DataFrame:
    """Breadth-first partition of the graph at ``graph_path``; writes 'label<TAB>size' lines by label.

    Vertex state is saved to ``stage_dir`` after every round; running again
    with the same ``stage_dir`` resumes after the last committed round.
    """
    state = bfs_state(read_graph(spark, graph_path, fmt), rounds, seeds, stage_dir)
    sizes = G.partition_sizes(state, unreached_label=None)
    write_delimited(sizes, output_dir, "\t", order_by=["label"])
    return sizes


def run_label_partition(spark: SparkSession, graph_path: str, output_dir: str, rounds: int = 6, fmt: str = "parquet") -> DataFrame:
    """Largest-label partition of the declared vertices; writes '(label,size)' lines."""
    sizes = G.partition_sizes(label_state(read_graph(spark, graph_path, fmt), rounds))
    write_tuples(sizes, "label", "size", output_dir, order_by=["label"])
    return sizes


def run_edge_label_partition(spark: SparkSession, graph_path: str, output_dir: str, rounds: int = 6, fmt: str = "parquet") -> DataFrame:
    """Largest-label partition of the edge ends; writes '(label,size)' lines."""
    sizes = G.partition_sizes(edge_label_state(read_graph(spark, graph_path, fmt), rounds))
    write_tuples(sizes, "label", "size", output_dir, order_by=["label"])
    return sizes


def run_label_partition_strict(spark: SparkSession, graph_path: str, output_dir: str, rounds: int = 6) -> DataFrame:
    """Label partition of adjacency text read strictly: one malformed line fails the job."""
    return run_label_partition(spark, graph_path, output_dir, rounds, fmt="text")


def export_partitions(adj: DataFrame, state: DataFrame, folder: str, rows_per_file: int = 5_000_000) -> DataFrame:
    """Write the subgraph of every partition of ``state`` (id, label, depth) to a place of its own and return the edges read back.

    ``folder/edges/label=<l>`` holds the edges (src, dst, dst_label) whose
    source lies in partition l, repeats included; dst_label is null for an
    unlabelled target.  ``folder/vertices/label=<l>`` holds its vertices (id,
    depth).  Edges from unlabelled sources are left out.  A partition of more
    than ``rows_per_file`` rows is written by several tasks, to as many files.
    """
    labels = checkpoint(state.where(F.col("label").isNotNull()).select("id", "label", "depth"), "export-labels")
    # Labels meet the lines before these are flattened, so a hub is a few rows here.
    owned = adj.join(labels.select("id", "label"), "id").select("label", F.col("id").alias("src"), F.explode(non_null(F.col("adjacent"))).alias("dst"))
    owned = checkpoint(owned, "export-edges")
    targets = labels.select(F.col("id").alias("dst"), F.col("label").alias("dst_label"))
    splits = split_keys(owned, "dst")
    edges = spread(owned, "dst", "src", splits).join(repeat(targets, "dst", splits), ["dst", "salt"], "left").select("label", "src", "dst", "dst_label")

    def write(rows: DataFrame, sizes: DataFrame, by: str, path: str) -> None:
        files = sizes.groupBy("label").agg(F.ceil(F.count("*") / rows_per_file).alias("files"))
        dealt = rows.join(F.broadcast(files), "label").withColumn("file", F.pmod(F.xxhash64(by), "files"))
        dealt.repartition("label", "file").drop("files", "file").write.option("maxRecordsPerFile", rows_per_file).partitionBy("label").parquet(path)

    write(edges, owned, "dst", f"{folder}/edges")
    write(labels, labels, "id", f"{folder}/vertices")
    return adj.sparkSession.read.schema("src BIGINT, dst BIGINT, dst_label BIGINT, label BIGINT").parquet(f"{folder}/edges").select("label", "src", "dst", "dst_label")


# ---------------------------------------------------------------- queries over stored tables

def _adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "adjacency")


def seeds_first_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.seeds_first_lines(_adjacency(spark, base_dir), 10)


def seeds_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.seeds_per_file(_adjacency(spark, base_dir), 5)


def initial_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    adj = _adjacency(spark, base_dir)
    return G.initial_labels(adj, G.seeds_first_lines(adj, 10))


def label_offers_one_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """One round from each file's first five lines over the declared vertices."""
    adj = G.checked_adjacency(_adjacency(spark, base_dir))
    seed_ids = G.seeds_per_file(adj, 5).select("id").distinct()
    labelled = G.spread_labels(seed_ids, G.graph_edges(adj), 1)
    return G.assignments(adj.select("id"), labelled, keep_unlisted=False)


def bfs_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    run = work_dir(spark, "bfs_partition")
    return run_bfs_partition(spark, table_path(base_dir, "adjacency"), f"{run}/stage", f"{run}/sizes")


def bfs_partition_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex state after eight rounds, written as a table and read back."""
    path = work_dir(spark, "bfs_assignments")
    bfs_state(_adjacency(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def bfs_to_convergence(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.partition_sizes(bfs_state(_adjacency(spark, base_dir), rounds=None), unreached_label=None)


def reach_per_round(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.reach_per_depth(bfs_state(_adjacency(spark, base_dir)))


def partition_edge_cut(spark: SparkSession, base_dir: str) -> DataFrame:
    adj = _adjacency(spark, base_dir)
    return G.edge_cut(adjacency_to_edges(adj), bfs_state(adj))


def partition_graph_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges of every breadth-first partition, each written to a place of its own and read back."""
    adj = _adjacency(spark, base_dir)
    return export_partitions(adj, bfs_state(adj), work_dir(spark, "partition_export"))


def label_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_label_partition(spark, table_path(base_dir, "adjacency"), work_dir(spark, "label_partition"))


def label_partition_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_state(_adjacency(spark, base_dir))


def label_partition_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label partition of the stored adjacency text lines, read strictly."""
    lines = read_lines_of(spark, base_dir, "adjacency")
    return G.partition_sizes(label_state(strict_adjacency(lines)))


def partition_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices, internal edges and cut edges of every breadth-first partition."""
    adj = _adjacency(spark, base_dir)
    state = checkpoint(bfs_state(adj), "balance-state")
    cut = checkpoint(G.edge_cut(adjacency_to_edges(adj), state), "balance-cut")
    inside = F.col("from_label") == F.col("to_label")
    ends = cut.select(F.explode(F.array_distinct(F.array("from_label", "to_label"))).alias("label"), inside.alias("inside"), "edges")
    edges = ends.groupBy("label").agg(
        F.sum(F.when(F.col("inside"), F.col("edges")).otherwise(0)).alias("internal"), F.sum(F.when(~F.col("inside"), F.col("edges")).otherwise(0)).alias("cut")
    )
    sizes = G.partition_sizes(state, unreached_label=None)
    zero = F.lit(0)
    return sizes.join(edges, "label", "left").select(
        "label", F.col("size").alias("vertices"), F.coalesce("internal", zero).alias("internal_edges"), F.coalesce("cut", zero).alias("cut_edges")
    )


def weakly_connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, component) of every vertex named in the link table, component being its smallest reachable id."""
    links = read_table(spark, base_dir, "links")
    return G.assign_components(G.edge_ends(links), connected_components(links))


def edge_label_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_edge_label_partition(spark, table_path(base_dir, "adjacency"), work_dir(spark, "edge_label_partition"))


def edge_label_partition_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    return edge_label_state(_adjacency(spark, base_dir))


def label_propagation_converged(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.partition_sizes(edge_label_state(_adjacency(spark, base_dir), rounds=None))


def edge_partition_on_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six rounds over the edge table from its ten smallest vertex ids (hub sources salted)."""
    edges = read_table(spark, base_dir, "edges").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    seeds = G.smallest_ids(G.edge_ends(edges.select("src", "dst")), 10)
    return G.partition_sizes(edge_end_state(edges, seeds, 6))


SEEDS_FIRST_LINES_SQL = "SELECT DISTINCT id FROM (SELECT id FROM adjacency ORDER BY file, line_no LIMIT 10)"
SEEDS_PER_FILE_SQL = "SELECT file, line_no, id FROM adjacency QUALIFY row_number() OVER (PARTITION BY file ORDER BY line_no) <= 5"
INITIAL_LABELS_SQL = f"""
WITH s AS ({SEEDS_FIRST_LINES_SQL})
SELECT DISTINCT a.id, CASE WHEN s.id IS NOT NULL THEN a.id END AS label,
       CAST(CASE WHEN s.id IS NOT NULL THEN 0 END AS INTEGER) AS depth
FROM adjacency a LEFT JOIN s ON a.id = s.id
"""
LABEL_OFFERS_ONE_ROUND_SQL = f"""
WITH s AS (SELECT DISTINCT id FROM ({SEEDS_PER_FILE_SQL})),
v AS (SELECT DISTINCT id FROM adjacency),
e AS (SELECT DISTINCT a.id AS src, n AS dst FROM (SELECT id, unnest(adjacent) AS n FROM adjacency) a
      WHERE n IS NOT NULL AND n IN (SELECT id FROM v)),
o AS (SELECT e.dst AS id, max(e.src) AS label FROM e JOIN s ON e.src = s.id GROUP BY e.dst)
SELECT v.id,
       CASE WHEN v.id IN (SELECT id FROM s) THEN v.id ELSE o.label END AS label,
       CAST(CASE WHEN v.id IN (SELECT id FROM s) THEN 0 WHEN o.label IS NOT NULL THEN 1 END AS INTEGER) AS depth
FROM v LEFT JOIN o ON v.id = o.id
"""


def _unrolled_bfs_sql(edges_cte: str, vertices_cte: str, seeds_cte: str, rounds: int, blocked_label: int | None) -> str:
    """SQL that unrolls the rounds: each CTE adds the vertices first reached in that round."""
    block = f" AND s.label <> {blocked_label}" if blocked_label is not None else ""
    parts = [
        f"e AS ({edges_cte})",
        f"v AS ({vertices_cte})",
        f"r0 AS MATERIALIZED (SELECT id, id AS label, 0 AS depth FROM ({seeds_cte}))",
    ]
    union = "SELECT * FROM r0"
    for r in range(1, rounds + 1):
        parts.append(
            f"r{r} AS MATERIALIZED (SELECT e.dst AS id, max(s.label) AS label, {r} AS depth "
            f"FROM (SELECT * FROM r{r - 1}) s JOIN e ON e.src = s.id{block} "
            f"WHERE e.dst NOT IN (SELECT id FROM (SELECT * FROM ({union}))) GROUP BY e.dst)"
        )
        union += f" UNION ALL SELECT * FROM r{r}"
    parts.append(f"lab AS ({union})")
    return "WITH " + ",\n".join(parts) + "\n"


_ADJ_EDGES = "SELECT DISTINCT id AS src, n AS dst FROM (SELECT id, unnest(adjacent) AS n FROM adjacency) WHERE n IS NOT NULL"
_DECLARED = "SELECT DISTINCT id FROM adjacency"

BFS_PARTITION_ASSIGNMENTS_SQL = _unrolled_bfs_sql(
    _ADJ_EDGES, _DECLARED, f"SELECT id FROM ({SEEDS_FIRST_LINES_SQL}) WHERE id <> 0", 8, None
) + "SELECT coalesce(v.id, lab.id) AS id, lab.label, CAST(lab.depth AS INTEGER) AS depth FROM v FULL JOIN lab ON v.id = lab.id"
BFS_PARTITION_SQL = f"SELECT label, count(*) AS size FROM ({BFS_PARTITION_ASSIGNMENTS_SQL}) WHERE label IS NOT NULL GROUP BY label"
REACH_PER_ROUND_SQL = f"SELECT depth, count(*) AS vertices FROM ({BFS_PARTITION_ASSIGNMENTS_SQL}) WHERE depth IS NOT NULL GROUP BY depth"
PARTITION_EDGE_CUT_SQL = f"""
WITH st AS ({BFS_PARTITION_ASSIGNMENTS_SQL}),
ed AS (SELECT id AS src, n AS dst FROM (SELECT id, unnest(adjacent) AS n FROM adjacency) WHERE n IS NOT NULL)
SELECT a.label AS from_label, b.label AS to_label, count(*) AS edges
FROM ed JOIN st a ON ed.src = a.id JOIN st b ON ed.dst = b.id
WHERE a.label IS NOT NULL AND b.label IS NOT NULL GROUP BY 1, 2
"""
PARTITION_GRAPH_EXPORT_SQL = f"""
WITH st AS (SELECT id, label FROM ({BFS_PARTITION_ASSIGNMENTS_SQL}) WHERE label IS NOT NULL),
ed AS (SELECT id AS src, n AS dst FROM (SELECT id, unnest(adjacent) AS n FROM adjacency) WHERE n IS NOT NULL)
SELECT a.label, ed.src, ed.dst, b.label AS dst_label FROM ed JOIN st a ON ed.src = a.id LEFT JOIN st b ON ed.dst = b.id
"""
LABEL_PARTITION_ASSIGNMENTS_SQL = _unrolled_bfs_sql(
    _ADJ_EDGES + f" AND n IN ({_DECLARED})", _DECLARED, f"SELECT DISTINCT id FROM ({SEEDS_PER_FILE_SQL})", 6, 0
) + "SELECT v.id, lab.label, CAST(lab.depth AS INTEGER) AS depth FROM v LEFT JOIN lab ON v.id = lab.id"
LABEL_PARTITION_SQL = f"SELECT coalesce(label, -1) AS label, count(*) AS size FROM ({LABEL_PARTITION_ASSIGNMENTS_SQL}) GROUP BY 1"
_EDGE_ENDS = f"SELECT src AS id FROM ({_ADJ_EDGES}) UNION SELECT dst FROM ({_ADJ_EDGES})"
EDGE_LABEL_PARTITION_ASSIGNMENTS_SQL = _unrolled_bfs_sql(
    _ADJ_EDGES, _EDGE_ENDS, f"SELECT DISTINCT id FROM ({SEEDS_PER_FILE_SQL}) WHERE id IN ({_EDGE_ENDS})", 6, None
) + "SELECT v.id, lab.label, CAST(lab.depth AS INTEGER) AS depth FROM v LEFT JOIN lab ON v.id = lab.id"
EDGE_LABEL_PARTITION_SQL = f"SELECT coalesce(label, -1) AS label, count(*) AS size FROM ({EDGE_LABEL_PARTITION_ASSIGNMENTS_SQL}) GROUP BY 1"
_TABLE_EDGES = "SELECT DISTINCT src, dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL"
_TABLE_ENDS = f"SELECT src AS id FROM ({_TABLE_EDGES}) UNION SELECT dst FROM ({_TABLE_EDGES})"
EDGE_PARTITION_ON_EDGES_SQL = _unrolled_bfs_sql(
    _TABLE_EDGES, _TABLE_ENDS, f"SELECT id FROM ({_TABLE_ENDS}) ORDER BY id LIMIT 10", 6, None
) + "SELECT coalesce(lab.label, -1) AS label, count(*) AS size FROM v LEFT JOIN lab ON v.id = lab.id GROUP BY 1"
