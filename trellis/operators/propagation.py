"""Seeded graph partitioning by spreading labels along out-edges.

Labels travel one hop a round.  A vertex first reached in round ``r`` has
depth ``r`` (its least distance from any seed) and takes the largest label
offered by the vertices first reached in round ``r - 1``; that is the
largest seed with a shortest path to it.  Labels are final once set, so
only the newest frontier sends, and a round that labels nothing ends the
run.

Every round is committed as its own write-once stage (``round-<r>``) below a
stage directory: the state after round ``r`` is the union of rounds ``0..r``.
This cuts the lineage each round, lets a stopped run resume from its last
committed round, and leaves each round's write proportional to the
vertices it labelled, not to the whole graph.

A run without a limit of rounds (:func:`spread_to_end`) first skips along
chains, so that its rounds don't grow with the length of a chain.

The labelled vertices also stay on the executors, dealt by id.  The offers of
a round are grouped by the same ids, so they meet them in place: a round
shuffles its frontier and its offers, never the vertices labelled before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trellis.config import work_dir
from trellis.operators.adjacency import adjacency_to_edges
from trellis.operators.skew import SaltedEdges, repeat, salt_edges, split_keys, spread
from trellis.sources import commits
from trellis.sources.stages import Latest, checkpoint

STATE_SCHEMA = "id BIGINT, label BIGINT, depth INT"
#: Rounds whose vertices are held apart before they are merged into one frame.
HELD_APART = 8


# ---------------------------------------------------------------- seeds

def seeds_first_lines(adj: DataFrame, n: int = 10) -> DataFrame:
    """(id) of the distinct ids on the first ``n`` lines in (file, line_no) order."""
    return adj.orderBy("file", "line_no").limit(n).select("id").distinct()


def seeds_per_file(adj: DataFrame, n: int = 5) -> DataFrame:
    """(file, line_no, id) of the ``n`` lines of smallest line_no in every file.

    The row_number filter is planned with a partial per-task limit before
    the shuffle, so a file with most of the lines still sends ``n`` rows
    per task.
    """
    rank = F.row_number().over(Window.partitionBy("file").orderBy("line_no"))
    return adj.select("file", "line_no", "id").withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def smallest_ids(vertices: DataFrame, n: int = 10) -> DataFrame:
    """(id) of the ``n`` smallest vertex ids."""
    return vertices.select("id").orderBy("id").limit(n)


def initial_labels(vertices: DataFrame, seeds: DataFrame) -> DataFrame:
    """(id, label, depth): a seed owns itself at depth 0, every other vertex is unassigned."""
    marked = vertices.select("id").distinct().join(
        seeds.select("id").distinct().withColumn("_seed", F.lit(True)), "id", "left"
    )
    return marked.select(
        "id",
        F.when(F.col("_seed"), F.col("id")).alias("label"),
        F.when(F.col("_seed"), F.lit(0)).cast("int").alias("depth"),
    )


# ---------------------------------------------------------------- graph pieces

def non_negative(col: Column, what: str) -> Column:
    """``col`` unchanged, failing the job on a negative value (negative ids clash with label -1)."""
    return F.when(col < 0, F.raise_error(F.concat(F.lit(f"negative {what}: "), col.cast("string")))).otherwise(col)


def checked_adjacency(adj: DataFrame) -> DataFrame:
    """Adjacency rows whose id and neighbours are checked to be non-negative."""
    return adj.select(
        non_negative(F.col("id"), "vertex id").alias("id"),
        F.transform("adjacent", lambda x: non_negative(x, "neighbour id")).alias("adjacent"),
        "file", "line_no",
    )


def graph_edges(adj: DataFrame) -> DataFrame:
    """(src, dst) pairs of an adjacency frame; repeats are dropped later, in the edge layout."""
    return adjacency_to_edges(adj)


def assign_components(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """(id, component) for every vertex; one without a link is its own component."""
    return vertices.join(components, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def edge_ends(edges: DataFrame) -> DataFrame:
    """(id) of the distinct values at either end of an edge frame."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull()).distinct()


# ---------------------------------------------------------------- the rounds

def _round(r: int) -> str:
    return f"round-{r}"


def completed_rounds(spark: SparkSession, stage_dir: str) -> int:
    """The last round ``r`` such that rounds 0..r are all committed, or -1."""
    r = -1
    while commits.committed(spark, stage_dir, _round(r + 1)) is not None:
        r += 1
    return r


def read_round(spark: SparkSession, stage_dir: str, r: int) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(commits.committed(spark, stage_dir, _round(r)))


def read_state(spark: SparkSession, stage_dir: str, through: int) -> DataFrame:
    """Labelled vertices (id, label, depth) of rounds 0..``through``."""
    paths = [commits.committed(spark, stage_dir, _round(r)) for r in range(through + 1)]
    return spark.read.schema(STATE_SCHEMA).parquet(*paths)


class LabelledVertices:
    """Labelled vertices (id, label) held on the executors, hash-partitioned by id.

    Each round adds its own vertices, which are shuffled once, then.  Lost
    blocks are read again from the committed rounds.
    """

    def __init__(self, vertices: DataFrame) -> None:
        self.frames: list[DataFrame] = []
        self.add(vertices)

    def add(self, vertices: DataFrame) -> int:
        """Hold ``vertices`` too and return their number."""
        partitions = int(vertices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if len(self.frames) == HELD_APART:
            # The frames are dealt alike, so this moves no rows.  Spark would dissolve a
            # bare union in the next one and miss the merged frame; the filter prevents that.
            merged, apart = self.all().where("id IS NOT NULL").persist(StorageLevel.MEMORY_AND_DISK), self.frames
            merged.count()
            self.frames = [merged]
            for frame in apart:
                frame.unpersist()
        self.frames.append(vertices.select("id", "label").repartition(partitions, "id").persist(StorageLevel.MEMORY_AND_DISK))
        # Counting fills the frame; only then is its partitioning known to later joins.
        return self.frames[-1].count()

    def all(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.frames)

    def best_offers(self, offers: DataFrame) -> DataFrame:
        """(id, label): the largest label offered (dst, label) to each vertex that has none yet."""
        best = offers.groupBy(F.col("dst").alias("id")).agg(F.max("label").alias("label"))
        return best.join(self.all().select("id"), "id", "left_anti")

    def release(self) -> None:
        for frame in self.frames:
            frame.unpersist()


def spread_labels(
    seeds: DataFrame,
    edges: DataFrame | SaltedEdges,
    max_rounds: int | None,
    stage_dir: str | None = None,
    sender_filter: Callable[[DataFrame], DataFrame] | None = None,
    resume: bool = True,
) -> DataFrame:
    """Labelled vertices (id, label, depth) after up to ``max_rounds`` rounds.

    ``seeds`` holds the seed ids, ``edges`` the (src, dst) pairs.
    ``sender_filter`` removes frontier rows that may not send (such as a
    seed whose label is 0).  With ``max_rounds=None`` the run goes on until
    a round labels no new vertex; without ``stage_dir`` and ``sender_filter``
    it then skips along chains.  Rounds already committed in
    ``stage_dir`` are read back, not recomputed; a folder that holds the
    rounds of other seeds or edges, or of another ``sender_filter`` by name, is
    an error.
    """
    spark = seeds.sparkSession
    if max_rounds is None and not stage_dir and not sender_filter and isinstance(edges, DataFrame):
        return spread_to_end(seeds, edges)
    if stage_dir:
        laid_out = edges.edges if isinstance(edges, SaltedEdges) else edges
        rule = sender_filter.__name__ if sender_filter else "all send"
        commits.claim(spark, stage_dir, commits.fingerprint(seeds.select("id").distinct()) + commits.fingerprint(laid_out.select("src", "dst")) + rule)
    stage_dir = stage_dir or work_dir(spark, "labels")
    done = completed_rounds(spark, stage_dir) if resume else -1
    if done < 0:
        start = seeds.select("id").distinct().select(
            "id", F.col("id").alias("label"), F.lit(0).cast("int").alias("depth")
        )
        commits.commit(start, stage_dir, _round(0))
        done = 0
    owned = not isinstance(edges, SaltedEdges)
    salted = salt_edges(edges, dedupe=True) if owned else edges
    r = done if max_rounds is None else min(done, max_rounds)
    held = LabelledVertices(read_state(spark, stage_dir, r))
    try:
        frontier = read_round(spark, stage_dir, r)
        more = not frontier.isEmpty()
        while more and (max_rounds is None or r < max_rounds):
            senders = sender_filter(frontier) if sender_filter else frontier
            new = held.best_offers(salted.join(senders.select("id", "label")))
            r += 1
            commits.commit(new.withColumn("depth", F.lit(r).cast("int")), stage_dir, _round(r))
            frontier = read_round(spark, stage_dir, r)
            more = r != max_rounds and held.add(frontier) > 0
        return read_state(spark, stage_dir, r)
    finally:
        held.release()
        if owned:
            salted.release()


def _chains(arcs: DataFrame) -> DataFrame:
    """(id, start, steps) of every vertex that can only be reached along one chain, and where that starts.

    A vertex with a single predecessor is reached through it alone.  Such
    vertices ask their predecessor for its own and so double their steps in
    every round.  On a circle of them, and behind it, start is null: nothing
    leads there.
    """
    single = arcs.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n"), F.min("src").alias("start")).where("n = 1").drop("n")
    single = checkpoint(single, "chain-links")
    inner = single.select(F.col("id").alias("start"), F.lit(True).alias("inner"))
    chains = checkpoint(single.join(inner, "start", "left").select("id", "start", F.lit(1).alias("steps"), F.coalesce("inner", F.lit(False)).alias("open")), "chains")
    left, before = chains.where("open").count(), None
    while left and left != before:
        ahead = chains.toDF("start", "further", "more", "still")
        moved = chains.where("open").join(ahead, "start").select("id", F.col("further").alias("start"), (F.col("steps") + F.col("more")).alias("steps"), F.col("still").alias("open"))
        chains = checkpoint(chains.where("NOT open").unionByName(moved), "chains")
        left, before = chains.where("open").count(), left
    return chains.select("id", F.when(~F.col("open"), F.col("start")).alias("start"), "steps")


def spread_to_end(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Labelled vertices (id, label, depth) once no further vertex can be reached.

    The result is that of :func:`spread_labels` without a limit of rounds.
    Chains are skipped: only vertices with several predecessors take offers,
    over edges that are as long as the chain before them, and chains are
    filled in at the end.  An offer over fewer steps may come later than one
    over more, so a vertex sends again whenever it finds a better one.
    """
    seeds = checkpoint(seeds.select("id").distinct(), "spread-seeds")
    arcs = checkpoint(edges.select("src", "dst").distinct(), "spread-pairs").where("src IS NOT NULL AND dst IS NOT NULL AND src != dst")
    # Seeds keep their own label, so nothing needs to lead to them.
    arcs = checkpoint(arcs.join(seeds.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst"), "spread-arcs")
    chains = _chains(arcs)
    ends = arcs.join(chains.select(F.col("id").alias("dst")), "dst", "left_anti")
    long = ends.join(chains.withColumnRenamed("id", "src"), "src", "left").where("steps IS NULL OR start IS NOT NULL")
    long = long.select(F.coalesce("start", "src").alias("src"), "dst", (F.coalesce("steps", F.lit(0)) + 1).alias("steps"))
    salted = salt_edges(checkpoint(long.groupBy("src", "dst").agg(F.min("steps").alias("steps")), "spread-edges"), weight="steps")
    latest = Latest("spread-state")
    try:
        # The greatest (-depth, label) is the label of the nearest seed, and the largest among equally near ones.
        state = latest.keep(seeds.select("id", F.struct(F.lit(0).alias("above"), F.col("id").alias("label")).alias("best"), F.lit(True).alias("fresh")))
        more = not state.isEmpty()
        while more:
            offer = F.struct((F.col("best.above") - F.col("steps")).alias("above"), F.col("best.label").alias("label"))
            offers = salted.join(state.where("fresh").select("id", "best")).groupBy(F.col("dst").alias("id")).agg(F.max(offer).alias("offer"))
            better = F.col("offer").isNotNull() & (F.col("best").isNull() | (F.col("offer") > F.col("best")))
            found = Observation()
            new = state.select("id", "best").join(offers, "id", "full").select("id", F.greatest("best", "offer").alias("best"), better.alias("fresh"))
            state = latest.keep(new.observe(found, F.count(F.when(F.col("fresh"), 1)).alias("n")))
            more = found.get["n"] > 0
        along = chains.where("start IS NOT NULL").join(state.withColumnRenamed("id", "start"), "start")
        reached = state.select("id", "best", F.lit(0).alias("steps")).unionByName(along.select("id", "best", "steps"))
        return checkpoint(reached.select("id", "best.label", (F.col("steps") - F.col("best.above")).cast("int").alias("depth")), "spread")
    finally:
        salted.release()
        latest.drop(seeds.sparkSession)


def assignments(vertices: DataFrame, labelled: DataFrame, keep_unlisted: bool = True) -> DataFrame:
    """(id, label, depth) for every vertex, null label and depth when unreached.

    With ``keep_unlisted`` labelled ids missing from ``vertices`` (targets
    reached but never declared) are kept too.
    """
    how = "full" if keep_unlisted else "left"
    return vertices.select("id").distinct().join(labelled, "id", how).select("id", "label", "depth")


def partition_sizes(state: DataFrame, unreached_label: int | None = -1) -> DataFrame:
    """(label, size) per label; unreached vertices count under ``unreached_label``, or are left out when None."""
    if unreached_label is None:
        return state.where(F.col("label").isNotNull()).groupBy("label").agg(F.count("*").alias("size"))
    label = F.coalesce(F.col("label"), F.lit(unreached_label).cast("bigint"))
    return state.groupBy(label.alias("label")).agg(F.count("*").alias("size"))


def block_label(value: int) -> Callable[[DataFrame], DataFrame]:
    """Sender filter dropping vertices that carry ``value`` as their label."""

    def others_send(frontier: DataFrame) -> DataFrame:
        return frontier.where(F.col("label") != value)

    others_send.__name__ = f"all but label {value} send"
    return others_send


def edge_cut(edges: DataFrame, state: DataFrame) -> DataFrame:
    """(from_label, to_label, edges) over edges whose two ends are labelled.

    Edges are counted per (src, dst) pair first, so repeated and popular
    pairs are single rows before the two lookups of their labels.  Vertices
    with very many edges are split in both lookups.
    """
    rows = checkpoint(edges.groupBy("src", "dst").agg(F.count("*").alias("n")), "edge-pairs")
    labels = checkpoint(state.where(F.col("label").isNotNull()).select("id", "label"), "edge-labels")
    splits = {end: split_keys(rows, end) for end in ("src", "dst")}
    for end, other, label in (("src", "dst", "from_label"), ("dst", "src", "to_label")):
        ends = repeat(labels.toDF(end, label), end, splits[end])
        rows = spread(rows, end, other, splits[end]).join(ends, [end, "salt"]).drop("salt")
    return rows.groupBy("from_label", "to_label").agg(F.sum("n").cast("bigint").alias("edges"))


def reach_per_depth(state: DataFrame) -> DataFrame:
    """(depth, vertices) for every depth some vertex has."""
    return state.where(F.col("depth").isNotNull()).groupBy("depth").agg(F.count("*").alias("vertices"))
