"""Strongly connected components of a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trellis.sources.stages import checkpoint

_SEED = 7
#: Times that chains are folded, forwards and backwards in turn; more hardly shrink a graph further.
FOLDS = 2


def _least_reaching(arcs: DataFrame) -> DataFrame:
    """(way, id, least) with the least vertex that has a path to id along ``arcs`` (way, u, v), itself included.

    Each round a vertex asks its direct predecessors, the least vertex that it
    knows so far, and the one that this names in turn.  Asking the latter two
    multiplies the reach, so long chains and rings settle in few rounds.
    """
    first = arcs.groupBy("way", F.col("v").alias("id")).agg(F.min("u").alias("least"))
    starts = arcs.select("way", F.col("u").alias("id"), F.col("u").alias("least"))
    state = checkpoint(first.unionByName(starts).groupBy("way", "id").agg(F.least("id", F.min("least")).alias("least")), "strong-least")
    while True:
        offers = arcs.join(state.withColumnRenamed("id", "u"), ["way", "u"]).groupBy("way", F.col("v").alias("id")).agg(F.min("least").alias("offer"))
        # A vertex that points to itself has nobody else to ask.
        answers = state.where("least < id")
        asked = state.join(answers.toDF("way", "least", "second"), ["way", "least"], "left").join(answers.toDF("way", "second", "third"), ["way", "second"], "left")
        changed = Observation()
        new = asked.join(offers, ["way", "id"], "left").select("way", "id", F.least("least", "second", "third", "offer").alias("new"), "least")
        new = new.observe(changed, F.count(F.when(F.col("new") < F.col("least"), 1)).alias("n"))
        state = checkpoint(new.select("way", "id", F.col("new").alias("least")), "strong-least")
        if not changed.get["n"]:
            return state


def _trimmed(arcs: DataFrame) -> DataFrame:
    """``arcs`` (u, v) without those that start where none ends, or end where none starts: they lie on no cycle."""
    return arcs.join(arcs.select(F.col("v").alias("u")).distinct(), "u", "left_semi").join(arcs.select(F.col("u").alias("v")).distinct(), "v", "left_semi")


def _stored_chains(chains: DataFrame) -> tuple[DataFrame, int]:
    """``chains`` (id, start, open), stored, and how many of them are open."""
    seen = Observation()
    return checkpoint(chains.observe(seen, F.count(F.when(F.col("open"), 1)).alias("n")), "strong-chains"), seen.get["n"]


def _folds(arcs: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """(id, start) of every vertex with a single predecessor, and the vertex with none or several that its chain starts at.

    Also the skips (id, start) from such vertices to those 1, 2, 4, ... steps
    before them on the same chain.  Circles of such vertices, and what hangs
    behind them, are left out.
    """
    single = arcs.groupBy(F.col("v").alias("id")).agg(F.count("*").alias("n"), F.min("u").alias("start")).where("n = 1").drop("n")
    single = checkpoint(single, "strong-single")
    inner = single.select(F.col("id").alias("start"), F.lit(True).alias("open"))
    chains, left = _stored_chains(single.join(inner, "start", "left").select("id", "start", F.coalesce("open", F.lit(False)).alias("open")))
    skips, before = [], None
    while left and left != before:
        skips.append(chains.where("open").select("id", "start"))
        moved = chains.where("open").drop("open").join(chains.toDF("start", "further", "open"), "start").select("id", F.col("further").alias("start"), "open")
        before = left
        chains, left = _stored_chains(chains.where("NOT open").unionByName(moved))
    return chains.where("NOT open").select("id", "start"), skips


def _unfolded(members: DataFrame, arcs: DataFrame, folded: DataFrame, skips: list[DataFrame]) -> DataFrame:
    """``members`` (id, root) with those ``folded`` vertices that lie on a cycle with the start of their chain.

    These are the ones with an arc back into the start's component, and all
    before them on the chain.
    """
    exits = arcs.join(folded.toDF("u", "start"), "u").join(folded.select(F.col("id").alias("v")), "v", "left_anti")
    exits = exits.join(members.toDF("start", "own"), "start", "left").join(members.toDF("v", "other"), "v", "left")
    exits = exits.select(F.col("u").alias("id"), F.coalesce("own", "start").alias("root"), F.coalesce("other", "v").alias("other"))
    found = checkpoint(exits.where("root = other").select("id", "root").distinct(), "strong-found")
    for skip in skips:
        found = checkpoint(found.unionByName(found.join(skip, "id").select(F.col("start").alias("id"), "root")).distinct(), "strong-found")
    return checkpoint(members.unionByName(found), "strong-members")


def strong_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex of a directed cycle, component being the smallest id on a common cycle.

    Vertices that no cycle of two or more vertices runs through are left out.
    Rows of ``edges`` (src, dst) with a null end and self-loops join nothing,
    repeated rows count once.

    A vertex with a single predecessor is on no cycle without it, so chains of
    them are first folded into the vertex where they start, and likewise
    backwards.  This leaves a small, closely knit graph; once its components
    are known, the chains are unfolded again.

    The vertices left are put in random order.  For each one, the least vertex
    that reaches it and the least that it reaches are found.  Where both are
    the same, that vertex lies on a common cycle with it, and both are settled.
    Two vertices of one component agree in both, so arcs between others can
    go.  What is left falls apart into ever smaller pieces, each of which
    settles at least the component of its least vertex in the next pass, until
    no arc remains.
    """
    spark = edges.sparkSession
    links = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    arcs = checkpoint(links.select(F.col("src").alias("u"), F.col("dst").alias("v")).distinct(), "strong-links")
    levels = []
    for _ in range(FOLDS):
        folded, skips = _folds(arcs)
        levels.append((arcs, folded, skips))
        rest = arcs.join(folded.select(F.col("id").alias("v")), "v", "left_anti").join(folded.toDF("u", "start"), "u", "left")
        rest = checkpoint(rest.select(F.coalesce("start", "u").alias("u"), "v").where("u != v").distinct(), "strong-rest")
        # Turned round, as the next chains are followed the other way; this changes no component.
        arcs = checkpoint(_trimmed(rest).select(F.col("v").alias("u"), F.col("u").alias("v")), "strong-links")
    order = lambda c: F.struct(F.xxhash64(c, F.lit(_SEED)).alias("rank"), F.col(c).alias("id"))
    left = checkpoint(_trimmed(arcs).select(order("u").alias("u"), order("v").alias("v")), "strong-arcs")
    settled = []
    while not left.isEmpty():
        back = left.select(F.lit(1).alias("way"), F.col("v").alias("u"), F.col("u").alias("v"))
        least = _least_reaching(left.select(F.lit(0).alias("way"), "u", "v").unionByName(back))
        both = least.groupBy("id").agg(F.min(F.when(F.col("way") == 0, F.col("least"))).alias("above"), F.min(F.when(F.col("way") == 1, F.col("least"))).alias("below"))
        both = checkpoint(both, "strong-both")
        settled.append(both.where("above = below").select("id.id", F.col("above.id").alias("root")))
        open_ends = both.where("above != below").select("id", F.struct("above", "below").alias("piece"))
        ends = left.join(open_ends.toDF("u", "pu"), "u").join(open_ends.toDF("v", "pv"), "v")
        left = checkpoint(_trimmed(ends.where("pu = pv").select("u", "v")), "strong-arcs")
    members = spark.createDataFrame([], "id BIGINT, root BIGINT")
    for part in settled:
        members = members.unionByName(part)
    for level in reversed(levels):
        members = _unfolded(members, *level)
    # The start of a chain that closes on itself is known as a root only.
    members = members.unionByName(members.select(F.col("root").alias("id"), "root")).distinct()
    names = members.groupBy("root").agg(F.min("id").alias("component"), F.count("*").alias("n")).where("n > 1")
    return members.join(names, "root").select("id", "component")
