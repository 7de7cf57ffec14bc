"""Skew handling for joins on a key that can hold a large share of all rows.

Joined on the key alone, every row of a hub would land in one task.  Each key
above ``rows / (4 x partitions)`` rows is therefore split into as many
sub-keys as its count asks for: its rows spread over them by a hash, and the
other side of the join repeats the key once per sub-key.  At most ``4 x
partitions`` keys can lie above that threshold, so the table of them is small
enough to broadcast whatever the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def split_keys(frame: DataFrame, key: str) -> DataFrame:
    """(key, parts) for the keys of ``frame`` that must be split.

    Rows per key are counted with a map-side partial aggregate, which no hub
    can skew.  One pass gives the total and the largest keys, of which no more
    can lie above the threshold than are fetched.
    """
    spark = frame.sparkSession
    most = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = Observation()
    counts = frame.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("n")).observe(total, F.sum("n").alias("rows"))
    largest = counts.orderBy(F.desc("n")).limit(most).collect()
    threshold = max(1, (total.get["rows"] or 0) // most)
    hot = [(r.key, -(-r.n // threshold)) for r in largest if r.key is not None and r.n > threshold]
    return spark.createDataFrame(hot, "key BIGINT, parts INT")


def look_up(frame: DataFrame, key: str, table: DataFrame, by: str) -> DataFrame:
    """Inner join of ``frame`` with ``table``, which holds each ``key`` once.

    However many rows of ``frame`` share a key, they spread over several tasks
    by a hash of their column ``by``.
    """
    splits = split_keys(frame, key)
    return spread(frame, key, by, splits).join(repeat(table, key, splits), [key, "salt"]).drop("salt")


def spread(frame: DataFrame, key: str, by: str, splits: DataFrame, name: str = "salt") -> DataFrame:
    """Add ``name``: the sub-key that a row of a split key falls into by a hash of ``by``, else 0."""
    parts = F.broadcast(splits.toDF("_key", "_parts"))
    salt = F.pmod(F.xxhash64(by), F.coalesce("_parts", F.lit(1))).cast("int")
    return frame.join(parts, frame[key] == F.col("_key"), "left").withColumn(name, salt).drop("_key", "_parts")


def repeat(frame: DataFrame, key: str, splits: DataFrame, name: str = "salt") -> DataFrame:
    """Add ``name``: every sub-key of a row's key, one row each."""
    parts = F.broadcast(splits.toDF("_key", "_parts"))
    salts: Column = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    return frame.join(parts, frame[key] == F.col("_key"), "left").withColumn(name, salts).drop("_key", "_parts")


@dataclass
class SaltedEdges:
    """Edges (src, dst[, weight], salt) hash-partitioned by (src, salt), and the split source ids."""

    edges: DataFrame
    splits: DataFrame

    def join(self, frame: DataFrame, key: str = "id") -> DataFrame:
        """Inner join ``frame`` to the edges on ``frame[key] == src``."""
        return repeat(frame, key, self.splits).withColumnRenamed(key, "src").join(self.edges, ["src", "salt"]).drop("salt")

    def release(self) -> None:
        self.edges.unpersist()


def salt_edges(edges: DataFrame, weight: str | None = None, dedupe: bool = False) -> SaltedEdges:
    """Lay out ``edges`` (src, dst[, weight]) for repeated joins on ``src``.

    The edges are laid out once, hash-partitioned by (src, salt), and
    persisted (memory, spilling to disk; lost blocks are recomputed from the
    lineage), so each later join shuffles only the other, smaller side.  With
    ``dedupe`` repeated (src, dst) pairs are dropped inside that layout: the
    salt is a function of the pair, so this needs no further shuffle.
    """
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.select("src", "dst", *([weight] if weight else []))
    splits = split_keys(edges, "src")
    laid_out = spread(edges, "src", "dst", splits).repartition(partitions, "src", "salt")
    if dedupe:
        laid_out = laid_out.dropDuplicates(["src", "salt", "dst"])
    laid_out = laid_out.persist(StorageLevel.MEMORY_AND_DISK)
    # Materialise now: a persisted plan reports its partitioning only once it
    # has run, and joins can reuse the layout only when that is known.
    laid_out.count()
    return SaltedEdges(laid_out, splits)
