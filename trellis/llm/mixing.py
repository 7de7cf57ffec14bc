"""Mix sources to target weights by systematic sampling.

Every document of a source is expected ``target / size of the source`` times.
The documents of a source stand in a line, ordered by size class; the running
sum of their expected copies, plus one random offset for the source, crosses
whole numbers, and a document is taken once for each number crossed in its
stretch.  Neighbours in the line are of like size, so the words taken stay
close to the target whatever the sizes are.

The line is cut into blocks of one source, size class and hash bucket.  Only
the block counts are summed per source; the place within a block comes from a
window over that block alone, so a source with a third of all rows spreads
over thousands of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from trellis.sources.stages import checkpoint

#: Hash buckets that each size class of a source is cut into.
BUCKETS = 256
_BLOCK = ("source", "size_class", "bucket")


@F.pandas_udf(LongType())
def _words(texts: pd.Series) -> pd.Series:
    # Splitting bytes cuts at ASCII white space only.
    return pd.Series([len(t.split()) if t else 0 for t in texts], dtype="int64")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return _words(text.cast("binary"))


def _targets(sources: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Add each source's target: its share of all words by weight, at most ``max_repeats`` times its own.

    What a full source leaves over goes to the others by weight.  With sources
    ordered by how soon they fill up, ``level`` (words per unit of weight) is
    the largest of the levels that result from taking the first k as full.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    return (
        sources.withColumn("weight", F.get(cycle, place % len(weights)))
        .withColumn("fill", cap / F.col("weight"))
        .withColumn("weight_left", F.sum("weight").over(by_fill))
        .withColumn("words_left", F.sum("source_size").over(everything) - (F.sum(cap).over(everything) - F.sum(cap).over(by_fill)))
        .withColumn("level", F.max(F.col("words_left") / F.col("weight_left")).over(everything))
        .withColumn("target", F.least(cap, F.col("weight") * F.col("level")))
        .select("source", "source_size", "target")
    )


def _with_copies(rows: DataFrame, sizes: DataFrame, weights: Sequence[float], max_repeats: float, seed: int) -> DataFrame:
    """Add source_size, target and copies to rows that have id, source and size, which ``sizes`` holds too."""

    def in_blocks(df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(BUCKETS))
        return df.withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 4)).withColumn("bucket", bucket)

    rows = in_blocks(rows)
    blocks = in_blocks(sizes).groupBy(*_BLOCK).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sources = _targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    before = Window.partitionBy("source").orderBy("size_class", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    blocks = checkpoint(
        blocks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .alias("b")
        .join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
        .select(*[F.col(f"b.{c}").alias(f"b_{c}") for c in (*_BLOCK, "before")], "source_size", "target"),
        "mix-blocks",
    )
    same = F.col("source").eqNullSafe(F.col("b_source")) & (F.col("size_class") == F.col("b_size_class")) & (F.col("bucket") == F.col("b_bucket"))
    place = F.col("b_before") + F.row_number().over(Window.partitionBy(*_BLOCK).orderBy("size", "id"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # The offset has 20 binary digits, so sums with whole rates are exact.
    offset = F.pmod(F.xxhash64(F.lit("offset"), "source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (
        rows.join(blocks, same)
        .withColumn("place", place)
        .withColumn("copies", F.floor(rate * F.col("place") + offset) - F.floor(rate * (F.col("place") - 1) + offset))
        .drop("size_class", "bucket", "place", *[f"b_{c}" for c in (*_BLOCK, "before")])
    )


def plan_mix(docs: DataFrame, weights: Sequence[float], max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, source and text; other columns are ignored.
    Sources in code-point order, null last, get ``weights`` in turn, repeated
    as needed; together they are to yield as many words as ``docs`` holds.
    Returns doc_id, size (words), source_size, target, copies and taken
    (copies times size).  Null and empty texts have size 0, a null source is a
    source, repeated rows count as separate documents, and an empty table
    gives an empty result.  The same rows and seed give the same mix.
    """
    rows = docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    rows = checkpoint(rows, "mix-sizes")
    return _with_copies(rows, rows, weights, max_repeats, seed).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix(docs: DataFrame, weights: Sequence[float], max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed rows themselves, with the columns of ``docs``: each document as often as :func:`plan_mix` takes it."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    taken = _with_copies(rows, checkpoint(rows.drop("row"), "mix-sizes"), weights, max_repeats, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")
