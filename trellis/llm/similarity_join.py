"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

Two sets of which at least t is common differ in few shingles: for sizes up to
u in no more than u * (1 - t) / t.  Cut the hash values into more segments than
that, and at least one segment holds the same shingles in both.

1. Sizes are divided into bands.  A document belongs to the band of its size
   and, if a partner may be that small, to the band below.  In each it has one
   key for every segment.  Documents with a key in common form a tile; a tile
   needs about nine equal shingles, so hardly any but near-copies share one.
2. Within a tile bitmap signatures are compared first: every bit in which two
   of them differ stands for a shingle that only one document has, so the count
   of these bits bounds the overlap from above.  Pairs that pass are decided by
   intersecting the whole sorted sets.
3. Each document first meets the smallest and the largest member of its tiles.
   What is then linked needs no more comparisons among itself.  Only members
   outside the main component of a tile are compared with all others, block
   against block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trellis.llm import words
from trellis.llm.batches import slices, stored
from trellis.llm.shingles import confirmed, few, parity_sketch, shingle_set
from trellis.operators.components import connected_components

#: Largest size in a size band as a multiple of the smallest.
BAND = 1.3
#: Segments beyond those that may differ.  A document with fewer empty segments needs no keys for them.
SPARE = 2
#: Tile members that a document is compared with in the first pass.
CENTRES = 2
#: Shingles whose bitmaps a task holds on each side of a comparison.
BLOCK = 2_000_000


class SizeBands:
    """Bands of set sizes and the segment keys of a set in them, for one threshold in percent."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        # Smaller sets are only similar enough if they are equal.
        self.starts = [max(1, -(-percent // max(100 - percent, 1)))]
        while self.starts[-1] < 1 << 40:
            self.starts.append(max(self.starts[-1] + 1, int(self.starts[-1] * BAND)))

    def tiles(self, size: int) -> list[int]:
        """The band of a size, and the one below if it holds sizes of possible partners."""
        band = int(np.searchsorted(self.starts, size, side="right")) - 1
        below = band > 0 and size * self.percent <= (self.starts[band] - 1) * 100
        return [b for b in (band, band - 1) if b >= 0 and (b == band or below)]

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key for each segment of each band of a sorted set."""
        found = [np.empty(0, np.uint64)]
        sums = None
        for band in self.tiles(len(shingles)):
            segments = (self.starts[band + 1] - 1) * (100 - self.percent) // self.percent + SPARE
            if sums is None:
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.mix(shingles), dtype=np.uint64)))
            edges = np.arange(1, segments, dtype=np.uint64) * np.uint64((1 << 64) // segments)
            ends = np.concatenate(([0], np.searchsorted(shingles, edges), [len(shingles)]))
            number = np.arange(segments, dtype=np.uint64) + np.uint64(band << 40)
            keys = words.mix(words.mix(sums[ends[1:]] - sums[ends[:-1]]) + words.mix(number))
            empty = ends[1:] == ends[:-1]
            found.append(keys if np.count_nonzero(empty) >= SPARE else keys[~empty])
        return np.concatenate(found)


def _sign(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, and for non-empty sets a checksum of the set, its bitmap and its keys."""
    bands = SizeBands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text.as_py() or b"", width) for text in batch.column(1)]
            same = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if len(s) else None for s in sets]
            keys = [bands.keys(s).view(np.int64) for s in sets]
            columns = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(same, pa.int64()),
                pa.array([parity_sketch(s, 64) if len(s) else None for s in sets], pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "same", "bitmap", "keys"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return source.mapInArrow(run, "doc_id long, n_shingles long, same long, bitmap binary, keys array<long>")


def bitmaps(column: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of 64-bit numbers, all folded to the width of the narrowest."""
    narrow = min(map(len, column))
    rows = np.zeros((len(column), narrow // 8), np.uint64)
    for row, bits in zip(rows, column, strict=True):
        row[:] = np.bitwise_xor.reduce(np.frombuffer(bits, "<u8").reshape(-1, narrow // 8), axis=0)
    return rows


def may_link(one: np.ndarray, others: np.ndarray, size: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether the bits in which the bitmaps differ leave enough overlap."""
    apart = np.bitwise_count(one ^ others).sum(axis=-1, dtype=np.int64)
    return apart * (100 + percent) <= (size + sizes) * (100 - percent)


def _tiles(signed: DataFrame) -> DataFrame:
    """(key, id) of all tiles with several different sets, without tiles that hold the same ones as another."""
    keyed = signed.select("same", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("same").alias("low"), F.max("same").alias("high")).where("low < high").select("key")
    members = stored(keyed.join(shared.hint("shuffle_hash"), "key").distinct(), "join-members")
    marks = [F.bit_xor(F.xxhash64("same", F.lit(k))).alias(f"mark{k}") for k in (1, 2)]
    kinds = members.groupBy("key").agg(F.count("*").alias("n"), *marks).groupBy("n", "mark1", "mark2").agg(F.min("key").alias("key"))
    return stored(members.join(kinds.select("key"), "key").select("key", F.col("same").alias("id")), "join-tiles")


def _with_centres(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each member with the likeliest of the smallest and largest members of its tiles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, near = [], []
            for one, other, size, other_size in zip(*(batch.column(c).to_pylist() for c in ("bits_a", "bits_b", "n_a", "n_b")), strict=True):
                left, right = bitmaps([one, other])
                apart.append(int(np.bitwise_count(left ^ right).sum()))
                near.append(apart[-1] * (100 + percent) <= (size + other_size) * (100 - percent))
            kept = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(apart, pa.int64())], ["a", "b", "apart"])
            yield kept.filter(pa.array(near, pa.bool_()))

    centres = stored(tiles.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")), "join-centres")
    pairs = tiles.join(centres, "key").select(F.col("id").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a != b").distinct()
    described = pairs.join(sets.toDF("a", "n_a", "bits_a"), "a").join(sets.toDF("b", "n_b", "bits_b"), "b")
    likely = stored(described.mapInArrow(run, "a long, b long, apart long"), "join-likely", 1024)
    best = F.row_number().over(Window.partitionBy("a").orderBy("apart", "b"))
    return likely.withColumn("place", best).where(F.col("place") <= CENTRES).select("a", "b")


def _across(tiles: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Possible pairs (a, b) of tile members that lie in different components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.empty((2, 0), np.int64)]
            for cell in batch.column("cell"):
                ids, component, side, sizes = (cell.values.field(c).to_numpy() for c in ("id", "component", "side", "n_shingles"))
                rows = bitmaps(cell.values.field("bitmap").to_pylist())
                others = np.flatnonzero(side == 1)
                for one in np.flatnonzero(side == 0):
                    apart = others[component[others] != component[one]]
                    hits = apart[may_link(rows[one], rows[apart], sizes[one], sizes[apart], percent)]
                    out.append(np.stack([np.full(len(hits), ids[one]), ids[hits]]))
            found = np.concatenate(out, axis=1)
            found = np.unique(np.sort(found, axis=0), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["a", "b"])

    placed = tiles.join(components, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    placed = stored(placed.join(sets.select("id", "n_shingles"), "id"), "join-placed")
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    open_tiles = parts.groupBy("key").agg(F.max(F.struct("n", "component", "size")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("parts"))
    open_tiles = open_tiles.where("parts > 1").select(
        "key", F.col("main.component").alias("main"), F.ceil(F.col("size") / BLOCK).alias("blocks"), F.ceil((F.col("size") - F.col("main.size")) / BLOCK).alias("strips")
    )
    rows = placed.join(stored(open_tiles, "join-open"), "key").join(sets.select("id", "bitmap"), "id")
    strip, block = F.pmod(F.xxhash64("id", F.lit(1)), "strips"), F.pmod(F.xxhash64("id", F.lit(2)), "blocks")
    one = rows.where("component != main").select("*", F.lit(0).alias("side"), strip.alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
    other = rows.select("*", F.lit(1).alias("side"), F.explode(F.sequence(F.lit(0), F.col("strips") - 1)).alias("i"), block.alias("j"))
    cells = one.unionByName(other).groupBy("key", "i", "j").agg(F.collect_list(F.struct("id", "component", "side", "n_shingles", "bitmap")).alias("cell"))
    return stored(cells.select("cell").mapInArrow(run, "a long, b long"), "join-across", 16)


def similarity_join(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link all documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs doc_id and text; other columns are ignored.  A-Z count as
    a-z, words end at ASCII white space.  Returns doc_id, n_shingles (size of
    the set) and component_id (smallest doc_id reachable over links, itself
    included).  No link is missed.  Null and empty texts have no shingles and
    are linked with nothing; a text of fewer than ``width`` words is one
    shingle.  Documents with equal sets are linked and go on as one.  Rows
    repeated under one doc_id stay together.  An empty table gives an empty
    result.
    """
    signed = stored(_sign(docs, width, percent), "join-signed")
    tiles = _tiles(signed)
    first = stored(signed.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("doc_id")), "join-sets")
    members = few(stored(tiles.select(F.col("id").alias("same")).distinct(), "join-ids"))
    sets = signed.join(members, "same", "left_semi").select(F.col("same").alias("id"), "n_shingles", "bitmap").dropDuplicates(["id"])
    sets = stored(sets, "join-bitmaps")
    names = first.join(members, "same", "left_semi")

    def links(pairs: DataFrame) -> DataFrame:
        """The true ones among pairs of sets, as pairs of documents."""
        named = pairs.join(names.toDF("a", "doc_a"), "a").join(names.toDF("b", "doc_b"), "b")
        return confirmed(named.select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b")), docs, width, percent)

    found = links(_with_centres(tiles, sets, percent))
    components = connected_components(found, "a", "b").withColumnRenamed("id", "doc_id")
    placed = stored(names.join(components, "doc_id").select(F.col("same").alias("id"), "component"), "join-components")
    found = found.unionByName(links(_across(tiles, sets, placed, percent)))
    components = connected_components(found, "a", "b").withColumnRenamed("id", "doc_id")
    named = stored(first.join(components, "doc_id", "left").select("same", F.coalesce("component", "doc_id").alias("component")), "join-named")
    return signed.join(named, "same", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
