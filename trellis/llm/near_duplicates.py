"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Each text becomes its set of word shingles and a signature of one byte per
   hash function.  Documents with equal sets form one class and go on as one.
2. Classes that agree on a whole band of the signature share a bucket.  In
   each bucket every class is compared with the smallest one only, so a large
   group of copies yields a number of pairs in proportion to its size.
3. Signatures are compared batch by batch; a pair is dropped as soon as the
   probability that it reaches the threshold falls below ``miss``.  Survivors
   are confirmed on the full shingle sets.
4. Where a bucket still holds several components, members outside its main
   component are compared with all members of the others: first the likeliest
   partners, then every pair that cannot be excluded.  Besides the signature, a
   parity sketch of the whole set is compared here: two sketches never differ
   in more bits than the sets do in shingles, so it excludes no true link and
   leaves few others.  Large buckets are compared block against block.  Pairs
   within a component are skipped, as they cannot change the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trellis.llm.batches import slices, stored
from trellis.llm.shingles import confirmed, parity_sketch, shingle_set
from trellis.operators.components import connected_components, with_links

BANDS, BAND_ROWS = 32, 6
HASHES = BANDS * BAND_ROWS
#: Hash functions compared between two looks at the posterior.
BATCH = 32
#: Members of one bucket that are compared in one go, and the shingles that their sketches stand for, at most.
BLOCK, BLOCK_SHINGLES = 2048, 1_000_000
#: Partners in each bucket that a member outside the main component tries before all others.
LIKELIEST = 2
_FACTORS = (np.random.default_rng(20).integers(0, 2**31, HASHES, np.uint32) << np.uint32(1)) | np.uint32(1)


def signature(shingles: np.ndarray) -> bytes:
    """One byte per hash function: the low byte of its smallest value over the set."""
    low = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 512):
        low = np.minimum(low, (short[start : start + 512, None] * _FACTORS).min(axis=0))
    return (low & np.uint32(255)).astype(np.uint8).tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """A lower bound of the number of shingles that only one of two sketched sets has."""
    short, long = sorted((one, other), key=len)
    bits, folded = 8 * len(long), int.from_bytes(long, "little")
    while bits > 8 * len(short):
        bits //= 2
        folded = (folded >> bits) ^ (folded & ((1 << bits) - 1))
    return (folded ^ int.from_bytes(short, "little")).bit_count()


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each number of batches seen, the fewest equal bytes that leave a chance above ``miss`` of reaching ``similarity``.

    The similarity has a uniform prior; two unequal minima share a byte once in 256 times.
    """
    grid = np.linspace(0.0, 1.0, 4001)
    log_hit, log_not = np.log(grid + (1 - grid) / 256), np.log(np.maximum((1 - grid) * 255 / 256, 1e-300))
    bounds = []
    for seen in range(BATCH, HASHES + 1, BATCH):
        for equal in range(seen + 1):
            density = equal * log_hit + (seen - equal) * log_not
            density = np.exp(density - density.max())
            if density[grid >= similarity - 1e-9].sum() > miss * density.sum():
                break
        bounds.append(equal)
    return bounds


def _plausible(left: np.ndarray, right: np.ndarray, bounds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two signature matrices that pass every bound, and their numbers of equal bytes."""
    alive, equal = np.arange(len(left)), np.zeros(len(left), np.int64)
    for step, least in enumerate(bounds):
        part = slice(step * BATCH, (step + 1) * BATCH)
        equal = equal + (left[alive, part] == right[alive, part]).sum(axis=1)
        keep = equal >= least
        alive, equal = alive[keep], equal[keep]
    return alive, equal


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), HASHES)


def _sign(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set, its signature and its sketch (all three null for empty sets)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, digests, signatures, sketches = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py() or b"", width)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else None)
                sketches.append(parity_sketch(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *[pa.array(c, pa.binary()) for c in (digests, signatures, sketches)]],
                ["doc_id", "n_shingles", "digest", "signature", "sketch"],
            )

    source = docs.select("doc_id", F.col("text").cast("binary"))
    return source.mapInArrow(run, "doc_id long, n_shingles long, digest binary, signature binary, sketch binary")


def _with_centres(members: DataFrame, signed: DataFrame, bounds: list[int]) -> DataFrame:
    """For each member, the likeliest of the smallest members of its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive, equal = _plausible(_matrix(batch.column("sig_a")), _matrix(batch.column("sig_b")), bounds)
            kept = batch.select(["a", "b"]).take(pa.array(alive))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(equal)], ["a", "b", "equal"])

    centres = stored(members.groupBy("band", "key").agg(F.min("id").alias("b")), "near-centres")
    pairs = members.join(centres, ["band", "key"]).where("id > b").select(F.col("id").alias("a"), "b").distinct()
    signatures = signed.select("id", "signature")
    pairs = pairs.join(signatures.toDF("a", "sig_a"), "a").join(signatures.toDF("b", "sig_b"), "b")
    likely = stored(pairs.mapInArrow(run, "a long, b long, equal long"), "near-likely", 4096)
    best = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("equal"), "b"))
    return likely.withColumn("place", best).where("place = 1").select("a", "b")


def _across(members: DataFrame, signed: DataFrame, components: DataFrame, bounds: list[int], percent: int, likeliest: int | None = None) -> DataFrame:
    """Plausible pairs (a, b) of bucket members that lie in different ``components`` (id, component).

    With ``likeliest``, only so many partners of each member and bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[np.ndarray] = [np.empty((2, 0), np.int64)]
            for band, cell in zip(batch.column("band").to_pylist(), batch.column("cell"), strict=True):
                cell = cell.values
                ids, component = cell.field("id").to_numpy(), cell.field("component").to_numpy()
                side, sigs = cell.field("side").to_numpy(), _matrix(cell.field("signature"))
                sizes, sketches = cell.field("n_shingles").to_numpy(), cell.field("sketch")
                others = np.flatnonzero(side == 1)
                for one in np.flatnonzero(side == 0):
                    apart = others[component[others] != component[one]]
                    alive, _ = _plausible(np.broadcast_to(sigs[one], (len(apart), HASHES)), sigs[apart], bounds)
                    hits = apart[alive]
                    # A pair counts in the first band it shares only.
                    shared = (sigs[hits] == sigs[one]).reshape(-1, BANDS, BAND_ROWS).all(axis=2)
                    hits = hits[shared.argmax(axis=1) == band]
                    # Sets of the wanted similarity differ in at most this share of their joint size.
                    sketch = sketches[one].as_py()
                    apart_by = np.array([least_difference(sketch, sketches[k].as_py()) for k in hits], np.int64)
                    near = apart_by * (100 + percent) <= (sizes[hits] + sizes[one]) * (100 - percent)
                    hits = hits[near][np.argsort(apart_by[near], kind="stable")[:likeliest]]
                    out.append(np.stack([np.full(len(hits), ids[one]), ids[hits]]))
            found = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["a", "b"])

    def pieces(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK, size / BLOCK_SHINGLES))

    placed = members.join(components, "id", "left").select("band", "key", "id", F.coalesce("component", "id").alias("component"))
    placed = stored(placed.join(signed.select("id", "n_shingles"), "id"), "near-placed")
    sizes = placed.groupBy("band", "key", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    open_buckets = (
        sizes.groupBy("band", "key")
        .agg(F.max(F.struct("n", "component", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"), F.count("*").alias("components"))
        .where("components > 1")
        .select("band", "key", F.col("main.component").alias("main"), pieces(F.col("n"), F.col("size")).alias("blocks"), pieces(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("strips"))
    )
    rows = placed.join(stored(open_buckets, "near-open"), ["band", "key"]).join(signed.select("id", "signature", "sketch"), "id")
    strip, block = F.pmod(F.xxhash64("id", F.lit(1)), "strips"), F.pmod(F.xxhash64("id", F.lit(2)), "blocks")
    one = rows.where("component != main").select("*", F.lit(0).alias("side"), strip.alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
    other = rows.select("*", F.lit(1).alias("side"), F.explode(F.sequence(F.lit(0), F.col("strips") - 1)).alias("i"), block.alias("j"))
    cells = (
        one.unionByName(other)
        .groupBy("band", "key", "i", "j")
        .agg(F.collect_list(F.struct("id", "component", "side", "n_shingles", "signature", "sketch")).alias("cell"))
    )
    return stored(cells.select("band", "cell").mapInArrow(run, "a long, b long"), "near-across", 16)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs doc_id and text; other columns are ignored.  A-Z count as
    a-z, words end at ASCII white space.  Returns doc_id, n_shingles (size of
    the set), component_id (smallest doc_id reachable over links, itself
    included) and kept (whether that is the document itself).  Null and empty
    texts have no shingles and are linked with nothing; a text of fewer than
    ``width`` words is one shingle.  Rows repeated under one doc_id stay
    together.  An empty table gives an empty result.
    """
    bounds = least_matches(percent / 100, miss)
    signed = stored(_sign(docs, width), "near-signed")
    same = [F.first(c).alias(c) for c in ("n_shingles", "signature", "sketch")]
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), *same)
    classes = stored(classes, "near-classes")

    band_keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(F.substring("signature", i * BAND_ROWS + 1, F.lit(BAND_ROWS))))
    banded = classes.select("id", F.posexplode(band_keys).alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(banded.join(shared, ["band", "key"]), "near-members")

    links = confirmed(_with_centres(members, classes, bounds), docs, width, percent)
    components = stored(connected_components(links, "a", "b"), "near-components")
    for likeliest in (LIKELIEST, None):
        more = _across(members, classes, components, bounds, percent, likeliest)
        if not more.isEmpty():
            components = with_links(components, confirmed(more, docs, width, percent), "a", "b")

    reached = classes.join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(reached, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without the near-copies: of each group the document with the smallest doc_id stays.

    Rows without text or without a doc_id stay, and so do all rows repeated
    under a doc_id that is kept.  An empty table stays empty.
    """
    dropped = stored(near_duplicates(docs, width, percent).where("not kept").select("doc_id").distinct(), "near-dropped")
    return docs.join(dropped, "doc_id", "left_anti")
