"""Sets of word shingles: hashing, sketches that bound how far two sets differ, and exact comparison of pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm import words
from trellis.llm.batches import slices, stored

#: Ids that are sent to every task; more are joined by a shuffle.
MOST_SENT = 1_000_000
#: Pairs of whole sets that a task holds at once.
PAIRS = 64


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles; a shorter text is one shingle, an empty one none."""
    hashes = words.word_hashes(text.lower())
    if 0 < len(hashes) < width:
        return words.windows(hashes, len(hashes)) + np.uint64(len(hashes))
    return np.unique(words.windows(hashes, width))


def parity_sketch(shingles: np.ndarray, least: int = 8) -> bytes:
    """Bit i tells whether an odd number of shingles have i as their low bits; there are 4 to 8 bits per shingle, or ``least``."""
    bits = max(least, 1 << (4 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def few(ids: DataFrame) -> DataFrame:
    """``ids``, marked to be sent to every task if there are at most ``MOST_SENT`` of them."""
    return F.broadcast(ids) if ids.count() <= MOST_SENT else ids


def shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of the documents (doc_id, text) whose ids are in ``ids`` (id), which holds each once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text.as_py() or b"", width).view(np.int64) for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = pa.array(np.concatenate([np.empty(0, np.int64), *sets]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["id", "shingles"])

    wanted = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary")).join(few(ids), "id", "left_semi")
    return wanted.mapInArrow(run, "id long, shingles array<long>").dropDuplicates(["id"])


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose whole shingle sets have a similarity of at least ``percent`` / 100, stored."""
    pairs = stored(pairs.select("a", "b").distinct(), "shingle-pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "shingle-ids")
    sets = stored(shingle_sets(docs, ids, width), "shingle-sets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                one, other = one.values.to_numpy(), other.values.to_numpy()
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(common * 100 >= (len(one) + len(other) - common) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return stored(both.select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long"), "shingle-links", PAIRS)
